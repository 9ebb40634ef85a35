"""Table content fingerprints, used by jobs to detect input they have already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash rows as JSON: hashing the columns directly would skip nulls and lose array boundaries.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def table_fingerprint(rows: DataFrame) -> str:
    """Return a fingerprint of all values in the table, ignoring row order and duplicate rows."""
    hashes = rows.select(
        F.xxhash64(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)).alias("hash")
    ).distinct()
    count, digest = hashes.agg(F.count("*"), F.hex(F.bit_xor("hash"))).first()
    return f"{count}-{digest or 0}"
