"""Strict JSON parsing, and accessors that distinguish a missing key from a null value.

Bodies are parsed into Spark's variant type, because `from_json` with a fixed schema makes missing,
null and wrongly typed fields indistinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Allow JSON objects with duplicate keys; the last value wins.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def require_parser_settings(spark: SparkSession) -> None:
    """Raise if the session's configuration would treat valid replies as malformed."""
    for key, value in PARSER_SETTINGS.items():
        if spark.conf.get(key).lower() != value:
            raise RuntimeError(
                f"set {key} to {value} to parse replies, as start_session does"
            )


def parse_document(body: Column | str) -> Column:
    """Parse a body for use with `is_valid_document` and `document_array`.

    Spark's parser ignores any content after the first JSON value. To detect it, the body is parsed
    as `[body, hash of body]`: the hash is the second element only if the body is exactly one value.
    """
    body_hash = F.xxhash64(body).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), body_hash, F.lit("]"))
    )


def is_valid_document(document: Column | str, body: Column) -> Column:
    """Check that the body is exactly one JSON object or array, ignoring whitespace; never null."""
    hash_matches = F.try_variant_get(document, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(body)
    )
    return hash_matches & body.rlike(r"\A[ \t\r\n]*+[\[{]")


def document_array(
    document: Column | str, path: str, element_type: str = "variant"
) -> Column:
    """Return the array at a dotted path of a parsed body ('' for the root), or null."""
    path_suffix = f".{path}" if path else ""
    return F.try_variant_get(document, f"$[0]{path_suffix}", f"array<{element_type}>")


def value_at(value: Column | str, path: str) -> Column:
    """Return the JSON value at a dotted path; null only when the key is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def text_at(value: Column | str, path: str, *, absent: str | None = None) -> Column:
    """Return the value at a path as a string: `absent` for a missing key, null for a JSON null."""
    text = F.try_variant_get(value, f"$.{path}", "string")
    if absent is None:
        return text
    return F.coalesce(text, F.when(F.isnull(value_at(value, path)), absent))


def array_at(value: Column | str, path: str, element_type: str) -> Column:
    """Return the array at a path, or an empty array if there is none."""
    return F.coalesce(
        F.try_variant_get(value, f"$.{path}", f"array<{element_type}>"), F.array()
    )


def pluck_texts(value: Column | str, path: str, key: str, *, absent: str) -> Column:
    """Extract `key` from each object in the array at a path, with `text_at` semantics."""
    return F.transform(
        array_at(value, path, f"struct<`{key}`: variant>")[key],
        lambda field: F.nvl2(field, field.try_cast("string"), F.lit(absent)),
    )


def if_string(value: Column) -> Column:
    """Return the value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
