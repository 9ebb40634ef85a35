"""Skew-resistant join, union and deduplication helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.sizing import estimate_size_bytes, is_small

# A key is hot if it has at least this fraction of the rows, so a table has at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001
# Approximate sample size for hot key detection. Smaller tables skip detection entirely.
SAMPLE_BYTES = 4 << 20
# Approximate number of right-side rows per key that `join_many_to_many` sends to one task.
MEMBERS_PER_SLICE = 1000

_MERGE_BUCKETS = 256
_MIN_HOT_KEY_COUNT = 100
_MAX_SALTS = 4096

Keys = str | Sequence[str]


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def merge_bucket() -> Column:
    """Bucket rows by partition id for a two-stage aggregation, avoiding a single-task merge."""
    return F.spark_partition_id() % _MERGE_BUCKETS


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row by `order`.

    Uses an aggregate instead of a ranking window, so hot keys are reduced map-side before the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    spread_by: Sequence[str] = (),
    hot_key_hashes: Sequence[int] = (),
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    Rows with a null key or a hot key (see `find_hot_keys`) are salted by the `spread_by` columns,
    and the lookup table's rows for hot keys are replicated across all salts.

    Any other skewed partition is left for adaptive query execution (AQE) to split. AQE does so only
    when both sides come directly from a shuffle that no other operator relies on. A plain join
    loses this if `table` is aggregated by the join key or the result is grouped by it. Adding the
    salted `_route` column to the join key gives the join its own shuffles.
    """
    keys = _key_names(on)
    key_hash = F.xxhash64(*keys)
    # One bit of the key hash prevents constant folding of `_route` at no extra shuffle cost.
    key_bit = left_route = right_route = key_hash.bitwiseAND(1)
    if spread_by:
        is_hot = key_hash.isin(list(hot_key_hashes))
        needs_salt = reduce(or_, map(F.isnull, keys), is_hot)
        num_salts = _salt_count(df)
        salt = F.when(needs_salt, F.pmod(F.xxhash64(*spread_by), num_salts)).otherwise(
            0
        )
        left_route = key_bit.bitwiseXOR(salt)
        if hot_key_hashes:
            all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
            table = table.withColumn("_route", F.explode(all_salts))
            right_route = key_bit.bitwiseXOR(F.col("_route"))
    return (
        df.withColumn("_route", left_route)
        .join(table.withColumn("_route", right_route), [*keys, "_route"], how)
        .drop("_route")
    )


def find_hot_keys(stored: DataFrame, on: Keys) -> list[int]:
    """Return the hashes of a table's hot keys for use in `lookup`. Scans the key columns once."""
    size_bytes = estimate_size_bytes(stored)
    if size_bytes <= SAMPLE_BYTES:
        return []
    sample = stored.sample(SAMPLE_BYTES / size_bytes, seed=0).select(
        F.xxhash64(*_key_names(on)).alias("key")
    )
    top_keys, total = sample.selectExpr(
        f"approx_top_k(key, {int(1 / HOT_KEY_FRACTION)})", "count(*)"
    ).first()
    return [
        key
        for key, count in top_keys
        if count >= max(HOT_KEY_FRACTION * total, _MIN_HOT_KEY_COUNT)
    ]


def salted_lookup(
    stored: DataFrame, table: DataFrame, on: Keys, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Detect hot keys, then run a salted `lookup`. `stored` should be cheap to read twice.

    A small lookup table is broadcast instead, which makes skew irrelevant.
    """
    if is_small(table):
        return stored.join(F.broadcast(table), _key_names(on), how)
    return lookup(stored, table, on, how, spread_by, find_hot_keys(stored, on))


def join_many_to_many(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    The skew is in the join output, which adaptive query execution doesn't detect. Large key groups
    in `right` are therefore salted into slices, and matching `left` rows are replicated to each.
    """
    keys = _key_names(on)
    large_groups = (
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / MEMBERS_PER_SLICE).alias("_slices"))
        .filter(F.col("_slices") > 1)
    )
    num_slices = F.coalesce("_slices", F.lit(1))
    salted_right = lookup(right, large_groups, keys, "left").select(
        *right.columns, F.pmod(F.xxhash64(*right.columns), num_slices).alias("_slice")
    )
    replicated_left = lookup(left, large_groups, keys, "left").select(
        *left.columns, F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("_slice")
    )
    return replicated_left.join(salted_right, [*keys, "_slice"]).drop("_slice")


def _salt_count(df: DataFrame) -> int:
    """Return the salt count: several per shuffle partition, so hashing distributes them evenly."""
    return min(
        8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )


def _key_names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
