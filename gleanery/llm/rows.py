"""Helpers for building narrow per-document feature tables and joining them back to the full rows.

Feature tables grow with the corpus, so they are never broadcast: the plan is the same at any scale.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import Keys, find_hot_keys, lookup

# Identifies a row even when ids are null or duplicated. Rows with the same id and text share a key.
ROW_KEY = ["id_hash", "text_hash"]
# Size of the Bloom filter in `split_by_bloom_filter`, in 64-bit words.
FILTER_WORDS = 1 << 20

ResultBuilder = Callable[[Column], Mapping[str, Column]]


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, computed from `doc_id` and `text`."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda in `body` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def unpack_with_results(
    packed_df: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Expand the `row` struct back into the input columns and add the `results` columns."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def with_derived_columns(
    docs: DataFrame, value: Column, build_columns: ResultBuilder
) -> DataFrame:
    """Add the columns that `build_columns` derives from a single expensive expression."""
    temp_col = unused_column_name(docs)
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_features(
    docs: DataFrame, facts: DataFrame, build_columns: ResultBuilder
) -> DataFrame:
    """Left join the feature table `facts` and add the columns that `build_columns` derives from it.

    `facts` must be materialized, with at most one row per `ROW_KEY`. `build_columns` receives the
    features as a struct, which is null for unmatched rows.
    """
    temp_col = unused_column_name(docs)
    return (
        _join_on_row_key(docs, facts, temp_col, "left")
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_sparse_features(
    docs: DataFrame, facts: DataFrame, build_columns: ResultBuilder
) -> DataFrame:
    """Like `join_features` when few rows match. Scans `docs` twice to avoid shuffling the rest."""
    candidates_df, unmatched_df = split_by_bloom_filter(docs, facts, row_key())
    null_features = F.lit(None).cast(facts.schema)
    return unmatched_df.withColumns(dict(build_columns(null_features))).union(
        join_features(candidates_df, facts, build_columns)
    )


def semi_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `ROW_KEY` is in `keys_df`, which must be materialized."""
    candidates_df, _ = split_by_bloom_filter(docs, keys_df, row_key())
    return _join_on_row_key(
        candidates_df, keys_df.select(ROW_KEY), unused_column_name(docs), "left_semi"
    )


def anti_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `ROW_KEY` is not in `keys_df`, which must be materialized."""
    candidates_df, unmatched_df = split_by_bloom_filter(docs, keys_df, row_key())
    return unmatched_df.union(
        _join_on_row_key(
            candidates_df,
            keys_df.select(ROW_KEY),
            unused_column_name(docs),
            "left_anti",
        )
    )


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    probe_key: Sequence[Column | str],
    build_key: Sequence[str] = ROW_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that cannot.

    The Bloom filter has a fixed size, so its false positive rate grows with the number of keys.
    """

    def locate_bit(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        bit = F.pmod(F.hash(*columns), 64 * FILTER_WORDS)
        return F.shiftright(bit, 6), F.call_function(
            "shiftleft", F.expr("1L"), bit % 64
        )

    word_col, bits_col = (
        unused_column_name(df) + suffix for suffix in ("word_no", "bits")
    )
    (build_word, build_mask), (probe_word, probe_mask) = locate_bit(
        build_key
    ), locate_bit(probe_key)
    filter_df = keys_df.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_mask).alias(bits_col)
    )
    probed_df = df.join(F.broadcast(filter_df), probe_word == F.col(word_col), "left")
    is_set = F.zeroifnull(bits_col).bitwiseAND(probe_mask) != 0
    return probed_df.filter(is_set).drop(word_col, bits_col), probed_df.filter(
        ~is_set
    ).drop(word_col, bits_col)


def salted_join(
    stored: DataFrame, facts: DataFrame, on: Keys, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Join a materialized table to `facts` (few rows per key), salting hot keys by `spread_by`."""
    return lookup(
        stored, facts.hint("merge"), on, how, spread_by, find_hot_keys(stored, on)
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `start`/`end` spans into a sorted `spans` array per `ROW_KEY`."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.select(*ROW_KEY, "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy(*ROW_KEY, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def spans_or_empty(spans: Column) -> Column:
    """Return `spans`, replacing null with an empty array."""
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _join_on_row_key(
    docs: DataFrame, facts: DataFrame, struct_col: str, how: str
) -> DataFrame:
    """Join on `ROW_KEY`, using separate key columns so the text is only shuffled when needed."""
    join_keys = [struct_col + key for key in ROW_KEY]
    packed_df = facts.select(*ROW_KEY, F.struct(*facts.columns)).toDF(
        *join_keys, struct_col
    )
    return (
        docs.withColumns(dict(zip(join_keys, row_key())))
        .join(packed_df.hint("merge"), join_keys, how)
        .drop(*join_keys)
    )
