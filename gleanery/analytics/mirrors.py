"""Find datasets that were deposited in several repositories under near-duplicate titles.

This is an exact set-similarity join using prefix filtering. With tokens sorted globally by
ascending frequency, the first two tokens that two similar titles share must fall within a short
prefix of both. Only titles that share such a token pair are compared, with no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.analytics.datasets import latest_projects, with_source_column
from gleanery.functions.text import tokens
from gleanery.operators.joins import join_many_to_many, lookup, salted_lookup
from gleanery.sources.scratch import materialize

MIN_SIMILARITY = Fraction(4, 5)
# Shorter titles, such as 'Untitled', are too generic to distinguish datasets.
MIN_TOKENS = 4

_BLOCKING_COLUMNS = ("source", "size", "skipped")


def mirror_candidates(
    projects: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return `id_a`, `id_b` and Jaccard `similarity` for similar titles from different sources."""
    datasets = materialize(
        latest_projects(with_source_column(projects), "source", "title")
        .select(
            "id",
            "source",
            F.sort_array(F.array_distinct(tokens("title"))).alias("tokens"),
        )
        .filter(F.size("tokens") >= MIN_TOKENS)
    )
    # Deduplicate by source and token set so that each distinct title is compared only once.
    titles = materialize(
        datasets.groupBy("source", "tokens").agg(F.min("id").alias("title"))
    )

    pairs = _find_candidate_pairs(
        materialize(_build_signatures(titles, threshold)), threshold
    )
    for side in "ab":
        pairs = lookup(pairs, _add_column_suffix(titles, side), f"title_{side}")
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union_size = F.size(F.array_union("tokens_a", "tokens_b"))
    similar_pairs = pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )

    with_id_a = lookup(
        similar_pairs, _add_column_suffix(datasets, "a"), ["source_a", "tokens_a"]
    )
    return join_many_to_many(
        with_id_a, _add_column_suffix(datasets, "b"), ["source_b", "tokens_b"]
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        (overlap / union_size).alias("similarity"),
    )


def _build_signatures(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash each token pair that could be the first two tokens a title shares with a similar title.

    `skipped` is the number of tokens before the pair's second token that would then be unmatched.
    """
    title_tokens = titles.select("title", "source", F.explode("tokens").alias("token"))
    sorted_tokens = (
        salted_lookup(
            title_tokens,
            title_tokens.groupBy("token").count(),
            "token",
            "inner",
            ["title"],
        )
        .groupBy("title", "source")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            )
        )
    )
    max_distance = 1 - threshold
    max_unmatched = (
        f"size(tokens) * {max_distance.numerator} DIV {max_distance.denominator}"
    )
    return (
        sorted_tokens.selectExpr(
            "*", f"posexplode(slice(tokens, 2, {max_unmatched} + 1))"
        )
        .selectExpr("*", "explode(slice(tokens, 1, pos + 1)) AS first")
        .selectExpr(
            "xxhash64(first, col) AS signature",
            "source",
            "size(tokens) AS size",
            "pos AS skipped",
            "title",
        )
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `title_a` and `title_b` for titles that share a signature and could meet `threshold`.

    The filter depends only on source, size and skipped tokens, so it is applied to whole blocks of
    titles. A large series of near-identical titles from one source is never expanded into pairs.
    """
    blocks = signatures.select("signature", *_BLOCKING_COLUMNS).distinct()
    max_overlap = "least(size_a - skipped_a, size_b - skipped_b)"
    block_pairs = (
        _add_column_suffix(blocks, "a", keep="signature")
        .join(_add_column_suffix(blocks, "b", keep="signature"), "signature")
        .filter("source_a < source_b")
        .filter(
            f"{max_overlap} * {threshold.denominator}"
            f" >= (size_a + size_b - {max_overlap}) * {threshold.numerator}"
        )
    )
    join_keys_a, join_keys_b = (
        ["signature", *(f"{name}_{side}" for name in _BLOCKING_COLUMNS)]
        for side in "ab"
    )
    candidates_a = lookup(
        _add_column_suffix(signatures, "a", keep="signature"), block_pairs, join_keys_a
    )
    pairs = join_many_to_many(
        candidates_a, _add_column_suffix(signatures, "b", keep="signature"), join_keys_b
    )
    return pairs.select("title_a", "title_b").distinct()


def _add_column_suffix(df: DataFrame, side: str, keep: str | None = None) -> DataFrame:
    return df.toDF(*(name if name == keep else f"{name}_{side}" for name in df.columns))
