"""Keyword statistics: frequency, lift per class and co-occurrence."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.analytics.datasets import latest_projects
from gleanery.operators.joins import (
    find_hot_keys,
    join_many_to_many,
    lookup,
    merge_bucket,
    salted_lookup,
)
from gleanery.sources.scratch import materialize

# Datasets with more keywords than this are only expanded into pairs when unavoidable.
LONG_KEYWORD_LIST_THRESHOLD = 100

_PAIR_COLUMNS = ["keyword_a", "keyword_b"]


def join_project_keywords(keywords: DataFrame, projects: DataFrame) -> DataFrame:
    """Join each row of `projects` to its distinct keywords on `project_id`."""
    project_keywords = keywords.select("project_id", "keyword").distinct()
    hot_keys = find_hot_keys(keywords, "project_id")
    return lookup(
        project_keywords, projects, "project_id", "inner", ["keyword"], hot_keys
    )


def frequent_keywords(keywords: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return keywords that make up roughly `min_share` or more of all rows, with estimated counts.

    A single pass builds a fixed-size frequent-items sketch per task, so the vocabulary is never
    shuffled. The estimation error is less than a fifth of `min_share` times the row count.
    """
    max_items = math.ceil(1 / min_share)
    merged_sketch = (
        keywords.withColumn("lane", merge_bucket())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(keyword, {16 * max_items}) sketch"),
            F.expr("count(*) n"),
        )
        # Without a grouping key, empty partitions would combine zero sketches, which Spark can't do.
        .groupBy(F.lit("all"))
        .agg(F.expr("approx_top_k_combine(sketch) sketch"), F.expr("sum(n) n_total"))
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {2 * max_items})"))
    )
    return merged_sketch.select(
        F.inline("top").alias("keyword", "n_uses"), "n_total"
    ).filter(F.col("n_uses") >= min_share * F.col("n_total"))


def class_keywords(
    projects: DataFrame,
    keywords: DataFrame,
    k: int = 10,
    min_projects: int = 3,
    min_lift: int = 2,
) -> DataFrame:
    """Return each primary class's `k` most frequent keywords that meet the count and lift minimums.

    A keyword's `lift` is its share of the class's projects divided by its share of all projects.
    """
    counts = (
        join_project_keywords(
            keywords, projects.selectExpr("id AS project_id", "primary_class")
        )
        .groupBy("primary_class", "keyword")
        .agg(F.count("*").alias("n_projects"))
        .withColumn(
            "n_keyword", F.sum("n_projects").over(Window.partitionBy("keyword"))
        )
    )
    class_sizes = projects.groupBy("primary_class").agg(F.count("*").alias("n_class"))
    observed = _multiply_exact(F.col("n_projects"), projects.agg(F.count("*")).scalar())
    expected = _multiply_exact(F.col("n_class"), F.col("n_keyword"))
    rank_window = Window.partitionBy("primary_class").orderBy(
        F.desc("n_projects"), "keyword"
    )
    return (
        lookup(
            counts.filter(F.col("n_projects") >= min_projects),
            class_sizes,
            "primary_class",
        )
        .withColumns({"observed": observed, "expected": expected})
        .filter(f"observed >= expected * {min_lift}")
        .withColumn("keyword_rank", F.row_number().over(rank_window))
        .filter(F.col("keyword_rank") <= k)
        .selectExpr(
            "primary_class",
            "keyword_rank",
            "keyword",
            "n_projects",
            "double(observed) / double(expected) AS lift",
        )
    )


def keyword_pairs(
    projects: DataFrame,
    keywords: DataFrame,
    min_datasets: int = 3,
    long_list: int = LONG_KEYWORD_LIST_THRESHOLD,
) -> DataFrame:
    """Return keyword pairs that co-occur in at least `min_datasets` datasets, with counts and lift.

    A pair that occurs in n datasets also occurs outside the n - 1 longest keyword lists of either
    keyword. Each keyword's occurrences in those lists are therefore deferred during pair generation
    and counted afterwards with a lookup. A dataset with a million keywords then generates no pairs,
    and counts stay exact.
    """
    datasets = materialize(latest_projects(projects).selectExpr("id AS project_id"))
    occurrences = materialize(join_project_keywords(keywords, datasets))
    frequent = (
        occurrences.groupBy("keyword").count().filter(F.col("count") >= min_datasets)
    )

    long_lists = (
        occurrences.groupBy("project_id").count().filter(F.col("count") > long_list)
    )
    long_list_occurrences = lookup(occurrences, long_lists, "project_id")
    length_window = Window.partitionBy("keyword").orderBy(F.desc("count"), "project_id")
    deferred = (
        long_list_occurrences.withColumn("rank", F.row_number().over(length_window))
        .filter(F.col("rank") < min_datasets)
        .select("project_id", "keyword")
    )

    eligible = salted_lookup(
        occurrences, frequent, "keyword", "left_semi", ["project_id"]
    ).join(deferred, ["project_id", "keyword"], "left_anti")
    partial_counts = materialize(_count_keyword_pairs(materialize(eligible)))
    pairs = (
        partial_counts.union(
            _count_deferred_pairs(partial_counts, deferred, long_list_occurrences)
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("n_both"))
        .filter(F.col("n_both") >= min_datasets)
    )
    for side in "ab":
        pairs = lookup(
            pairs, frequent.toDF(f"keyword_{side}", f"n_{side}"), f"keyword_{side}"
        )
    n_datasets = datasets.agg(F.count("*")).scalar()
    lift = F.expr("double(n_both)") * n_datasets / F.expr("double(n_a) * n_b")
    return pairs.select(*_PAIR_COLUMNS, "n_both", "n_a", "n_b", lift.alias("lift"))


def _count_keyword_pairs(occurrences: DataFrame) -> DataFrame:
    left, right = (
        occurrences.withColumnRenamed("keyword", name) for name in _PAIR_COLUMNS
    )
    pairs = join_many_to_many(left, right, "project_id").filter("keyword_a < keyword_b")
    return pairs.groupBy(*_PAIR_COLUMNS).count()


def _count_deferred_pairs(
    pairs: DataFrame, deferred: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Count, per pair, the datasets that have both keywords and where at least one was deferred."""
    directed_pairs = pairs.selectExpr(
        *_PAIR_COLUMNS,
        "stack(2, keyword_a, keyword_b, keyword_b, keyword_a) AS (keyword, partner)",
    )
    partners = occurrences.selectExpr("project_id", "keyword AS partner")
    matches = lookup(
        lookup(directed_pairs, deferred, "keyword"), partners, ["project_id", "partner"]
    )
    return (
        matches.select(*_PAIR_COLUMNS, "project_id")
        .distinct()
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )


def _multiply_exact(count: Column, other_count: Column) -> Column:
    """Multiply two row counts as exact decimals; a bigint overflows at about three billion rows."""
    return count.cast("decimal(18)") * other_count.cast("decimal(18)")
