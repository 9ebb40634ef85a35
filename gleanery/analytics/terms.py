"""Search term yield, overlap and coverage, for finding terms a rate-limited source can skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.analytics.datasets import with_source_column
from gleanery.functions.files import QDA_PROJECT
from gleanery.functions.text import default_if_empty, is_filled
from gleanery.operators.joins import salted_lookup, union_by_name
from gleanery.sources.scratch import materialize

_SEARCH_KEY = ("source", "query_string")


def term_yield(projects: DataFrame, terms: DataFrame) -> DataFrame:
    """Count hits, datasets, datasets unique to the term, and QDA datasets per source and term."""
    term_datasets = (
        with_source_column(projects)
        .groupBy(*_SEARCH_KEY, default_if_empty("project_url", None).alias("url"))
        .agg(
            F.count("*").alias("hits"),
            F.bool_or(F.col("type") == QDA_PROJECT).alias("is_qda"),
        )
        # The aggregation leaves one row per dataset and term, so this counts distinct terms.
        .withColumn("n_terms", F.count("url").over(Window.partitionBy("source", "url")))
    )
    return (
        term_datasets.unionByName(terms.select(*_SEARCH_KEY), allowMissingColumns=True)
        .groupBy(*_SEARCH_KEY)
        .agg(
            F.zeroifnull(F.sum("hits")).alias("n_hits"),
            F.count("url").alias("n_datasets"),
            F.count_if(F.col("n_terms") == 1).alias("n_exclusive"),
            F.count_if(F.isnotnull("url") & F.col("is_qda")).alias("n_qda_datasets"),
        )
    )


def term_overlap(projects: DataFrame) -> DataFrame:
    """Return the shared dataset count and Jaccard index per source and overlapping term pair."""
    exploded_terms = _count_by_term_set(projects).withColumn(
        "term_a", F.explode("terms")
    )
    term_totals = exploded_terms.groupBy("source", "term_a").agg(
        F.sum("n_datasets").alias("n_a")
    )
    return (
        exploded_terms.withColumn("term_b", F.explode("terms"))
        .filter("term_a < term_b")
        .groupBy("source", "term_a", "term_b")
        .agg(F.sum("n_datasets").alias("n_shared"))
        .join(term_totals, ["source", "term_a"])
        .join(term_totals.toDF("source", "term_b", "n_b"), ["source", "term_b"])
        .selectExpr(
            "source",
            "term_a",
            "term_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
        )
    )


def term_cover(projects: DataFrame) -> DataFrame:
    """Rank each source's terms by greedy set cover.

    Each iteration selects, for all sources at once, the term that finds the most datasets not
    covered by the terms already selected.
    """
    uncovered = _count_by_term_set(projects)
    selections = []
    while not selections or not uncovered.isEmpty():
        best_terms = materialize(
            uncovered.select("source", "n_datasets", F.explode("terms").alias("term"))
            .groupBy("source", "term")
            .agg(F.sum("n_datasets").alias("gain"))
            .groupBy("source")
            .agg(
                F.lit(len(selections) + 1).alias("pick_no"),
                F.min_by("term", F.struct(-F.col("gain"), "term")).alias(
                    "query_string"
                ),
                F.max("gain").alias("n_new"),
            )
        )
        selections.append(best_terms)
        uncovered = materialize(
            salted_lookup(uncovered, best_terms, "source", "inner", ["terms"])
            .filter("NOT array_contains(terms, query_string)")
            .select(uncovered.columns)
        )
    cumulative_window = Window.partitionBy("source").orderBy("pick_no")
    return union_by_name(*selections).withColumn(
        "n_covered", F.sum("n_new").over(cumulative_window)
    )


def _count_by_term_set(projects: DataFrame) -> DataFrame:
    """Count datasets per source and exact set of `terms` that found them.

    The result stays small: each set is bounded by the source's few search terms, and there is one
    row per observed combination rather than per dataset.
    """
    return materialize(
        with_source_column(projects)
        .filter(is_filled("project_url"))
        .groupBy("source", "project_url")
        .agg(F.sort_array(F.collect_set("query_string")).alias("terms"))
        .groupBy("source", "terms")
        .agg(F.count("*").alias("n_datasets"))
    )
