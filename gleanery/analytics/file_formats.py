"""File format statistics for the catalog: counts, quantiles and frequent combinations."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.analytics.datasets import with_source_column
from gleanery.functions.text import default_if_empty
from gleanery.operators.joins import lookup, salted_lookup
from gleanery.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def file_type_profile(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Count files, projects, datasets and sources per file class and type.

    Each row also identifies the project with the most files of that class and type.
    """
    per_project = files.groupBy(
        "project_id", F.col("class").alias("file_class"), "file_type"
    )
    project_attrs = with_source_column(projects).select(
        F.col("id").alias("project_id"),
        default_if_empty("project_url", None).alias("url"),
        "source",
    )
    file_counts = lookup(per_project.count(), project_attrs, "project_id")
    # Pack count and id into one numeric sort key; a struct would force a sort-based aggregation.
    sort_key = F.expr(f"CAST(count AS DECIMAL(16)) * {1 << 64} - project_id")
    return file_counts.groupBy("file_class", "file_type").agg(
        F.sum("count").alias("n_files"),
        F.count("*").alias("n_projects"),
        F.count_distinct("url").alias("n_datasets"),
        F.count_distinct("source").alias("n_sources"),
        F.max_by("project_id", sort_key).alias("top_project_id"),
        F.max("count").alias("top_project_files"),
    )


def file_count_quantiles(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the max of files per project by source and project type."""
    file_counts = files.groupBy(F.col("project_id").alias("id")).count()
    quantiles = F.percentile_approx(
        "count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_source_column(projects)
        .join(file_counts, "id", "left")
        .fillna(0, ["count"])
        .groupBy("source", F.col("type").alias("project_type"))
        .agg(
            F.count("*").alias("n_projects"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("count").alias("max_files"),
        )
    )


def file_type_bundles(
    files: DataFrame, min_share: Fraction = Fraction(1, 100), min_projects: int = 2
) -> DataFrame:
    """Find the frequent itemsets of file types across projects using parallel FP-growth.

    Infrequent types are filtered out before each project's types are collected, which keeps baskets
    small even for a project with a very large number of unusual extensions.
    """
    project_file_types = materialize(files.select("project_id", "file_type").distinct())
    n_projects = project_file_types.select("project_id").distinct().count()
    min_count = max(min_projects, math.ceil(min_share * n_projects))

    frequent_types = (
        project_file_types.groupBy("file_type")
        .count()
        .filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        salted_lookup(
            project_file_types, frequent_types, "file_type", "left_semi", ["project_id"]
        )
        .groupBy("project_id")
        .agg(F.collect_list("file_type").alias("items"))
    )
    # FPGrowth uses ceil(minSupport * basket count); subtracting 0.5 avoids rounding errors.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.selectExpr(
        "sort_array(items) AS file_types",
        "size(items) AS n_types",
        "freq AS n_projects",
    )
