"""Aggregations for the repository report.

All derive from `class_counts`, a small table built in a single scan of the projects. Counts are not
deduplicated: a dataset stored three times counts three times. Ties are broken by ascending label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.labels import short_label

TOP_CLASSES = 20
# Maximum label lengths, in characters, that fit the report's two tables.
OVERVIEW_LABEL_LENGTH = 38
RANKING_LABEL_LENGTH = 98


def to_unit_counts(projects: DataFrame) -> DataFrame:
    """Map projects to the `class_counts` schema with a count of 1; enough for a single metric."""
    return projects.selectExpr(
        "repository_id",
        "download_repository_folder AS repository",
        "type AS project_type",
        "primary_class",
        "1L AS n_projects",
    )


def class_counts(projects: DataFrame) -> DataFrame:
    """Count `n_projects` per repository id, repository name, project type and primary class."""
    keys = ("repository_id", "repository", "project_type", "primary_class")
    return _sum_projects_by(to_unit_counts(projects), *keys)


def catalog_summary(counts: DataFrame) -> DataFrame:
    """Return a single row with the number of projects and of distinct repository ids."""
    return counts.agg(
        F.zeroifnull(F.sum("n_projects")).alias("n_projects"),
        F.count_distinct("repository_id").alias("n_repositories"),
    )


def type_distribution(counts: DataFrame) -> DataFrame:
    """Count projects per repository name and project type."""
    return _sum_projects_by(counts, "repository", "project_type")


def repository_list(counts: DataFrame) -> DataFrame:
    """Return the distinct pairs of repository id and name."""
    return counts.select("repository_id", "repository").distinct()


def class_distribution(counts: DataFrame) -> DataFrame:
    """Count projects per repository id and primary class; sources that share an id are merged."""
    return _sum_projects_by(counts, "repository_id", "primary_class")


def dominant_class(counts: DataFrame) -> DataFrame:
    """Return the project count and most frequent primary class per repository name and type."""
    return (
        _sum_projects_by(counts, "repository", "project_type", "primary_class")
        .groupBy("repository", "project_type")
        .agg(
            F.sum("n_projects").alias("n_projects"),
            most_frequent_class().alias("dominant_class"),
            F.max("n_projects").alias("n_dominant"),
        )
        .withColumn(
            "table_label", F.substring("dominant_class", 1, OVERVIEW_LABEL_LENGTH)
        )
    )


def top_classes(counts: DataFrame, k: int = TOP_CLASSES) -> DataFrame:
    """Return the `k` most frequent primary classes per repository id, ranked from 1."""
    rank_window = Window.partitionBy("repository_id").orderBy(
        F.desc("n_projects"), "primary_class"
    )
    return (
        class_distribution(counts)
        .select(
            "repository_id",
            F.row_number().over(rank_window).alias("class_rank"),
            "primary_class",
            "n_projects",
            F.substring("primary_class", 1, RANKING_LABEL_LENGTH).alias("table_label"),
        )
        .filter(F.col("class_rank") <= k)
    )


def with_short_label(df: DataFrame) -> DataFrame:
    """Add `short_label`, the primary class shortened for a chart axis."""
    return df.withColumn("short_label", short_label("primary_class"))


def histogram_series(counts: DataFrame, k: int = TOP_CLASSES) -> DataFrame:
    """Return the bar chart data for each repository id: its top classes with short labels."""
    return with_short_label(top_classes(counts, k)).select(
        "repository_id", "class_rank", "short_label", "n_projects"
    )


def repository_findings(counts: DataFrame) -> DataFrame:
    """Return each repository with the project count, class count and dominant class for its id."""
    repository_stats = (
        class_distribution(counts)
        .groupBy("repository_id")
        .agg(
            F.sum("n_projects").alias("n_projects"),
            F.count("*").alias("n_classes"),
            most_frequent_class().alias("dominant_class"),
        )
    )
    repositories = repository_list(counts).withColumn("heading", F.upper("repository"))
    return repositories.join(repository_stats, "repository_id")


def most_frequent_class() -> Column:
    """Return an aggregate expression for the `primary_class` with the highest `n_projects`."""
    return F.min_by("primary_class", F.struct(-F.col("n_projects"), "primary_class"))


def _sum_projects_by(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n_projects").alias("n_projects"))
