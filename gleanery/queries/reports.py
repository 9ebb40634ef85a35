"""Queries over the stored catalog for the classification export and repository report metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.analytics import report
from gleanery.plans import publish
from gleanery.queries import inputs
from gleanery.sources.scratch import create_scratch_folder
from gleanery.sources.sheet import read_sheet


def export_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each project's type, classes and file count as a sorted CSV sheet, and read it back."""
    folder = create_scratch_folder(spark, "export")
    publish.export_classifications(
        inputs.catalog(spark, data_dir, "project_files"), folder
    )
    return read_sheet(spark, folder)


def repository_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's summary, overview, findings, ranking and chart, and read them back."""
    folder = create_scratch_folder(spark, "report")
    publish.write_report(inputs.read_projects(spark, data_dir), folder)
    return publish.read_report(spark, folder)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the projects and repositories in the catalog."""
    return report.catalog_summary(_load_project_counts(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per repository name and project type, ordered by both."""
    return report.type_distribution(_load_project_counts(spark, data_dir)).orderBy(
        "repository", "project_type"
    )


def repository_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's repositories, ordered by id and name."""
    return report.repository_list(_load_project_counts(spark, data_dir)).orderBy(
        "repository_id", "repository"
    )


def dominant_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project count and most frequent primary class per repository name and type."""
    return report.dominant_class(_load_project_counts(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per repository id and primary class, largest first within each repository."""
    distribution = report.class_distribution(_load_project_counts(spark, data_dir))
    return distribution.orderBy("repository_id", F.desc("n_projects"), "primary_class")


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's 20 most frequent primary classes."""
    return report.top_classes(_load_project_counts(spark, data_dir))


def histogram_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of each repository's class histogram, ordered by class rank."""
    return report.histogram_series(_load_project_counts(spark, data_dir)).orderBy(
        "repository_id", "class_rank"
    )


def repository_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's project count, class count and dominant class."""
    return report.repository_findings(_load_project_counts(spark, data_dir))


def short_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct primary class with its short label for the chart legend."""
    classes_df = (
        inputs.read_projects(spark, data_dir).select("primary_class").distinct()
    )
    return report.with_short_label(classes_df)


def _load_project_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.to_unit_counts(inputs.read_projects(spark, data_dir))
