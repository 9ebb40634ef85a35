"""Publish the user-facing outputs: the classification sheet and the repository report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.analytics import report
from gleanery.operators.joins import union_by_name
from gleanery.plans.catalog import with_child_counts
from gleanery.schemas import Catalog
from gleanery.sources.scratch import materialize, scratch_scope
from gleanery.sources.sheet import write_sheet
from gleanery.sources.store import Snapshot, open_store

_LINE_SORT_COLUMNS = ("repository_id", "repository", "project_type", "class_rank")
_LINE_COLUMNS = (
    "section",
    "line_no",
    *_LINE_SORT_COLUMNS,
    "n_projects",
    "n_distinct",
    "label",
)


def project_classifications(catalog: Catalog) -> DataFrame:
    """Return each project's id, repository, type, title, primary and secondary class, and file count."""
    return with_child_counts(catalog["projects"], catalog, "n_files").selectExpr(
        "id",
        "repository_id",
        "type AS project_type",
        "title AS project_title",
        "primary_class",
        "coalesce(secondary_class, '') AS secondary_class",
        "n_files AS no_project_files",
    )


def export_classifications(catalog: Catalog, folder: str) -> str:
    """Write `project_classifications` as a sorted CSV sheet and return the path to its files."""
    return write_sheet(project_classifications(catalog), "id", folder)


def build_report_sections(class_counts: DataFrame) -> dict[str, DataFrame]:
    """Build one DataFrame per report section from the output of `report.class_counts`."""
    findings = report.repository_findings(class_counts)
    ranked = report.repository_list(class_counts).join(
        report.top_classes(class_counts), "repository_id"
    )
    ranking_columns = ("repository_id", "repository", "class_rank", "n_projects")
    return {
        "summary": report.catalog_summary(class_counts).selectExpr(
            "n_projects", "n_repositories AS n_distinct"
        ),
        "overview": report.dominant_class(class_counts).selectExpr(
            "repository", "project_type", "n_projects", "table_label AS label"
        ),
        "findings": findings.selectExpr(
            "repository_id",
            "repository",
            "n_projects",
            "n_classes AS n_distinct",
            "dominant_class AS label",
        ),
        "ranking": ranked.selectExpr(*ranking_columns, "table_label AS label"),
        "chart": report.with_short_label(ranked).selectExpr(
            *ranking_columns, "short_label AS label"
        ),
    }


def write_report(projects: DataFrame, folder: str) -> Snapshot:
    """Write one ordered table per report section, replacing any existing report in the folder.

    The projects are scanned once; every section is derived from the materialized class counts.
    """
    spark = projects.sparkSession
    with scratch_scope(spark):
        sections = build_report_sections(materialize(report.class_counts(projects)))
        tables = {name: _with_line_numbers(df) for name, df in sections.items()}
        return open_store(spark, folder).emptied().commit(replace=tables)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sections of the folder's current report; columns missing from a section are null."""
    store = open_store(spark, folder)
    sections = [
        store.read(name).withColumn("section", F.lit(name)) for name in store.tables
    ]
    return union_by_name(*sections).select(*_LINE_COLUMNS)


def _with_line_numbers(section: DataFrame) -> DataFrame:
    """Add `line_no`. An unpartitioned window is safe: a section has at most top-N rows per repository."""
    sort_columns = [name for name in _LINE_SORT_COLUMNS if name in section.columns]
    line_no = (
        F.row_number().over(Window.orderBy(*sort_columns)) if sort_columns else F.lit(1)
    )
    return section.select(line_no.cast("long").alias("line_no"), "*")
