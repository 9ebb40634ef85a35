"""Data quality checks for the stored catalog: integrity, completeness and licensing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.analytics.datasets import with_source_column
from gleanery.functions import files
from gleanery.functions.text import is_filled, is_known_person
from gleanery.operators.classify import division_labels
from gleanery.operators.joins import salted_lookup, union_by_name
from gleanery.schemas import CHILD_TABLE_SCHEMAS, Catalog
from gleanery.sizing import broadcast_if_small
from gleanery.sources.formats.api_format import UNKNOWN, UNTITLED


def validate_catalog(catalog: Catalog, divisions: DataFrame) -> DataFrame:
    """Return `table_name`, `row_id` and `problem` per violation; empty if the catalog is valid."""
    child_keys = [
        catalog[table].selectExpr(f"'{table}' AS table_name", "id", "project_id")
        for table in CHILD_TABLE_SCHEMAS
    ]
    project_ids = catalog["projects"].selectExpr("id AS project_id")
    orphans = salted_lookup(
        union_by_name(*child_keys), project_ids, "project_id", "left_anti", ["id"]
    )
    return orphans.selectExpr(
        "table_name", "id AS row_id", "'orphan' AS problem"
    ).union(
        _find_project_violations(catalog, divisions).selectExpr(
            "'projects'", "id", "problem"
        )
    )


def metadata_completeness(catalog: Catalog) -> DataFrame:
    """Count projects with a missing value per source and field; placeholders count as missing."""
    plain_fields = ("description", "doi", "project_url", "upload_date")
    presence_checks = {
        "title": ~F.col("title").isin("", UNTITLED),
        "language": ~F.coalesce("language", F.lit("")).isin("", UNKNOWN),
        **{field: is_filled(field) for field in plain_fields},
    }
    value_counts = _with_child_counts(
        with_source_column(catalog["projects"]).select(
            "id", "source", *_conditions_to_flags(presence_checks)
        ),
        _flag_child_rows(
            catalog["project_licenses"], license=~F.col("license").isin("", UNKNOWN)
        ),
        _flag_child_rows(catalog["project_keywords"], keywords=F.lit(True)),
        _flag_child_rows(catalog["person_roles"], people=is_known_person("name")),
    ).drop("id")
    fields = value_counts.drop("source").columns
    return (
        value_counts.groupBy("source")
        .agg(
            F.count("*").alias("n_projects"),
            *(F.count_if(F.col(field) == 0).alias(field) for field in fields),
        )
        .unpivot(["source", "n_projects"], fields, "field", "n_missing")
        .selectExpr(
            "source",
            "field",
            "n_projects",
            "n_missing",
            "n_missing / n_projects AS missing_share",
        )
    )


def license_mix(catalog: Catalog) -> DataFrame:
    """Count projects and files per source and lowercased license, using each project's first."""
    licenses = (
        catalog["project_licenses"]
        .groupBy("project_id")
        .agg(F.lower(F.min_by("license", "id")).alias("license"))
        .withColumnRenamed("project_id", "id")
    )
    projects = with_source_column(catalog["projects"]).join(licenses, "id", "left")
    license_counts = (
        _with_child_counts(
            projects, _flag_child_rows(catalog["project_files"], n_files=F.lit(True))
        )
        .fillna(UNKNOWN, ["license"])
        .groupBy("source", "license")
        .agg(
            F.count("*").alias("n_projects"),
            F.count_if(F.col("type") == files.QDA_PROJECT).alias("n_qda_projects"),
            F.sum("n_files").alias("n_files"),
        )
    )
    source_total = F.sum("n_projects").over(Window.partitionBy("source"))
    return license_counts.withColumn("share", F.col("n_projects") / source_total)


def _find_project_violations(catalog: Catalog, divisions: DataFrame) -> DataFrame:
    file_class = F.col("class")
    projects = _with_child_counts(
        catalog["projects"],
        _flag_child_rows(
            catalog["project_files"],
            n_files=F.lit(True),
            n_analysis=file_class == files.ANALYSIS_DATA,
            n_primary=file_class == files.PRIMARY_DATA,
        ),
        _flag_child_rows(catalog["project_licenses"], n_licenses=F.lit(True)),
    )
    labels = division_labels(divisions).select("label", F.lit(True))
    for prefix in ("primary", "secondary"):
        valid_labels = broadcast_if_small(
            labels.toDF(f"{prefix}_class", f"{prefix}_listed")
        )
        projects = projects.join(valid_labels, f"{prefix}_class", "left")

    expected_type = (
        F.when(F.col("n_analysis") > 0, files.QDA_PROJECT)
        .when(F.col("n_primary") > 0, files.QD_PROJECT)
        .when(F.col("n_files") > 0, files.OTHER_PROJECT)
    )
    violation_checks = {
        "no_files": F.expr("n_files = 0"),
        "license_count": F.expr("n_licenses <> 1"),
        "class_copy": F.expr("class <> primary_class"),
        "secondary_repeats": F.expr("secondary_class = primary_class"),
        "unknown_label": F.expr(
            "primary_listed IS NULL OR (secondary_class IS NOT NULL AND secondary_listed IS NULL)"
        ),
        "wrong_type": F.col("type") != expected_type,
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in violation_checks.items())
    )
    return projects.select("id", F.explode(violations).alias("problem")).dropna()


def _conditions_to_flags(conditions: Mapping[str, Column]) -> list[Column]:
    return [condition.cast("int").alias(name) for name, condition in conditions.items()]


def _flag_child_rows(child_rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return each child row's `project_id` as `id`, with a 0/1 flag per named condition."""
    return child_rows.select(
        F.col("project_id").alias("id"), *_conditions_to_flags(conditions)
    )


def _with_child_counts(projects: DataFrame, *flag_dfs: DataFrame) -> DataFrame:
    """Add the per-project sum of each flag from `_flag_child_rows`, using a single join."""
    combined = union_by_name(*flag_dfs)
    flag_cols = combined.columns[1:]
    totals = combined.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in flag_cols)
    )
    return projects.join(totals, "id", "left").fillna(0, flag_cols)
