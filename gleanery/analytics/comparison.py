"""Diff two catalogs to find added, removed and changed datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.analytics.datasets import latest_projects
from gleanery.operators.joins import salted_lookup, union_by_name
from gleanery.schemas import Catalog
from gleanery.sources.scratch import materialize

_LONG_FIELDS = ("title", "description")
_FIELDS = (
    *_LONG_FIELDS,
    "doi",
    "upload_date",
    "language",
    "type",
    "primary_class",
    "secondary_class",
)
# Fields that are compared as sets, mapped to their child table and value column.
_CHILD_TABLE_FIELDS = {
    "files": ("project_files", "file_name"),
    "licenses": ("project_licenses", "license"),
    "keywords": ("project_keywords", "keyword"),
    "people": ("person_roles", "name"),
}


def compare_catalogs(old: Catalog, new: Catalog) -> DataFrame:
    """Compare the latest project for each URL that appears in either catalog.

    `status` is added, lost, changed or same. For URLs in both catalogs, `changed` lists the fields
    that differ. Comparisons are null-safe and ignore the order and duplication of child rows.
    """
    old_latest = _latest_dataset_digests(old)
    new_latest = _latest_dataset_digests(new)
    child_values = union_by_name(
        _child_table_values(old, old_latest).withColumn("is_new", F.lit(False)),
        _child_table_values(new, new_latest).withColumn("is_new", F.lit(True)),
    )
    child_diffs = (
        child_values.groupBy("project_url", "part", "value")
        .agg(F.bool_and("is_new").alias("added"), (~F.bool_or("is_new")).alias("lost"))
        .filter("added OR lost")
        .groupBy("project_url")
        .agg(
            *(
                F.bool_or(F.col("part") == field).alias(field)
                for field in _CHILD_TABLE_FIELDS
            ),
            *(
                F.expr(f"count_if(part = 'files' AND {change_type}) AS n_{change_type}")
                for change_type in ("added", "lost")
            ),
        )
    )
    change_flags = {
        field: F.expr(f"NOT (old.{field} <=> new.{field})") for field in _FIELDS
    }
    change_flags |= {field: F.col(field) for field in _CHILD_TABLE_FIELDS}
    changed_fields = F.array_compact(
        F.array(*(F.when(flag, field) for field, flag in change_flags.items()))
    )
    status = (
        F.when(F.isnull("old.id"), "added")
        .when(F.isnull("new.id"), "lost")
        .when(F.size(changed_fields) > 0, "changed")
        .otherwise("same")
    )
    return (
        old_latest.alias("old")
        .join(new_latest.alias("new"), "project_url", "full")
        .join(child_diffs, "project_url", "left")
        .select(
            "project_url",
            F.col("old.id").alias("old_id"),
            F.col("new.id").alias("new_id"),
            status.alias("status"),
            F.when(status == "changed", changed_fields)
            .otherwise(F.array())
            .alias("changed"),
            F.zeroifnull("n_added").alias("n_files_added"),
            F.zeroifnull("n_lost").alias("n_files_lost"),
        )
    )


def _latest_dataset_digests(catalog: Catalog) -> DataFrame:
    """Return the latest project per URL, with long text fields replaced by SHA-256 digests."""
    digests = {field: F.unhex(F.sha2(field, 256)) for field in _LONG_FIELDS}
    return materialize(
        latest_projects(catalog["projects"].withColumns(digests), *_FIELDS)
    )


def _child_table_values(catalog: Catalog, datasets: DataFrame) -> DataFrame:
    child_dfs = [
        catalog[table].selectExpr(
            "project_id", "id", f"'{field}' AS part", f"{column} AS value"
        )
        for field, (table, column) in _CHILD_TABLE_FIELDS.items()
    ]
    project_urls = datasets.selectExpr("id AS project_id", "project_url")
    return salted_lookup(
        union_by_name(*child_dfs).dropna(), project_urls, "project_id", "inner", ["id"]
    )
