"""Repair a catalog after failed writes and manual edits, quarantining invalid rows so none are lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.files import ANALYSIS_DATA, PRIMARY_DATA, project_type
from gleanery.operators.joins import salted_lookup, union_by_name
from gleanery.operators.ordering import Ordering
from gleanery.plans.catalog import read_catalog
from gleanery.schemas import CHILD_TABLE_SCHEMAS, Catalog, conform_to_schema
from gleanery.sizing import broadcast_if_small
from gleanery.sources.formats.api_format import UNKNOWN
from gleanery.sources.scratch import materialize, scratch_scope
from gleanery.sources.store import Snapshot

REPAIR_LOG = "repair_log"

_LOG_COLUMNS = ("table_name", "row_id", "action", "old_value", "new_value")


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds rows removed from `table`, each with its `reason`."""
    return f"{table}_set_aside"


def repair_catalog(store: Snapshot) -> Snapshot:
    """Enforce the catalog's integrity constraints in a single commit.

    Quarantines orphaned child rows, projects without files along with their child rows, and all but
    the first license of each project. For the remaining projects, derives `type` from their files,
    sets `class` to the primary class, nulls a secondary class that duplicates it, and adds a license
    if missing. Every change is appended to `repair_log` under the store's new `version`.
    """
    catalog = read_catalog(store)
    with scratch_scope(store.spark):
        derived_fields = materialize(_with_derived_project_fields(catalog))
        written = store.write(
            {
                quarantine_table_name(t): _find_invalid_rows(catalog, t, derived_fields)
                for t in catalog
            }
        )
        quarantined = {
            table: store.preview(written).read(quarantine_table_name(table))
            for table in catalog
        }

        valid_projects = derived_fields.filter("implied_type IS NOT NULL")
        projects = catalog["projects"].join(
            valid_projects.withColumnRenamed("project_id", "id"), "id"
        )
        repaired = {"projects": projects.withColumns(_repair_expressions())}
        for table in CHILD_TABLE_SCHEMAS:
            quarantined_ids = broadcast_if_small(quarantined[table].select("id"))
            repaired[table] = catalog[table].join(quarantined_ids, "id", "left_anti")
        added_licenses = _build_missing_licenses(
            valid_projects, catalog["project_licenses"]
        )
        repaired["project_licenses"] = repaired["project_licenses"].unionByName(
            added_licenses
        )

        log = _build_repair_log(quarantined, added_licenses, projects).withColumn(
            "version", F.lit(store.version + 1)
        )
        return store.commit(
            replace={
                table: conform_to_schema(df, table) for table, df in repaired.items()
            },
            append={**written, REPAIR_LOG: log},
        )


def read_repair_log(snapshot: Snapshot) -> DataFrame:
    """Read the log entries of the repair that produced this snapshot."""
    log = snapshot.read(REPAIR_LOG)
    return log.filter(F.col("version") == snapshot.version).select(*_LOG_COLUMNS)


def _with_derived_project_fields(catalog: Catalog) -> DataFrame:
    """Derive each project's `implied_type` (null if no files) and `first_license` (null if none)."""
    present_classes = [
        F.when(F.bool_or(F.col("class") == file_class), file_class).otherwise("")
        for file_class in (ANALYSIS_DATA, PRIMARY_DATA)
    ]
    implied_type = project_type(F.array(*present_classes)).alias("implied_type")
    first_license = F.min("id").alias("first_license")
    types = catalog["project_files"].groupBy("project_id").agg(implied_type)
    licenses = catalog["project_licenses"].groupBy("project_id").agg(first_license)
    projects = catalog["projects"].selectExpr("id AS project_id", "true AS is_stored")
    return projects.join(types, "project_id", "left").join(
        licenses, "project_id", "left"
    )


def _find_invalid_rows(
    catalog: Catalog, table: str, derived_fields: DataFrame
) -> DataFrame:
    """Return a table's invalid rows with all their columns and a `reason`."""
    df = catalog[table]
    reason = F.when(F.isnull("is_stored"), "orphan").when(
        F.isnull("implied_type"), "no_files"
    )
    if table == "project_licenses":
        reason = reason.when(F.col("id") != F.col("first_license"), "extra_license")
    keyed_df = (
        df if table in CHILD_TABLE_SCHEMAS else df.withColumn("project_id", F.col("id"))
    )
    joined_df = salted_lookup(keyed_df, derived_fields, "project_id", "left", ["id"])
    return joined_df.select(*df.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _repair_expressions() -> dict[str, Column]:
    return {
        "class": F.col("primary_class"),
        "secondary_class": F.nullif("secondary_class", "primary_class"),
        "type": F.col("implied_type"),
    }


def _build_missing_licenses(
    valid_projects: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Build an `UNKNOWN` license for each project without one, with ids continuing from the max id."""
    max_id = licenses.agg(F.max("id")).first()[0] or 0
    ordering = Ordering(by=["project_id"])
    unlicensed = ordering.split(
        valid_projects.filter("first_license IS NULL").select("project_id")
    )
    return ordering.with_totals_before(unlicensed, {"earlier": F.lit(1)}).select(
        (F.col("earlier") + max_id + 1).alias("id"),
        "project_id",
        F.lit(UNKNOWN).alias("license"),
    )


def _build_repair_log(
    quarantined: Catalog, added_licenses: DataFrame, projects: DataFrame
) -> DataFrame:
    update_structs = [
        F.struct(
            F.lit(f"set_{name}").alias("action"),
            F.col(name).alias("old_value"),
            new_value.alias("new_value"),
        )
        for name, new_value in _repair_expressions().items()
    ]
    update_log = projects.select("id", F.inline(F.array(*update_structs))).filter(
        "NOT (old_value <=> new_value)"
    )
    license_log = added_licenses.selectExpr(
        "project_id AS id", "'add_license' AS action"
    )
    quarantine_logs = [
        df.selectExpr("id", "'set_aside' AS action", f"'{table}' AS table_name")
        for table, df in quarantined.items()
    ]
    project_log = union_by_name(update_log, license_log).withColumn(
        "table_name", F.lit("projects")
    )
    return (
        union_by_name(project_log, *quarantine_logs)
        .withColumnRenamed("id", "row_id")
        .select(*_LOG_COLUMNS)
    )
