"""Create, open and inspect a stored five-table catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.catalog_rows import (
    build_catalog_entries,
    build_catalog_tables,
    match_and_truncate,
)
from gleanery.operators.ids import (
    INITIAL_MAX_IDS,
    RUN_ORDER,
    MaxIds,
    with_ids,
    with_run_order,
)
from gleanery.operators.joins import union_by_name
from gleanery.schemas import CATALOG_SCHEMAS, Catalog, conform_to_schema
from gleanery.settings import ClassificationScheme, HarvestPlan
from gleanery.sizing import repartition_if_small
from gleanery.sources.scratch import scratch_scope
from gleanery.sources.store import Snapshot, link_external_table, open_store
from gleanery.sources.tables import table_path

# Maps each per-project count column to the child table it counts.
CHILD_COUNTS = {
    "n_files": "project_files",
    "n_licenses": "project_licenses",
    "n_keywords": "project_keywords",
    "n_people": "person_roles",
}

# Maps each per-project array column to the child table and column it collects.
_CHILD_LISTS = {
    "file_names": ("project_files", "file_name"),
    "keywords": ("project_keywords", "keyword"),
    "people": ("person_roles", "name"),
}


def read_catalog(snapshot: Snapshot) -> Catalog:
    """Read a snapshot's five tables; raises `UncommittedTableError` if no catalog was committed."""
    return {table: snapshot.read(table) for table in CATALOG_SCHEMAS}


def copy_catalog(spark: SparkSession, source_folder: str, folder: str) -> Snapshot:
    """Shallow-clone a stored catalog or five Parquet tables, sharing their data files."""
    source_store = open_store(spark, source_folder)
    tables = {
        table: (
            source_store.linked(table)
            if table in source_store.tables
            else link_external_table(spark, table_path(source_folder, table), schema)
        )
        for table, schema in CATALOG_SCHEMAS.items()
    }
    return (
        open_store(spark, folder)
        .emptied()
        .ahead_of(source_store)
        .commit(replace=tables)
    )


def build_tables_from_staged(
    staged: DataFrame,
    plan: HarvestPlan,
    scheme: ClassificationScheme,
    max_ids: MaxIds = INITIAL_MAX_IDS,
) -> Catalog:
    """Build catalog tables from deduplicated staged records, assigning ids in the plan's run order."""
    records = match_and_truncate(
        repartition_if_small(conform_to_schema(staged, "staged_records")), scheme
    )
    entries = build_catalog_entries(
        with_run_order(records.dropDuplicates(["record_id"]), plan), scheme
    )
    return build_catalog_tables(
        with_ids(entries, ["record_id"], RUN_ORDER, max_ids), scheme
    )


def write_catalog(
    staged: DataFrame, plan: HarvestPlan, scheme: ClassificationScheme, folder: str
) -> Snapshot:
    """Classify and write staged records, replacing any existing catalog in the folder."""
    spark = staged.sparkSession
    store = open_store(spark, folder).emptied()
    with scratch_scope(spark):
        return store.commit(replace=build_tables_from_staged(staged, plan, scheme))


def replace_catalog(catalog: Catalog, folder: str) -> Snapshot:
    """Write the five tables with their rows unchanged, replacing any existing catalog in the folder."""
    tables = {
        table: conform_to_schema(catalog[table], table) for table in CATALOG_SCHEMAS
    }
    return (
        open_store(catalog["projects"].sparkSession, folder)
        .emptied()
        .commit(replace=tables)
    )


def with_child_counts(
    projects: DataFrame, catalog: Catalog, *count_columns: str
) -> DataFrame:
    """Add the given `CHILD_COUNTS` columns, joining on the project `id` and defaulting to 0.

    The child tables are aggregated together, so any number of counts needs only one join.
    """
    child_dfs = [
        catalog[CHILD_COUNTS[name]].selectExpr(
            "project_id AS id", f"'{name}' AS counted_as"
        )
        for name in count_columns
    ]
    counts = (
        union_by_name(*child_dfs)
        .groupBy("id")
        .agg(
            *(
                F.count_if(F.col("counted_as") == name).alias(name)
                for name in count_columns
            )
        )
    )
    return projects.join(counts, "id", "left").fillna(0, list(count_columns))


def with_child_lists(projects: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `file_names`, `keywords` and `people` arrays, sorted by id, to harvested projects.

    Each array came from a single API response, which bounds its size.
    """
    for name, (table, value_column) in _CHILD_LISTS.items():
        sorted_values = F.sort_array(F.collect_list(F.struct("id", value_column)))[
            value_column
        ]
        child_lists = (
            catalog[table].groupBy("project_id").agg(sorted_values.alias(name))
        )
        projects = projects.join(
            child_lists.withColumnRenamed("project_id", "id"), "id", "left"
        )
    return projects.withColumns(
        {name: F.coalesce(name, F.array()) for name in _CHILD_LISTS}
    )


def with_license(projects: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `license` to harvested projects, which have exactly one license each."""
    licenses = catalog["project_licenses"].selectExpr("project_id AS id", "license")
    return projects.join(licenses, "id", "left")


def union_row_ids(catalog: Catalog) -> DataFrame:
    """Return the `table_name`, `id` and `project_id` of every row in the given catalog tables."""
    id_dfs = [
        df.selectExpr(
            f"'{table}' AS table_name",
            "id",
            "id AS project_id" if table == "projects" else "project_id",
        )
        for table, df in catalog.items()
    ]
    return union_by_name(*id_dfs)


def compute_table_sizes(catalog: Catalog) -> DataFrame:
    """Compute each table's row count, distinct project count and max id; all 0 for an empty table."""
    per_project = (
        _pad_missing_tables(union_row_ids(catalog))
        .groupBy("table_name", "project_id")
        .agg(F.count("id").alias("n_rows"), F.max("id").alias("max_id"))
    )
    return per_project.groupBy("table_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("project_id").alias("n_projects"),
        F.zeroifnull(F.max("max_id")).alias("max_id"),
    )


def compute_table_growth(
    before: Catalog, after: Catalog, old_max_ids: MaxIds
) -> DataFrame:
    """Compute per-table row counts before and after an append, plus the new rows' count and id range."""
    old_max_id_map = F.create_map(
        *(F.lit(item) for pair in old_max_ids.items() for item in pair)
    )
    row_ids = union_row_ids(after).unionByName(
        union_row_ids(before).withColumnRenamed("id", "old_id"),
        allowMissingColumns=True,
    )
    new_id = F.when(F.col("id") > old_max_id_map[F.col("table_name")], F.col("id"))
    return (
        _pad_missing_tables(row_ids)
        .groupBy("table_name")
        .agg(
            F.count("old_id").alias("rows_before"),
            F.count(new_id).alias("rows_added"),
            F.count("id").alias("rows_after"),
            F.min(new_id).alias("first_new_id"),
            F.max(new_id).alias("last_new_id"),
        )
    )


def _pad_missing_tables(df: DataFrame) -> DataFrame:
    """Add a row of nulls per catalog table, so that empty tables still form a group."""
    table_names = F.explode(F.lit(list(CATALOG_SCHEMAS))).alias("table_name")
    placeholders = df.sparkSession.range(1, numPartitions=1).select(table_names)
    return df.unionByName(placeholders, allowMissingColumns=True)
