"""Jobs that modify a stored catalog. Each commits all of its tables atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.analytics.datasets import RECENCY_ORDER_COLUMNS, latest_projects
from gleanery.functions.dates import truncate_to_second
from gleanery.functions.text import default_if_empty, is_filled
from gleanery.operators.catalog_rows import (
    build_catalog_entries,
    build_catalog_tables,
    match_and_truncate,
)
from gleanery.operators.fingerprints import table_fingerprint
from gleanery.operators.ids import MaxIds, get_max_ids, with_ids
from gleanery.operators.joins import get_latest_per_key, salted_lookup
from gleanery.operators.reclassify import reclassify_projects
from gleanery.plans.catalog import read_catalog, build_tables_from_staged
from gleanery.schemas import (
    CHILD_TABLE_SCHEMAS,
    PROJECT_KEYS,
    Catalog,
    conform_to_schema,
)
from gleanery.settings import ClassificationScheme, HarvestPlan
from gleanery.sizing import is_small, repartition_if_small
from gleanery.sources.scratch import materialize, scratch_scope
from gleanery.sources.store import Snapshot, with_tombstones

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Snapshot metadata entry that maps each appended batch to the max ids before the append.
_APPENDED_BATCHES_KEY = "appended_batches"


def append_catalog(
    store: Snapshot,
    staged: DataFrame,
    plan: HarvestPlan,
    scheme: ClassificationScheme,
    batch_id: str | None = None,
) -> Snapshot:
    """Append staged records as new projects, with ids continuing from the current max ids.

    Only the new rows are written. `batch_id`, by default a fingerprint of the batch's contents, is
    committed with them, which makes the append idempotent.
    """
    batch_id = batch_id or table_fingerprint(
        conform_to_schema(staged, "staged_records")
    )
    appended_batches = store.notes.get(_APPENDED_BATCHES_KEY, {})
    if batch_id in appended_batches:
        return store
    max_ids = get_max_ids(read_catalog(store))
    with scratch_scope(store.spark):
        return store.commit(
            append=build_tables_from_staged(staged, plan, scheme, max_ids),
            notes={_APPENDED_BATCHES_KEY: {**appended_batches, batch_id: max_ids}},
        )


def get_ids_before_last_append(store: Snapshot) -> MaxIds:
    """Return the max ids from before the most recently appended batch."""
    return list(store.notes[_APPENDED_BATCHES_KEY].values())[-1]


def upsert_catalog(
    store: Snapshot, staged: DataFrame, scheme: ClassificationScheme
) -> Snapshot:
    """Upsert staged records into the catalog, using `project_url` as the merge key.

    The latest record for each URL is inserted if the URL is new, replaces the URL's latest project
    and its child rows if it is more recent, and is ignored otherwise, so the upsert is idempotent.
    `merge_log` lists the projects changed by the last merge that changed any, and
    `records_without_url` accumulates the records that have no merge key.

    Only the rows of inserted and updated projects are written, regardless of catalog size.
    """
    staged = conform_to_schema(staged, "staged_records")
    catalog = read_catalog(store)
    records_without_url = staged.filter(~is_filled("project_url")).subtract(
        store.read_or_empty("records_without_url", like=staged)
    )
    with scratch_scope(store.spark):
        records = match_and_truncate(repartition_if_small(staged), scheme)
        changes = materialize(_get_newer_records(records, catalog["projects"]))
        quarantine_tables = {"records_without_url": records_without_url}
        if changes.isEmpty():
            return (
                store
                if records_without_url.isEmpty()
                else store.commit(append=quarantine_tables)
            )
        entries = build_catalog_entries(
            with_ids(changes, ["record_id"], after=get_max_ids(catalog)), scheme
        )
        updated_ids = entries.filter("stored_id IS NOT NULL").select("project_id")
        upserts = {
            table: (
                with_tombstones(df, updated_ids) if table in CHILD_TABLE_SCHEMAS else df
            )
            for table, df in build_catalog_tables(entries, scheme).items()
        }
        action = F.nvl2("stored_id", F.lit(UPDATED), F.lit(INSERTED)).alias("action")
        merge_log = {
            "merge_log": entries.select(F.col("project_id").alias("id"), action)
        }
        return store.commit(
            replace=merge_log, append=upserts | quarantine_tables, keys=PROJECT_KEYS
        )


def with_merge_action(projects: DataFrame, store: Snapshot) -> DataFrame:
    """Add `action`: whether the last merge inserted, updated or kept each project."""
    if "merge_log" not in store.tables:
        return projects.withColumn("action", F.lit(KEPT))
    return projects.join(store.read("merge_log"), "id", "left").fillna(KEPT, ["action"])


def reclassify_catalog(store: Snapshot, scheme: ClassificationScheme) -> Snapshot:
    """Reclassify all stored projects with the given scheme and record changes in `class_changes`."""
    old_projects = store.read("projects")
    with scratch_scope(store.spark):
        reclassified = reclassify_projects(
            repartition_if_small(old_projects), store.read("project_keywords"), scheme
        )
        written_tables = store.write({"projects": reclassified})
    new_projects = store.preview(written_tables).read("projects")
    old_classes, new_classes = (
        df.selectExpr(
            "id",
            f"primary_class {prefix}_primary",
            f"secondary_class {prefix}_secondary",
        )
        for prefix, df in (("old", old_projects), ("new", new_projects))
    )
    changes = (
        old_classes.join(new_classes, "id")
        .filter("NOT (old_primary <=> new_primary AND old_secondary <=> new_secondary)")
        .select("id", "old_primary", "new_primary", "old_secondary", "new_secondary")
    )
    return store.commit(replace={**written_tables, "class_changes": changes})


def compact_catalog(store: Snapshot) -> Snapshot:
    """Deduplicate the catalog, keeping only the latest project of each dataset and its child rows.

    A project without a URL counts as its own dataset. `dataset_sightings` preserves the history that
    would be lost: each dataset's hit count, distinct search term count and first-seen date.
    """
    catalog = read_catalog(store)
    dataset_key = [
        default_if_empty("project_url", None),
        F.when(~is_filled("project_url"), F.col("id")),
    ]
    dataset_stats = (
        catalog["projects"]
        .groupBy(*dataset_key)
        .agg(
            F.max_by("id", F.struct(*RECENCY_ORDER_COLUMNS)).alias("id"),
            F.count("*").alias("n_hits"),
            F.count_distinct("query_string").alias("n_terms"),
            F.min("download_date").alias("first_seen"),
        )
        .select("id", "n_hits", "n_terms", "first_seen")
    )
    with scratch_scope(store.spark):
        latest = materialize(dataset_stats)
        return store.commit(
            replace={
                **_filter_catalog_by_projects(catalog, latest),
                "dataset_sightings": latest,
            }
        )


def _get_newer_records(staged: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each URL's latest record if it is new, or newer than the stored project (`stored_id`)."""
    records_with_url = staged.filter(is_filled("project_url"))
    incoming = materialize(
        get_latest_per_key(
            records_with_url, ["project_url"], ["fetched_at", "record_id"]
        )
    )
    if is_small(incoming_urls := incoming.select("project_url")):
        projects = projects.join(F.broadcast(incoming_urls), "project_url", "left_semi")
    targets = latest_projects(projects).selectExpr(
        "project_url", "id AS stored_id", "download_date AS stored_at"
    )
    is_newer = truncate_to_second(F.col("fetched_at")) > F.col("stored_at")
    return incoming.join(targets, "project_url", "left").filter(
        F.isnull("stored_id") | is_newer
    )


def _filter_catalog_by_projects(catalog: Catalog, projects: DataFrame) -> Catalog:
    """Filter each catalog table to the rows of the given projects."""
    ids = projects.select("id")
    join_type = "left_semi"
    project_ids = ids.toDF("project_id")
    child_tables = {
        table: conform_to_schema(
            salted_lookup(catalog[table], project_ids, "project_id", join_type, ["id"]),
            table,
        )
        for table in CHILD_TABLE_SCHEMAS
    }
    return {"projects": catalog["projects"].join(ids, "id", join_type), **child_tables}
