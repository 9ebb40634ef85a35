"""Incrementally update the five-table catalog as search pages and file listings arrive in any order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gleanery.operators.catalog_rows import (
    build_catalog_entries,
    build_catalog_table,
    build_catalog_tables,
    with_author_roles,
)
from gleanery.operators.decoding import ParsedResponses, parse_responses
from gleanery.operators.hits import HIT_KEY
from gleanery.operators.ids import INITIAL_MAX_IDS, advance_max_ids, with_ids
from gleanery.operators.joins import lookup, salted_lookup, union_by_name
from gleanery.operators.listings import (
    DATASET_KEY,
    LISTING_COLUMNS,
    fill_empty_files,
    attach_unique_file_lists,
)
from gleanery.schemas import conform_to_schema
from gleanery.settings import ClassificationScheme, HarvestPlan
from gleanery.sources.scratch import materialize
from gleanery.sources.store import Snapshot
from gleanery.streaming.sink import BatchChanges, create_store_writer

# One row per project: its source hit and the columns needed to update it when a listing arrives.
PROJECT_HITS = "project_hits"

_HIT_COLUMNS = ("project_id", *HIT_KEY, *DATASET_KEY, "placeholder", "is_fallback")
_LISTINGS_TABLE = "listings"
_LAST_IDS_KEY = "last_ids"
_UPSERT_KEYS = {"projects": ["id"], "project_files": ["project_id"]}
_PROJECTS_PER_PART = 1 << 22
_DATASET_HASH = f"xxhash64({', '.join(DATASET_KEY)})"


def ingest_into_catalog(
    replies: DataFrame,
    plan: HarvestPlan,
    scheme: ClassificationScheme,
    folder: str,
    buckets: int = 16,
) -> DataStreamWriter:
    """Merge each micro-batch of responses into the catalog, committing all tables atomically.

    A hit is stored immediately, with its dataset's latest known listing or a placeholder. A newer
    listing, however late, replaces the files of the dataset's projects and updates their type and
    any class derived from it. Each batch writes only new and updated rows.

    Listings and hits are hash-partitioned by dataset into `buckets` partitions, and projects are
    range-partitioned by ID; all are sorted and written in small pages. A batch of up to
    `MAX_SOUGHT_VALUES` datasets reads about one page per dataset per stored folder, regardless of
    history size. A larger batch reads the affected partitions in full.
    """
    bucket_expr = f"pmod({_DATASET_HASH}, {buckets})"
    id_range_expr = f"id DIV {_PROJECTS_PER_PART}"
    layouts = {
        _LISTINGS_TABLE: bucket_expr,
        PROJECT_HITS: bucket_expr,
        "projects": id_range_expr,
    }
    # Put the bucket in the high bits, or each hash lookup would match a page range in every file.
    locator_expr = f"({bucket_expr} << 40) + ({_DATASET_HASH} >>> 24)"
    locators = {
        _LISTINGS_TABLE: locator_expr,
        PROJECT_HITS: locator_expr,
        "projects": "id",
    }
    return create_store_writer(
        replies, folder, partial(_merge_batch, plan, scheme, layouts, locators)
    )


def _merge_batch(
    plan: HarvestPlan,
    scheme: ClassificationScheme,
    layouts: Mapping[str, str],
    locators: Mapping[str, str],
    store: Snapshot,
    replies: DataFrame,
) -> BatchChanges:
    parsed = parse_responses(replies, plan, scheme)
    listings = materialize(_get_latest_listings(store, parsed))
    records = with_author_roles(attach_unique_file_lists(parsed.records(), listings))
    records = records.withColumn("stored_id", F.lit(None).cast("long"))
    if store.tables:
        # ID assignment evaluates the records three times; materialize to scan the history only once.
        records = union_by_name(
            records, materialize(_find_stale_projects(store, listings))
        )

    max_ids = store.notes.get(_LAST_IDS_KEY, INITIAL_MAX_IDS)
    entries = build_catalog_entries(
        with_ids(fill_empty_files(records), HIT_KEY, after=max_ids), scheme
    )
    inserts = entries.filter("stored_id IS NULL")
    updates = entries.filter("stored_id IS NOT NULL")
    tables = {
        **build_catalog_tables(inserts, scheme),
        **parsed.set_aside(),
        "project_files": build_catalog_table(entries, "project_files", scheme),
        PROJECT_HITS: inserts.select(*_HIT_COLUMNS),
        _LISTINGS_TABLE: listings.filter("is_new").select(*LISTING_COLUMNS),
    }
    if store.tables:
        tables["projects"] = tables["projects"].union(
            _update_project_types(store, updates)
        )
    notes = {_LAST_IDS_KEY: advance_max_ids(entries, max_ids)}
    return BatchChanges(tables, _UPSERT_KEYS, layouts, locators, notes)


def _get_latest_listings(store: Snapshot, parsed: ParsedResponses) -> DataFrame:
    """Return the latest listing for each dataset referenced in the batch.

    `is_new` is true if it came from this batch. `files_before` holds the previously stored files.
    """
    incoming = parsed.listings().filter(F.isnotnull("lookup_key"))
    batch_datasets = parsed.datasets()
    stored = (
        store.read(_LISTINGS_TABLE, near=batch_datasets)
        if store.tables
        else incoming.limit(0)
    )
    existing = lookup(stored, batch_datasets, DATASET_KEY, "left_semi")
    listing = F.struct("response_id", "fetched_at", "files", "is_new")
    recency = F.struct("fetched_at", "response_id")
    return (
        union_by_name(
            incoming.withColumn("is_new", F.lit(True)),
            existing.withColumn("is_new", F.lit(False)),
        )
        .groupBy(*DATASET_KEY)
        .agg(
            F.max_by(listing, recency).alias("now"),
            F.max_by("files", F.when(~F.col("is_new"), recency)).alias("files_before"),
        )
        .select(*DATASET_KEY, "now.*", "files_before")
    )


def _find_stale_projects(store: Snapshot, listings: DataFrame) -> DataFrame:
    """Return stored projects whose dataset's file list changed, as records with a `stored_id`."""
    changed_listings = listings.filter("NOT (files <=> files_before)").select(
        *DATASET_KEY, "files"
    )
    project_hits = store.read(PROJECT_HITS, near=changed_listings)
    stale_hits = salted_lookup(
        project_hits, changed_listings, DATASET_KEY, "inner", ["project_id"]
    )
    return stale_hits.withColumnsRenamed(
        {"project_id": "stored_id", "is_fallback": "was_fallback"}
    )


def _update_project_types(store: Snapshot, updates: DataFrame) -> DataFrame:
    """Return the stored rows of updated projects, with the type derived from their new files.

    An updated entry has no text, so its class is the fallback for the new type. That class is only
    applied if the project's original text also matched no rule.
    """
    changes = updates.selectExpr(
        "stored_id AS id",
        "type AS new_type",
        "if(was_fallback, primary_class, NULL) AS new_class",
    )
    primary_class = F.coalesce("new_class", "primary_class")
    projects = store.read("projects", near=changes)
    # The semi join is pushed down to the scan, so only updated projects are shuffled.
    joined = projects.join(changes.select("id"), "id", "left_semi").join(changes, "id")
    updated_projects = joined.withColumns(
        {
            "type": F.col("new_type"),
            "primary_class": primary_class,
            "class": primary_class,
        }
    )
    return conform_to_schema(updated_projects, "projects")
