"""Queries that replay a full stored table through each streaming job, including restarts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gleanery.operators.hits import HIT_KEY
from gleanery.plans.catalog import read_catalog, with_child_counts, with_license
from gleanery.queries import inputs
from gleanery.settings import read_plan, read_scheme
from gleanery.sources.scratch import create_scratch_folder
from gleanery.sources.store import Snapshot, open_store
from gleanery.streaming import catalog, monitors, pairing, records
from gleanery.streaming.replay import replay_table

_READERS = {"api_responses": inputs.replies, "staged_records": inputs.staged_texts}


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from streamed pages and listings; return each project with its hit key."""
    plan = read_plan(spark, data_dir)
    scheme = read_scheme(spark, data_dir)
    job = partial(catalog.ingest_into_catalog, plan=plan, scheme=scheme)
    store = _replay_into_store(spark, data_dir, "api_responses", job)
    catalog_tables = read_catalog(store)
    projects = (
        store.read(catalog.PROJECT_HITS)
        .withColumnRenamed("project_id", "id")
        .join(catalog_tables["projects"], "id")
        .select(
            "id",
            *HIT_KEY,
            "source",
            "title",
            "type",
            "primary_class",
            "secondary_class",
        )
    )
    count_columns = ("n_files", "n_keywords", "n_people")
    return with_child_counts(
        with_license(projects, catalog_tables), catalog_tables, *count_columns
    ).drop("id")


def stream_pair_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed hit to the listing fetched right after it, with nulls if none arrived."""
    job = partial(pairing.pair_listings, plan=read_plan(spark, data_dir))
    return _replay_into_store(spark, data_dir, "api_responses", job).read(
        pairing.PAIRS_TABLE
    )


def stream_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly reply, failure, throttling and bot check counts per source."""
    store = _replay_into_store(
        spark, data_dir, "api_responses", monitors.track_source_health
    )
    return store.read(monitors.SOURCE_HEALTH)


def stream_harvest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's reply stream into harvest runs and return per-run totals."""
    store = _replay_into_store(
        spark, data_dir, "api_responses", monitors.track_source_activity
    )
    return monitors.sessionize_harvest_runs(store.read(monitors.SOURCE_ACTIVITY))


def stream_dataset_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row per dataset from a stream with duplicate and late-arriving hits."""
    store = _replay_into_store(
        spark, data_dir, "staged_records", records.track_datasets
    )
    return store.read(records.DATASET_REGISTRY)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify records as they arrive and count them per source, type and class."""
    job = partial(records.track_class_counts, scheme=read_scheme(spark, data_dir))
    return _replay_into_store(spark, data_dir, "staged_records", job).read(
        records.CLASS_COUNTS
    )


def _replay_into_store(
    spark: SparkSession, data_dir: str, table: str, job: Callable[..., DataStreamWriter]
) -> Snapshot:
    folder = create_scratch_folder(spark, "stream")
    replay_table(_READERS[table](spark, data_dir), table, partial(job, folder=folder))
    return open_store(spark, folder)
