"""Harvest pipeline: build a catalog, a classification sheet and a report from stored API responses."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from gleanery.operators.catalog_rows import (
    build_catalog_entries,
    build_catalog_tables,
    with_author_roles,
)
from gleanery.operators.decoding import parse_responses
from gleanery.operators.hits import HIT_KEY
from gleanery.operators.ids import INITIAL_MAX_IDS, RUN_ORDER, MaxIds, with_ids
from gleanery.operators.joins import union_by_name
from gleanery.operators.listings import (
    attach_file_lists,
    fill_empty_files,
    has_listings,
)
from gleanery.plans.catalog import read_catalog
from gleanery.plans.publish import export_classifications, write_report
from gleanery.settings import ClassificationScheme, HarvestPlan
from gleanery.sources.filesystem import Folder
from gleanery.sources.formats import DATAVERSE, ZENODO
from gleanery.sources.scratch import scratch_scope
from gleanery.sources.store import Snapshot, open_store

logger = logging.getLogger(__name__)

# A regular harvest covers data repositories and excludes code hosts.
REGULAR_FORMATS = (ZENODO, DATAVERSE)


@dataclass(frozen=True)
class HarvestOutputs:
    """The output folders of `harvest_and_report`, and the path of the CSV files within `export`."""

    catalog: str
    export: str
    report: str
    sheet_files: str


def build_harvest_tables(
    replies: DataFrame,
    plan: HarvestPlan,
    scheme: ClassificationScheme,
    max_ids: MaxIds = INITIAL_MAX_IDS,
) -> dict[str, DataFrame]:
    """Build the five catalog tables and the audit tables from API responses.

    The audit tables are `failed_replies`, `rejected_hits` and `harvest_totals`. Failures recorded
    there don't abort the harvest: a source that is down or blocked just contributes no projects.
    """
    parsed = parse_responses(replies, plan, scheme)
    records = parsed.records()
    if any(api.listed_files for api in plan.formats):
        records_with_files = attach_file_lists(
            records.filter(has_listings()), parsed.listings()
        )
        records = union_by_name(records_with_files, records.filter(~has_listings()))
    entries = build_catalog_entries(
        with_author_roles(fill_empty_files(records)), scheme
    )
    return {
        **build_catalog_tables(
            with_ids(entries, HIT_KEY, RUN_ORDER, max_ids, reused=True), scheme
        ),
        **parsed.set_aside(),
        "harvest_totals": parsed.totals(),
    }


def build_catalog(
    replies: DataFrame, plan: HarvestPlan, scheme: ClassificationScheme, folder: str
) -> Snapshot:
    """Atomically replace all tables in the folder with the output of `build_harvest_tables`."""
    spark = replies.sparkSession
    store = open_store(spark, Folder(spark, folder).create().path).emptied()
    with scratch_scope(spark):
        snapshot = store.commit(replace=build_harvest_tables(replies, plan, scheme))
    _log_totals(snapshot)
    return snapshot


def harvest_and_report(
    replies: DataFrame, plan: HarvestPlan, scheme: ClassificationScheme, folder: str
) -> HarvestOutputs:
    """Build a fresh catalog in a folder, then write the sheet and the report from the stored tables.

    The folder is created if it is missing; a path that is a file raises `NotADirectoryError`.
    """
    root = Folder(replies.sparkSession, folder).create().path
    catalog_path, export_path, report_path = (
        f"{root}/{name}" for name in ("catalog", "export", "report")
    )
    catalog = read_catalog(build_catalog(replies, plan, scheme, catalog_path))
    with ThreadPoolExecutor(1) as pool:
        wrap_target = inheritable_thread_target(replies.sparkSession)
        export_future = pool.submit(
            wrap_target(export_classifications), catalog, export_path
        )
        write_report(catalog["projects"], report_path)
    return HarvestOutputs(
        catalog_path, export_path, report_path, export_future.result()
    )


def _log_totals(snapshot: Snapshot) -> None:
    if not logger.isEnabledFor(logging.INFO):
        return
    totals = snapshot.read("harvest_totals").orderBy("level", "source", "query_string")
    for row in totals.toLocalIterator():
        logger.info(
            "%s: %d hits found, %d projects stored, %d of %d searches failed",
            " / ".join(filter(None, (row.source, row.query_string))) or "all sources",
            row.hits_found,
            row.records_kept,
            row.n_failed,
            row.n_searches,
        )
