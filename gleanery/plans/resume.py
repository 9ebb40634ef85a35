"""Checkpointed catalog build that resumes after an interruption without redoing committed steps."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.fingerprints import table_fingerprint
from gleanery.operators.ids import INITIAL_MAX_IDS, MaxIds, get_max_ids
from gleanery.operators.joins import union_by_name
from gleanery.plans.catalog import read_catalog, with_child_counts
from gleanery.plans.harvest import build_harvest_tables
from gleanery.schemas import Catalog, conform_to_schema
from gleanery.settings import ClassificationScheme, HarvestPlan
from gleanery.sizing import collect_settings
from gleanery.sources.scratch import scratch_scope
from gleanery.sources.store import Snapshot, open_store
from gleanery.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

PROJECTS_WRITTEN = "projects written"
FINISHED = "finished"

_BUILD_FOLDER = "_build"
# Snapshot metadata key: maps each completed source to the number of the run that completed it.
_FINISHED_IN_RUN_KEY = "finished_in_run"
# Snapshot metadata key: identifies the API responses and settings the build started with.
_BUILT_FROM_KEY = "built_from"
# Snapshot metadata key: max IDs across completed steps. Only set while more steps are pending.
_LAST_IDS_KEY = "ids_so_far"


class BuildMismatchError(ValueError):
    """The existing build in the folder was started with different API responses or settings."""


def resume_build(
    replies: DataFrame,
    plan: HarvestPlan,
    scheme: ClassificationScheme,
    folder: str,
    sources_per_step: int = 1,
    on_progress: Callable[[list[str], str], None] = partial(logger.info, "%s: %s"),
    input_name: str | None = None,
) -> Snapshot:
    """Build a catalog source by source, resuming from the last checkpoint in `folder`.

    Completed sources are committed to a staging store inside the folder, which is not visible to
    catalog readers. Rows from an interrupted step were never committed and are ignored. Once all
    sources are complete, their files are published as the catalog without being copied. The result
    is identical to an uninterrupted build, including IDs.

    Larger steps scan the API responses less often; smaller steps lose less work on interruption.
    Responses partitioned by source are read only once either way. `on_progress` is called with
    each step's sources and `PROJECTS_WRITTEN`, then again with `FINISHED`.

    Raises `BuildMismatchError` if the responses or settings differ from those the build started
    with. Responses are identified by a fingerprint, which costs one scan per run, or by
    `input_name` if provided, which is trusted without checking the data.
    """
    spark = replies.sparkSession
    staging = open_store(spark, f"{folder}/{_BUILD_FOLDER}")
    fingerprints = {
        "replies": input_name
        or table_fingerprint(conform_to_schema(replies, "api_responses")),
        "settings": _settings_fingerprint(plan, scheme),
    }
    for key, stored_fingerprint in staging.notes.get(_BUILT_FROM_KEY, {}).items():
        if fingerprints[key] != stored_fingerprint:
            raise BuildMismatchError(f"the build in {folder} began with other {key}")
    completed = staging.notes.get(_FINISHED_IN_RUN_KEY, {})
    run_number = max(completed.values(), default=0) + 1
    sources = get_ordered_sources(plan)
    pending = [source for source in sources if source not in completed]

    # A plan with no sources still runs one step to create the empty tables.
    while pending or not staging.tables:
        step_sources = pending[:sources_per_step]
        pending = pending[sources_per_step:]
        # The last step also processes responses from sources that are not in the plan.
        in_step = F.col("source").isin(step_sources)
        include_unlisted = plan.is_whole and not pending
        step_responses = replies.filter(
            in_step | (~F.col("source").isin(sources) & F.lit(include_unlisted))
        )
        step_plan = replace(plan.for_sources(step_sources), is_whole=include_unlisted)
        previous_ids = _get_last_ids(staging)
        with scratch_scope(spark):
            tables = build_harvest_tables(
                step_responses, step_plan, scheme, previous_ids
            )
            tables |= staging.write({"projects": tables["projects"]})
            on_progress(step_sources, PROJECTS_WRITTEN)
            written = staging.write(tables)
            max_ids = (
                _advance_last_ids(read_catalog(staging.preview(written)), previous_ids)
                if pending
                else None
            )
            completed = completed | dict.fromkeys(step_sources, run_number)
            notes = {
                _FINISHED_IN_RUN_KEY: completed,
                _BUILT_FROM_KEY: fingerprints,
                _LAST_IDS_KEY: max_ids,
            }
            staging = staging.commit(append=written, notes=notes)
        on_progress(step_sources, FINISHED)
    return _publish(staging, folder)


def get_ordered_sources(plan: HarvestPlan) -> list[str]:
    """Return the plan's source names in run order."""
    rows = collect_settings(plan.sources.select("source_ord", "source"), "sources")
    return [row.source for row in sorted(rows)]


def summarize_build(snapshot: Snapshot) -> DataFrame:
    """Return each source's row counts, ID range and completing run for a checkpointed build."""
    catalog = read_catalog(snapshot)
    count_columns = ["n_files", "n_keywords", "n_people"]
    source_stats = (
        with_child_counts(catalog["projects"], catalog, *count_columns)
        .groupBy(F.col("download_repository_folder").alias("source"))
        .agg(
            F.count("*").alias("n_projects"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    runs = create_literal_table(
        snapshot.spark,
        snapshot.notes[_FINISHED_IN_RUN_KEY].items(),
        "source string, finished_in_run int",
    )
    return runs.join(source_stats, "source", "left").fillna(
        0, ["n_projects", *count_columns]
    )


def _get_last_ids(staging: Snapshot) -> MaxIds:
    """Return the max IDs to continue from, scanning the tables only if the metadata lacks them."""
    if not staging.tables:
        return INITIAL_MAX_IDS
    return staging.notes.get(_LAST_IDS_KEY) or get_max_ids(read_catalog(staging))


def _advance_last_ids(step_tables: Catalog, previous_ids: MaxIds) -> MaxIds:
    """Return the max IDs after a step. Tables with no new rows keep their previous max ID."""
    return {
        table: max(max_id, previous_ids[table])
        for table, max_id in get_max_ids(step_tables).items()
    }


def _settings_fingerprint(plan: HarvestPlan, scheme: ClassificationScheme) -> str:
    tables_hash = table_fingerprint(
        union_by_name(plan.sources, plan.terms, scheme.divisions)
    )
    formats = sorted(api.name for api in plan.formats)
    return sha256(
        repr((tables_hash, formats, scheme.rules, scheme.file_kinds)).encode()
    ).hexdigest()


def _publish(staging: Snapshot, folder: str) -> Snapshot:
    catalog = open_store(staging.spark, folder)
    if catalog.notes.get(_FINISHED_IN_RUN_KEY) == staging.notes[_FINISHED_IN_RUN_KEY]:
        return catalog
    tables = {name: staging.linked(name) for name in staging.tables}
    step_totals = staging.read("harvest_totals")
    totals = (
        step_totals.groupBy("level", "source", "query_string")
        .sum()
        .toDF(*step_totals.columns)
    )
    return catalog.emptied().commit(
        replace=tables | {"harvest_totals": totals}, notes=staging.notes
    )
