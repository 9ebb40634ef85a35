"""Find output superseded by later runs and delete it where it is safe to do so."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gleanery.sources.filesystem import Folder, remove_owned_output
from gleanery.sources.sheet import finish_publishing, find_pending_folder
from gleanery.sources.store import Snapshot, open_store

# Harvest stores are one level deep, and a checkpointed build nests its staging store inside the
# catalog store.
_MAX_STORE_DEPTH = 2


@dataclass(frozen=True)
class CleanupResult:
    """Superseded folders that were `removed`, and those `left` for their owner to delete."""

    removed: list[str]
    left: list[str]


def find_superseded_outputs(
    spark: SparkSession, folder: str, idle: bool = False
) -> list[str]:
    """Return the folders that no store in or under `folder` references.

    These hold replaced, dropped or partially written data. Set `idle` if no job is writing to the
    folder, to also include uncommitted output from the latest attempt. A committed sheet that is
    waiting to be swapped in counts as current and is never returned.
    """
    superseded = []
    for store in _find_stores(spark, Folder(spark, folder).path, _MAX_STORE_DEPTH):
        pending_folder = find_pending_folder(store)
        superseded += [
            path for path in store.unused_folders(idle) if path != pending_folder
        ]
    return superseded


def recover_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Complete interrupted sheet swaps in or under `folder` and return the affected store paths."""
    stores = list(_find_stores(spark, Folder(spark, folder).path, _MAX_STORE_DEPTH))
    return [
        finish_publishing(store).folder
        for store in stores
        if find_pending_folder(store)
    ]


def retire_old_outputs(
    spark: SparkSession, folder: str, idle: bool = False
) -> CleanupResult:
    """Delete the outputs from `find_superseded_outputs` that this application wrote, file by file.

    Never deletes output from earlier applications, files added to the output externally, or files
    that another store links to.
    """
    recover_outputs(spark, folder)
    superseded = find_superseded_outputs(spark, folder, idle)
    removed = [path for path in superseded if remove_owned_output(spark, path)]
    return CleanupResult(removed, sorted(set(superseded) - set(removed)))


def _find_stores(
    spark: SparkSession, folder: str, max_depth: int
) -> Iterator[Snapshot]:
    store = open_store(spark, folder)
    yield store
    if max_depth:
        for name in Folder(spark, folder).names():
            if name not in store.tables and not name.endswith(".json"):
                yield from _find_stores(spark, f"{folder}/{name}", max_depth - 1)
