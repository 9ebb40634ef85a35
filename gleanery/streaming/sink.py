"""An exactly-once sink: each micro-batch becomes one commit to a store."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gleanery.session import temporary_settings
from gleanery.sources.scratch import scratch_scope
from gleanery.sources.store import PUSHDOWN_SETTINGS, Snapshot, open_store

CHECKPOINT_FOLDER = "_progress"

_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class BatchChanges:
    """The changes a micro-batch commits to a store; see `Snapshot.commit`."""

    append: Mapping[str, DataFrame]
    keys: Mapping[str, Sequence[str]]
    layouts: Mapping[str, str] = field(default_factory=dict)
    locators: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


def create_store_writer(
    stream: DataFrame,
    folder: str,
    compute_changes: Callable[[Snapshot, DataFrame], BatchChanges],
) -> DataStreamWriter:
    """Create a writer that commits each micro-batch's changes and checkpoints under `folder`.

    The batch ID is stored with the commit, making it idempotent. If the query stops after a commit
    but before Spark checkpoints it, the replayed batch is skipped.
    """
    store: Snapshot | None = None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal store
        spark = batch_df.sparkSession
        store = replace(store, spark=spark) if store else open_store(spark, folder)
        if batch_id <= store.notes.get(_LAST_BATCH_KEY, -1):
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        # The query runs in a clone of the caller's session, so these settings don't affect the caller.
        with scratch_scope(spark), temporary_settings(spark, PUSHDOWN_SETTINGS):
            changes = compute_changes(store, batch_df)
            notes = {**changes.notes, _LAST_BATCH_KEY: batch_id}
            store = store.commit(**vars(replace(changes, notes=notes)))

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{folder}/{CHECKPOINT_FOLDER}")


def create_upsert_writer(
    aggregated_df: DataFrame, folder: str, table: str, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Create a writer that upserts the rows of a streaming aggregation updated by each micro-batch."""
    return create_store_writer(
        aggregated_df,
        folder,
        lambda _, df: BatchChanges({table: df}, {table: key_cols}),
    )
