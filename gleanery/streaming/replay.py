"""Replay a stored table through a streaming job, for backfills and restart testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gleanery.schemas import conform_to_schema
from gleanery.sources.filesystem import TemporaryFolder
from gleanery.sources.scratch import get_shared_folder
from gleanery.sources.tables import read_stream

DEFAULT_DELIVERIES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data and wait for it to stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_table(
    df: DataFrame,
    table: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Replay a table through a job in several deliveries, restarting the job for each one.

    Rows are assigned round-robin, so each delivery spans the table's full time range and most rows
    arrive far out of order. A job that handles this also handles less extreme arrival patterns.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "replay")
    delivery_index = F.pmod(F.monotonically_increasing_id(), F.lit(num_deliveries))
    df = conform_to_schema(df, table)
    df.withColumn("turn", delivery_index).write.partitionBy("turn").parquet(
        folder.path, mode="append"
    )
    if not any(name.startswith("turn=") for name in folder.names()):
        df.write.parquet(f"{folder.path}/turn=0")

    for name in folder.names():
        if name.startswith("turn="):
            folder.rename(name, name.replace("turn=", "delivered-"))
            run_available_now(
                job(read_stream(spark, f"{folder.path}/delivered-*", table))
            )
    folder.remove()
