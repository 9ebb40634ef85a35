"""Broadcast, repartition and collect helpers guarded by table size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Measured on disk; a narrow table is ten times larger as an in-memory hash table.
MAX_BROADCAST_BYTES = 4 << 20
MAX_SETTINGS_ROWS = 10_000

# Spark may read a table smaller than one scan split in a single task.
SPLIT_BYTES = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast."""
    return estimate_size_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; otherwise fall back to a regular shuffle join."""
    return F.broadcast(table) if is_small(table) else table


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input is returned unchanged: its scan is already split, so a shuffle would be wasted.
    """
    if estimate_size_bytes(df) > SPLIT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def collect_settings(table: DataFrame, description: str) -> list[Row]:
    """Collect a table whose size depends on the harvest configuration rather than data volume.

    Raises `ValueError` instead of truncating if the table exceeds `MAX_SETTINGS_ROWS`.
    """
    rows = table.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"expected at most {MAX_SETTINGS_ROWS} {description}")
    return rows
