"""Spark session creation and configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gleanery.functions.json_values import PARSER_SETTINGS

RECOMMENDED_SETTINGS = {
    **PARSER_SETTINGS,
    # Joins on hot keys are written so that AQE can split their skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 shuffle partitions, block sizes are averaged and hide skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state holds every record id, which is too large to keep on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A harvest compiles more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session on the cluster configured by `spark-submit` or the Spark defaults."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("gleanery")
        .config(map=merged_settings)
        .getOrCreate()
    )


def start_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Start a local-mode session with one shuffle partition per core."""
    return start_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            # Batch jobs benefit from throughput and can tolerate GC pauses.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
        }
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply settings to an existing session without overriding any that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply default settings within a block; use only for tuning that doesn't affect results."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
