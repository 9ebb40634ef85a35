"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.filesystem import TemporaryFolder

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "gleanery").path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark), prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Use for work that persists its result elsewhere, especially streaming micro-batches. Yields a
    `materialize` bound to the enclosing scope, for tables that must outlive the block.
    """
    outer_context = copy_context()
    folder = TemporaryFolder(spark, get_shared_folder(spark), "work")
    token = _scratch_scope.set(folder)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table is
    columnar and has a known size, enabling column pruning and accurate statistics for join planning.
    """
    spark = rows.sparkSession
    scope = _scratch_scope.get()
    path = f"{scope.path if scope else create_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
