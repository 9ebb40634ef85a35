"""How the operators run: Python steps on small batches, and stored steps that tidy up."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import islice
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gleanery.session import temporary_settings, apply_default_settings
from gleanery.sources.scratch import materialize, scratch_scope

# A task's working memory is a multiple of its batch, so batches are cut by bytes and not by rows.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_RESULT_BATCH = 1024
_PARTITIONS_PER_COALESCED_FILE = 32

T = TypeVar("T")
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def corpus_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Tune the session for a whole job, which takes it first; operators never touch settings.

    While the job is called, shuffle files are freed as soon as their step is stored. Python gets
    small batches from then on, unless the session names a size, since the result is computed later.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_default_settings(spark, {_BATCH_BYTES_SETTING: str(BATCH_BYTES)})
        with temporary_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            return job(spark, *args, **kwargs)

    return run


def make_batch_udf(
    prepare: Callable[[], Callable[[pa.Array], Any]],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that runs in Python, on a batch of values at a time.

    A task calls `prepare` once, if it has any rows, to get the function from a batch to a list.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for batch in _split_large_batches(batches, batch_bytes):
            compute = compute or prepare()
            yield pa.array(compute(batch), arrow_type)

    # Marked so that the optimiser never copies the call into each expression that uses its result.
    return F.arrow_udf(evaluate, data_type).asNondeterministic()


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Run a Python step over each partition; it reads Arrow batches and yields tuples."""
    schema = DataType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(step(_split_large_batches(batches)))
        while some := list(islice(results, _ROWS_PER_RESULT_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*some)], schema=arrow_schema
            )

    run.__name__ = getattr(step, "func", step).__name__
    return rows.mapInArrow(run, schema)


def map_arrays(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    columns: str,
) -> DataFrame:
    """Like `map_batches`, for a step that yields many rows at a time, as an array per column."""
    schema = DataType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in step(_split_large_batches(batches)):
            yield from to_arrow_table(arrays, arrow_schema).to_batches()
        # The worker outlives the task, and would otherwise hold on to its peak while it idles.
        pa.default_memory_pool().release_unused()

    run.__name__ = getattr(step, "func", step).__name__
    return rows.mapInArrow(run, schema)


def to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """A table from Arrow arrays, NumPy arrays or lists, cast to a schema."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def broadcast_value(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size with its classes; a task calls the result to get it."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Like `share`, for a costly helper that a Python worker builds once for all its tasks."""
    slot = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def built() -> T:
        if "helper" not in slot.value:
            slot.value["helper"] = cloudpickle.loads(slot.value["recipe"])()
        return slot.value["helper"]

    return built


def store(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back; a `corpus_job` frees their shuffles."""
    return materialize(rows)


def store_thin(rows: DataFrame) -> DataFrame:
    """`store` for a table far smaller than the corpus, to avoid a tiny file per task."""
    return store(_reduce_partitions(rows))


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what a function of a table returns, then remove the tables it stored on the way."""

    @wraps(build)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope(rows.sparkSession) as keep:
            return keep(_reduce_partitions(build(rows, *args, **kwargs)))

    return run


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _reduce_partitions(rows: DataFrame) -> DataFrame:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(cores, get_shuffle_partitions(rows) // _PARTITIONS_PER_COALESCED_FILE)
    )


def _split_large_batches(
    batches: Iterable[Batch], batch_bytes: int = BATCH_BYTES
) -> Iterator[Batch]:
    """Cut up the batches that are far larger than wanted."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > 2 * batch_bytes:
            yield from _split_large_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], batch_bytes
            )
        else:
            yield batch
