"""Read the library's input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery import schemas
from gleanery.sources.store import open_store

# Streams process a backlog in micro-batches of roughly this size.
BATCH_BYTES = 64 << 30


def table_path(folder: str, table: str) -> str:
    """Return a table's path within a folder: a Parquet file or a directory of Parquet files."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema. The folder may also be a catalog store."""
    if (
        table in schemas.CATALOG_SCHEMAS
        and table in (store := open_store(spark, folder)).tables
    ):
        return store.read(table)
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
        table_path(folder, table)
    )


def read_verified(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table and validate its stored schema against the declared one.

    Jobs that persist their input use this, since a missing column would otherwise be read as nulls.
    """
    return schemas.conform_to_schema(
        spark.read.parquet(table_path(folder, table)), table
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to be read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def read_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files that arrive under a path as a stream with a declared schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
