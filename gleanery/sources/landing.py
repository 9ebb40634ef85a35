"""Ingest the harvester's JSON Lines files into a reply table partitioned by source and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from gleanery.schemas import REPLIES_SCHEMA
from gleanery.sources.filesystem import Folder
from gleanery.sources.tables import BATCH_BYTES

STORED, UNREADABLE = "stored", "unreadable"
# Timestamp format of `fetched_at`; Spark's default would drop the microseconds on write.
JSON_LINE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_LINES_FOLDER = "lines"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_PARTITION_COLUMNS = ("outcome", "source", "day")
_EXTRA_COLUMNS = "line STRING, file STRING, outcome STRING, day DATE"


def read_landing_stream(spark: SparkSession, landing_path: str) -> DataFrame:
    """Stream the files in a landing folder as rows of `line` and its source `file`."""
    lines = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES).text(
        landing_path
    )
    return lines.selectExpr("value AS line", "_metadata.file_path AS file")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line with the reply schema and add an `outcome` column.

    A line is marked unreadable if it is invalid JSON, has a mistyped field or lacks a required one;
    only its raw text and file path are then kept. The contents of `body` are not validated here.
    """
    schema = StructType(
        [*REPLIES_SCHEMA, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    not_null_sql = " AND ".join(
        f"reply.{f.name} IS NOT NULL" for f in REPLIES_SCHEMA if not f.nullable
    )
    is_valid = F.expr(f"reply.{_CORRUPT_RECORD_COLUMN} IS NULL AND {not_null_sql}")
    return lines.withColumn(
        "reply", F.from_json("line", schema, JSON_LINE_OPTIONS)
    ).select(
        *(
            F.when(is_valid, F.col(f"reply.{name}")).alias(name)
            for name in REPLIES_SCHEMA.names
        ),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in ("line", "file")),
        F.when(is_valid, STORED).otherwise(UNREADABLE).alias("outcome"),
        F.when(is_valid, F.to_date("reply.fetched_at")).alias("day"),
    )


def load_lines(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that partitions replies by source and day and quarantines corrupt lines.

    Spark's file source tracks processed files and its file sink commits each batch atomically,
    so a rerun only appends newly landed files. Reply bodies are not shuffled: each landed file
    covers a short time range, so each task already writes to only a few partitions.
    """
    writer = (
        parse_lines(lines)
        .writeStream.format("parquet")
        .partitionBy(*_PARTITION_COLUMNS)
    )
    return writer.options(
        path=f"{folder}/{_LINES_FOLDER}", checkpointLocation=f"{folder}/_progress"
    )


def read_loaded_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the loaded replies with their `day`. Filters on source or day prune partitions."""
    # An empty partition value reads back as null. A stored source is never null, so restore "".
    return (
        _read_by_outcome(spark, folder, STORED)
        .select(*REPLIES_SCHEMA.names, "day")
        .fillna("", ["source"])
    )


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read replies from either a `load_lines` output folder or a plain Parquet table."""
    if Folder(spark, f"{path}/{_LINES_FOLDER}").names():
        return read_loaded_replies(spark, path)
    return spark.read.parquet(path)


def read_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines with their source file paths."""
    return _read_by_outcome(spark, folder, UNREADABLE).select("file", "line")


def summarize_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return load metrics per source and day, plus a corrupt line count row (even if zero)."""
    stored_stats = (
        read_loaded_replies(spark, folder)
        .groupBy(F.lit(STORED).alias("outcome"), "source", "day")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("body")).alias("n_null_bodies"),
            F.zeroifnull(F.sum(F.length("body"))).alias("body_chars"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    corrupt_stats = read_corrupt_lines(spark, folder).agg(
        F.lit(UNREADABLE).alias("outcome"), F.count("*").alias("n_lines")
    )
    return stored_stats.unionByName(corrupt_stats, allowMissingColumns=True)


def _read_by_outcome(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    reader = spark.read.schema(f"{REPLIES_SCHEMA.toDDL()}, {_EXTRA_COLUMNS}")
    return reader.parquet(f"{folder}/{_LINES_FOLDER}").filter(
        F.col("outcome") == outcome
    )
