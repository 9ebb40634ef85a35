"""Streaming aggregations over staged records.

A record may be redelivered at any time, so every ID seen stays in Spark's state store. Rows are
projected to the columns an aggregation needs before they are shuffled there.

Streaming deduplication happens only after that shuffle, so all copies of a record go to one task.
If a source may repeat a record millions of times, set `expect_floods`: each task then deduplicates
its own rows before the shuffle, at the cost of passing them through a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gleanery.functions.text import is_filled
from gleanery.operators.classify import classify_industry, with_division_label
from gleanery.settings import ClassificationScheme
from gleanery.streaming.sink import create_upsert_writer

DATASET_REGISTRY = "dataset_registry"
CLASS_COUNTS = "class_counts"


def track_datasets(
    records: DataFrame, folder: str, expect_floods: bool = False
) -> DataStreamWriter:
    """Maintain `dataset_registry`: the first record, latest record and hit count per project URL."""
    order_cols = ("fetched_at", "record_id")
    registry = (
        records.filter(is_filled("project_url"))
        .select("project_url", *order_cols, "query_string", "title", "license")
        .transform(_deduplicate_records, expect_floods)
        .groupBy("project_url")
        .agg(
            F.min(F.struct(*order_cols, "query_string")).alias("first"),
            F.max(F.struct(*order_cols, "title", "license")).alias("last"),
            F.count("*").alias("n_hits"),
        )
        .selectExpr(
            "project_url",
            "first.fetched_at AS first_seen",
            "first.query_string AS first_query",
            "last.fetched_at AS last_seen",
            "last.record_id AS last_record_id",
            "last.title",
            "last.license",
            "n_hits",
        )
    )
    return create_upsert_writer(registry, folder, DATASET_REGISTRY, ["project_url"])


def track_class_counts(
    records: DataFrame,
    scheme: ClassificationScheme,
    folder: str,
    expect_floods: bool = False,
) -> DataStreamWriter:
    """Maintain `class_counts`: record counts by source, project type and primary class."""
    key_cols = ("source", "project_type", "primary_class")
    classified = classify_industry(records, scheme.rules, scheme.file_kinds)
    counts = (
        with_division_label(
            classified, "primary_code", "primary_class", scheme.divisions
        )
        .withColumnRenamed("type", "project_type")
        .select("record_id", *key_cols, "is_fallback", "fetched_at")
        .transform(_deduplicate_records, expect_floods)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_projects"),
            F.count_if("is_fallback").alias("n_fallback"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return create_upsert_writer(counts, folder, CLASS_COUNTS, key_cols)


def _deduplicate_records(records: DataFrame, expect_floods: bool) -> DataFrame:
    """Deduplicate by `record_id`, regardless of how often or how late a record is redelivered."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["record_id"], return_index=True)[1])

    if expect_floods:
        records = records.mapInArrow(deduplicate_batches, records.schema)
    return records.dropDuplicates(["record_id"])
