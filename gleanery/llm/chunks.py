"""Split long texts into overlapping chunks, scan them in parallel and align the results.

A scan that starts mid-text may be out of sync at first, and its end is truncated. Each scan reports
the reliable boundaries in its overlap regions. From a boundary that two adjacent chunks both report,
the later scan is in sync with the earlier one, and therefore with a scan of the whole text. If any
adjacent chunks share no boundary, their text is chunked again with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.execution import (
    map_batches,
    get_shuffle_partitions,
    store,
    store_thin,
    iter_rows,
)
from gleanery.llm.rows import unused_column_name
from gleanery.operators.joins import union_by_name

_OVERLAP_GROWTH_FACTOR = 8
_CONTEXT_BITS = 31


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every `stride` characters and extend `overlap` characters into the next."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError(
                "the overlap must be positive and no longer than the stride"
            )

    def widened(self) -> ChunkingConfig:
        """Return a config with a larger overlap, for retrying texts that failed to align."""
        overlap = self.overlap * _OVERLAP_GROWTH_FACTOR
        return ChunkingConfig(max(self.stride, 2 * overlap), overlap)


# Takes a chunk as a struct of `start` and `text`, and returns a struct with a `boundaries` array.
ChunkScanner = Callable[[Column, ChunkingConfig], Column]


def encode_boundary(position: int, context_hash: int = 0) -> int:
    """Pack a position in the whole text with a hash of the context that scans must agree on."""
    return position << _CONTEXT_BITS | context_hash % (1 << _CONTEXT_BITS)


def boundary_position(boundary: Column | str) -> Column:
    """Extract the position from a boundary packed by `encode_boundary`."""
    return F.shiftright(boundary, _CONTEXT_BITS)


def with_chunked_result(
    docs: DataFrame,
    output_col: str,
    chunking: ChunkingConfig,
    process_short_text: Callable[[Column], Column],
    process_long_texts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a column computed from `text`, treating null as an empty string.

    A text that fits in one chunk needs no alignment and is processed without a shuffle.
    `process_long_texts` takes the rest as `text_no` and `text`, and returns `text_no` and the result.
    """
    text = F.coalesce("text", F.lit(""))
    is_long = F.length(text) > chunking.stride + chunking.overlap
    id_col = unused_column_name(docs)
    # Materialize so that the generated ids stay stable when a task is retried.
    long_docs = store(
        docs.filter(is_long).withColumn(id_col, F.monotonically_increasing_id())
    )
    results = process_long_texts(
        long_docs.select(F.col(id_col).alias("text_no"), "text")
    )
    return (
        docs.filter(~is_long)
        .withColumn(output_col, process_short_text(text))
        .unionByName(
            long_docs.drop(output_col)
            .join(results.toDF(id_col, output_col), id_col)
            .drop(id_col)
        )
    )


def build_aligned_chunks(
    texts: DataFrame, chunking: ChunkingConfig, scanner: ChunkScanner, keep_text: bool
) -> DataFrame:
    """Return each text's chunks as `text_no`, `start` and `scan`, plus `text` if `keep_text` is set.

    Each chunk covers the segment between its `begin` and `end` boundaries, which are null at the
    start and end of the text respectively. These segments cover the text exactly once.
    """
    aligned_dfs = []
    while True:
        chunks = map_batches(
            texts,
            partial(_split_into_chunks, chunking),
            "text_no long, start long, text string",
        )
        scanned_chunks = chunks.repartition(
            get_shuffle_partitions(texts), "text_no", "start"
        ).withColumn("scan", scanner(F.struct("start", "text"), chunking))
        scanned_chunks = store(
            scanned_chunks if keep_text else scanned_chunks.drop("text")
        )
        boundaries = store_thin(_find_shared_boundaries(scanned_chunks))
        aligned_dfs.append(
            scanned_chunks.join(
                boundaries.filter("aligned").drop("aligned"), ["text_no", "start"]
            )
        )
        unaligned = boundaries.filter("NOT aligned")
        if unaligned.isEmpty():
            return union_by_name(*aligned_dfs)
        texts = texts.join(unaligned, "text_no", "left_semi")
        chunking = chunking.widened()


def _split_into_chunks(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for text_no, text in iter_rows(batches):
        for start in range(0, max(1, len(text) - chunking.overlap), chunking.stride):
            yield text_no, start, text[
                start : start + chunking.stride + chunking.overlap
            ]


def _find_shared_boundaries(scanned_chunks: DataFrame) -> DataFrame:
    """Return the first boundary that each chunk shares with the previous and the next chunk.

    `aligned` is true if every pair of adjacent chunks in the text shares a boundary.
    """
    text_window = Window.partitionBy("text_no")
    ordered_window = text_window.orderBy("start")
    aligns_with_next = F.isnull("following") | F.isnotnull("end")
    return (
        scanned_chunks.select("text_no", "start", "scan.boundaries")
        .withColumn("following", F.lead("boundaries").over(ordered_window))
        .withColumn("end", F.array_min(F.array_intersect("boundaries", "following")))
        .select(
            "text_no",
            "start",
            F.lag("end").over(ordered_window).alias("begin"),
            "end",
            F.bool_and(aligns_with_next).over(text_window).alias("aligned"),
        )
    )
