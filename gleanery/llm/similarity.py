"""Near-duplicate criteria and exact Jaccard verification of candidate pairs on their shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import get_shuffle_partitions, store
from gleanery.llm.linking import assign_tiles, links_in_tiles, find_spanning_edges
from gleanery.llm.rows import ROW_KEY, row_key, semi_join_keys
from gleanery.llm.shingles import shingle_set, to_utf8
from gleanery.operators.joins import lookup

_LEAST_SETS_PER_SIDE = 64
_MAX_SETS_PER_SIDE = 1024
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle Jaccard similarity is >= `threshold`.

    `tile_shingles` and `waves` affect only performance, never the result. A task verifies
    2 * `tile_shingles` shingles at a time. Prefixes are shuffled in `waves` passes, each freed
    before the next, to reduce disk usage.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 1 << 19
    waves: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be in (0, 1]"
            )
        if self.waves < 1:
            raise ValueError("the prefixes need a wave at least")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def verify_candidate_pairs(
    texts: DataFrame,
    candidates_df: DataFrame,
    cell: Sequence[str],
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Return edges between candidates whose full shingle sets meet the Jaccard threshold.

    If `count_links` is false, return only enough edges to preserve the connected components.

    `candidates_df` is a materialized table in the format `find_spanning_edges` expects, with each
    set's `size` in place of a weight and the `ROW_KEY` of a representative row in `texts`. Only
    those representative texts are shuffled.
    """
    contents_df = semi_join_keys(texts, candidates_df).select(
        *row_key(), to_utf8("text").alias("content")
    )
    contents_df = store(contents_df.distinct())
    min_weight = math.ceil(similarity.tile_shingles / _MAX_SETS_PER_SIDE)
    candidates_df = candidates_df.withColumn(
        "weight", F.greatest("size", F.lit(min_weight))
    ).drop("size")
    # Smaller tiles replicate more texts, so shrink them only enough to keep all tasks busy.
    (total_weight,) = candidates_df.agg(F.zeroifnull(F.sum("weight"))).first()
    weight_per_task = max(
        total_weight // get_shuffle_partitions(candidates_df),
        _LEAST_SETS_PER_SIDE * min_weight,
    )
    capacity = min(similarity.tile_shingles, weight_per_task)

    def find_edges(tiled_df: DataFrame) -> DataFrame:
        return links_in_tiles(
            lookup(tiled_df, contents_df, ROW_KEY),
            partial(_meets_jaccard_threshold, similarity),
        )

    if count_links:
        return find_edges(assign_tiles(candidates_df, cell, capacity))
    return find_spanning_edges(candidates_df, cell, capacity, find_edges)


def _meets_jaccard_threshold(
    similarity: SimilarityConfig,
    _: tuple,
    left: Sequence[bytes],
    right: Sequence[bytes],
) -> np.ndarray:
    shingle_sets = {
        text: shingle_set(text, similarity.shingle_words) for text in {*left, *right}
    }
    shingles, doc_freqs = np.unique(
        np.concatenate([*shingle_sets.values()]), return_counts=True
    )
    shared_shingles = shingles[doc_freqs > 1]
    left_sets = [shingle_sets[text] for text in left]
    right_sets = [shingle_sets[text] for text in right]
    intersections = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _incidence_matrices(left_sets, shared_shingles),
        _incidence_matrices(right_sets, shared_shingles),
    ):
        intersections += (left_matrix @ right_matrix.T).astype(np.int64)
    unions = (
        np.add.outer([*map(len, left_sets)], [*map(len, right_sets)]) - intersections
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return denominator * intersections >= numerator * unions


def _incidence_matrices(
    shingle_sets: Sequence[np.ndarray], shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-shingle incidence matrix for each chunk of the sorted `shingles`."""
    for start in range(0, len(shingles), _SHINGLES_PER_MATMUL):
        chunk = shingles[start : start + _SHINGLES_PER_MATMUL]
        matrix = np.zeros((len(shingle_sets), len(chunk)), np.float32)
        for row, members in zip(matrix, shingle_sets):
            in_range = members[
                members.searchsorted(chunk[0]) : members.searchsorted(
                    chunk[-1], "right"
                )
            ]
            columns = chunk.searchsorted(in_range)
            row[columns[chunk[columns] == in_range]] = 1
        yield matrix
