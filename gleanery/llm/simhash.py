"""SimHash fingerprints and an exact search for all pairs within a Hamming radius.

Each term's hash casts a weighted vote for or against each of the 64 bits. The search splits the
bits into blocks. Fingerprints within the radius differ in at most `radius` blocks, so they collide
in at least one of the hash tables keyed on the remaining blocks. See Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", WWW 2007.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import make_batch_udf, store_thin, stored_result
from gleanery.llm.linking import (
    BOTH,
    assign_tiles,
    links_in_tiles,
    with_connected_components,
)
from gleanery.llm.rows import unpack_with_results
from gleanery.llm.shingles import shingle_counts, to_utf8

FINGERPRINT_BITS = 64
FINGERPRINTS_PER_TILE = 1024

# Each 64-bit addition updates eight one-byte counters, so a count must not overflow a byte.
_MAX_TERMS_PER_SUM = 255
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX64_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def with_simhash(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    shingle_words: int = 5,
) -> DataFrame:
    """Add the 64-bit SimHash of a text column.

    Terms are word shingles with ASCII letters lowercased. A term's weight is 1 + floor(log2(count)),
    so a repeated line cannot dominate the fingerprint. Tied bits are 0, and a text that is null or
    has no words gets fingerprint 0. Identical texts have identical fingerprints.
    """

    def hash_batch(texts: pa.Array) -> list[int]:
        return [compute_simhashes(text, shingle_words)[0] for text in texts.to_pylist()]

    return docs.withColumn(
        output_col, make_batch_udf(lambda: hash_batch, "long")(to_utf8(text_col))
    )


def simhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


@stored_result
def near_fingerprints(
    fingerprinted: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    tile_size: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Add `n_links`, the number of other rows whose `fingerprint` is within Hamming `radius`.

    Also add `component_id`, the minimum `doc_id` in the row's connected component. Rows with equal
    fingerprints are linked, including duplicate rows; null fingerprints are never linked. All input
    columns are materialized, so drop the text first.

    More `blocks` means more tables with longer keys: the defaults give 20 tables with keys of about
    32 bits.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"the blocks must outnumber the radius, and be {FINGERPRINT_BITS} at most"
        )
    packed_df = store_thin(
        fingerprinted.select(
            F.struct("*").alias("row"), "doc_id", F.col("fingerprint").alias("vertex")
        )
    )
    vertices_df = store_thin(
        packed_df.filter("vertex IS NOT NULL").groupBy("vertex").count()
    )
    masks = table_masks(radius, blocks)
    keys = F.array(
        *(F.col("vertex").bitwiseAND(mask) for mask in masks.view(np.int64).tolist())
    )
    entries_df = vertices_df.select(
        "vertex",
        F.col("count").alias("copies"),
        F.posexplode(keys).alias("table", "key"),
        F.lit(BOTH).alias("side"),
        F.lit(1).alias("weight"),
    )
    bucket_cols = ["table", "key"]
    tiled_df = assign_tiles(entries_df, bucket_cols, tile_size).withColumn(
        "content", F.col("vertex")
    )
    edges_df = links_in_tiles(tiled_df, partial(_within_radius, radius, masks))
    results = {name: F.col(name) for name in ("component_id", "n_links")}
    return unpack_with_results(with_connected_components(packed_df, edges_df), results)


def compute_simhashes(
    text: bytes, shingle_words: int, n_fingerprints: int = 1
) -> np.ndarray:
    """Return `n_fingerprints` 64-bit SimHashes of a text, each from independent term hashes."""
    terms, counts = shingle_counts(text, shingle_words)
    weighted_terms = np.repeat(terms, np.frexp(counts)[1])
    bit_counts = np.zeros(n_fingerprints * FINGERPRINT_BITS, np.int64)
    for start in range(0, len(weighted_terms), _MAX_TERMS_PER_SUM):
        hashes = hash_terms(
            weighted_terms[start : start + _MAX_TERMS_PER_SUM], n_fingerprints
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64)
        bit_counts += bits.reshape(len(hashes), -1).sum(axis=0).view(np.uint8)
    return np.packbits(2 * bit_counts > len(weighted_terms), bitorder="little").view(
        np.int64
    )


def hash_terms(terms: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return a row of `n_hashes` independent hashes per term, by seeding SplitMix64 with the term."""
    increment, first_multiplier, second_multiplier = _SPLITMIX64_CONSTANTS
    mixed = terms[:, None] + increment * np.arange(1, n_hashes + 1, dtype=np.uint64)
    mixed = (mixed ^ mixed >> 30) * first_multiplier
    mixed = (mixed ^ mixed >> 27) * second_multiplier
    return mixed ^ mixed >> 31


def table_masks(radius: int, blocks: int) -> np.ndarray:
    """Return each table's key bitmask. Masking is equivalent to permuting those bits to the front."""
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    return np.array(
        [sum(key_blocks) for key_blocks in combinations(block_masks, blocks - radius)],
        np.uint64,
    )


def _within_radius(
    radius: int,
    masks: np.ndarray,
    cell: tuple,
    left: Sequence[int],
    right: Sequence[int],
) -> np.ndarray:
    """Flag pairs within `radius`, skipping those in an earlier table so each is counted once."""
    table_index, _ = cell
    differences = np.bitwise_xor.outer(np.array(left), np.array(right)).view(np.uint64)
    is_match = np.bitwise_count(differences) <= radius
    match_differences = differences[is_match]
    is_new = np.ones(len(match_differences), bool)
    for mask in masks[:table_index]:
        is_new &= (match_differences & mask) != 0
    is_match[is_match.copy()] = is_new
    return is_match
