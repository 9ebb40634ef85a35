"""Recover the links missed by a probabilistic near-duplicate search.

The search has already grouped rows into candidate clusters (*families*) and compared the rows in
each, so only links between families can be missing. This module finds them by prefix filtering:
with shingles sorted by hash, two similar sets share a known minimum number of shingles in their
*prefixes*. A text with fewer of its prefix shingles in other families' prefixes cannot have such a
link. The filter needs only a count, generates no pairs, and eliminates most of a corpus. Only the
remaining texts go through the exact similarity join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import get_shuffle_partitions, store, stored_result
from gleanery.llm.jaccard import TEXT_BYTES_PER_SHARD, families
from gleanery.llm.parcels import (
    MESSAGE_SCHEMA,
    map_shards,
    decode_varints,
    hash_split_points,
    pack_varints,
    build_messages,
    store_blocks,
    map_blocks_with_responses,
)
from gleanery.llm.rows import row_key, semi_join_keys, join_sparse_features
from gleanery.llm.shingles import shingle_set, to_utf8
from gleanery.llm.similarity import SimilarityConfig
from gleanery.llm.words import flatten_binary, to_binary_array, lengths_to_offsets

# Prefix length is the most shingles a similar text may lack, plus one per this many shingles.
_SHINGLES_PER_MATCH = 10
# Shingle owner codes: a single row with no family, multiple unrelated rows, or a single family.
_LONER, _STRANGERS, _FIRST_FAMILY = range(3)

_TEXT_SCHEMA = "id_hash array<long>, text_hash array<long>, sizes binary, places binary"
_SHARD_PAYLOAD_SCHEMA = "shard array<int>, payload array<binary>, holders array<binary>"


@stored_result
def missed_links(
    docs: DataFrame, compared: DataFrame, similarity: SimilarityConfig, n_chars: int
) -> DataFrame:
    """Return enough links to connect all similar texts across families, with no false positives.

    `compared` must be materialized, with at most one `family` id per `ROW_KEY`; rows not in it are
    treated as singleton families. `n_chars` is the corpus size and only affects the shard count.
    Each link maps a text hash (`vertex`) to a `root` that identifies its component.
    """
    docs = docs.select("doc_id", "text")
    candidates = semi_join_keys(docs, _suspects(docs, compared, similarity, n_chars))
    return families(candidates, similarity).selectExpr(
        "text_hash AS vertex", "xxhash64(component) AS root", "1L AS n_links"
    )


@stored_result
def _suspects(
    docs: DataFrame, compared: DataFrame, similarity: SimilarityConfig, n_chars: int
) -> DataFrame:
    """Return one `ROW_KEY` for each text that may be similar to a text in another family."""
    n_shards = max(
        get_shuffle_partitions(docs), math.ceil(n_chars / TEXT_BYTES_PER_SHARD)
    )
    docs_with_family = join_sparse_features(
        docs, compared, lambda row: {"family": row["family"]}
    )
    owner = F.coalesce(F.shiftrightunsigned("family", 2) + _FIRST_FAMILY, F.lit(_LONER))
    blocks = store_blocks(
        docs_with_family.select(
            *row_key(), owner.alias("holder"), to_utf8("text").alias("text")
        ),
        partial(_build_prefix_block, similarity, n_shards),
        f"{_TEXT_SCHEMA}, {_SHARD_PAYLOAD_SCHEMA}",
    )
    message_cols = ("shard", "payload", "holders")
    requests = blocks.select("block", F.inline(F.arrays_zip(*message_cols)))
    responses = store(
        map_shards(requests, n_shards, _flag_cross_family_shingles, MESSAGE_SCHEMA)
    )
    candidates = map_blocks_with_responses(
        blocks.drop(*message_cols),
        responses,
        partial(_filter_by_min_matches, similarity),
        "id_hash long, text_hash long",
    )
    return candidates.groupBy("text_hash").agg(F.min("id_hash").alias("id_hash"))


def _build_prefix_block(
    similarity: SimilarityConfig, n_shards: int, batch: pa.RecordBatch
) -> tuple:
    """Build shard messages of a batch's distinct prefix shingles, and each text's indices in them."""
    shingle_sets = [
        shingle_set(text, similarity.shingle_words)
        for text in batch["text"].to_pylist()
    ]
    sizes = np.array([*map(len, shingle_sets)])
    lengths = _prefix_lengths(similarity, sizes)
    # Swap bytes to avoid skew: the smallest hashes have small high bytes and would hit few shards.
    prefixes = np.concatenate(
        [hashes[:length] for hashes, length in zip(shingle_sets, lengths)]
    ).byteswap()
    shingles, inverse, owners = _deduplicate_shingles(
        prefixes, np.repeat(batch["holder"].to_numpy(), lengths)
    )
    offsets = np.arange(len(shingles) + 1)
    shards, _, *payloads = build_messages(
        0,
        hash_split_points(shingles, n_shards),
        (shingles.astype("<u4").view(np.uint8), 4 * offsets),
        (owners.astype("<i8").view(np.uint8), 8 * offsets),
    )
    keys = batch["id_hash"].to_pylist(), batch["text_hash"].to_pylist()
    messages = shards.tolist(), *(payload.to_pylist() for payload in payloads)
    return *keys, pack_varints(sizes), pack_varints(inverse), *messages


def _flag_cross_family_shingles(
    _: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Flag each shingle with 1 if it occurs in more than one family, and 0 otherwise.

    Only 32 bits of each hash are shuffled; collisions can add candidates but never drop any.
    """
    requests = pa.concat_batches(batches)
    truncated_hashes, sizes = flatten_binary(requests["payload"])
    owners = np.frombuffer(flatten_binary(requests["holders"])[0], "<i8")
    _, inverse, owners = _deduplicate_shingles(
        np.frombuffer(truncated_hashes, "<u4"), owners
    )
    flags = (owners == _STRANGERS).view(np.uint8)[inverse]
    yield requests["shard"], requests["block"], to_binary_array(
        flags, lengths_to_offsets(sizes // 4)
    )


def _filter_by_min_matches(
    similarity: SimilarityConfig, block: dict, answers: np.ndarray
) -> list:
    """Return the row keys of texts with enough cross-family prefix matches to be candidates.

    The prefixes of a similar pair share at least as many shingles as the smaller prefix slack.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    sizes = decode_varints(block["sizes"])
    text_indices = np.repeat(np.arange(len(sizes)), _prefix_lengths(similarity, sizes))
    match_counts = np.bincount(
        text_indices, answers[decode_varints(block["places"])], len(sizes)
    )
    min_partner_sizes = -(-sizes * numerator // denominator)
    is_candidate = (sizes > 0) & (match_counts >= _prefix_slack(min_partner_sizes))
    return [
        np.array(block[name], np.int64)[is_candidate]
        for name in ("id_hash", "text_hash")
    ]


def _prefix_lengths(similarity: SimilarityConfig, sizes: np.ndarray) -> np.ndarray:
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return np.minimum(
        sizes * (denominator - numerator) // denominator + _prefix_slack(sizes), sizes
    )


def _prefix_slack(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // _SHINGLES_PER_MATCH)


def _deduplicate_shingles(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct shingles, the inverse indices, and each shingle's merged owner code."""
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    merged_owners = np.empty(len(distinct), np.int64)
    merged_owners[inverse] = owners
    is_cross_family = (merged_owners[inverse] != owners) | (owners == _LONER) & (
        counts[inverse] > 1
    )
    merged_owners[inverse[is_cross_family]] = _STRANGERS
    return distinct, inverse, merged_owners
