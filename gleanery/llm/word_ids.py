"""Build a sharded corpus vocabulary and encode texts as blocks of word ids.

Words are identified and partitioned by their 64-bit hashes. Each shard ranks its words by
descending count and ids are interleaved across shards, so frequent words get small ids without a
global sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import get_shuffle_partitions, store_thin
from gleanery.llm.mapped_files import read_mapped, write_mapped
from gleanery.llm.parcels import (
    MESSAGE_SCHEMA,
    map_shard_replicas,
    map_shards,
    decode_varints,
    hash_split_points,
    map_blocks,
    pack_varints,
    build_messages,
    store_blocks,
    pad_missing_shards,
    encode_varints,
    map_blocks_with_responses,
)
from gleanery.llm.rows import row_key
from gleanery.llm.shingles import hash_words
from gleanery.llm.words import (
    merge_counts,
    flatten_binary,
    to_binary_array,
    dictionary_encode_words,
    lengths_to_offsets,
    segment_sums,
)

# Reserved ids for the start or end of a text, and for out-of-vocabulary words.
BOUNDARY, UNKNOWN = 0, 1
# Approximate number of (block, word) entries merged by each shard.
ENTRIES_PER_SHARD = 1 << 21

_FIRST_WORD_ID = 2
_BLOCK_COLUMNS = ("id_hash", "text_hash", "n_tokens", "lengths", "numbers")
_BLOCK_SCHEMA = "id_hash array<long>, text_hash array<long>, n_tokens long, lengths binary, numbers binary"


@dataclass(frozen=True)
class Vocabulary:
    """A corpus's `n_words` distinct words and their counts, stored as one file per shard."""

    folder: str
    n_shards: int
    n_words: int


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Store ASCII-lowercased texts in blocks, dictionary-encoded against each block's `words`.

    A block's `n_tokens` is its word count plus one end marker per text. Null text has no words.
    """
    texts = docs.select(*row_key(), F.coalesce("text", F.lit("")).alias("text"))
    return store_blocks(
        texts, _pack_block, f"{_BLOCK_SCHEMA}, n_distinct long, words binary"
    )


def count_words(blocks: DataFrame, folder: str) -> Vocabulary:
    """Count the words in blocks from `build_word_blocks` and write the vocabulary to `folder`."""
    (n_entries,) = blocks.agg(F.zeroifnull(F.sum("n_distinct"))).first()
    n_shards = max(
        get_shuffle_partitions(blocks), math.ceil(n_entries / ENTRIES_PER_SHARD)
    )
    build_count_messages = partial(_build_word_messages, n_shards, True)
    count_messages = map_blocks(
        blocks, build_count_messages, f"{MESSAGE_SCHEMA}, n binary"
    )
    write_shard = partial(_write_shard, folder)
    shard_sizes = map_shards(
        pad_missing_shards(count_messages, n_shards), n_shards, write_shard, "n long"
    )
    return Vocabulary(
        folder, n_shards, store_thin(shard_sizes).agg(F.sum("n")).first()[0]
    )


def with_word_ids(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each block's distinct `words` with their vocabulary `entries` (id and count)."""
    requests = map_blocks(
        blocks.select("block", "words"),
        partial(_build_word_messages, vocabulary.n_shards, False),
        MESSAGE_SCHEMA,
    )
    responses = map_shard_replicas(
        requests, vocabulary.n_shards, partial(_lookup_words, vocabulary)
    )
    schema = f"block long, {_BLOCK_SCHEMA}, entries binary"
    return map_blocks_with_responses(
        blocks.drop("words"), responses, _attach_entries, schema
    )


def decode_ids_and_counts(block: dict) -> np.ndarray:
    """Decode a block's `entries` into the vocabulary id and count of each distinct word."""
    return decode_varints(block["entries"]).reshape(-1, 2).T


def decode_word_indices(block: dict) -> np.ndarray:
    """Decode a block's texts as indices into its distinct words."""
    width = block["numbers"][-1]
    data = block["numbers"]
    strided_view = np.ndarray((len(data) - 8) // width, "<i8", data, strides=(width,))
    return strided_view & ((1 << 8 * width) - 1)


def _pack_block(batch: pa.RecordBatch) -> tuple:
    distinct_words, word_indices, lengths = dictionary_encode_words(
        pc.ascii_lower(batch["text"])
    )
    hashes, ranks = np.unique(
        hash_words(distinct_words.to_numpy(False)), return_inverse=True
    )
    width = len(hashes).bit_length() // 8 + 1
    packed_ranks = np.ndarray(
        len(ranks), f"V{width}", ranks.astype("<i8"), strides=(8,)
    )
    return (
        batch["id_hash"].to_numpy(),
        batch["text_hash"].to_numpy(),
        len(word_indices) + len(lengths),
        pack_varints(lengths),
        packed_ranks.take(word_indices).tobytes() + width.to_bytes(8, "big"),
        len(hashes),
        hashes.tobytes(),
    )


def _build_word_messages(n_shards: int, counted: bool, block: dict) -> list:
    hashes = np.frombuffer(block["words"], np.uint64)
    payloads = [(hashes.view(np.uint8), 8 * np.arange(len(hashes) + 1))]
    if counted:
        payloads.append(encode_varints(np.bincount(decode_word_indices(block))))
    return build_messages(
        block["block"], hash_split_points(hashes, n_shards), *payloads
    )


def _decode_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = flatten_binary(batch["payload"])
    return np.frombuffer(data, np.uint64), sizes // 8


def _write_shard(
    folder: str, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    partial_counts = []
    for batch in batches:
        partial_counts.append(
            (
                pa.array(_decode_hashes(batch)[0]),
                decode_varints(flatten_binary(batch["n"])[0]),
            )
        )
        if sum(len(counts) for _, counts in partial_counts[1:]) > ENTRIES_PER_SHARD:
            partial_counts = [merge_counts(*partial_counts)]
    words, counts = merge_counts(*partial_counts)
    hash_order = np.argsort(words.to_numpy())
    count_order = hash_order[np.argsort(-counts[hash_order], kind="stable")]
    write_mapped(
        _shard_path(folder, shard),
        pa.table({"word": words, "n": counts}).take(count_order),
    )
    yield [[len(words)]]


def _lookup_words(
    vocabulary: Vocabulary, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    shard_table = read_mapped(_shard_path(vocabulary.folder, shard))
    hash_index = pd.Index(shard_table["word"].to_numpy())
    ids = np.append(
        _FIRST_WORD_ID + np.arange(len(shard_table)) * vocabulary.n_shards + shard,
        UNKNOWN,
    )
    data, offsets = encode_varints(
        np.column_stack([ids, np.append(shard_table["n"].to_numpy(), 0)]).ravel()
    )
    entries = to_binary_array(data, offsets[::2])
    for batch in batches:
        hashes, lengths = _decode_hashes(batch)
        data, sizes = flatten_binary(
            entries.take(hash_index.get_indexer(hashes) % len(entries))
        )
        yield batch["shard"], batch["block"], to_binary_array(
            data, lengths_to_offsets(segment_sums(sizes, lengths))
        )


def _attach_entries(block: dict, answers: np.ndarray) -> list:
    return [
        *([block[name]] for name in ("block", *_BLOCK_COLUMNS)),
        [answers.tobytes()],
    ]


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/words-{shard}.arrow"
