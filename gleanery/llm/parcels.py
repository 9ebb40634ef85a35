"""Look up every word or n-gram of a corpus in a sharded table, without a row per lookup.

A *block* is a materialized batch of documents. It sends each *shard* one *message* with all its
distinct keys for that shard, and is later joined with the responses in the same order. Frequent
keys are therefore sent only once per block, and Spark shuffles packed bytes instead of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gleanery.llm.execution import (
    to_arrow_table,
    map_arrays,
    get_shuffle_partitions,
    store,
)
from gleanery.llm.words import flatten_binary, to_binary_array, lengths_to_offsets

MESSAGE_SCHEMA = "shard int, block long, payload binary"

# A block id is its source partition id, followed by its position in that partition in this many bits.
_POSITION_BITS = 33
# A stride of this fraction of a cyclic range gives an even spread for any number of steps.
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2

# Takes a shard id and batches of its messages; yields the output rows as columns.
ShardFunction = Callable[[int, Iterator[pa.RecordBatch]], Iterable[Sequence]]


def store_blocks(
    df: DataFrame, pack_batch: Callable[[pa.RecordBatch], tuple], schema: str
) -> DataFrame:
    """Pack each batch into one row with `pack_batch`, add a unique `block` id and materialize it."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [[value] for value in pack_batch(batch)] for batch in batches if len(batch)
        )

    blocks = map_arrays(df, pack_blocks, schema)
    return store(blocks.withColumn("block", F.monotonically_increasing_id()))


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to each block; it returns the output rows as columns."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (func(block) for batch in batches for block in batch.to_pylist())

    return map_arrays(blocks, process_blocks, schema)


def build_messages(
    block_id: int, splits: np.ndarray, *payloads: tuple[np.ndarray, np.ndarray]
) -> list:
    """Build the columns of a block's messages. Shard `n` gets items `splits[n]:splits[n + 1]`.

    Each payload is a pair of the items' concatenated bytes and their offsets.
    """
    shards = np.flatnonzero(np.diff(splits))
    boundaries = np.append(splits[shards], splits[-1])
    packed = (to_binary_array(data, offsets[boundaries]) for data, offsets in payloads)
    return [shards, np.full(len(shards), block_id), *packed]


def hash_split_points(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return split points that shard sorted 64-bit hashes evenly by their upper 32 bits."""
    return lengths_to_offsets(
        np.bincount(((hashes >> 32) * n_shards >> 32).view(np.int64))
    )


def pad_missing_shards(messages: DataFrame, n_shards: int) -> DataFrame:
    """Add an empty message for every shard, so that no shard is skipped."""
    empty_payloads = [F.lit(b"")] * (len(messages.columns) - 2)
    shards = messages.sparkSession.range(n_shards, numPartitions=1)
    return messages.union(
        shards.select(F.col("id").cast("int"), F.lit(-1), *empty_payloads)
    )


def map_shards(
    messages: DataFrame, n_shards: int, func: ShardFunction, schema: str
) -> DataFrame:
    """Apply `func` once per shard, to all of that shard's messages."""
    n_partitions = min(n_shards, get_shuffle_partitions(messages))
    return _apply_per_shard(
        messages.repartitionById(n_partitions, F.col("shard")), func, schema
    )


def map_shard_replicas(
    messages: DataFrame, n_shards: int, func: ShardFunction
) -> DataFrame:
    """Respond to independent messages, spreading each shard's load over any spare partitions."""
    n_partitions = get_shuffle_partitions(messages)
    replica = F.pmod(F.hash("block"), math.ceil(n_partitions / n_shards))
    partitioned = messages.repartitionById(
        n_partitions, F.col("shard") + n_shards * replica
    )
    return _apply_per_shard(partitioned, func, MESSAGE_SCHEMA)


def map_blocks_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[dict, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block and its response bytes, concatenated in shard order.

    `func` returns the output rows as columns.
    """
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        data, _ = flatten_binary(
            block_responses.sort_by("shard")["payload"].combine_chunks()
        )
        return to_arrow_table(func(block.to_pylist()[0], data), arrow_schema)

    return (
        _group_by_block(blocks)
        .cogroup(_group_by_block(responses))
        .applyInArrow(process_block, spark_schema)
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints; return the bytes and their offsets."""
    max_width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 7))
    values = values.astype(np.uint32 if max_width < 5 else np.uint64)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, 7 * max_width, 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1] + max_width, np.uint8)
    # Bytes written past the end of a short varint are overwritten in a later pass.
    for byte_index in reversed(range(max_width)):
        digits = (values >> 7 * byte_index).astype(np.uint8) & 0x7F
        data[byte_index:][offsets[:-1]] = (
            digits | (widths > byte_index + 1).view(np.uint8) * 0x80
        )
    return data[:-max_width], offsets


def decode_varints(data: np.ndarray | bytes) -> np.ndarray:
    """Decode integers encoded by `encode_varints`."""
    data = np.frombuffer(data, np.uint8)
    has_continuation = data > 0x7F
    starts = np.flatnonzero(np.append(True, ~has_continuation)[:-1])
    values = np.zeros(len(starts), np.int64)
    is_active = np.ones(len(starts), bool)
    byte_index = 0
    while is_active.any():
        octets = data[byte_index:].take(starts, mode="clip") * is_active
        values |= (octets & 0x7F).astype(np.int64) << 7 * byte_index
        is_active = octets > 0x7F
        byte_index = byte_index + 1
    return values


def count_varints(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the varints in each consecutive segment of `data`, given the segment sizes in bytes."""
    return np.diff(np.flatnonzero(data < 0x80).searchsorted(lengths_to_offsets(sizes)))


def pack_varints(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a single binary value that `decode_varints` can read."""
    return encode_varints(values)[0].tobytes()


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block, partitioning round-robin: with so few blocks per task, hashing would skew."""
    n_partitions = get_shuffle_partitions(df)
    stride = next(
        n
        for n in count(round(n_partitions * _INVERSE_GOLDEN_RATIO))
        if math.gcd(n, n_partitions) == 1
    )
    partition = F.shiftright("block", _POSITION_BITS)
    position = F.col("block") % (1 << _POSITION_BITS)
    assigned = df.withColumn(
        "task", ((partition + position * stride) % n_partitions).cast("int")
    )
    return assigned.repartitionById(n_partitions, F.col("task")).groupBy(
        "task", "block"
    )


def _apply_per_shard(
    partitioned: DataFrame, func: ShardFunction, schema: str
) -> DataFrame:
    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for shard, slices in groupby(
            _split_batches_by_shard(batches), key=itemgetter(0)
        ):
            yield from func(shard, map(itemgetter(1), slices))

    return map_arrays(partitioned.sortWithinPartitions("shard"), process_shards, schema)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards, lengths = np.unique(batch["shard"].to_numpy(), return_counts=True)
        for shard, offset, length in zip(
            shards.tolist(), lengths_to_offsets(lengths), lengths
        ):
            yield shard, batch.slice(offset, length)
