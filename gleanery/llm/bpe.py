"""Byte-level BPE encoding and decoding, with long texts encoded in parallel chunks.

Merges never cross a pre-token boundary, and the split pattern has no lookbehind. Overlapping chunks
can therefore be pre-tokenised independently and aligned where their pre-token boundaries coincide.
Encoding the segments between those boundaries gives exactly the same ids as the whole text.
"""

from __future__ import annotations

import unicodedata
from base64 import b64decode
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.chunks import (
    ChunkingConfig,
    build_aligned_chunks,
    encode_boundary,
    boundary_position,
    with_chunked_result,
)
from gleanery.llm.execution import make_batch_udf
from gleanery.llm.rows import let, with_derived_columns
from gleanery.llm.vocabularies import read_vocabulary
from gleanery.sources.tables import create_literal_table

# Matches pre-tokens: English contractions, runs of letters, digits or symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that consumes long whitespace runs in blocks to avoid a regex stack overflow.
_STACK_SAFE_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*+\s+(?!\S)"
)
# The pattern reads at most this many characters beyond a match to decide where it ends.
_LOOKAHEAD = 2


def encode(
    docs: DataFrame, ranks_path: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add `token_ids`: `text` encoded with the merge ranks in a `.tiktoken` file.

    A null or empty text has no ids, and special token strings are encoded as ordinary text. Only
    texts longer than a chunk are shuffled. Each row is encoded independently, regardless of its id.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_vocabulary(ranks_path))
    ids_of = make_batch_udf(partial(_make_encoder, ranks), "array<int>")
    return with_chunked_result(
        docs,
        "token_ids",
        chunking,
        ids_of,
        partial(_encode_chunked_texts, ids_of, chunking),
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`: the concatenated raw bytes of the tokens in `token_ids`.

    The result is binary because a slice of ids may start or end inside a multi-byte character. It
    is null if the array is null, or contains a null or an id that is not in the vocabulary.
    """
    token_by_id = {
        rank: token for token, rank in _parse_ranks(read_vocabulary(ranks_path)).items()
    }
    ordered_tokens = [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)]
    vocabulary_df = create_literal_table(
        encoded_df.sparkSession, [(ordered_tokens,)], "tokens array<binary>"
    )
    # Spark concatenates strings bytewise, so tokens that hold a partial character are safe.
    vocabulary = vocabulary_df.select(F.col("tokens").cast("array<string>")).scalar()

    def concat_tokens(parts: Column) -> Column:
        return F.when(
            F.forall(parts, F.isnotnull), F.array_join(parts, "").cast("binary")
        )

    def build_output_columns(tokens: Column) -> dict[str, Column]:
        parts = F.transform("token_ids", lambda token_id: F.get(tokens, token_id))
        return {"decoded": let(parts, concat_tokens)}

    return with_derived_columns(encoded_df, vocabulary, build_output_columns)


def with_packed_ids(encoded_df: DataFrame) -> DataFrame:
    """Add `packed_ids`: `token_ids` as little-endian 32-bit integers, the format trainers read."""
    pack_udf = make_batch_udf(lambda: _pack_token_ids, "binary")
    return encoded_df.withColumn("packed_ids", pack_udf("token_ids"))


def _encode_chunked_texts(
    ids_of: Callable[[Column], Column], chunking: ChunkingConfig, texts: DataFrame
) -> DataFrame:
    """Encode the segment between each chunk's boundaries and concatenate the ids in text order."""

    def scan_chunk(chunk: Column, chunk_config: ChunkingConfig) -> Column:
        pre_tokenizer_factory = partial(_make_pre_tokenizer, chunk_config)
        return make_batch_udf(pre_tokenizer_factory, "boundaries array<long>")(chunk)

    segment_start = F.coalesce(boundary_position("begin") - F.col("start"), F.lit(0))
    segment_end = F.coalesce(
        boundary_position("end") - F.col("start"), F.length("text")
    )
    segment = F.substring(
        "text",
        (segment_start + 1).cast("int"),
        (segment_end - segment_start).cast("int"),
    )
    return (
        build_aligned_chunks(texts, chunking, scan_chunk, keep_text=True)
        .select("text_no", "start", ids_of(segment).alias("ids"))
        .groupBy("text_no")
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("start", "ids")))["ids"]))
    )


def _make_pre_tokenizer(chunking: ChunkingConfig) -> Callable[[pa.Array], list]:
    pattern = regex.compile(SPLIT_PATTERN)

    def find_boundaries(start: int, text: str) -> dict:
        token_ends = (match.end() for match in pattern.finditer(text))
        overlap_ends = (
            end for end in token_ends if not chunking.overlap < end < chunking.stride
        )
        return {
            "boundaries": [
                encode_boundary(start + end)
                for end in overlap_ends
                if _is_safe_split_point(text, end)
            ]
        }

    return lambda chunks: [find_boundaries(**chunk) for chunk in chunks.to_pylist()]


def _is_safe_split_point(text: str, end: int) -> bool:
    """Return whether the text can safely be split after the pre-token that ends at `end`.

    Whitespace is split differently at the end of a segment than before a word, and the encoder may
    classify characters differently if they are newer than this Python's Unicode tables.
    """
    return (
        end + _LOOKAHEAD <= len(text)
        and not text[end - 1].isspace()
        and "Cn" not in map(unicodedata.category, text[end - 1 : end + 1])
    )


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {b64decode(token): int(rank) for token, _, rank in lines}


def _make_encoder(ranks: Broadcast) -> Callable[[pa.Array], list]:
    merge_ranks = _parse_ranks(ranks.value)
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_STACK_SAFE_PATTERN,
        mergeable_ranks=merge_ranks,
        special_tokens={},
    )
    ids_of = partial(encoding.encode_to_numpy, disallowed_special=())
    return lambda texts: [ids_of(text) for text in texts.to_pylist()]


def _pack_token_ids(lists: pa.Array) -> list[bytes | None]:
    return [
        ids.values.to_numpy().astype("<u4").tobytes() if ids.is_valid else None
        for ids in lists
    ]
