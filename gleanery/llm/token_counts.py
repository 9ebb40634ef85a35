"""Exact token counts, with very large documents counted in overlapping chunks.

Each chunk is encoded with offsets. A boundary is stable when it starts a pre-token (merges never
cross one), is far enough from the chunk edges to be unaffected by a split word, accent or special
token, and has the same surrounding tokens in both adjacent chunks. Chunk counts are combined at
stable boundaries, and the overlap is widened where none is found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.chunks import (
    ChunkingConfig,
    ChunkScanner,
    build_aligned_chunks,
    encode_boundary,
    with_chunked_result,
)
from gleanery.llm.execution import make_batch_udf
from gleanery.llm.vocabularies import read_vocabulary

# A task clears its cache of per-word token counts once it exceeds this many entries.
MAX_CACHED_WORDS = 600_000

# A split can change the pre-token it falls in and, through a combining accent, the adjacent one.
_UNSTABLE_PRE_TOKENS = 2
_CONTEXT_TOKENS = 2
_WORDS_PER_CALL = 512
_SPACING_SAMPLE = "It's  a test,\n\tof 12 spaced-out w\u00f6rds . \r\n End "


class _Encoding(NamedTuple):
    ids: np.ndarray
    # Indices of the tokens that start a pre-token, and their character offsets.
    openers: np.ndarray
    offsets: np.ndarray


class _JsonTokenizer:
    """Wrapper for a Hugging Face tokenizers `.json` file."""

    def __init__(self, content: bytes):
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )

    def ids(self, text: str) -> list[int]:
        return self._encode(text).ids

    def count_words(self, words: list[str]) -> list[int]:
        starts = [start for start, _ in self._encode(" ".join(words)).offsets]
        word_indices = np.cumsum([len(word) + 1 for word in words]).searchsorted(
            starts, "right"
        )
        return np.bincount(word_indices, minlength=len(words)).tolist()

    def with_offsets(self, text: str) -> _Encoding:
        encoded = self._encode(text)
        starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
        start_indices = 1 + np.flatnonzero(
            (np.diff(encoded.word_ids) != 0) & (starts[1:] >= ends[:-1])
        )
        return _Encoding(
            np.array(encoded.ids, np.int32), start_indices, starts[start_indices]
        )


class _PieceTokenizer:
    """Wrapper for a SentencePiece `.model` file whose pieces don't cross word boundaries."""

    longest_special = 0

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def ids(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def count_words(self, words: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(words, num_threads=1)]

    def with_offsets(self, text: str) -> _Encoding:
        encoded = self._processor.encode(text, return_type="offset_mapping")
        word_starts = [
            (index, start)
            for index, (start, end) in enumerate(encoded["offsets"])
            if 0 < start < end and text[start] == " " and not text[start - 1].isspace()
        ]
        start_indices, offsets = np.array(word_starts, np.int64).reshape(-1, 2).T
        return _Encoding(np.array(encoded["ids"], np.int32), start_indices, offsets)


class _WordCachingTokenizer:
    """Token counter that caches per-word counts, for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: _JsonTokenizer | _PieceTokenizer):
        self._tokenizer = tokenizer
        self._costs: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        token_counts = self._costs_of(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        cumulative_counts = np.append(
            0, np.cumsum(token_counts[encoded.indices.to_numpy()])
        )
        return np.diff(cumulative_counts[words.offsets.to_numpy()])

    def _costs_of(self, words: list[str]) -> np.ndarray:
        if len(self._costs) > MAX_CACHED_WORDS:
            self._costs.clear()
        uncached = [word for word in words if word not in self._costs]
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            batch = uncached[start : start + _WORDS_PER_CALL]
            self._costs.update(zip(batch, self._tokenizer.count_words(batch)))
        return np.fromiter(map(self._costs.get, words), np.int64, len(words))


_TokenizerLoader = Callable[[], _JsonTokenizer | _PieceTokenizer]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunking: ChunkingConfig = ChunkingConfig(),
    drops_spaces: bool = False,
) -> DataFrame:
    """Add `n_tokens`, the token count of `text` using a `.json` or `.model` tokenizer file.

    No special tokens are added, and nothing is truncated or padded. Null or empty text has zero
    tokens. Rows are counted independently, regardless of their ids.

    Set `drops_spaces` for a tokenizer that splits on whitespace and discards it. A word's token
    count is then independent of context, so each task caches it. Raises ValueError if a check on
    sample text shows that the tokenizer is sensitive to whitespace.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    tokenizer_cls = (
        _PieceTokenizer if str(tokenizer_path).endswith(".model") else _JsonTokenizer
    )

    def load() -> _JsonTokenizer | _PieceTokenizer:
        return tokenizer_cls(tokenizer_broadcast.value)

    if drops_spaces and not _ignores_whitespace(load):
        raise ValueError(f"the tokens of {tokenizer_path} depend on white space")

    def scan(chunk: Column, config: ChunkingConfig) -> Column:
        schema = "boundaries array<long>, tokens_before array<long>, n_tokens long"
        return make_batch_udf(
            partial(_make_chunk_scanner, load, drops_spaces, config), schema
        )(chunk)

    count_udf = make_batch_udf(partial(_make_token_counter, load, drops_spaces), "long")
    return with_chunked_result(
        docs,
        "n_tokens",
        chunking,
        count_udf,
        partial(_sum_chunk_counts, scan, chunking),
    )


def _sum_chunk_counts(
    scan: ChunkScanner, chunking: ChunkingConfig, texts: DataFrame
) -> DataFrame:
    """For each text, sum the token counts between its chunks' aligned boundaries."""
    tokens_before = F.map_from_arrays("scan.boundaries", "scan.tokens_before")
    start_token = F.coalesce(tokens_before[F.col("begin")], F.lit(0))
    end_token = F.coalesce(tokens_before[F.col("end")], "scan.n_tokens")
    chunks = build_aligned_chunks(texts, chunking, scan, keep_text=False)
    return chunks.groupBy("text_no").agg(F.sum(end_token - start_token))


def _make_chunk_scanner(
    load: _TokenizerLoader, drops_spaces: bool, chunking: ChunkingConfig
) -> Callable[[pa.Array], list]:
    tokenizer = load()
    caching_tokenizer = _WordCachingTokenizer(tokenizer)

    def scan(start: int, text: str) -> dict:
        inner_start, inner_end = (
            _find_interior_span(text, chunking) if drops_spaces else (0, 0)
        )
        n_inner = int(
            caching_tokenizer.count(pa.array([text[inner_start:inner_end]]))[0]
        )
        ids, start_indices, offsets = tokenizer.with_offsets(
            text[:inner_start] + text[inner_end:]
        )
        offsets = np.where(
            offsets < inner_start, offsets, offsets + inner_end - inner_start
        )

        margin = tokenizer.longest_special
        candidates = np.flatnonzero(
            (margin <= offsets) & (offsets <= len(text) - margin)
        )
        candidates = candidates[_UNSTABLE_PRE_TOKENS:-_UNSTABLE_PRE_TOKENS]
        boundaries = {}
        for index, offset in zip(
            start_indices[candidates].tolist(), offsets[candidates].tolist()
        ):
            if not chunking.overlap < offset < chunking.stride:
                context_hash = crc32(
                    ids[index - _CONTEXT_TOKENS : index + _CONTEXT_TOKENS]
                )
                boundaries[encode_boundary(start + offset, context_hash)] = (
                    index + n_inner * (offset >= inner_end)
                )
        total = len(ids) + n_inner
        return {
            "boundaries": [*boundaries],
            "tokens_before": [*boundaries.values()],
            "n_tokens": total,
        }

    return lambda chunks: [scan(**chunk) for chunk in chunks.to_pylist()]


def _find_interior_span(text: str, chunking: ChunkingConfig) -> tuple[int, int]:
    """Return the space-delimited span that is far enough from both overlaps to need no offsets."""
    bounds = 2 * chunking.overlap, chunking.stride - chunking.overlap
    start = text.find(" ", *bounds)
    return (start, text.rfind(" ", *bounds)) if start >= 0 else (0, 0)


def _make_token_counter(
    load: _TokenizerLoader, drops_spaces: bool
) -> Callable[[pa.Array], list]:
    tokenizer = load()
    if drops_spaces:
        return _WordCachingTokenizer(tokenizer).count
    return lambda texts: [len(tokenizer.ids(text)) for text in texts.to_pylist()]


def _ignores_whitespace(load: _TokenizerLoader) -> bool:
    tokenizer = load()
    per_word_ids = [
        token for word in _SPACING_SAMPLE.split() for token in tokenizer.ids(word)
    ]
    return tokenizer.ids(_SPACING_SAMPLE) == per_word_ids
