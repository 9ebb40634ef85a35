"""A bounded cache of tokenized words, stored in flat arrays rather than Python objects."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.shingles import hash_words
from gleanery.llm.token_spans import SpanTokenizer, TokenBatch
from gleanery.llm.words import flatten_binary, to_binary_array

# Limit on cached word bytes. Including tokens, memory use is about seven times this.
REMEMBERED_BYTES = 16 << 20
SLOTS = 1 << 23

_WORDS_PER_CALL = 1 << 10


class TokenCache:
    """Direct-mapped cache that encodes a word only on a miss and is cleared when full."""

    def __init__(self, tokenizers: Sequence[SpanTokenizer]):
        self._tokenizers = tokenizers
        self._forget()

    def tokens(self, distinct_words: pa.Array) -> list[TokenBatch]:
        """Return one batch of tokens per tokenizer for the given words."""
        if len(self._spellings) > REMEMBERED_BYTES:
            self._forget()
        slots = hash_words(distinct_words.to_numpy(zero_copy_only=False)) % SLOTS
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words(entries), distinct_words).to_numpy(
            zero_copy_only=False
        )
        entries[is_miss] = len(self._offsets) - 1 + np.arange(is_miss.sum())
        self._entries[slots] = entries
        uncached = distinct_words.filter(is_miss)
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            self._add(uncached.slice(start, _WORDS_PER_CALL))
        return [
            TokenBatch(*map(np.asarray, cached)).take(entries) for cached in self._known
        ]

    def _words(self, entries: np.ndarray) -> pa.Array:
        return to_binary_array(
            np.asarray(self._spellings), np.asarray(self._offsets)
        ).take(entries)

    def _add(self, words: pa.Array) -> None:
        data, sizes = flatten_binary(words)
        self._offsets.frombytes((len(self._spellings) + np.cumsum(sizes)).tobytes())
        self._spellings.frombytes(data.tobytes())
        for cached, tokenizer in zip(self._known, self._tokenizers):
            batch = tokenizer.tokens(words)
            cached.offsets.frombytes(
                (len(cached.ids) + batch.offsets[1:]).astype(np.int32).tobytes()
            )
            cached.ids.frombytes(batch.ids.tobytes())
            cached.widths.frombytes(batch.widths.tobytes())

    def _forget(self) -> None:
        """Reset the cache so that every slot points to entry 0, the empty word."""
        self._entries = np.zeros(SLOTS, np.int32)
        self._spellings, self._offsets = array("B"), array("q", [0, 0])
        self._known = [
            TokenBatch(array("i"), array("H"), array("i", [0, 0]))
            for _ in self._tokenizers
        ]
