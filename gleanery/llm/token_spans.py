"""Token byte spans for byte-level and SentencePiece tokenizers.

Both libraries report spans as character offsets, which are exact only when a token ends on a
character boundary. When several tokens share a character, as partial UTF-8 sequences or byte
fallbacks, the offsets within it are derived from the tokens' decoded byte lengths.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from gleanery.llm.words import (
    flatten_binary,
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
)

_PIECE_SPACE = "▁"
_CROSSES_WORD_BOUNDARY = re.compile(rb"(?s)[^ ] |.\n|\n.|[a-z][,.]")
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenBatch(NamedTuple):
    """Flattened token `ids` and byte `widths` for a batch of texts, delimited by `offsets`."""

    ids: np.ndarray
    widths: np.ndarray
    offsets: np.ndarray

    def take(self, text_indices: np.ndarray) -> TokenBatch:
        """Select texts by index. Indices may repeat."""
        starts = self.offsets[text_indices]
        lengths = self.offsets[text_indices + 1] - starts
        token_indices = expand_ranges(starts, lengths)
        return TokenBatch(
            self.ids[token_indices],
            self.widths[token_indices],
            lengths_to_offsets(lengths),
        )


class SpanTokenizer(ABC):
    """Base class for tokenizers whose tokens decode back to the input text or text fragment.

    `splits_words` is true if words are never merged with a space, newline, comma or period.
    """

    def __init__(self, token_bytes: Sequence[bytes], splits_words: bool):
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.splits_words = splits_words

    def tokens(self, texts: pa.Array) -> TokenBatch:
        """Tokenize UTF-8 texts. A text that doesn't round-trip byte for byte gets no tokens."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        ids, spans, lengths = self._encode(decoded)
        ids = np.fromiter(ids, np.int32)
        character_ends = np.fromiter(map(itemgetter(1), spans), np.int64)

        data, sizes = flatten_binary(self._spellings.take(ids))
        reconstructed = to_binary_array(
            data, lengths_to_offsets(sizes)[lengths_to_offsets(lengths)]
        )
        is_lossless = pc.equal(reconstructed, texts).to_numpy(zero_copy_only=False)
        token_mask = np.repeat(is_lossless, lengths)
        ends = self._byte_ends(
            texts.filter(is_lossless),
            ids[token_mask],
            character_ends[token_mask],
            lengths[is_lossless],
        )
        widths = np.diff(ends, prepend=0).astype(np.uint16)
        return TokenBatch(
            ids[token_mask], widths, lengths_to_offsets(lengths * is_lossless)
        )

    @abstractmethod
    def _encode(self, texts: list[str]) -> tuple[Iterable, Iterable, np.ndarray]:
        """Return the flattened token ids, their character spans and the token count per text."""

    def _byte_ends(
        self,
        texts: pa.Array,
        ids: np.ndarray,
        character_ends: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each token's end byte offset in the concatenated texts."""
        data, text_sizes = flatten_binary(texts)
        character_offsets = np.append(
            np.flatnonzero(~_is_continuation_byte(data)), len(data)
        )
        # Align spans to the end of each text, since only one library counts the leading space.
        text_ends = character_offsets.searchsorted(np.cumsum(text_sizes))
        base_offsets = text_ends - character_ends[np.cumsum(lengths) - 1]
        byte_ends = character_offsets[np.repeat(base_offsets, lengths) + character_ends]

        token_bytes, sizes = flatten_binary(self._spellings.take(ids))
        token_offsets = lengths_to_offsets(sizes)
        unaligned = np.flatnonzero(
            _is_continuation_byte(token_bytes[token_offsets[1:-1]])
        )
        aligned = np.delete(np.arange(len(ids)), unaligned)
        next_aligned = aligned[aligned.searchsorted(unaligned)]
        byte_ends[unaligned] = byte_ends[next_aligned] - (
            token_offsets[next_aligned + 1] - token_offsets[unaligned + 1]
        )
        return byte_ends


class ByteLevelTokenizer(SpanTokenizer):
    """Byte-level tokenizer loaded from JSON. Special token strings are treated as plain text."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        if not isinstance(tokenizer.decoder, tokenizers.decoders.ByteLevel):
            raise ValueError("the first tokenizer must be a byte-level one")
        tokenizer.encode_special_tokens = True
        tokenizer.post_processor = None
        tokenizer.no_truncation()
        tokenizer.no_padding()

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        to_latin = dict(enumerate(non_printable, start=0x100))
        entries = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        super().__init__(
            [
                (entry or "").translate(to_latin).encode("latin-1", "replace")
                for entry in entries
            ],
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            ),
        )

    def _encode(self, texts: list[str]) -> tuple[Iterable, Iterable, np.ndarray]:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return encoding.ids, encoding.offsets, lengths


class PieceTokenizer(SpanTokenizer):
    """SentencePiece tokenizer. The model adds its own leading space (dummy prefix) to each text."""

    def __init__(self, definition: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=definition
        )
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(piece_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        super().__init__(
            token_bytes, not any(map(_CROSSES_WORD_BOUNDARY.search, token_bytes))
        )

    def _encode(self, texts: list[str]) -> tuple[Iterable, Iterable, np.ndarray]:
        # If a text has no leading space, prepend a newline so the dummy prefix can't merge with it.
        inputs = [text[1:] if text[0] == " " else f"\n{text}" for text in texts]
        mappings = self._model.encode_as_offset_mapping(inputs, num_threads=1)
        for text, mapping in zip(texts, mappings):
            if text[0] != " ":
                del mapping["ids"][:2], mapping["offsets"][:2]
        ids, spans = ([*map(itemgetter(name), mappings)] for name in ("ids", "offsets"))
        return chain(*ids), chain(*spans), np.fromiter(map(len, ids), np.int64)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
