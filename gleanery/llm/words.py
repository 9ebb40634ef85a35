"""Dictionary-encode batches of text as word indices, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of characters other than ASCII whitespace (space, tab and line breaks).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class EncodedWords(NamedTuple):
    """The `distinct` words, flattened indices into them (`numbers`) and per-text `lengths`."""

    distinct: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts into words and dictionary-encode them in order of first appearance."""
    split_texts = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    words = split_texts.flatten().view(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    lengths = segment_sums(is_word, split_texts.value_lengths().to_numpy())
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer values over consecutive segments, which may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def merge_counts(
    *partial_counts: tuple[pa.Array, np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Merge (values, counts) pairs into distinct values and their total counts."""
    values, counts = zip(*partial_counts)
    encoded = pa.concat_arrays(values).dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, sums


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the length of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
