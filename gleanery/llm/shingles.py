"""64-bit hashes of word shingles (n-grams). Words are split on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_SHIFT = np.uint64(29)


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to the UTF-8 bytes this module expects, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values, by doubling in O(log window_size) passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        mixed = (hashes[:-step] + np.uint64(covered)) * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> _MIX_SHIFT)) * _HASH_MULTIPLIER + hashes[step:]
        covered += step
    return hashes


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a text's shingle hashes in order, after lowercasing ASCII letters.

    A text with fewer than `shingle_words` words forms a single shingle.
    """
    hashes = hash_words(text.lower().split())
    return rolling_hashes(hashes, min(shingle_words, len(hashes)))


def shingle_counts(text: bytes, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct shingle hashes in ascending order, and their counts."""
    return np.unique(shingle_hashes(text, shingle_words), return_counts=True)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a text's distinct shingle hashes in ascending order."""
    return shingle_counts(text, shingle_words)[0]
