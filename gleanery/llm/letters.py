"""Vectorized script detection, word tokenization and character n-gram hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3347F)],
}
# Script id 0 is for non-word characters; the last id is for letters outside the ranges above.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
N_GRAM_BITS = 16

_N_CODE_POINTS = 0x33480 + 1
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class Words(NamedTuple):
    """The words in a batch of texts. A word is a run of letters and marks in a single script."""

    text_nos: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    # Hashed 1-grams, 2-grams and 3-grams for each character, concatenated across all words.
    n_grams: list[np.ndarray]


class Alphabet:
    """Lookup tables (about 1 MB) mapping each code point to its script and lowercase form."""

    def __init__(self) -> None:
        characters = [chr(code_point) for code_point in range(_N_CODE_POINTS)]
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self._scripts = np.where(categories == "L", N_SCRIPTS - 1, 0).astype(np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in ranges:
                self._scripts[first : last + 1] = script_id
        self._scripts[(categories != "L") & (categories != "M")] = 0
        lowercase = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self._folded = lowercase * (self._scripts > 0)

    def words(self, texts: Sequence[str]) -> Words:
        """Tokenize texts into words; `starts` holds character offsets within each word's text."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        scripts = self._scripts.take(code_points, mode="clip")
        folded = self._folded.take(code_points, mode="clip")
        boundaries = 1 + np.flatnonzero(scripts[1:] != scripts[:-1])
        is_word_start = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word_start]
        ends = boundaries[1:][is_word_start]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_ids = text_starts.searchsorted(starts, "right") - 1

        in_word = scripts[1:-1] > 0
        hashes = np.uint32(0)
        n_grams = []
        for shifted_chars, multiplier in zip(
            (folded[1:-1], folded[:-2], folded[2:]), _HASH_MULTIPLIERS
        ):
            hashes = (hashes + shifted_chars[in_word]) * multiplier
            n_grams.append((hashes >> np.uint32(32 - N_GRAM_BITS)).astype(np.uint16))
        return Words(
            text_ids,
            starts - text_starts[text_ids],
            ends - starts,
            scripts[starts],
            n_grams,
        )
