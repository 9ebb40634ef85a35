"""Detect and collapse periodic runs (word-level tandem repeats) in text.

Within a run, windows one period apart contain the same words, so they select the same minimizer.
Each scale covers a range of periods using k-mers at least one period long, which recur in a run
only at that distance. Consecutive equal minimizers then seed an exact extension in both directions.
Periods too short for a window are found by comparing the text with itself at each lag.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import make_batch_udf
from gleanery.llm.rows import with_derived_columns
from gleanery.llm.shingles import rolling_hashes, to_utf8
from gleanery.llm.words import WORD_PATTERN, dictionary_encode_words, lengths_to_offsets

MIN_SEEDED_PERIOD = 8

_RESULT_SCHEMA = "runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed binary"
_POSITION_MASK = np.uint64((1 << 32) - 1)
_WORD_WITH_LEADING_SPACE = re.compile(rb"\s*\S+")


class Run(NamedTuple):
    """A span of `length` words beginning at word `start`, in which words `period` apart are equal."""

    start: int
    length: int
    period: int


def collapse_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add each text's `runs`, its `collapsed_text`, and `n_dropped`, the number of words removed.

    A run is maximal, has at least `min_length` words, and spans at least `min_repeats` times its
    smallest period. Runs may overlap; they are sorted by start, then period. Words are indexed from
    0 and compared exactly. A word is dropped, along with its leading whitespace, if it falls after
    the first period of any run that contains it.

    Texts without runs, including null and empty ones, get an empty list and are left unchanged. Each
    row is processed whole and independently, without a shuffle, so duplicate rows and ids are safe.
    """
    if min_repeats < 3:
        raise ValueError("a run must hold its period at least three times")
    collapse = partial(_collapse_batch, min_length, min_repeats)
    return with_derived_columns(
        docs,
        make_batch_udf(lambda: collapse, _RESULT_SCHEMA)(to_utf8("text")),
        lambda result: {
            "runs": result["runs"],
            "n_dropped": result["n_dropped"],
            "collapsed_text": F.coalesce(result["collapsed"].cast("string"), "text"),
        },
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exponent (length / period), the first on ties; null if none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        is_higher = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(is_higher, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and digests of its runs and kept words."""
    lines = F.transform(
        "runs", lambda run: F.format_string("%d,%d,%d\n", *_fields(run))
    )
    kept_words = F.regexp_extract_all(
        F.coalesce("collapsed_text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    collapsed = collapse_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn("best", most_repeated_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(kept_words, " "), 256).alias("collapsed_sha256"),
        "n_dropped",
    )


def find_runs(
    word_ids: np.ndarray, lengths: np.ndarray, min_length: int, min_repeats: int
) -> dict[int, list[Run]]:
    """Find runs in the texts' concatenated word ids, keyed by text index; omit texts with none."""
    # End each text with a unique sentinel, so that no run extends into the next text.
    sentinels = -1 - np.arange(len(lengths))
    words = np.insert(word_ids.astype(np.int64), np.cumsum(lengths), sentinels)
    text_ids = np.repeat(np.arange(len(lengths)), lengths + 1)
    text_offsets = lengths_to_offsets(lengths + 1)

    # Candidates arrive in ascending period order, so each span is first seen with its smallest period.
    period_by_span = {}
    candidates = chain(
        _find_runs_by_lag(words, min_length), _find_runs_by_minimizers(words, text_ids)
    )
    for start, end, period in candidates:
        if end - start >= max(min_length, min_repeats * period):
            period_by_span.setdefault((start, end), period)
    runs = defaultdict(list)
    for (start, end), period in sorted(
        period_by_span.items(), key=lambda run: (run[0][0], run[1])
    ):
        text_id = int(text_ids[start])
        runs[text_id].append(
            Run(start - int(text_offsets[text_id]), end - start, period)
        )
    return dict(runs)


def _fields(run: Column) -> list[Column]:
    return [run[name] for name in Run._fields]


def _collapse_batch(min_length: int, min_repeats: int, texts: pa.Array) -> list[tuple]:
    _, word_ids, lengths = dictionary_encode_words(texts)
    results = [([], 0, None)] * len(texts)
    for text_id, runs in find_runs(word_ids, lengths, min_length, min_repeats).items():
        results[text_id] = (runs, *_remove_repeats(texts[text_id].as_py(), runs))
    return results


def _remove_repeats(text: bytes, runs: Sequence[Run]) -> tuple[int, bytes]:
    stripped = text.rstrip()
    words = np.array(_WORD_WITH_LEADING_SPACE.findall(stripped), object)
    is_dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        is_dropped[start + period : start + length] = True
    return int(is_dropped.sum()), b"".join(words[~is_dropped]) + text[len(stripped) :]


def _find_runs_by_lag(
    words: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    for period in range(1, MIN_SEEDED_PERIOD):
        is_match = words[:-period] == words[period:]
        spans = np.flatnonzero(np.diff(is_match, prepend=False, append=False)).reshape(
            -1, 2
        )
        is_long = spans[:, 1] + period - spans[:, 0] >= min_length
        for start, end in spans[is_long].tolist():
            yield start, end + period, period


def _find_runs_by_minimizers(
    words: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    positions = np.arange(len(words))
    min_period = MIN_SEEDED_PERIOD
    while len(positions) >= 3 * min_period:
        # A window spans 2 * min_period words, the minimum that a run repeats one period later.
        max_period = min_period + min_period // 2
        kmer_hashes = rolling_hashes(words[positions].view(np.uint64), max_period)
        minimizers = _window_minima(kmer_hashes, 2 * min_period - max_period + 1)
        minimizers = minimizers[np.argsort(kmer_hashes[minimizers], kind="stable")]
        repeats = np.flatnonzero(np.diff(kmer_hashes[minimizers]) == 0)
        seeds = positions[minimizers[repeats]]
        next_matches = positions[minimizers[repeats + 1]]
        in_same_text = text_ids[seeds] == text_ids[next_matches]
        seeds, periods = seeds[in_same_text], (next_matches - seeds)[in_same_text]
        in_range = (min_period <= periods) & (periods <= max_period)
        yield from _extend_seeds(words, seeds[in_range], periods[in_range])
        # Prune texts without seeds: a run with a longer period would repeat a minimizer here too.
        positions = positions[np.isin(text_ids[positions], text_ids[seeds])]
        min_period = max_period + 1


def _window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's leftmost minimum, by the upper 32 hash bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    positions = (minima & _POSITION_MASK).view(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def _extend_seeds(
    words: np.ndarray, seeds: np.ndarray, periods: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Extend each seed to the maximal span with its period, skipping seeds already covered."""
    covered_until = (0, 0)
    for period, seed in sorted(zip(periods.tolist(), seeds.tolist())):
        if (period, seed) >= covered_until:
            n_forward = _common_prefix_length(words[seed:], words[seed + period :])
            n_backward = _common_prefix_length(
                words[:seed][::-1], words[: seed + period][::-1]
            )
            covered_until = (period, seed + n_forward)
            yield seed - n_backward, seed + period + n_forward, period


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    length, limit = 0, min(len(left), len(right))
    while length < limit:
        end = min(2 * length + 64, limit)
        is_mismatch = left[length:end] != right[length:end]
        if is_mismatch.any():
            return length + int(is_mismatch.argmax())
        length = end
    return limit
