"""Remove duplicate substrings from a corpus using super-k-mer partitioning.

A window's *minimizer* is the minimum hash of the short word n-grams inside it, so identical windows
share a minimizer, and adjacent windows usually do. Consecutive windows with the same minimizer are
shuffled to that minimizer's bucket as one string (a super-k-mer). This shuffles about 3x the text
size, compared with 35x for individual windows. Each bucket then sorts its windows by their words.
See Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting", 2015.

Identical strings are deduplicated before the shuffle. If a bucket is still skewed because its
minimizer is a common phrase, its windows are hash-partitioned individually instead.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gleanery.llm.execution import (
    make_batch_udf,
    map_batches,
    get_shuffle_partitions,
    store_thin,
    stored_result,
    iter_rows,
)
from gleanery.llm.rows import (
    merge_spans,
    spans_or_empty,
    row_key,
    total_span_length,
    join_features,
    with_derived_columns,
)
from gleanery.llm.shingles import rolling_hashes, to_utf8, hash_words

MINIMIZER_WORDS = 5
# Input bytes per bucket. A task holds one bucket at a time, using about 40x this much memory.
BUCKET_BYTES = 2 << 20
# A bucket is overloaded when its size would exceed this multiple of the mean.
OVERLOAD = 3

# Caps the bitmap of overloaded buckets at 16 MB.
_MAX_BUCKETS = 1 << 27
_MAX_WINDOWS_PER_STRING = 256
_DICTIONARY_BYTES = 64 << 10
_DICTIONARY_SAMPLES = 2000
_SAMPLE_CHARACTERS = 1000

# A string's location: its row key, start word index and exclusive end word index.
_Location = tuple[int, int, int, int]
_LOCATION_FORMAT = "<qqii"
# Sentinel for a known duplicate string whose locations have already been reported.
_ALREADY_REPORTED: _Location = (0, 0, 0, 0)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = 35, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add `n_words`, `removed_spans` (word offsets), their total `n_removed`, and `kept_text`.

    A word is removed if it is in a window of `window_words` words that also occurs elsewhere in the
    input, including in the same text. All occurrences are removed. Words are split on ASCII
    whitespace and compared exactly. The remaining text keeps its original spacing.

    A null text has no words and stays null. A text shorter than one window is unchanged. Duplicate
    rows count as separate occurrences, so their windows are removed from every copy.
    """
    if window_words < 1:
        raise ValueError("a window needs a word at least")
    duplicate_spans_df = _repeated_spans(docs, window_words, bucket_bytes)
    annotated_df = join_features(
        docs,
        duplicate_spans_df,
        lambda row: {"removed_spans": spans_or_empty(row["spans"])},
    )
    remove_spans_udf = make_batch_udf(
        lambda: _remove_spans_batch, "n_words long, kept string"
    )
    return with_derived_columns(
        annotated_df,
        remove_spans_udf(
            F.struct(
                to_utf8("text").alias("text"), F.col("removed_spans").alias("spans")
            )
        ),
        lambda result: {
            "n_words": result["n_words"],
            "n_removed": total_span_length(F.col("removed_spans")),
            "kept_text": F.coalesce(result["kept"], "text"),
        },
    )


@dataclass(frozen=True)
class _BucketLayout:
    """Settings for assigning windows to buckets. `overloaded` is a sparse bitmap of 64-bit words."""

    window_words: int
    n_buckets: int
    overloaded: Mapping[int, int] = field(default_factory=dict)

    def is_overloaded(self, bucket: int) -> bool:
        return bool(self.overloaded.get(bucket >> 6, 0) >> (bucket & 63) & 1)


class _DuplicateTracker:
    """Tracks the location of each unique string and collects the locations of duplicates."""

    def __init__(self) -> None:
        self.places: dict = {}
        self.repeated: set[_Location] = set()

    def add(self, key, place: _Location) -> None:
        if key in self.places:
            self.repeated.update((self.places[key], place))
            place = _ALREADY_REPORTED
        self.places[key] = place

    def take_repeated(self) -> set[_Location]:
        duplicates, self.repeated = self.repeated - {_ALREADY_REPORTED}, set()
        return duplicates


@stored_result
def _repeated_spans(docs: DataFrame, window_words: int, bucket_bytes: int) -> DataFrame:
    # Sort so that duplicates share a batch and a retried task emits the same shuffle records.
    texts = docs.select(*row_key(), to_utf8("text").alias("text"))
    sorted_df = texts.sortWithinPartitions("text_hash", "id_hash")

    n_partitions = get_shuffle_partitions(docs)
    total_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = min(
        n_partitions * math.ceil(total_bytes / bucket_bytes / n_partitions),
        _MAX_BUCKETS,
    )
    layout = _BucketLayout(window_words, n_buckets)
    layout = replace(layout, overloaded=_find_overloaded_buckets(sorted_df, layout))

    dictionary = _build_compression_dictionary(docs)
    packed_df = map_batches(
        sorted_df,
        partial(_pack_buckets, layout, dictionary),
        "bucket int, places binary, strings binary",
    )
    bucketed_df = packed_df.repartitionById(
        n_partitions, "bucket"
    ).sortWithinPartitions("bucket")
    schema = "id_hash long, text_hash long, start int, end int"
    return merge_spans(
        map_batches(
            bucketed_df,
            partial(_find_bucket_duplicates, window_words, dictionary),
            schema,
        )
    )


def _find_overloaded_buckets(texts: DataFrame, layout: _BucketLayout) -> dict[int, int]:
    sizes_df = map_batches(
        texts, partial(_measure_bucket_sizes, layout), "bucket int, load long"
    )
    sizes_df = store_thin(sizes_df.groupBy("bucket").agg(F.sum("load").alias("load")))
    mean_size = sizes_df.select(F.avg("load")).first()[0] or 0
    bitmap_df = (
        sizes_df.filter(F.col("load") > OVERLOAD * mean_size)
        .groupBy(F.expr("bucket DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, bucket % 64))"))
    )
    return dict(bitmap_df.collect())


def _build_compression_dictionary(docs: DataFrame) -> bytes:
    """Train a zstd dictionary on a sample so small records compress well. Results are unaffected."""
    prefixes_df = docs.select(to_utf8(F.left("text", F.lit(_SAMPLE_CHARACTERS))))
    samples = [bytes(text) for (text,) in prefixes_df.take(_DICTIONARY_SAMPLES)]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _super_kmers(
    text: bytes, window_words: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield (minimizer, start, end, words) for each run of windows that share a minimizer."""
    words = text.split()
    if len(words) < window_words:
        return
    covered = min(MINIMIZER_WORDS, window_words)
    minimizers = rolling_hashes(hash_words(words), covered)
    max_step = 1
    while covered < window_words:
        step = min(max_step, window_words - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
        max_step = max_step + step
    run_starts = [0, *(1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])).tolist()]
    for minimizer, run_start, run_end in zip(
        minimizers[run_starts].tolist(), run_starts, [*run_starts[1:], len(minimizers)]
    ):
        for start in range(run_start, run_end, _MAX_WINDOWS_PER_STRING):
            end = min(run_end, start + _MAX_WINDOWS_PER_STRING) + window_words - 1
            yield minimizer, start, end, b" ".join(words[start:end])


def _bucket_strings(layout: _BucketLayout, batch: pa.RecordBatch) -> _DuplicateTracker:
    """Return a tracker of the batch's distinct strings, keyed by (bucket, string)."""
    tracker = _DuplicateTracker()
    window_words = layout.window_words
    for id_hash, text_hash, text in iter_rows([batch]):
        for minimizer, start, end, string in _super_kmers(text, window_words):
            tracker.add(
                (minimizer % layout.n_buckets, string), (id_hash, text_hash, start, end)
            )

    overloaded_keys = [
        key
        for key in tracker.places
        if layout.overloaded and layout.is_overloaded(key[0])
    ]
    for string, location in [
        (key[1], tracker.places.pop(key)) for key in overloaded_keys
    ]:
        words = string.split()
        for offset in range(len(words) - window_words + 1):
            window = b" ".join(words[offset : offset + window_words])
            bucket = xxh3_64_intdigest(window) % layout.n_buckets
            tracker.add(
                (bucket, window),
                _slice_location(location, offset, offset + window_words),
            )
    return tracker


def _slice_location(place: _Location, start: int, end: int) -> _Location:
    id_hash, text_hash, offset, _ = place
    return (
        place
        if place == _ALREADY_REPORTED
        else (id_hash, text_hash, offset + start, offset + end)
    )


def _measure_bucket_sizes(
    layout: _BucketLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        sizes = defaultdict(int)
        for bucket, string in _bucket_strings(layout, batch).places:
            sizes[bucket] += len(string)
        yield from sizes.items()


def _pack_buckets(
    layout: _BucketLayout, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield one record per batch and bucket, with packed locations and compressed strings.

    Trailing locations without a corresponding string are known duplicates.
    """
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    for batch in batches:
        tracker = _bucket_strings(layout, batch)
        strings = defaultdict(list)
        locations = defaultdict(list)
        for (bucket, string), location in tracker.places.items():
            strings[bucket].append(string)
            locations[bucket].append(struct.pack(_LOCATION_FORMAT, *location))
        for location in tracker.take_repeated():
            packed = struct.pack(_LOCATION_FORMAT, *location)
            locations[xxh3_64_intdigest(packed) % layout.n_buckets].append(packed)
        for bucket, bucket_locations in locations.items():
            yield bucket, b"".join(bucket_locations), compressor.compress(
                b"\n".join(strings[bucket])
            )


def _find_bucket_duplicates(
    window_words: int, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the locations of duplicate windows per bucket. Only distinct strings stay in memory."""
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    for _, records in groupby(iter_rows(batches), key=itemgetter(0)):
        tracker = _DuplicateTracker()
        for _, packed_locations, packed_strings in records:
            locations = struct.iter_unpack(_LOCATION_FORMAT, packed_locations)
            for string, location in zip(
                decompressor.decompress(packed_strings).splitlines(), locations
            ):
                tracker.add(string, location)
            yield from locations
            if tracker.repeated:
                yield from tracker.take_repeated()
        if tracker.places:
            duplicates = _find_duplicate_windows(tracker.places, window_words)
            yield from (
                location for location in duplicates if location != _ALREADY_REPORTED
            )


def _find_duplicate_windows(
    locations: Mapping[bytes, _Location], length: int
) -> Iterator[_Location]:
    """Find duplicate windows in distinct strings: sort by hash, then verify ties word for word."""
    words = pc.split_pattern(pa.array(list(locations), pa.large_binary()), b" ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    string_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(word_ids)) + length <= string_ends)

    starts = starts[
        _duplicate_mask(rolling_hashes(word_ids.astype(np.uint64), length)[starts])
    ]
    windows = sliding_window_view(word_ids, length)[starts]
    starts = starts[
        _duplicate_mask(windows.view(f"V{windows.itemsize * length}").ravel())
    ]

    string_indices = offsets.searchsorted(starts, "right") - 1
    is_run_start = (np.diff(starts, prepend=-2) > 1) | (
        np.diff(string_indices, prepend=-1) > 0
    )
    relative_starts = starts - offsets[string_indices]
    first_starts = relative_starts[is_run_start]
    last_starts = relative_starts[np.roll(is_run_start, -1)]
    string_locations = list(locations.values())
    for string_index, first, last in zip(
        string_indices[is_run_start].tolist(),
        first_starts.tolist(),
        last_starts.tolist(),
    ):
        yield _slice_location(string_locations[string_index], first, last + length)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    ties = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def _remove_spans_batch(rows: pa.Array) -> list[dict]:
    return [_remove_spans(**row) for row in rows.to_pylist()]


def _remove_spans(text: bytes, spans: list[dict]) -> dict:
    """Return the word count and the text without the spans' words and their trailing whitespace."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return {
        "n_words": len(word_starts) - 1,
        "kept": kept_text.decode() if spans else None,
    }
