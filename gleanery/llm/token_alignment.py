"""Align the tokens of two tokenizers by byte offset and score the links across a corpus.

An alignment consists of two lists of token ids and a `steps` string with one character per *link*,
a pair of tokens whose byte ranges overlap. The character indicates which token ends there: `a`,
`b`, or `=` for both, which ends a *group*. For example, `ab=` aligns "un|likely" with "unlike|ly".
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.execution import (
    make_batch_udf,
    map_arrays,
    cache_per_worker,
    broadcast_value,
    store,
    store_thin,
)
from gleanery.llm.rows import unpack_with_results, with_derived_columns
from gleanery.llm.shingles import to_utf8
from gleanery.llm.token_memo import TokenCache
from gleanery.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from gleanery.llm.vocabularies import read_vocabulary
from gleanery.llm.words import (
    merge_counts,
    flatten_binary,
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    segment_sums,
)
from gleanery.operators.joins import lookup

A_ENDS, B_ENDS, BOTH_END = b"ab="
# The most frequent pairs are broadcast, at 17 bytes each; the rest are joined.
MAX_BROADCAST_PAIRS = 1 << 21

_ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "steps")
_SCORE_COLUMNS = ("n_best", "count_sum")
_SPACE, _LINE_FEED, _COMMA, _FULL_STOP = b" \n,."
# Every UTF-8 whitespace character starts with one of these bytes.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Intermediate arrays are dozens of times larger than the input text and should fit in CPU cache.
_SLICE_BYTES = 1 << 18
_PAIRS_PER_FLUSH = 1 << 21


def align_tokens(
    docs: DataFrame, byte_level_path: str, piece_model_path: str
) -> DataFrame:
    """Add `a_ids` (byte-level tokenizer), `b_ids` (SentencePiece) and their alignment `steps`.

    Both tokenizers encode the full text with a leading space and no special tokens. A text gets no
    tokens or steps if it is null, empty, or does not round-trip byte for byte through both. Rows
    are aligned independently, without a shuffle. If both tokenizers split on word boundaries, each
    worker caches the token spans of up to about 1.5 million words (roughly 150 MB).
    """
    vocabularies = read_vocabulary(byte_level_path), read_vocabulary(piece_model_path)
    get_aligner = cache_per_worker(docs.sparkSession, partial(_Aligner, *vocabularies))
    schema = "a_ids array<int>, b_ids array<int>, steps string"
    align_udf = make_batch_udf(get_aligner, schema, _SLICE_BYTES)
    return with_derived_columns(
        docs,
        align_udf(to_utf8("text")),
        lambda alignment: {name: alignment[name] for name in _ALIGNMENT_COLUMNS},
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the rows that link each (`a_id`, `b_id`) pair as `n_docs`, including duplicate rows.

    `is_best` flags the pair with the highest count for each `a_id`; all tied pairs are flagged.
    """
    counts_df = (
        map_arrays(
            aligned_df.select(*_ALIGNMENT_COLUMNS),
            _count_pairs,
            "pair long, n_docs long",
        )
        .groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .selectExpr(
            "int(pair >> 32) AS a_id", "int(pair & 2147483647) AS b_id", "n_docs"
        )
    )
    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", F.col("n_docs") == max_count)


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score each row's links using the corpus-wide counts from `count_links`.

    Adds `n_best` (the number of links flagged `is_best`), `count_sum` (the sum of `n_docs` over all
    links) and `groups` (the ids formatted by group, e.g. `a1,a2|b1;a3|b2,b3`). A row without tokens
    gets zeros and an empty string. All input columns are materialized, so drop the text first.
    """
    packed_df = store(
        aligned_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")
        )
    )
    alignment_cols = [F.col("row")[name].alias(name) for name in _ALIGNMENT_COLUMNS]
    counts_df = store_thin(count_links(packed_df.select(*alignment_cols))).selectExpr(
        "bigint(a_id) << 32 | b_id AS pair", "n_docs", "is_best"
    )
    min_count = _min_broadcast_count(counts_df, max_broadcast_pairs)
    frequent_table = counts_df.where(F.col("n_docs") >= min_count).toArrow()
    frequent_pairs, n_docs, is_best = (
        column.to_numpy() for column in frequent_table.columns
    )
    get_broadcast = broadcast_value(
        aligned_df.sparkSession, (pd.Index(frequent_pairs), n_docs, is_best)
    )

    schema = "n_best long, count_sum long, groups string"
    score_udf = make_batch_udf(
        lambda: partial(_score_batch, _GroupFormatter(), *get_broadcast()),
        schema,
        _SLICE_BYTES,
    )
    scored_df = packed_df.withColumn("common", score_udf(F.struct(*alignment_cols)))
    scores = {name: F.col("common")[name] for name in _SCORE_COLUMNS}
    if min_count > 1:
        rare_scores_df = _score_rare_links(
            packed_df.select("row_no", *alignment_cols), counts_df, get_broadcast
        )
        scored_df = scored_df.join(rare_scores_df.hint("merge"), "row_no", "left")
        scores = {name: score + F.zeroifnull(name) for name, score in scores.items()}
    return unpack_with_results(scored_df, {**scores, "groups": F.col("common.groups")})


def group_count(steps: Column | str) -> Column:
    """Return the number of groups in an alignment."""
    return F.octet_length(steps) - F.octet_length(
        F.replace(steps, F.lit(chr(BOTH_END)))
    )


class _Aligner:
    """Aligns batches of texts, using a bounded cache of per-word tokens."""

    def __init__(self, byte_level_model: bytes, piece_model: bytes):
        self._tokenizers = ByteLevelTokenizer(byte_level_model), PieceTokenizer(
            piece_model
        )
        self._memo = TokenCache(self._tokenizers)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, n_words = self._words(texts)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        tokenizations = self._memo.tokens(encoded.dictionary)
        is_invalid_word = np.logical_or(
            *(np.diff(tokens.offsets) == 0 for tokens in tokenizations)
        )
        is_valid_text = segment_sums(is_invalid_word[word_ids], n_words) == 0
        word_offsets = lengths_to_offsets(n_words * is_valid_text)
        a, b = (
            tokens.take(word_ids[np.repeat(is_valid_text, n_words)])
            for tokens in tokenizations
        )

        a_boundaries = lengths_to_offsets(a.widths)
        b_boundaries = lengths_to_offsets(b.widths)
        end_flags = np.zeros(a_boundaries[-1] + 1, np.uint8)
        end_flags[a_boundaries[1:]] = 1
        end_flags[b_boundaries[1:]] += 2
        boundaries = np.flatnonzero(end_flags > 0)
        step_codes = np.array([0, A_ENDS, B_ENDS, BOTH_END], np.uint8)[
            end_flags[boundaries]
        ]
        steps = to_binary_array(
            step_codes,
            boundaries.searchsorted(a_boundaries[a.offsets[word_offsets]], "right"),
        )
        ids = (
            pa.ListArray.from_arrays(tokens.offsets[word_offsets], tokens.ids)
            for tokens in (a, b)
        )
        return pa.StructArray.from_arrays(
            [*ids, steps.cast(pa.string())], _ALIGNMENT_COLUMNS
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prepend a space to each text and split it where both tokenizers always end a word."""
        data, sizes = flatten_binary(texts)
        data = np.insert(data, lengths_to_offsets(sizes)[:-1][sizes > 0], _SPACE)
        text_offsets = lengths_to_offsets(sizes + (sizes > 0))
        is_boundary = np.zeros(len(data) + 1, bool)
        if all(tokenizer.splits_words for tokenizer in self._tokenizers):
            spaces = 1 + np.flatnonzero(data[1:-1] == _SPACE)
            is_boundary[spaces] = (data[spaces - 1] != _SPACE) & ~_IS_SPACE_LEAD_BYTE[
                data[spaces + 1]
            ]
            line_ends = np.flatnonzero(data == _LINE_FEED)
            is_boundary[line_ends] = (data[line_ends - 1] > _SPACE) & (
                data[line_ends - 1] < 0x80
            )
            punctuation = np.flatnonzero((data == _COMMA) | (data == _FULL_STOP))
            is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
                data[punctuation - 1] <= ord("z")
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.diff(
            boundaries.searchsorted(text_offsets)
        )


def _encode_link_pairs(alignments: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's token ids packed into one int64, and the link count of each row."""
    steps, n_links = flatten_binary(alignments.field("steps"))
    a_ids = (
        alignments.field("a_ids")
        .flatten()
        .to_numpy()[lengths_to_offsets(steps != B_ENDS)[:-1]]
    )
    b_ids = (
        alignments.field("b_ids")
        .flatten()
        .to_numpy()[lengths_to_offsets(steps != A_ENDS)[:-1]]
    )
    return a_ids.astype(np.int64) << 32 | b_ids, n_links


def _count_pairs_by_row(
    alignments: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct linked pairs, with their row indices and link counts."""
    pairs, n_links = _encode_link_pairs(alignments)
    offsets = lengths_to_offsets(n_links)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        pairs[start:end].sort()
    is_run_start = np.diff(pairs, prepend=-1, append=-1) != 0
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    row_indices = np.repeat(
        np.arange(len(n_links)), np.diff(run_starts.searchsorted(offsets))
    )
    return pairs[run_starts[:-1]], row_indices, np.diff(run_starts)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    counts = empty_counts = pa.array([], pa.int64()), np.zeros(0, np.int64)
    for batch in batches:
        pairs, _, _ = _count_pairs_by_row(batch.to_struct_array())
        counts = merge_counts(counts, (pa.array(pairs), np.ones_like(pairs)))
        if len(counts[0]) > _PAIRS_PER_FLUSH:
            yield counts
            counts = empty_counts
    yield counts


def _min_broadcast_count(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most `max_pairs` pairs."""
    histogram = sorted(
        counts_df.groupBy(F.length(F.bin("n_docs"))).count().collect(), reverse=True
    )
    running_totals = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            1 << bits
            for (bits, _), total in zip(histogram, running_totals)
            if total > max_pairs
        ),
        1,
    )


def _score_batch(
    lister: _GroupFormatter,
    known: pd.Index,
    n_docs: np.ndarray,
    is_best: np.ndarray,
    alignments: pa.StructArray,
) -> pa.StructArray:
    pairs, n_links = _encode_link_pairs(alignments)
    indices = known.get_indexer(pairs)
    indices, n_matched = indices[indices >= 0], segment_sums(indices >= 0, n_links)
    sums = [segment_sums(values[indices], n_matched) for values in (is_best, n_docs)]
    return pa.StructArray.from_arrays(
        [*sums, lister(alignments)], [*_SCORE_COLUMNS, "groups"]
    )


def _score_rare_links(
    aligned_df: DataFrame, counts_df: DataFrame, get_broadcast: Callable[[], tuple]
) -> DataFrame:
    """Sum each row's scores for the pairs that were not broadcast. None of them is a hot key."""

    def extract_rare_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        frequent_pairs = get_broadcast()[0]
        for batch in batches:
            pairs, row_indices, n_links = _count_pairs_by_row(batch.to_struct_array())
            is_rare = frequent_pairs.get_indexer(pairs) < 0
            yield batch["row_no"].take(row_indices[is_rare]), pairs[is_rare], n_links[
                is_rare
            ]

    links_df = map_arrays(
        aligned_df, extract_rare_links, "row_no long, pair long, n_links long"
    )
    return store_thin(
        lookup(links_df, counts_df, "pair")
        .groupBy("row_no")
        .agg(
            F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
            F.expr("sum(n_links * n_docs) AS count_sum"),
        )
    )


class _GroupFormatter:
    """Formats groups as strings. Each id takes eight bytes: digits, NUL padding and a separator."""

    def __init__(self) -> None:
        self._digits = np.zeros(0, np.uint64)

    def __call__(self, alignments: pa.StructArray) -> pa.Array:
        steps, n_links = flatten_binary(alignments.field("steps"))
        a_ids, b_ids = (
            alignments.field(name).flatten().to_numpy()
            for name in _ALIGNMENT_COLUMNS[:2]
        )
        a_sizes, b_sizes = (
            np.diff(
                np.flatnonzero(steps[steps != excluded_step] == BOTH_END), prepend=-1
            )
            for excluded_step in (B_ENDS, A_ENDS)
        )
        group_offsets = lengths_to_offsets(a_sizes + b_sizes)
        ids = np.empty(group_offsets[-1], np.int32)
        ids[expand_ranges(group_offsets[:-1], a_sizes)] = a_ids
        ids[expand_ranges(group_offsets[:-1] + a_sizes, b_sizes)] = b_ids

        if (max_id := int(ids.max(initial=0))) >= len(self._digits):
            self._digits = np.arange(2 * max_id + 1).astype("S8").view(np.uint64)
        formatted_ids = self._digits.take(ids)
        separators = formatted_ids.view(np.uint8)[7::8]
        separators[:] = ord(",")
        separators[group_offsets[:-1] + a_sizes - 1] = ord("|")
        separators[group_offsets[1:] - 1] = ord(";")
        rows = np.split(
            formatted_ids,
            group_offsets[np.cumsum(segment_sums(steps == BOTH_END, n_links))],
        )[:-1]
        return pa.array(
            [row.tobytes().translate(None, b"\0")[:-1] for row in rows], pa.string()
        )
