"""One shard of an n-gram trie, with Elias-Fano encoded levels.

Level k has a node for each distinct prefix of k + 1 words. Its `words` sequence stores each node's
last word id plus the final value of the preceding sibling group, so the whole level is increasing
and a child can be found by a successor search relative to its context. Its `pointers` sequence
stores the offset of each parent node's first child. See Pibiri and Venturini, "Efficient data
structures for massive n-gram datasets", SIGIR 2017.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gleanery.llm.elias_fano import EliasFano, encode
from gleanery.llm.words import lengths_to_offsets

# Weights are quantized to one byte, as their negative log10 in steps of this size.
WEIGHT_STEP = 1 / 16
_CODE_OF_ZERO, _CODE_OF_ONE = 255, 0
WEIGHTS = np.append(10 ** (-WEIGHT_STEP * np.arange(_CODE_OF_ZERO)), 0.0)


class BoundaryContext(NamedTuple):
    """The first or last context of a level, whose n-grams may continue in an adjacent shard."""

    context: list[int]
    node: int
    total: int
    n_followers: int
    first_follower: int
    last_follower: int


def distinct_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted row order, and each row's dense rank."""
    n_rows = columns.shape[1]
    indices = order = np.arange(n_rows)
    # Sorting plain integers is fastest. Packing the index into the low bits keeps each pass stable.
    index_bits = n_rows.bit_length()
    for digits in _digits(columns, 63 - index_bits):
        order = order[
            np.sort(digits[order] << index_bits | indices) & ((1 << index_bits) - 1)
        ]
    sorted_columns = columns.take(order, axis=1)
    is_new = np.ones(n_rows, bool)
    is_new[1:] = (sorted_columns[:, 1:] != sorted_columns[:, :-1]).any(axis=0)
    ranks = np.empty(n_rows, np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return order[is_new], ranks


def build_levels(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[pa.Table, list[BoundaryContext]]:
    """Build the trie levels (one row each) and boundary contexts from sorted, distinct n-grams.

    `ngrams[k]` holds the k-th word id of every n-gram.
    """
    cum_counts = lengths_to_offsets(counts)
    levels = []
    boundaries = []
    parent_offsets = np.array([0, len(counts)])
    for depth, (column, node_offsets) in enumerate(zip(ngrams, _node_offsets(ngrams))):
        pointers = node_offsets.searchsorted(parent_offsets)
        word_ids = column[node_offsets[:-1]]
        bases = lengths_to_offsets(np.append(0, word_ids + 1)[pointers[1:]])[:-1]
        words = np.append(0, np.repeat(bases, np.diff(pointers)) + word_ids + 1)
        levels.append(
            {"words": encode(words), "pointers": encode(pointers), "reached": None}
        )
        for node in (
            sorted({0, len(parent_offsets) - 2}) if depth and len(counts) else ()
        ):
            start, end = parent_offsets[node : node + 2]
            followers = word_ids[pointers[node] : pointers[node + 1]]
            stats = (
                cum_counts[end] - cum_counts[start],
                len(followers),
                followers[0],
                followers[-1],
            )
            boundaries.append(
                BoundaryContext(ngrams[:depth, start].tolist(), node, *map(int, stats))
            )
        parent_offsets = node_offsets
    levels[-1]["reached"] = encode(cum_counts)
    return pa.Table.from_pylist(levels), boundaries


def compute_smoothed_weights(
    levels: pa.Table, boundaries: Iterable[BoundaryContext], discount: float
) -> pa.Table:
    """Compute discounted probabilities and context backoff weights for each level but the first.

    `boundaries` must carry totals aggregated across all shards.
    """
    counts = np.diff(_read_sequence(levels, "reached", -1).unpack())
    weights = []
    for depth in range(len(levels) - 1, 0, -1):
        pointers = _read_sequence(levels, "pointers", depth).unpack()
        totals = np.diff(lengths_to_offsets(counts)[pointers])
        n_followers = np.diff(pointers)
        for boundary in boundaries:
            if len(boundary.context) == depth:
                totals[boundary.node], n_followers[boundary.node] = (
                    boundary.total,
                    boundary.n_followers,
                )
        probs = (counts - discount) / np.repeat(totals, np.diff(pointers))
        backoffs = discount * n_followers / totals
        weights.append(
            {
                "shares": _quantize_weights(probs),
                "backoffs": _quantize_weights(backoffs),
            }
        )
        counts = totals
    return pa.Table.from_pylist(weights[::-1])


class Trie:
    """A zero-copy view of a shard's memory-mapped levels and weights."""

    def __init__(self, levels: pa.Table, weights: pa.Table):
        self._words, self._pointers = (
            [_read_sequence(levels, name, depth) for depth in range(len(levels))]
            for name in ("words", "pointers")
        )
        self._shares, self._backoffs = (
            [np.frombuffer(codes.as_buffer(), np.uint8) for codes in weights[name]]
            for name in ("shares", "backoffs")
        )

    def weight_codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return two indices into `WEIGHTS` for every word but the first of each n-gram.

        They give the word's discounted probability given the preceding words (0 if unseen) and the
        backoff weight of that context (1 if unseen). Adjacent n-grams share the lookup of their
        common prefix.
        """
        order, n_grams = ngrams.shape
        codes = np.empty((n_grams, order - 1, 2), np.uint8)
        contexts = np.zeros(1, np.int64)
        parent_offsets = np.array([0, n_grams])
        for depth, (column, node_offsets) in enumerate(
            zip(ngrams, _node_offsets(ngrams))
        ):
            n_queries = np.diff(node_offsets.searchsorted(parent_offsets))
            nodes = self._children(
                depth, contexts, n_queries, column[node_offsets[:-1]]
            )
            if depth:
                prob_codes = _lookup_codes(
                    self._shares[depth - 1], nodes, _CODE_OF_ZERO
                )
                codes[:, depth - 1, 0] = np.repeat(prob_codes, np.diff(node_offsets))
                backoff_codes = _lookup_codes(
                    self._backoffs[depth - 1], contexts, _CODE_OF_ONE
                )
                codes[:, depth - 1, 1] = np.repeat(
                    backoff_codes, np.diff(parent_offsets)
                )
            contexts, parent_offsets = nodes, node_offsets
        return codes

    def _children(
        self,
        depth: int,
        contexts: np.ndarray,
        n_queries: np.ndarray,
        word_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the child node for each word id under its context, or -1 if there is none.

        `n_queries[i]` is the number of consecutive word ids that belong to `contexts[i]`.
        """
        words = self._words[depth]
        pointers = self._pointers[depth]
        is_seen = contexts >= 0
        query_indices = np.flatnonzero(np.repeat(is_seen, n_queries))
        contexts = contexts[is_seen]
        n_queries = n_queries[is_seen]
        bases = np.repeat(words.at(pointers.at(contexts)), n_queries)
        upper_bounds = np.repeat(pointers.at(contexts + 1), n_queries)
        positions, is_equal = words.successors(bases + word_ids[query_indices] + 1)
        nodes = np.full(len(word_ids), -1)
        nodes[query_indices] = np.where(
            is_equal & (positions <= upper_bounds), positions - 1, -1
        )
        return nodes


def _digits(columns: np.ndarray, digit_bits: int) -> Iterator[np.ndarray]:
    """Split each row's concatenated column bits into radix sort digits, least significant first."""
    digits, used_bits = 0, 0
    for column in columns[::-1]:
        bits_left = int(column.max(initial=0)).bit_length()
        while used_bits + bits_left > digit_bits:
            free_bits = digit_bits - used_bits
            yield digits | (column & ((1 << free_bits) - 1)) << used_bits
            column = column >> free_bits
            bits_left = bits_left - free_bits
            digits = 0
            used_bits = 0
        digits = digits | column << used_bits
        used_bits = used_bits + bits_left
    yield digits


def _node_offsets(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per level, the offsets at which a new prefix starts, followed by the end offset."""
    is_new = np.zeros(ngrams.shape[1] + 1, bool)
    is_new[[0, -1]] = True
    for column in ngrams:
        is_new[1:-1] |= column[1:] != column[:-1]
        yield np.flatnonzero(is_new)


def _read_sequence(levels: pa.Table, name: str, depth: int) -> EliasFano:
    return EliasFano(memoryview(levels[name][depth].as_buffer()))


def _quantize_weights(weights: np.ndarray) -> bytes:
    steps = np.rint(-np.log10(weights) / WEIGHT_STEP)
    return steps.clip(max=_CODE_OF_ZERO - 1).astype(np.uint8).tobytes()


def _lookup_codes(codes: np.ndarray, nodes: np.ndarray, default: int) -> np.ndarray:
    if not len(codes):
        return np.full(len(nodes), default, np.uint8)
    return np.where(nodes >= 0, codes[nodes], np.uint8(default))
