"""Test multi-part SimHash fingerprints and LSH near-duplicate grouping against brute force."""

from collections import Counter
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.llm import near_copies
from gleanery.llm.near_copies import (
    FINGERPRINT_PARTS,
    compare_revisions,
    group_near_duplicates,
)
from gleanery.llm.shingles import shingle_hashes
from gleanery.llm.simhash import hash_terms
from gleanery.sources.tables import create_literal_table
from tests.builders import sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
)


@cache
def voted(text: str | None) -> str:
    """Return the reference SimHash as hex, adding or subtracting each term's weight per bit."""
    words = brute_force.split_on_whitespace(brute_force.lower(text))
    bit_sums = np.zeros((FINGERPRINT_PARTS, 64), np.int64)
    for term, count in Counter(
        brute_force.word_ngrams(words, min(2, len(words)) or 1)
    ).items():
        (hashes,) = hash_terms(
            shingle_hashes(" ".join(term).encode(), 2), FINGERPRINT_PARTS
        )
        is_set = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
        bit_sums += np.where(is_set, count.bit_length(), -count.bit_length())
    parts = (
        sum(1 << bit for bit in range(64) if part_sums[bit] > 0)
        for part_sums in bit_sums
    )
    return "".join(f"{part:016x}" for part in parts)


def simhash_similarity(left: str | None, right: str | None) -> float:
    return 1 - (int(voted(left), 16) ^ int(voted(right), 16)).bit_count() / (
        64 * FINGERPRINT_PARTS
    )


def test_compare_revisions_matches_brute_force_on_edge_cases(spark):
    rng = Random(20)
    rows = [
        *make_edge_case_rows(),
        (10, "again and " * 300 + "once"),
        (11, random_prose(rng, 400)),
    ]
    rows.append((None, apply_random_edits(rng, rows[-1][1], 1)))
    revisions = [
        (
            doc_id,
            text,
            text and f"{text[: len(text) // 2]} {random_prose(rng, 5)}",
            next_text,
        )
        for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows)
    ]
    df = create_literal_table(
        spark, revisions, "doc_id long, text string, edited string, next string"
    )
    df = df.withColumn("next_hash", F.xxhash64("next"))
    split_dfs = (
        df.filter(f"(doc_id < 5) IS {truth_value}")
        for truth_value in ("TRUE", "NOT TRUE")
    )
    groups = brute_force.find_near_duplicates(rows, 5, "0.8")
    assert collect_sorted(compare_revisions(df, *split_dfs)) == sort_rows(
        (
            doc_id,
            len(text or ""),
            brute_force.sha256_hex(edited or ""),
            voted(text),
            voted(edited),
        )
        + (
            simhash_similarity(text, edited),
            simhash_similarity(text, next_text),
            group[2],
        )
        for (doc_id, text, edited, next_text), group in zip(revisions, groups)
    )


def test_links_most_pairs_just_above_threshold_and_none_below(spark):
    rng, rows, similarities = Random(21), [], {}
    for original_id in range(0, 1200, 2):
        original = random_prose(rng, 400)
        pair = original, apply_random_edits(rng, original, rng.randint(10, 16))
        left, right = (brute_force.shingle_set(text.split(), 5) for text in pair)
        similarities[original_id + 1] = len(left & right) / len(left | right)
        rows += enumerate(pair, start=original_id)
    components = dict(
        collect_sorted(
            group_near_duplicates(make_texts_df(spark, rows)), "doc_id", "component_id"
        )
    )

    linked_ids = {
        doc_id for doc_id, component in components.items() if component != doc_id
    }
    assert all(
        components[doc_id] == doc_id - 1 and similarities[doc_id] >= 0.8
        for doc_id in linked_ids
    )
    borderline_ids = {
        doc_id
        for doc_id, similarity in similarities.items()
        if 0.8 <= similarity < 0.85
    }
    assert len(borderline_ids) > 150
    assert len(linked_ids & borderline_ids) >= 0.9 * len(borderline_ids)


def test_links_all_near_duplicates_that_differ_in_one_long_span(spark):
    # Replace the last 43 to 45 words of each article to get pairs above, at and below the threshold.
    rng, rows = Random(23), []
    for original_id in range(0, 120, 2):
        words = [f"w{rng.getrandbits(40)}" for _ in range(445)]
        n_replaced = 43 + original_id % 3
        edited_words = words[: 400 - n_replaced] + words[-n_replaced:]
        rows += [
            (original_id, " ".join(words[:400])),
            (original_id + 1, " ".join(edited_words)),
        ]
    expected = [
        (doc_id, component)
        for doc_id, _, component, _ in brute_force.find_near_duplicates(rows, 5, "0.8")
    ]
    assert sum(doc_id != component for doc_id, component in expected) == 40
    result_df = group_near_duplicates(make_texts_df(spark, rows))
    assert collect_sorted(result_df, "doc_id", "component_id") == sort_rows(expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_hamming_components_links_fingerprints_sharing_lsh_key_within_radius(
    spark, monkeypatch
):
    monkeypatch.setattr(near_copies, "_FINGERPRINTS_PER_TILE", 8)
    rng = np.random.default_rng(22)
    centres = rng.random((4, 1, 64 * FINGERPRINT_PARTS)) < 0.5
    flips = rng.random((4, 40, 64 * FINGERPRINT_PARTS)) < rng.uniform(
        0.02, 0.16, (4, 40, 1)
    )
    bits = (centres ^ flips).reshape(-1, 64 * FINGERPRINT_PARTS)

    def is_linked(a: int, b: int) -> bool:
        block_matches = (
            (bits[a] == bits[b]).reshape(FINGERPRINT_PARTS, 4, 16).all(axis=2)
        )
        return (bits[a] != bits[b]).sum() <= 130 and block_matches.sum(
            axis=1
        ).max() >= 2

    fingerprints = np.packbits(bits, axis=1, bitorder="little").view(np.int64).tolist()
    df = create_literal_table(
        spark, enumerate(fingerprints), "vertex long, fingerprint array<long>"
    )
    actual = dict(
        collect_sorted(near_copies.hamming_components(df, 130), "vertex", "component")
    )
    components = enumerate(
        brute_force.connected_components(range(len(bits)), is_linked)
    )
    expected = {
        vertex: min_vertex for vertex, (min_vertex, n_links) in components if n_links
    }
    assert actual.keys() == expected.keys() and 40 < len(actual) < 150
    for a, b in combinations(actual, 2):
        assert (actual[a] == actual[b]) == (expected[a] == expected[b])
