"""Test periodic run detection and collapsing against a brute-force scan over every period."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.periodic_runs import collapse_runs, find_runs, summarize_runs
from tests.builders import get_executed_plan, sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows, random_prose, make_texts_df, words

# Nested repeats over a small vocabulary yield runs that nest, overlap or nearly have a shorter period.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 3), max_size=14),
    lambda inner: st.lists(
        st.tuples(inner, st.integers(1, 5)), min_size=1, max_size=3
    ).map(
        lambda parts: [word for part, n_repeats in parts for word in part * n_repeats][
            :400
        ]
    ),
    max_leaves=6,
)


def find_runs_by_text(sequences, min_length=24, min_repeats=3):
    word_ids = np.array([word for sequence in sequences for word in sequence], np.int32)
    runs_by_text = find_runs(
        word_ids, np.array([*map(len, sequences)]), min_length, min_repeats
    )
    return [runs_by_text.get(text_idx, []) for text_idx in range(len(sequences))]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.integers(1, 30),
    st.integers(3, 4),
)
def test_runs_match_brute_force(sequences, min_length, min_repeats):
    assert find_runs_by_text(sequences, min_length, min_repeats) == [
        brute_force.periodic_runs(sequence, min_length, min_repeats)
        for sequence in sequences
    ]


def test_detects_every_period_at_minimum_length_but_not_below():
    for period in range(1, 400):
        length = max(24, 3 * period)
        run = [i % period for i in range(length)]
        actual = find_runs_by_text([[900, *run, 901], [900, *run[1:], 901], run])
        assert actual == [[(1, length, period)], [], [(0, length, period)]]


def test_handles_self_similar_sequences_and_identical_adjacent_texts():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 900:
        fibonacci, previous = fibonacci + previous, fibonacci
    cube_free = [i.bit_count() % 2 for i in range(1024)]
    sequences = [fibonacci, cube_free, *[list(range(20))] * 4]
    assert find_runs_by_text(sequences) == [*map(brute_force.periodic_runs, sequences)]


def test_collapse_runs_preserves_first_period_and_whitespace(spark):
    rows = [
        (1, " Title\n\n" + "buy\tnow " * 13 + "\nend\n"),
        (2, "no  loop\n"),
        (3, None),
        (4, ""),
    ]
    collapsed_df = collapse_runs(make_texts_df(spark, rows).coalesce(1))
    assert collect_sorted(
        collapsed_df, "doc_id", "runs", "n_dropped", "collapsed_text"
    ) == [
        (1, [(1, 26, 2)], 24, " Title\n\nbuy\tnow \nend\n"),
        (2, [], 0, "no  loop\n"),
        (3, [], 0, None),
        (4, [], 0, ""),
    ]
    assert "hashpartitioning" not in get_executed_plan(collapsed_df)


def test_summarize_runs_handles_edge_cases_ties_and_very_long_run(spark):
    rng = Random(3)
    tied_text = f"{'a ' * 24} stop {'b c ' * 24}"
    rows = [
        *make_edge_case_rows()[:-1],
        (10, tied_text),
        (10, tied_text),
        (11, f"{random_prose(rng, 9)} x " * 7 + "x " * 30),
    ]
    expected = [
        (doc_id, *brute_force.summarize_periodic_runs(text)) for doc_id, text in rows
    ]
    assert collect_sorted(summarize_runs(make_texts_df(spark, rows))) == sort_rows(
        expected
    )

    long_run_text = " ".join([*words(rng, 49_999), "end"] * 6)
    (summary,) = summarize_runs(make_texts_df(spark, [(1, long_run_text)])).collect()
    assert summary[:6] == (1, 1, 0, 300_000, 50_000, 6000)


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="three times"):
        collapse_runs(make_texts_df(spark, []), min_repeats=2)
