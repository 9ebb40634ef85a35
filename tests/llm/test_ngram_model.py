"""Test that the sharded n-gram trie matches the probabilities of a dict-based reference model."""

from bisect import bisect_left
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import ngram_model
from gleanery.llm.elias_fano import EliasFano, encode
from gleanery.llm.mapped_files import read_mapped, write_mapped
from gleanery.llm.ngram_model import fit_ngram_model, load_ngram_model, score_texts
from gleanery.llm.ngram_trie import WEIGHT_STEP, build_levels, distinct_rows
from gleanery.llm.parcels import decode_varints, pack_varints
from tests.builders import sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows, random_prose, make_texts_df, words

SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")
INTEGER_LISTS = st.integers(0, 62).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits), max_size=300)
)


def approx_rows(rows):
    return [
        (*counts, pytest.approx(base_score, rel=1e-9), pytest.approx(score, rel=1e-9))
        for *counts, base_score, score in sort_rows(rows)
    ]


@settings(deadline=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_access_and_search_match_sorted_list(values, extra_targets):
    values, targets = sorted(values), [
        *values,
        *extra_targets,
        *(value + 1 for value in values),
    ]
    sequence = EliasFano(encode(np.array(values, np.int64)))
    assert (
        sequence.unpack().tolist()
        == sequence.at(np.arange(len(values))).tolist()
        == values
    )
    indices, is_equal = sequence.successors(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


@given(INTEGER_LISTS)
def test_varint_round_trip(values):
    assert decode_varints(pack_varints(np.array(values, np.int64))).tolist() == values


def test_trie_levels_are_compact_and_memory_mapped_without_copying(tmp_path):
    ngrams = np.random.default_rng(0).zipf(1.2, (3, 200_000)) % 50_000
    unique_indices, ranks = distinct_rows(ngrams * 2**24)
    assert [*map(tuple, ngrams.T[unique_indices])] == sorted(set(map(tuple, ngrams.T)))
    levels, _ = build_levels(ngrams[:, unique_indices], np.bincount(ranks))
    assert levels.nbytes < 4 * len(unique_indices)
    write_mapped(f"file:{tmp_path}/levels", levels)
    allocated_before = pa.total_allocated_bytes()
    mapped_levels = read_mapped(f"file:{tmp_path}/levels")
    assert pa.total_allocated_bytes() <= allocated_before and mapped_levels == levels


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_brute_force_with_edge_cases_and_word_spanning_shards(
    spark, monkeypatch, order
):
    rng = Random(order)
    monkeypatch.setattr(ngram_model, "ENTRIES_PER_SHARD", 400)
    skewed_rows = [(100 + n, " of The ".join(words(rng, 30))) for n in range(60)]
    training_rows = [*make_edge_case_rows(), *skewed_rows]
    rows = [
        *training_rows,
        (200, f"unheard OF the {random_prose(rng, 40)} unheard"),
        (201, "of the"),
    ]
    model = fit_ngram_model(make_texts_df(spark, training_rows), order=order)
    actual = collect_sorted(
        score_texts(make_texts_df(spark, rows), model, waves=2), *SCORE_COLUMNS
    )

    assert actual == approx_rows(
        brute_force.compute_ngram_scores(training_rows, rows, order, WEIGHT_STEP)
    )
    for row, exact_row in zip(
        actual, sort_rows(brute_force.compute_ngram_scores(training_rows, rows, order))
    ):
        assert abs(row[-1] - exact_row[-1]) <= row[1] * (order - 1) * WEIGHT_STEP / 2


def test_saved_model_scores_fluent_text_higher_than_shuffled_text(spark, tmp_path):
    rng = Random(8)
    phrases = [random_prose(rng, 6) for _ in range(30)]
    training_df = make_texts_df(
        spark, [(n, " ".join(rng.choices(phrases, k=8))) for n in range(80)]
    )
    model_dir = f"{tmp_path}/my model"
    assert fit_ngram_model(training_df, model_dir) == (
        model := load_ngram_model(spark, model_dir)
    )
    held_out = " ".join(rng.choices(phrases, k=8)).split()
    rows = [(1, " ".join(held_out)), (2, " ".join(rng.sample(held_out, len(held_out))))]
    fluent, shuffled = (
        score_texts(make_texts_df(spark, rows), model, waves=1)
        .orderBy("doc_id")
        .collect()
    )
    assert shuffled.score < shuffled.base_score == pytest.approx(fluent.base_score)
    assert fluent.score > fluent.base_score / 2

    with pytest.raises(FileExistsError):
        fit_ngram_model(training_df, model_dir)
    with pytest.raises(FileNotFoundError):
        load_ngram_model(spark, str(tmp_path))


@pytest.mark.parametrize("training", [[], [(1, None), (2, " ")]])
def test_scores_match_brute_force_with_empty_vocabulary(spark, training):
    rows = [(1, "two words"), (2, None)]
    scored_df = score_texts(
        make_texts_df(spark, rows),
        fit_ngram_model(make_texts_df(spark, training)),
        waves=1,
    )
    expected = brute_force.compute_ngram_scores(training, rows, 3, WEIGHT_STEP)
    assert collect_sorted(scored_df, *SCORE_COLUMNS) == approx_rows(expected)
