"""Test language identification by training on synthetic text and evaluating on unseen text."""

import re
from collections import Counter
from itertools import groupby, product
from math import exp, log
from random import Random
from statistics import mean

import numpy as np
import pytest

from gleanery.llm import language
from gleanery.llm.language import (
    MAX_LANGUAGES,
    viterbi_decode,
    fit_language_model,
    identify_languages,
    load_language_model,
    save_language_model,
)
from gleanery.llm.letters import N_GRAM_BITS, Alphabet
from tests.builders import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
    words,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(10)
    rows = [
        (0, random_prose(rng, 60, lang), lang, "a")
        for lang in SYLLABLES
        for _ in range(15)
    ]
    rows += [
        (None, None, "silent", None),
        (1, "123", "silent", None),
        (2, "unlabelled", None, None),
    ]
    return fit_language_model(documents(spark, rows))


def test_identifies_language_of_short_unseen_texts(spark, model):
    rng = Random(11)
    rows = [
        (0, random_prose(rng, 4, lang).title(), lang, "a")
        for lang in SYLLABLES
        for _ in range(50)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert mean(row.lang_pred == row.lang for row in predictions) > 0.98
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_starts_new_span_for_foreign_sentence_or_script_but_not_single_word(
    spark, model
):
    rng = Random(12)
    north_text = f"{random_prose(rng, 15)} os {random_prose(rng, 15)}"
    alpine_text = random_prose(rng, 10, "alpine")
    text = f"😀 {north_text}. {alpine_text}! Жеко."
    prediction = identify_languages(
        make_texts_df(spark, [(1, text)]), model, switch_penalty=12
    ).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.lang_spans
    ] == [
        ("north", north_text),
        ("alpine", alpine_text),
        ("steppe", "Жеко"),
    ]
    north_fraction = sum(map(str.isalpha, north_text)) / sum(map(str.isalpha, text))
    assert (prediction.lang_pred, prediction.score) == (
        "north",
        pytest.approx(north_fraction),
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    rows = [*make_edge_case_rows(), (20, "ภาษาไทย 中文"), (21, "\u0301\u0301")]
    predictions_df = identify_languages(make_texts_df(spark, rows), model)
    assert collect_sorted(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "lang_spans"
    ) == [(doc_id, 0.0, []) for doc_id in (None, 1, 2, 3, 8, 21)]
    assert collect_sorted(
        predictions_df.filter("doc_id IN (5, 9, 20)"), "doc_id", "lang_pred", "score"
    ) == [
        (5, "north", 1.0),
        (5, "north", 1.0),
        (5, "south", 1.0),
        (9, "alpine", 1.0),
        (20, "alpine", 0.0),
    ]


def test_empty_model_predicts_undetermined(spark):
    predictions_df = identify_languages(
        make_texts_df(spark, [(1, "words")]), fit_language_model(documents(spark, []))
    )
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_viterbi_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 6, 1, 6, 2, 5]
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    scores = rng.normal(size=(3, len(text_indices))) * 2
    paths = viterbi_decode(scores, text_indices, penalty=1.5)
    for text_idx, length in enumerate(lengths):
        text_scores = scores[:, text_indices == text_idx]
        path_scores = {
            path: text_scores[list(path), range(length)].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=length)
        }
        assert tuple(paths[text_indices == text_idx]) == max(
            path_scores, key=path_scores.get
        )


def reference_viterbi_path(scores: np.ndarray, penalty: float) -> list[int]:
    trellis, path = [], []
    for word_scores in scores.T:
        incoming_scores = (
            np.maximum(trellis[-1] - trellis[-1].max(), -penalty) if trellis else 0
        )
        trellis.append(word_scores + incoming_scores)
    for step_scores in reversed(trellis):
        keeps_language = path and step_scores[path[-1]] >= step_scores.max() - penalty
        path.append(path[-1] if keeps_language else step_scores.argmax())
    return path[::-1]


@pytest.mark.parametrize("penalty", [0.0, 2.0, 1e6])
@pytest.mark.parametrize("telling_share", [1.0, 0.002, 0.0])
def test_viterbi_matches_sequential_reference_on_long_texts_with_ties(
    telling_share, penalty
):
    rng = np.random.default_rng(1)
    lengths = [3000, 0, 1, 250, 251, 499, 1700]
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    is_informative = rng.random(len(text_indices)) < telling_share
    scores = (rng.integers(-3, 1, (4, len(text_indices))) * is_informative).astype(
        np.float32
    )
    paths = viterbi_decode(scores, text_indices, penalty)
    for text_mask in (text_indices == text_idx for text_idx in range(len(lengths))):
        assert paths[text_mask].tolist() == reference_viterbi_path(
            scores[:, text_mask], penalty
        )


def test_viterbi_avoids_per_word_iteration_on_very_long_text(monkeypatch):
    calls, original_handicap = [], language._handicap
    monkeypatch.setattr(
        language, "_handicap", lambda *args: calls.append(1) or original_handicap(*args)
    )
    true_labels = np.arange(500_000) // 40 % 3
    scores = np.where(np.arange(3)[:, None] == true_labels, 0, -2).astype(np.float32)
    assert (
        viterbi_decode(scores, np.zeros_like(true_labels), 8.0) == true_labels
    ).all()
    assert len(calls) < 1000


def test_fit_rejects_more_than_max_languages(spark):
    rows = [
        (doc_id, "word", f"language {doc_id}", None)
        for doc_id in range(MAX_LANGUAGES + 1)
    ]
    assert (
        len(fit_language_model(documents(spark, rows[1:])).languages) == MAX_LANGUAGES
    )
    with pytest.raises(ValueError, match=f"{MAX_LANGUAGES} languages"):
        fit_language_model(documents(spark, rows))


def test_predictions_and_scores_match_brute_force(spark):
    rng = Random(18)
    alphabet = Alphabet()
    penalty = 3.0
    languages = ["alpine", "north", "south"]
    training_words = {lang: words(rng, 300, lang) for lang in languages}

    def extract_n_grams(word):
        return [
            int(n_gram)
            for n_gram_ids in alphabet.words([word]).n_grams
            for n_gram in n_gram_ids
        ]

    counts = {
        lang: Counter(sum(map(extract_n_grams, lang_words), []))
        for lang, lang_words in training_words.items()
    }

    def score_word(word, lang):
        log_likelihood = 0
        for n_gram in extract_n_grams(word):
            frequencies = {
                candidate: lang_counts[n_gram] / lang_counts.total()
                for candidate, lang_counts in counts.items()
            }
            background = (sum(frequencies.values()) + 2**-N_GRAM_BITS) / (
                len(languages) + 1
            )
            log_likelihood += log(0.99 * frequencies[lang] + 0.01 * background)
        return log_likelihood / 3

    def predict_brute_force(text):
        tokens = re.findall(r"\w+", text)
        scores = [
            {lang: score_word(word, lang) for lang in languages} for word in tokens
        ]
        best_path = max(
            product(languages, repeat=len(tokens)),
            key=lambda path: sum(map(dict.get, scores, path))
            - penalty * len([*groupby(path)]),
        )
        support = Counter()
        for lang, span in groupby(range(len(tokens)), key=best_path.__getitem__):
            span = list(span)
            likelihoods = {
                candidate: exp(sum(scores[i][candidate] for i in span))
                for candidate in languages
            }
            support[lang] += (
                sum(len(tokens[i]) for i in span)
                * likelihoods[lang]
                / sum(likelihoods.values())
            )
        ((lang, weighted_letters),) = support.most_common(1)
        return lang, pytest.approx(weighted_letters / len("".join(tokens)), abs=1e-4)

    mixed_texts = [
        ", ".join(
            random_prose(rng, 1, rng.choice(languages))
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(60)
    ]
    training_df = documents(
        spark,
        [
            (0, " ".join(lang_words), lang, None)
            for lang, lang_words in training_words.items()
        ],
    )
    predictions_df = identify_languages(
        make_texts_df(spark, enumerate(mixed_texts)),
        fit_language_model(training_df),
        penalty,
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "score") == [
        (doc_id, *predict_brute_force(text)) for doc_id, text in enumerate(mixed_texts)
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_language_model(spark, model, tmp_path)
    np.testing.assert_equal(vars(load_language_model(spark, tmp_path)), vars(model))
