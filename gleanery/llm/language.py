"""Language identification with span-level labels for multilingual text.

A word's script restricts its candidates to the languages written in that script, which are then
scored on its character n-grams. Viterbi decoding selects the best language sequence with a penalty
for each switch, so a foreign sentence starts a new span but a single foreign-looking word does not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.execution import (
    make_batch_udf,
    map_batches,
    broadcast_value,
    store_thin,
)
from gleanery.llm.letters import N_GRAM_BITS, N_SCRIPTS, Alphabet, Words
from gleanery.llm.rows import with_derived_columns
from gleanery.sources.scratch import scratch_scope
from gleanery.sources.store import open_store
from gleanery.sources.tables import create_literal_table

UNDETERMINED = "und"
# Limits the broadcast model to 64 MB.
MAX_LANGUAGES = 256
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.05

_N_GRAM_BUCKETS = 1 << N_GRAM_BITS
# Interpolation weight of the all-language background in each language's n-gram distribution.
_SMOOTHING = 0.01
_MODEL_TABLE = "languages"
_EXCLUDED_LOG_PROB = -1e4
_SCORES_PER_PASS = 1 << 23
_WORDS_PER_SEGMENT = 250
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and script usage flags."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with no label or no letters.

    Duplicate rows are counted each time, and input with no labels produces an empty model. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` labels, because the model is broadcast.
    """
    spark = labelled_df.sparkSession
    training_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    count_features = partial(_count_features, broadcast_value(spark, _build_alphabet()))
    with scratch_scope(spark):
        counts_df = store_thin(
            map_batches(training_df, count_features, "lang string, feature int, n long")
            .groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .groupBy("lang")
            .agg(F.collect_list(F.struct("feature", "n")).alias("counts"))
        )
        if counts_df.count() > MAX_LANGUAGES:
            raise ValueError(f"a model can hold {MAX_LANGUAGES} languages at most")
        counts_table = (
            counts_df.select("lang", "counts.feature", "counts.n")
            .toArrow()
            .sort_by("lang")
        )

    counts = np.zeros((len(counts_table), _N_GRAM_BUCKETS + N_SCRIPTS))
    for row, features, feature_counts in zip(
        counts, counts_table["feature"], counts_table["n"]
    ):
        row[features.values.to_numpy()] = feature_counts.values.to_numpy()
    n_gram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_N_GRAM_BUCKETS])
    )
    background = (n_gram_probs.sum(axis=0) + 1 / _N_GRAM_BUCKETS) / (
        len(counts_table) + 1
    )
    weights = np.log((1 - _SMOOTHING) * n_gram_probs + _SMOOTHING * background).astype(
        np.float32
    )
    return LanguageModel(
        counts_table["lang"].to_pylist(), weights, script_shares >= MIN_SCRIPT_SHARE
    )


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a model for reuse on other corpora, overwriting any existing model in `folder`."""
    rows = zip(model.languages, model.weights, model.uses_script)
    table = create_literal_table(
        spark, rows, "lang string, weights array<float>, scripts array<boolean>"
    )
    open_store(spark, folder).commit(replace={_MODEL_TABLE: table})


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `save_language_model` wrote to `folder`."""
    model_table = open_store(spark, folder).read(_MODEL_TABLE).toArrow().sort_by("lang")
    weights, uses_script = (
        model_table[name].combine_chunks().flatten().to_numpy(False).reshape(-1, width)
        for name, width in (("weights", _N_GRAM_BUCKETS), ("scripts", N_SCRIPTS))
    )
    return LanguageModel(model_table["lang"].to_pylist(), weights, uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `lang_spans`, using only the `text` column.

    Each span has a `lang` and `start` and `end` character offsets. `lang_pred` is the language with
    the highest letter count, weighted by span confidence, and `score` is that count as a fraction
    of all letters. Letters in a script that no language uses count towards no language. Ties are
    broken by language sort order. Texts that are null or have no letters get `und`, a score of 0
    and no spans, as do all texts if the model is empty.
    """
    spark = docs.sparkSession
    shared = broadcast_value(spark, (_build_alphabet(), model))
    identify_udf = make_batch_udf(
        partial(_make_language_identifier, shared, switch_penalty), _RESULT_SCHEMA
    )
    return with_derived_columns(
        docs,
        identify_udf(F.coalesce("text", F.lit(""))),
        lambda prediction: {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "lang_spans": prediction["spans"],
        },
    )


def viterbi_decode(
    scores: np.ndarray, text_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language index on the Viterbi path through its text.

    `scores` has one row per language and one column per word. During backtracking, the path stays
    in its language until that trails the best one by more than `penalty`, then switches to the best.
    """
    totals = _viterbi_forward_scores(scores, text_ids, penalty)
    best_langs = totals.argmax(axis=0)
    positions = np.arange(len(text_ids), dtype=np.int32)
    is_span_end = np.diff(text_ids, append=-1) != 0
    must_switch = is_span_end | (totals < totals.max(axis=0) - penalty)
    last_switch = np.maximum.accumulate(np.where(must_switch, positions, -1), axis=1)
    # Backpointers from each span end to the previous one. Pointer jumping doubles the number of
    # spans skipped on each iteration.
    prev_span_end = np.append(-1, last_switch[best_langs[1:], positions[:-1]])
    while not is_span_end[reached := prev_span_end[is_span_end]].all():
        is_span_end[reached] = True
        prev_span_end = prev_span_end[prev_span_end]
    return np.repeat(
        best_langs[is_span_end], np.diff(positions[is_span_end], prepend=-1)
    )


def _viterbi_forward_scores(
    scores: np.ndarray, text_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the best path score per language and word, relative to the previous word's best.

    Texts are split into segments that are processed in lockstep. A segment is recomputed whenever
    the previous segment's final scores differ from those assumed, so the result is exact. No
    language trails by more than the penalty, so the effect of a segment's initial scores fades
    quickly and two passes are usually enough.
    """
    words_per_text = np.bincount(text_ids)
    word_offsets = (
        np.arange(len(text_ids))
        - (np.cumsum(words_per_text) - words_per_text)[text_ids]
    )
    segment_starts = np.flatnonzero(word_offsets % _WORDS_PER_SEGMENT == 0)
    segment_sizes = np.diff(segment_starts, append=len(text_ids))
    has_next = np.append(word_offsets[segment_starts[1:]] > 0, False)

    totals = np.empty_like(scores)
    initial_scores = np.zeros((len(scores), len(segment_starts)), scores.dtype)
    pending = np.arange(len(segment_starts))
    while len(pending):
        pending = pending[np.argsort(-segment_sizes[pending], kind="stable")]
        starts = segment_starts[pending]
        carry = initial_scores.take(pending, axis=1)
        active_counts = (
            len(pending) - np.cumsum(np.bincount(segment_sizes[pending]))[:-1]
        )
        for step, n_active in enumerate(active_counts.tolist()):
            positions = starts[:n_active] + step
            totals[:, positions] = step_totals = (
                scores.take(positions, axis=1) + carry[:, :n_active]
            )
            carry = _handicap(step_totals, penalty)
        next_segments = pending[has_next[pending]] + 1
        boundary_scores = _handicap(
            totals[:, segment_starts[next_segments] - 1], penalty
        )
        pending = next_segments[
            (boundary_scores != initial_scores[:, next_segments]).any(axis=0)
        ]
        initial_scores[:, next_segments] = boundary_scores
    return totals


def _handicap(totals: np.ndarray, penalty: float) -> np.ndarray:
    """Return the scores carried to the next word, relative to the best language.

    They are clipped at `-penalty`, because any language can switch from the best path at that cost.
    """
    return np.maximum(totals - totals.max(axis=0), -penalty)


@cache
def _build_alphabet() -> Alphabet:
    return Alphabet()


def _count_features(
    shared: Callable[[], Alphabet], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield a partition's feature counts per language: n-grams first, then letters per script."""
    alphabet = shared()
    counts = defaultdict(lambda: np.zeros(_N_GRAM_BUCKETS + N_SCRIPTS, np.int64))
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            words = alphabet.words(texts)
            for n_grams in words.n_grams:
                counts[lang][:_N_GRAM_BUCKETS] += np.bincount(
                    n_grams, minlength=_N_GRAM_BUCKETS
                )
            letters_per_script = np.bincount(words.scripts, words.lengths, N_SCRIPTS)
            counts[lang][_N_GRAM_BUCKETS:] += letters_per_script.astype(np.int64)
    for lang, feature_counts in counts.items():
        for feature in np.flatnonzero(feature_counts).tolist():
            yield lang, feature, int(feature_counts[feature])


def _make_language_identifier(
    shared: Callable[[], tuple[Alphabet, LanguageModel]], penalty: float
) -> Callable[[pa.Array], list]:
    alphabet, model = shared()

    def identify(batch: pa.Array) -> list[dict]:
        texts = [
            text if any(map(str.isalpha, text)) else "" for text in batch.to_pylist()
        ]
        chunk_ids = (
            np.cumsum([*map(len, texts)]) * len(model.languages) // _SCORES_PER_PASS
        )
        results = []
        for _, chunk in groupby(
            zip(chunk_ids.tolist(), texts), key=lambda pair: pair[0]
        ):
            chunk_texts = [text for _, text in chunk]
            spans = defaultdict(list)
            for text_id, *span in _iter_language_spans(
                model, alphabet.words(chunk_texts), penalty
            ):
                spans[text_id].append(span)
            results += [
                _summarize_spans(spans[text_id]) for text_id in range(len(chunk_texts))
            ]
        return results

    return identify


def _score_words(model: LanguageModel, words: Words) -> np.ndarray:
    """Return the log-likelihood of each word per language, relative to its best candidate."""
    word_starts = np.cumsum(words.lengths) - words.lengths
    is_candidate = model.uses_script[:, words.scripts]
    scores = np.full(is_candidate.shape, np.finfo(np.float32).min)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = sum(
            model.weights[language].take(n_grams) for n_grams in words.n_grams
        )
        word_scores = np.add.reduceat(letter_scores, word_starts) / len(words.n_grams)
        np.copyto(scores[language], word_scores, where=is_candidate[language])
    return np.maximum(scores - scores.max(axis=0), _EXCLUDED_LOG_PROB)


def _iter_language_spans(
    model: LanguageModel, words: Words, penalty: float
) -> Iterator[tuple]:
    """Iterate over spans as (text index, start, end, language, letters, confidence-weighted letters)."""
    if not (model.languages and len(words.starts)):
        return iter(())
    scores = _score_words(model, words)
    path = viterbi_decode(scores, words.text_nos, penalty)
    first_words = np.flatnonzero(
        np.diff(path, prepend=-1) | np.diff(words.text_nos, prepend=-1)
    )
    last_words = np.append(first_words[1:], len(path)) - 1

    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    confidence = likelihoods[
        path[first_words], np.arange(len(first_words))
    ] / likelihoods.sum(axis=0)
    known_letters = words.lengths * model.uses_script.any(axis=0)[words.scripts]
    columns = (
        words.text_nos[first_words],
        words.starts[first_words],
        words.starts[last_words] + words.lengths[last_words],
        np.array(model.languages, object)[path[first_words]],
        np.add.reduceat(words.lengths, first_words),
        np.add.reduceat(known_letters, first_words) * confidence,
    )
    return zip(*(column.tolist() for column in columns))


def _summarize_spans(spans: Sequence[Sequence]) -> dict:
    if not spans:
        return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    support, total_letters = defaultdict(float), 0
    for _, _, lang, n_letters, weighted_letters in spans:
        support[lang] += weighted_letters
        total_letters += n_letters
    best_lang = max(sorted(support), key=support.get)
    span_records = [
        {"start": start, "end": end, "lang": lang} for start, end, lang, _, _ in spans
    ]
    return {
        "lang": best_lang,
        "score": min(1.0, support[best_lang] / total_letters),
        "spans": span_records,
    }
