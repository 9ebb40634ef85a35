"""Detect benchmark contamination in a training corpus using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import store_thin, stored_result
from gleanery.llm.phrase_index import PhraseIndex, build_index, find_phrases, tokenize
from gleanery.llm.rows import (
    ROW_KEY,
    let,
    merge_spans,
    spans_or_empty,
    anti_join_keys,
    total_span_length,
    join_features,
)
from gleanery.operators.joins import salted_lookup


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Add `n_words`, `hit_spans` (word offsets), their total `n_hit`, `item_ids` and `contaminated`.

    Each benchmark item's `text` is split into n-grams of `window_words` consecutive words; a shorter
    item forms a single n-gram. A word in a document is a hit if it lies within an occurrence of an
    n-gram. With `slop`, this includes proximity matches as defined by `find_phrases`. `item_ids`
    holds the sorted, distinct `item_id` values that have a matching n-gram.

    Null texts have no words, in either table. An item with a null id produces hits but isn't listed.
    Duplicate items count once, and duplicate documents each get the same result.

    The documents are indexed on every call unless a prebuilt `index` is passed.
    """
    hits = _hits(docs, benchmark, window_words, slop, index)
    empty_item_ids = F.array().cast(hits.schema["item_ids"].dataType)

    def build_output_columns(hit: Column) -> dict[str, Column]:
        spans = spans_or_empty(hit["spans"])
        return {
            "n_words": F.coalesce(hit["n_words"], F.lit(0)).cast("long"),
            "hit_spans": spans,
            "n_hit": total_span_length(spans),
            "item_ids": F.coalesce(hit["item_ids"], empty_item_ids),
            "contaminated": F.size(spans) > 0,
        }

    return join_features(docs, hits, build_output_columns)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    hits = _hits(docs, benchmark, window_words, slop, index)
    return anti_join_keys(
        docs, store_thin(hits.filter("spans IS NOT NULL").select(ROW_KEY))
    )


@stored_result
def _hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    index: PhraseIndex | None,
) -> DataFrame:
    """Return `n_words` per `ROW_KEY` that has words, plus `spans` and `item_ids` if it has hits."""
    if window_words < 1:
        raise ValueError("a window needs a word at least")
    index = index or build_index(docs)
    ngrams = store_thin(_build_benchmark_ngrams(benchmark, window_words))
    matches = find_phrases(index, ngrams.select("phrase_id", "terms").distinct(), slop)
    doc_lengths = (
        index.documents.filter("n_words > 0").select(*ROW_KEY, "n_words").distinct()
    )
    # Clamp the spans, since a proximity match may extend past either end of its document.
    hit_spans = matches.select(
        *ROW_KEY,
        F.greatest("start", F.lit(0)).alias("start"),
        F.least(F.col("start") + F.col("n_terms"), "n_words").alias("end"),
    )
    phrase_items = ngrams.select("phrase_id", "item_id")
    matched_items = (
        salted_lookup(matches, phrase_items, "phrase_id", "inner", ROW_KEY)
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return doc_lengths.join(merge_spans(hit_spans), ROW_KEY, "left").join(
        matched_items, ROW_KEY, "left"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct n-grams as `terms`; identical n-grams share a `phrase_id`."""

    def build_ngrams(words: Column) -> Column:
        start_positions = F.sequence(
            F.lit(1), F.greatest(F.lit(1), F.size(words) - window_words + 1)
        )
        return F.transform(
            start_positions, lambda start: F.slice(words, start, window_words)
        )

    return (
        benchmark.select(
            "item_id", F.explode(let(tokenize("text"), build_ngrams)).alias("terms")
        )
        .filter(F.size("terms") > 0)
        .distinct()
        .withColumn("phrase_id", F.unhex(F.md5(F.array_join("terms", " "))))
    )
