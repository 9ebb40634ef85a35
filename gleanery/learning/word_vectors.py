"""Build word vectors from co-occurrence counts and use them to suggest search terms.

A word's vector is its positive pointwise mutual information (PPMI) with each context word. This is
the matrix that skip-gram training factorises (Levy and Goldberg, "Neural word embedding as
implicit matrix factorization", 2014), but as a table it needs only counting, is deterministic, and
never has to fit on a single machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.analytics.datasets import latest_projects
from gleanery.analytics.keywords import join_project_keywords
from gleanery.functions.text import tokens
from gleanery.operators.joins import find_hot_keys, lookup, salted_lookup
from gleanery.sizing import collect_settings, repartition_if_small
from gleanery.sources.scratch import materialize

_SEARCHABLE_WORD_PATTERN = r"\p{L}{3}"


@dataclass(frozen=True)
class RelatednessThresholds:
    """Thresholds for treating words as related."""

    # Maximum distance, in words, at which two words co-occur.
    window: int = 3
    # Word pairs with fewer co-occurrences are discarded as noise.
    min_meetings: int = 2
    # Minimum number of context words that a suggestion must share with the planned term.
    min_shared_neighbours: int = 2


def build_word_vectors(pairs: DataFrame, min_cooccurrences: int) -> DataFrame:
    """Build sparse unit vectors as `word`, `context`, `weight` rows from word pairs `a`, `b`."""
    cooccurrences = materialize(
        pairs.filter("a <> b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .count()
    ).selectExpr("stack(2, a, b, b, a) AS (word, context)", "count")
    totals = materialize(
        cooccurrences.groupBy("word").agg(F.sum("count").alias("n_word"))
    )

    frequent_pairs = cooccurrences.filter(F.col("count") >= min_cooccurrences)
    # Co-occurrence is symmetric, so `word` and `context` have the same hot keys.
    hot_keys = find_hot_keys(frequent_pairs, "word")
    with_total = lookup(frequent_pairs, totals, "word", "inner", ["context"], hot_keys)
    grand_total = totals.agg(F.sum("n_word")).scalar()
    weights = materialize(
        lookup(
            with_total,
            totals.toDF("context", "n_context"),
            "context",
            "inner",
            ["word"],
            hot_keys,
        )
        .withColumn("weight", F.log(F.expr("count / n_word / n_context") * grand_total))
        .filter("weight > 0")
        .select("word", "context", "weight")
    )
    return materialize(_l2_normalize(weights, "word"))


def suggest_search_terms(
    projects: DataFrame,
    keywords: DataFrame,
    terms: DataFrame,
    k: int = 10,
    thresholds: RelatednessThresholds = RelatednessThresholds(),
) -> DataFrame:
    """Return each planned term's `k` most similar words and keywords that aren't yet in the plan.

    Each dataset counts once. A keyword is treated as one token that co-occurs with the words of its
    dataset's title. A term's vector is the sum of its word vectors, and `similarity` is the cosine
    similarity.
    """
    datasets = latest_projects(projects, "title", "description")
    texts = datasets.select(
        tokens(F.concat_ws(" ", "title", "description")).alias("words")
    )
    titles = datasets.select(
        F.col("id").alias("project_id"), tokens("title").alias("words")
    )
    keyword_pairs = join_project_keywords(keywords, titles).select(
        "keyword", F.explode_outer("words")
    )
    vectors = build_word_vectors(
        _cooccurrence_pairs(texts, thresholds.window).union(keyword_pairs),
        thresholds.min_meetings,
    )
    return _find_nearest_words(
        vectors, terms, F.explode(tokens("query_string")), k, thresholds
    )


def find_term_aliases(
    notes: DataFrame,
    terms: DataFrame,
    k: int = 5,
    thresholds: RelatednessThresholds = RelatednessThresholds(window=2),
) -> DataFrame:
    """Return each planned term's likely aliases: the `k` words used most similarly in method notes.

    Each distinct note counts once. A planned term is treated as one token regardless of case or
    punctuation, longest match first, so its context words are those of the whole phrase.
    """
    normalized_terms = terms.select(
        F.array_join(tokens("query_string"), " ").alias("name")
    ).distinct()
    names = sorted(
        (row.name for row in collect_settings(normalized_terms, "terms")),
        key=len,
        reverse=True,
    )
    token_pattern = "|".join([*(f"{name}(?!\\S)" for name in names if name), r"\S+"])
    matches = F.regexp_extract_all(
        F.array_join(tokens("note"), " "), F.lit(token_pattern), 0
    )
    words = F.transform(
        matches, lambda token: F.replace(token, F.lit(" "), F.lit("-"))
    ).alias("words")
    texts = repartition_if_small(notes.select("note").distinct()).select(words)
    vectors = build_word_vectors(
        _cooccurrence_pairs(texts, thresholds.window), thresholds.min_meetings
    )
    return _find_nearest_words(vectors, terms, _term_as_token(), k, thresholds)


def _term_as_token() -> Column:
    return F.array_join(tokens("query_string"), "-")


def _find_nearest_words(
    vectors: DataFrame,
    terms: DataFrame,
    term_words: Column,
    k: int,
    thresholds: RelatednessThresholds,
) -> DataFrame:
    """Return each term's `k` most similar words, joining on context to avoid a cross join."""
    term_tokens = terms.select("query_string", term_words.alias("word"))
    summed_vectors = (
        vectors.join(term_tokens.distinct(), "word")
        .groupBy("query_string", "context")
        .agg(F.sum("weight").alias("weight"))
    )
    term_vectors = materialize(
        _l2_normalize(summed_vectors, "query_string").withColumnRenamed(
            "weight", "term_weight"
        )
    )

    known_words = terms.select(
        F.explode(F.array_append(tokens("query_string"), _term_as_token())).alias(
            "word"
        )
    )
    candidates = vectors.filter(F.col("word").rlike(_SEARCHABLE_WORD_PATTERN))
    rank_window = Window.partitionBy("query_string").orderBy(
        F.desc("similarity"), "word"
    )
    return (
        salted_lookup(candidates, term_vectors, "context", "inner", ["word"])
        .groupBy("query_string", "word")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("term_weight")), 9).alias(
                "similarity"
            ),
            F.count("*").alias("n_shared_neighbours"),
        )
        .filter(F.col("n_shared_neighbours") >= thresholds.min_shared_neighbours)
        .join(known_words, "word", "left_anti")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= k)
        .selectExpr(
            "query_string",
            "suggestion_rank",
            "replace(word, '-', ' ') AS suggestion",
            "similarity",
            "n_shared_neighbours",
        )
    )


def _cooccurrence_pairs(texts: DataFrame, window: int) -> DataFrame:
    """Return one `a`, `b` row per co-occurrence in `words`, with at most `window` rows per word."""
    word_positions = texts.selectExpr("words", "posexplode_outer(words) AS (place, a)")
    return word_positions.selectExpr(
        "a", f"explode(slice(words, place + 2, {window})) AS b"
    )


def _l2_normalize(vectors: DataFrame, key_col: str) -> DataFrame:
    norms = vectors.groupBy(key_col).agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    return lookup(vectors, norms, key_col).selectExpr(
        key_col, "context", "weight / length AS weight"
    )
