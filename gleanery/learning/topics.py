"""Discover topics among the records that no rule matches, as candidates for new rules.

Texts are converted to IDF-weighted unit vectors of hashed words and clustered with spherical
k-means. Clustering starts with many more centroids than requested and merges the closest, which
reduces sensitivity to initialization. Every iteration reads every text, and all sums are over
integers, so the result doesn't depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.evaluation import prevent_inlining
from gleanery.functions.text import tokens
from gleanery.operators.classify import record_text, with_matched_rules
from gleanery.operators.joins import get_latest_per_key
from gleanery.settings import ClassificationRule
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import create_literal_table

# Words are hashed into this many features, which bounds centroid size for any vocabulary.
NUM_FEATURES = 1 << 15
SEEDS_PER_TOPIC = 8
# Two topics are merged if their components orthogonal to the corpus centroid have at least this
# cosine similarity.
TOPIC_MERGE_THRESHOLD = 0.3
PASSES_BEFORE_MERGING = 2
PASSES_AFTER_MERGING = 4

_TEXT_VECTOR_NORM = 1 << 12
_CENTROID_NORM = 1 << 30


def discover_topics(
    staged_df: DataFrame,
    rules: Sequence[ClassificationRule],
    n_topics: int = 12,
    n_words: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the topics of unmatched datasets, largest first, with top words and a sample title.

    There are at most `n_topics`, plus one for datasets that share no informative word with any
    other. Common words get low weights, so no language needs a stop word list.
    """
    texts = materialize(_get_unmatched_datasets(staged_df, rules))
    n_texts = texts.count()
    vectors = materialize(_vectorize_texts(texts, n_texts))
    assignments = _assign_nearest_topic(
        vectors, _fit_centroids(vectors, n_topics, seed)
    )
    labeled_texts = materialize(
        texts.join(assignments, "record_id", "left").fillna({"theme": -1, "fit": 0})
    )

    topics = labeled_texts.groupBy("theme").agg(
        F.count("*").alias("n_datasets"),
        F.max_by("title", F.struct("fit", "title")).alias("sample_title"),
    )
    # An unpartitioned window is safe here: there is only one row per topic.
    size_window = Window.orderBy(F.desc("n_datasets"), "theme")
    return topics.join(
        _top_words_per_topic(labeled_texts, n_words), "theme", "left"
    ).select(
        F.row_number().over(size_window).alias("topic_no"),
        "n_datasets",
        (F.col("n_datasets") / n_texts).alias("share"),
        F.coalesce("typical_words", F.array()).alias("typical_words"),
        "sample_title",
    )


def _get_unmatched_datasets(
    staged_df: DataFrame, rules: Sequence[ClassificationRule]
) -> DataFrame:
    """Return `record_id`, `title` and distinct `words` of the latest unmatched record per URL.

    Without deduplication, every dataset that is found often would form its own topic.
    """
    unmatched_df = (
        with_matched_rules(staged_df, record_text(), rules)
        .withColumn("n_matches", prevent_inlining(F.size("matched_rules")))
        .filter("n_matches = 0")
        .select(
            F.expr("coalesce(nullif(project_url, ''), string(record_id)) AS dataset"),
            "fetched_at",
            "record_id",
            "title",
            F.array_distinct(tokens(record_text())).alias("words"),
        )
    )
    latest_df = get_latest_per_key(
        unmatched_df, ["dataset"], ["fetched_at", "record_id"]
    )
    return latest_df.select("record_id", "title", "words")


def _vectorize_texts(texts: DataFrame, n_texts: int) -> DataFrame:
    """Return each text's `terms`: its hashed features and IDF weights, scaled to a fixed L2 norm.

    Features that occur in all texts or in only one get zero weight, as they can't identify a topic.
    """
    features = F.array_distinct(
        F.transform("words", lambda word: F.pmod(F.hash(word), NUM_FEATURES))
    )
    text_features = texts.select("record_id", F.explode(features).alias("feature"))
    idf = F.expr(
        f"bigint({_TEXT_VECTOR_NORM} * ln({n_texts} / count) * (1 - 1 / count)) AS weight"
    )
    weights = (
        text_features.groupBy("feature")
        .count()
        .select("feature", idf)
        .filter("weight > 0")
    )

    def scale_term(term):
        return term.withField("weight", F.ceil(term["weight"] * F.col("scale")))

    return (
        text_features.join(F.broadcast(weights), "feature")
        .groupBy("record_id")
        .agg(
            F.collect_list(F.struct("feature", "weight")).alias("terms"),
            F.expr(f"{_TEXT_VECTOR_NORM} / sqrt(sum(weight * weight)) AS scale"),
        )
        .select("record_id", F.transform("terms", scale_term).alias("terms"))
    )


def _fit_centroids(vectors: DataFrame, n_topics: int, seed: int) -> np.ndarray:
    """Return the unnormalized centroids: one row per topic, holding the sum of its text vectors."""
    shuffled_ids = vectors.select("record_id").orderBy(
        F.xxhash64(F.lit(seed), "record_id")
    )
    seeds = [
        (*row, topic)
        for topic, row in enumerate(shuffled_ids.take(SEEDS_PER_TOPIC * n_topics))
    ]
    centroids = _sum_vectors_by_topic(
        vectors,
        create_literal_table(vectors.sparkSession, seeds, "record_id long, theme int"),
    )
    centroids = _merge_centroids(
        _refine_centroids(vectors, centroids, PASSES_BEFORE_MERGING), n_topics
    )
    return _refine_centroids(vectors, centroids, PASSES_AFTER_MERGING)


def _refine_centroids(
    vectors: DataFrame, centroids: np.ndarray, max_iterations: int
) -> np.ndarray:
    for _ in range(max_iterations):
        previous = centroids
        centroids = _sum_vectors_by_topic(
            vectors, _assign_nearest_topic(vectors, centroids)
        )
        if np.array_equal(previous, centroids):
            break
    return centroids


def _assign_nearest_topic(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each text's nearest topic as `theme` (1-based) and its similarity score as `fit`.

    Texts that share no feature with any centroid are assigned topic 0.
    """
    normalized = np.ceil(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True) * _CENTROID_NORM
    )
    active_features = np.flatnonzero(normalized.any(axis=0))
    centroids_df = create_literal_table(
        vectors.sparkSession,
        zip(active_features.tolist(), normalized.T[active_features].astype(np.int32)),
        "feature int, centres array<int>",
    )
    scores_sql = "".join(
        f", sum(weight * centres[{topic}])" for topic in range(len(centroids))
    )
    return (
        vectors.select("record_id", F.inline("terms"))
        .join(F.broadcast(centroids_df), "feature", "left")
        .groupBy("record_id")
        .agg(F.expr(f"array(0 * count(*){scores_sql}) AS fits"))
        .withColumn("fit", F.array_max("fits"))
        .selectExpr("record_id", "int(array_position(fits, fit)) - 1 AS theme", "fit")
    )


def _sum_vectors_by_topic(vectors: DataFrame, assignments: DataFrame) -> np.ndarray:
    totals = (
        vectors.join(assignments, "record_id")
        .select("theme", F.inline("terms"))
        .groupBy("theme", "feature")
        .sum("weight")
    )
    topics, features, weights = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    nonempty_topics, row_indices = np.unique(topics, return_inverse=True)
    centroids = np.zeros((len(nonempty_topics), NUM_FEATURES))
    centroids[row_indices, features] = weights
    return centroids


def _merge_centroids(centroids: np.ndarray, n_topics: int) -> np.ndarray:
    """Greedily merge the lowest-loss pair until at most `n_topics` remain and none are similar."""
    gram_matrix = centroids @ centroids.T
    groups = np.eye(len(centroids))
    while len(groups) > 1:
        dots = groups @ gram_matrix @ groups.T
        a, b = np.triu_indices(len(groups), k=1)
        norms = np.sqrt(dots.diagonal())
        loss = norms[a] + norms[b] - np.sqrt(dots[a, a] + dots[b, b] + 2 * dots[a, b])
        if len(groups) <= n_topics:
            residual = dots - np.outer(dots.sum(axis=0), dots.sum(axis=0)) / dots.sum()
            loss[
                residual[a, b]
                < TOPIC_MERGE_THRESHOLD
                * np.sqrt(np.abs(residual[a, a] * residual[b, b]))
            ] = np.inf
        best_pair = loss.argmin()
        if np.isinf(loss[best_pair]):
            break
        groups[a[best_pair]] += groups[b[best_pair]]
        groups = np.delete(groups, b[best_pair], axis=0)
    return groups @ centroids


def _top_words_per_topic(labeled_texts: DataFrame, n_words: int) -> DataFrame:
    """Return each topic's most overrepresented words, ranked by log-likelihood ratio."""
    word_count = F.sum(F.size("words"))
    topic_shares = labeled_texts.groupBy("theme").agg(word_count.alias("uses"))
    topic_shares = topic_shares.withColumn(
        "share", F.try_divide("uses", labeled_texts.agg(word_count).scalar())
    )
    rank_window = Window.partitionBy("theme").orderBy(
        F.desc("excess"), F.desc("count"), "word"
    )
    return (
        labeled_texts.select("theme", F.explode("words").alias("word"))
        .groupBy("theme", "word")
        .count()
        .join(F.broadcast(topic_shares), "theme")
        .withColumn(
            "expected", F.sum("count").over(Window.partitionBy("word")) * F.col("share")
        )
        .filter("count >= expected")
        .withColumn(
            "excess", F.expr("count * ln(count / expected) - (count - expected)")
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n_words)
        .groupBy("theme")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "typical_words"
            )
        )
    )
