"""Predict a property of a dataset from its title and description.

The model is naive Bayes over all words significantly associated with at least one label. It is
stored as two tables, fitted by aggregation and applied with a join, so it scales to any
vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.analytics.datasets import latest_projects
from gleanery.functions.files import QDA_PROJECT
from gleanery.functions.text import tokens
from gleanery.operators.joins import lookup, salted_lookup
from gleanery.sizing import broadcast_if_small
from gleanery.sources.scratch import materialize, scratch_scope
from gleanery.sources.store import Snapshot, open_store

# Datasets whose id is a multiple of this are held out of training, so their scores are unbiased.
HOLDOUT_MODULUS = 5
# Critical value of the G-test statistic at p = 0.001.
MIN_FEATURE_SCORE = 10.83
SMOOTHING = 0.5


def train_primary_class_model(projects: DataFrame, model_folder: str) -> DataFrame:
    """Train and save a primary class model, and return its predictions for the holdout set.

    If the training set is empty, the prediction is '' with confidence 0.
    """
    scored = _fit_and_score(
        projects, F.col("primary_class"), model_folder, absence_counts=False
    )
    return scored.selectExpr(
        "id",
        "label AS stored_class",
        "coalesce(predicted, '') AS predicted_class",
        "coalesce(chances[predicted], 0) AS confidence",
    )


def predict_analysis_projects(projects: DataFrame, model_folder: str) -> DataFrame:
    """Train and save a model of which datasets contain analysis files, and score the holdout set.

    If the training set has no positive examples, every score is 0.
    """
    is_qda = (F.col("type") == QDA_PROJECT).cast("string")
    # Few words are informative here, so use the Bernoulli model, which also scores their absence.
    return _fit_and_score(
        projects, is_qda, model_folder, absence_counts=True
    ).selectExpr(
        "id", "boolean(label) AS is_qda", "coalesce(chances['true'], 0) AS score"
    )


def with_words(df: DataFrame) -> DataFrame:
    """Add `words`, the models' only feature column: distinct tokens of title and description."""
    text = F.concat_ws(" ", "title", "description")
    return df.withColumn("words", F.array_distinct(tokens(text)))


def fit_classifier(
    training_df: DataFrame, model_folder: str, absence_counts: bool
) -> Snapshot:
    """Fit a naive Bayes model on `words` and a string `label` column, and save it.

    The model is Bernoulli if `absence_counts` is true, otherwise multinomial. In both cases a
    label's log-likelihood is the sum of its `bias`, its `per_word` weight for each selected feature
    in the text, and the `boost` of each of those features that occurred with the label in training.
    """
    spark = training_df.sparkSession
    with scratch_scope(spark):
        class_sizes = materialize(
            training_df.groupBy("label").agg(F.count("*").alias("size"))
        )
        feature_counts = materialize(_select_features(training_df, class_sizes))
        vocab_size = feature_counts.select("word").distinct().count()
        count = F.col("count")
        size = F.col("size")
        zero = F.lit(0)

        def log_prob_absent(word_count: Column) -> Column:
            probability = (size - word_count + SMOOTHING) / (size + 2 * SMOOTHING)
            return F.log(probability) if absence_counts else F.lit(0.0)

        absence_delta = log_prob_absent(count) - log_prob_absent(zero)
        boost = (F.log1p(count / SMOOTHING) - absence_delta).alias("boost")
        word_weights = feature_counts.groupBy("word").agg(
            F.collect_list(F.struct("label", boost)).alias("boosts")
        )

        label_totals = feature_counts.groupBy("label").agg(
            F.sum(count).alias("uses"), F.sum(absence_delta).alias("less")
        )
        multinomial_denominator = F.zeroifnull("uses") + SMOOTHING * max(vocab_size, 1)
        denominator = (
            size + 2 * SMOOTHING if absence_counts else multinomial_denominator
        )
        label_weights = class_sizes.join(label_totals, "label", "left").select(
            "label",
            (
                F.log(size) + vocab_size * log_prob_absent(zero) + F.zeroifnull("less")
            ).alias("bias"),
            (F.log(SMOOTHING / denominator) - log_prob_absent(zero)).alias("per_word"),
        )
        store = open_store(spark, model_folder).emptied()
        return store.commit(replace={"labels": label_weights, "words": word_weights})


def apply_classifier(df: DataFrame, model_folder: str) -> DataFrame:
    """Load a saved model and add the `predicted` label and `chances`, a label-to-probability map.

    `df` must be a materialized table with `words` and a unique `id`.
    """
    model = open_store(df.sparkSession, model_folder)
    exploded_words = df.select("id", F.explode("words").alias("word"))
    document_boosts = (
        salted_lookup(exploded_words, model.read("words"), "word", "inner", ["id"])
        .select("id", F.posexplode("boosts"))
        .groupBy("id", "col.label")
        .agg(F.sum("col.boost").alias("boost"), F.expr("count_if(pos = 0) AS n"))
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "boost"))).alias(
                "boosts"
            ),
            F.sum("n").alias("n_telling"),
        )
    )
    label_weights = (
        model.read("labels").agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()
    )
    score_sql = "one.bias + zeroifnull(n_telling) * one.per_word + zeroifnull(boosts[one.label])"
    probabilities_sql = "aggregate(odds, 0D, (a, b) -> a + b, total -> transform(odds, one -> one / total))"
    return (
        lookup(df, document_boosts, "id", "left")
        .withColumn("labels", label_weights)
        .withColumn("scores", F.expr(f"transform(labels, one -> {score_sql})"))
        .withColumn("best", F.array_max("scores"))
        .withColumn("odds", F.expr("transform(scores, score -> exp(score - best))"))
        .selectExpr(
            *df.columns,
            "get(labels.label, int(array_position(scores, best)) - 1) AS predicted",
            f"map_from_arrays(labels.label, {probabilities_sql}) AS chances",
        )
    )


def _fit_and_score(
    projects: DataFrame, label: Column, model_folder: str, absence_counts: bool
) -> DataFrame:
    labelled = with_words(projects).withColumn("label", label)
    latest = latest_projects(labelled, "words", "label")
    datasets = materialize(latest.select("id", "words", "label"))
    is_held_out = F.col("id") % HOLDOUT_MODULUS == 0
    fit_classifier(datasets.filter(~is_held_out), model_folder, absence_counts)
    return apply_classifier(datasets.filter(is_held_out), model_folder)


def _select_features(training_df: DataFrame, class_sizes: DataFrame) -> DataFrame:
    """Return the per-label `count` of words over- or underrepresented in some label (G-test)."""

    def g_test_term(observed: str, expected: str) -> str:
        return f"if({observed} > 0, ({observed}) * ln(({observed}) / ({expected})), 0)"

    log_ratio_sql = f"{g_test_term('count', 'n * share')} + {g_test_term('n - count', 'n * (1 - share)')}"
    word_window = Window.partitionBy("word")
    return (
        training_df.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
        .join(broadcast_if_small(class_sizes), "label")
        .withColumn("share", F.col("size") / class_sizes.agg(F.sum("size")).scalar())
        .withColumn("n", F.sum("count").over(word_window))
        .withColumn("evidence", 2 * F.max(F.expr(log_ratio_sql)).over(word_window))
        .filter((F.col("n") > 1) & (F.col("evidence") >= MIN_FEATURE_SCORE))
        .select("word", "label", "count", "size")
    )
