"""Evaluate models on held-out rows and on synthetic corpora with known structure."""

from collections import Counter
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from gleanery.learning import classifiers
from gleanery.learning.topics import discover_topics
from gleanery.learning.word_vectors import find_term_aliases, suggest_search_terms
from gleanery.queries import models
from gleanery.settings import read_rules
from gleanery.sources.tables import create_literal_table, read_table
from tests.builders import (
    LARGE_INPUT_SETTINGS,
    make_child_rows,
    project,
    make_record,
    collect_sorted,
    session_settings,
    table,
)


def test_classifier_beats_majority_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = models.learn_primary_class(spark, sample_dir).collect()
    baseline_accuracy = max(Counter(row.stored_class for row in rows).values()) / len(
        rows
    )
    assert (
        mean(row.stored_class == row.predicted_class for row in rows)
        > baseline_accuracy + 0.12
    )
    assert all(0 <= row.confidence <= 1 for row in rows)

    projects = read_table(spark, sample_dir, "projects")
    masked = projects.withColumn(
        "primary_class", F.expr("if(id % 5 = 0, 'hidden', primary_class)")
    )
    predictions = classifiers.train_primary_class_model(masked, str(tmp_path / "model"))
    assert collect_sorted(predictions, "id", "predicted_class", "confidence") == [
        (row.id, row.predicted_class, pytest.approx(row.confidence))
        for row in sorted(rows)
    ]


def test_analysis_projects_score_higher_than_others(spark, sample_dir):
    rows = models.predict_analysis_projects(spark, sample_dir).collect()
    roc_auc = mean(
        (a.score > b.score) + (a.score == b.score) / 2
        for a in rows
        for b in rows
        if a.is_qda and not b.is_qda
    )
    assert roc_auc > 0.7
    assert all(0 <= row.score <= 1 for row in rows)


def test_scoring_handles_empty_texts_and_single_label(spark, tmp_path):
    projects = table(
        spark, "projects", [project(1), project(2), project(5, type="QDA_PROJECT")]
    )
    scored = classifiers.predict_analysis_projects(projects, str(tmp_path / "model"))
    assert collect_sorted(scored) == [(5, True, 0.0)]


def test_empty_training_set_returns_default_predictions(spark, tmp_path):
    projects = table(
        spark, "projects", [project(5, type="QDA_PROJECT", primary_class="a")]
    )
    scored = classifiers.predict_analysis_projects(projects, str(tmp_path / "types"))
    assert collect_sorted(scored) == [(5, True, 0.0)]
    predictions = classifiers.train_primary_class_model(
        projects, str(tmp_path / "classes")
    )
    assert collect_sorted(predictions) == [(5, "a", "", 0.0)]


@pytest.mark.parametrize("absence_counts", [False, True])
def test_classifier_uses_all_informative_words_in_large_vocabulary(
    spark, tmp_path, absence_counts
):
    vocabulary = spark.range(12_000).selectExpr(
        "id", "string(id % 2) AS label", "array(string(id)) AS words"
    )
    examples = spark.range(20).selectExpr(
        "string(id % 2) AS label",
        "cast(sequence(id % 2, 11999, 2) AS array<string>) AS words",
    )
    classifiers.fit_classifier(examples, tmp_path, absence_counts)
    scored = classifiers.apply_classifier(vocabulary, tmp_path)
    assert scored.filter("predicted = label AND chances[label] > 0.9").count() == 12_000


def make_topic_corpus(n_topics: int, n_texts: int) -> tuple[list[set[str]], list[dict]]:
    """Return topic vocabularies and records that each mix one topic's words with shared words."""
    rng = Random(5)
    topics = [[f"theme{topic}word{i}" for i in range(30)] for topic in range(n_topics)]
    shared_words = [f"common{i}" for i in range(20)]
    texts = [
        rng.sample(topics[n % n_topics], 8) + rng.sample(shared_words, 6)
        for n in range(n_texts)
    ]
    records = [
        make_record(n, title="The", description=" ".join(words))
        for n, words in enumerate(texts)
    ]
    return [set(topic) for topic in topics], records


@pytest.mark.parametrize("n_themes, n_texts", [(3, 150), (12, 2400)])
def test_recovers_synthetic_topics_with_default_settings(answer, n_themes, n_texts):
    topics, records = make_topic_corpus(n_themes, n_texts)
    records += records[:40] + [
        make_record(-1, title="Ruled out", description="theme0word1 theme0word2")
    ]
    rules = [{"rule_ord": 1, "division": "72", "cues": ["ruled"]}]
    rows = answer("discover_topics", staged_records=records, class_rules=rules)
    assert [row[:2] for row in rows] == [
        (n + 1, n_texts // n_themes) for n in range(n_themes)
    ]
    assert all(sum(set(row[3]) < topic for row in rows) == 1 for topic in topics)


def test_topics_are_independent_of_partitioning(spark, sample_dir):
    staged = read_table(spark, sample_dir, "staged_records")
    rules = read_rules(spark, sample_dir)
    expected = collect_sorted(discover_topics(staged, rules))
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        assert collect_sorted(discover_topics(staged.repartition(7), rules)) == expected
    assert len(expected) > 3


def test_suggests_words_and_keywords_sharing_context_with_search_term(spark):
    rng = Random(6)
    contexts = {
        (
            "codeloom",
            "tagwright",
            "memo-kit",
        ): "coded export memos segments nodes".split(),
        ("oyster", "trawler", "salt-marsh"): "tidal catch harbour nets brine".split(),
    }
    projects, keywords = [], []
    for project_id in range(180):
        terms, context_words = rng.choice(list(contexts.items()))
        term = rng.choice(terms)
        words = rng.sample(context_words, 2)
        if "-" in term:
            keywords.append((project_id, term))
        projects.append(
            project(
                project_id, title=" ".join(words if "-" in term else [term, *words])
            )
        )
    suggestions = suggest_search_terms(
        table(spark, "projects", projects),
        table(spark, "project_keywords", make_child_rows("keyword", keywords)),
        create_literal_table(
            spark, [("Codeloom",), ("oyster",), ("unheard of",)], "query_string string"
        ),
        k=2,
    )
    assert collect_sorted(suggestions, "query_string", "suggestion") == [
        ("Codeloom", "memo kit"),
        ("Codeloom", "tagwright"),
        ("oyster", "salt marsh"),
        ("oyster", "trawler"),
    ]


def test_aliases_match_context_of_full_term(spark):
    rng = Random(7)
    contexts = {
        (
            '"Open-Coding"',
            "open coding",
            "tagwright",
        ): "coded export memos segments nodes".split(),
        ("OPEN", "ajar"): "door window hatch gate lid".split(),
    }
    notes = []
    for project_id in range(400):
        terms, context_words = rng.choice(list(contexts.items()))
        before, after = rng.sample(context_words, 2)
        notes.append(
            (project_id, f"Note{project_id}: {before} {rng.choice(terms)} {after}.")
        )
    aliases = find_term_aliases(
        table(spark, "project_notes", make_child_rows("note", [*notes, (0, None)])),
        create_literal_table(
            spark, [("open coding",), ("open",), ("--",)], "query_string string"
        ),
        k=1,
    )
    assert collect_sorted(aliases, "query_string", "suggestion") == [
        ("open", "ajar"),
        ("open coding", "tagwright"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.learn_primary_class,
        models.predict_analysis_projects,
        models.discover_topics,
        models.suggest_search_terms,
        models.find_term_aliases,
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    result = query(spark, awkward_dir)
    empty_result = query(spark, empty_dir)
    assert all(None not in row for row in collect_sorted(result))
    assert (empty_result.dtypes, empty_result.count()) == (result.dtypes, 0)
