"""Tests that boilerplate lines and duplicate substrings are removed and other text is preserved."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.llm import substrings
from gleanery.llm.boilerplate import remove_boilerplate, widespread_lines
from gleanery.llm.substrings import remove_duplicate_substrings
from gleanery.sources.tables import create_literal_table
from tests.builders import sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
)


def make_repeated_passages() -> list[tuple]:
    rng = Random(6)
    shared_passages = [random_prose(rng, size) for size in (4, 34, 35, 36, 90)]
    texts = [
        " ".join(
            rng.choice([random_prose(rng, rng.randrange(50)), *shared_passages])
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(60)
    ]
    passage = random_prose(rng, 40)
    article = random_prose(rng, 400)
    texts += [
        f"{passage} and\n{passage}",
        "echo " * 900,
        "tick tock " * 18,
        article,
        apply_random_edits(rng, article, 4),
    ]
    return [*make_edge_case_rows(), *enumerate(texts, start=100)]


def assert_repeats_are_exact(spark, rows, length, **options):
    actual = remove_duplicate_substrings(
        make_texts_df(spark, rows), length, **options
    ).collect()
    assert sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            brute_force.split_on_whitespace(row.kept_text),
        )
        for row in actual
    ) == sort_rows(brute_force.without_repeats(rows, length))


@pytest.mark.parametrize("length", [35, 6, 1])
def test_substring_deduplication_matches_brute_force(spark, length):
    assert_repeats_are_exact(spark, make_repeated_passages(), length)


@pytest.mark.usefixtures("without_broadcasts")
def test_substring_deduplication_is_exact_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(substrings, "OVERLOAD", 1)
    assert_repeats_are_exact(spark, make_repeated_passages(), 35, bucket_bytes=1000)


def test_phrase_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    rng = Random(7)
    phrase = random_prose(rng, 33)
    rows = [(doc_id, f"first{doc_id} {phrase} last{doc_id}") for doc_id in range(600)]
    step_dfs = []
    original_map_batches = substrings.map_batches
    monkeypatch.setattr(
        substrings,
        "map_batches",
        lambda *args: step_dfs.append(original_map_batches(*args)) or step_dfs[-1],
    )
    remove_duplicate_substrings(make_texts_df(spark, rows), bucket_bytes=4000)

    planned_loads_df = step_dfs[0]
    actual_loads_df = step_dfs[1].select("bucket", F.length("places"))
    for loads_df, is_balanced in ((planned_loads_df, False), (actual_loads_df, True)):
        totals = Counter()
        for bucket, load in loads_df.collect():
            totals[bucket] += load
        assert (max(totals.values()) < 0.1 * totals.total()) == is_balanced


def test_substring_deduplication_preserves_whitespace(spark):
    rows = [(1, "One  two\nx y z\tthree x y z"), (2, "X y z"), (3, None)]
    assert collect_sorted(
        remove_duplicate_substrings(make_texts_df(spark, rows), 3),
        "doc_id",
        "kept_text",
        "removed_spans",
    ) == [
        (1, "One  two\nthree ", [(2, 5), (6, 9)]),
        (2, "X y z", []),
        (3, None, []),
    ]


def make_site_texts_df(spark, rows):
    return create_literal_table(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)


def test_boilerplate_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "Accept cookies\nOur motto\n\nStory one", "a"),
        (2, "Our motto\nStory two\n  Accept cookies\r\nOur motto", "a"),
        (3, "Accept cookies", "b"),
        (4, "\nAccept cookies\nOur motto\naccept cookies", None),
    ]
    assert collect_sorted(
        remove_boilerplate(make_site_texts_df(spark, rows), min_sites=2),
        "doc_id",
        "kept_text",
        "n_removed",
    ) == [
        (1, "Our motto\n\nStory one", 1),
        (2, "Our motto\nStory two\nOur motto", 1),
        (3, "", 1),
        (4, "\nOur motto\naccept cookies", 1),
    ]


def test_spare_first_keeps_first_occurrence_of_each_line(spark):
    rows = [
        (None, "One\nTwo", "a"),
        (7, "One\nTwo\nOwn", "b"),
        (3, "One\nTwo\nOne", "c"),
    ]
    cleaned_df = remove_boilerplate(
        make_site_texts_df(spark, rows), min_sites=3, spare_first=True
    )
    assert collect_sorted(cleaned_df, "doc_id", "kept_text") == [
        (None, ""),
        (3, "One\nTwo"),
        (7, "Own"),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_boilerplate_removal_matches_brute_force(spark):
    rng = Random(8)
    lines = ["", " ", *(random_prose(rng, 3) for _ in range(120))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)]
    rows = [
        (*row, rng.choice([None, *"abcdefghijklmnopqrst"]))
        for row in (*make_edge_case_rows(), *enumerate(texts))
    ]
    cleaned_df = remove_boilerplate(make_site_texts_df(spark, rows), min_sites=9)
    expected = brute_force.without_boilerplate(rows, 9)
    assert collect_sorted(cleaned_df, "doc_id", "kept_text", "n_removed") == sort_rows(
        expected
    )


def test_site_counts_are_exact_near_threshold_and_approximate_far_above(spark):
    site_counts = [3, 900, *range(1990, 2011), 6000]
    lines_df = create_literal_table(spark, zip(site_counts), "line long")
    line_sites_df = lines_df.select(
        "line", F.explode(F.expr("sequence(line * line, line * line + line - 1)"))
    )
    result_df = widespread_lines(
        line_sites_df.toDF("line", "site"), min_sites=2000, sketch_bits=9
    )
    *near_threshold_rows, (frequent_line, estimate, is_exact) = collect_sorted(
        result_df
    )
    assert near_threshold_rows == [
        (n_sites, n_sites, True) for n_sites in range(2000, 2011)
    ]
    assert (frequent_line, estimate, is_exact) == (
        6000,
        pytest.approx(6000, rel=0.2),
        False,
    )
