"""Tests that the phrase index finds every benchmark n-gram occurrence, with no false positives."""

from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.llm.decontamination import decontaminate, mark_contamination
from gleanery.llm.phrase_index import (
    build_index,
    find_phrases,
    filter_postings,
    load_index,
    tokenize,
)
from gleanery.sources.tables import create_literal_table
from tests.builders import get_executed_plan, sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
)


def make_benchmark_df(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("joins", ["as_if_large", "without_broadcasts"])
def test_contamination_matches_brute_force(request, spark, joins):
    request.getfixturevalue(joins)
    rng = Random(9)
    questions = [random_prose(rng, size) for size in (1, 2, 3, 9, 10, 11, 25, 40)]
    items = [
        *enumerate(questions),
        (7, "la " * 12),
        (8, questions[6]),
        (8, questions[6]),
    ]
    items += [
        (9, None),
        (10, "?!"),
        (11, "never seen anywhere"),
        (None, "12 30"),
        (12, "ONE"),
    ]
    leaks = [
        *questions,
        "La-la, " * 8,
        *(apply_random_edits(rng, questions[-1], 1) for _ in range(5)),
    ]
    texts = [
        ", ".join(
            rng.choice([random_prose(rng, 20), rng.choice(leaks).title()])
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(80)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, start=100),
        (100, texts[0]),
        (None, questions[-1]),
    ]
    marked_df = mark_contamination(
        make_texts_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_sorted(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(
        (*row, row[2] > 0) for row in brute_force.find_contamination(rows, items, 10)
    )


def test_proximity_matches_report_term_displacement(spark):
    rows = [
        (1, "the quick zebra jumps"),
        (2, "so the quick old zebra jumps"),
        (3, "zebra quick jumps the"),
        (4, "the quick zebra never ever really jumps"),
        (5, "the quick jumps the quick jumps"),
    ]
    phrases = [
        (1, ["the", "quick", "zebra", "jumps"]),
        (2, []),
        (3, None),
        (4, ["quick", "zebra"]),
    ]
    phrases = create_literal_table(spark, phrases, "phrase_id int, terms array<string>")
    matches_df = find_phrases(build_index(make_texts_df(spark, rows)), phrases, slop=2)
    assert collect_sorted(
        matches_df, "phrase_id", "doc_id", "start", "displacement"
    ) == [
        (1, 1, 0, 0),
        (1, 2, 2, 1),
        (4, 1, 1, 0),
        (4, 2, 3, 1),
        (4, 3, -1, 2),
        (4, 4, 1, 0),
    ]


def test_proximity_hits_stay_within_document_bounds(spark):
    docs_df = make_texts_df(spark, [(1, "zebra quick"), (2, "quick")])
    marked_df = mark_contamination(
        docs_df, make_benchmark_df(spark, [(1, "quick zebra")]), slop=2
    )
    assert collect_sorted(marked_df, "doc_id", "hit_spans") == [(1, [(0, 1)]), (2, [])]


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, "What is two plus two?"),
        (1, "Two plus three"),
        (2, None),
        (2, None),
        (None, "two PLUS two"),
    ]
    clean_df = decontaminate(
        make_texts_df(spark, rows), make_benchmark_df(spark, [(1, "two plus two")])
    )
    assert collect_sorted(clean_df) == [(1, "Two plus three"), (2, None), (2, None)]


def test_empty_benchmark_matches_nothing(spark):
    marked_df = mark_contamination(
        make_texts_df(spark, [(1, "a few words")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted(
        marked_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(3, 0, [], False)]


def test_persisted_index_is_sorted_by_term_and_reusable_across_benchmarks(
    spark, tmp_path, monkeypatch
):
    docs_df = make_texts_df(
        spark, [(1, "To be, or not to be"), (2, "not yet"), (3, None)]
    )
    build_index(docs_df, tmp_path)
    index = load_index(spark, tmp_path)
    assert collect_sorted(index.documents, "doc_id", "n_words") == [
        (1, 6),
        (2, 2),
        (3, 0),
    ]
    assert collect_sorted(
        index.postings.filter("term = xxhash64('be')"), "position"
    ) == [(1,), (5,)]
    for path in index.postings.inputFiles():
        terms = spark.read.parquet(path).select("term").collect()
        assert terms == sort_rows(terms)

    monkeypatch.delattr("gleanery.llm.decontamination.build_index")
    for item, expected in {"to be": [4, 0, 0], "not": [1, 1, 0]}.items():
        marked_df = mark_contamination(
            docs_df, make_benchmark_df(spark, [(1, item)]), index=index
        )
        assert collect_sorted(marked_df, "doc_id", "n_hit") == list(
            enumerate(expected, start=1)
        )


@pytest.mark.parametrize("joins", ["as_if_large", "without_broadcasts"])
def test_postings_are_filtered_without_shuffle_for_10mb_benchmark(
    request, spark, joins
):
    request.getfixturevalue(joins)

    def generate_texts(prefix: str, n_texts: int):
        words_expr = f"transform(sequence(0, 99), n -> '{prefix}' || (id * 100 + n) * 7919 % 150000)"
        return spark.range(n_texts).selectExpr(
            "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
        )

    items_df = generate_texts("question", 8000)
    assert items_df.selectExpr("sum(length(text))").first()[0] > 10 << 20
    index = build_index(generate_texts("other", 1000).union(items_df.limit(2)))
    terms_df = items_df.select(F.explode(tokenize("text"))).select(
        F.xxhash64("col").alias("term")
    )
    filtered_df = filter_postings(index.postings, terms_df)
    scan_plan = get_executed_plan(filtered_df).split("BroadcastQueryStage")[0]
    assert "position" in scan_plan and "Exchange" not in scan_plan
    assert 200 <= filtered_df.count() < 200 + index.postings.count() / 100
