"""Test that each pipeline stage drops the bad rows injected for it and preserves clean documents."""

from random import Random

import pytest

import corpus_pipeline
from gleanery.llm.execution import store
from gleanery.llm.language import fit_language_model
from gleanery.llm.queries import BYTE_RANKS
from gleanery.llm.vocabularies import vocabulary_path
from gleanery.sources.tables import create_literal_table
from tests.builders import sort_rows, collect_sorted
from tests.llm.brute_force import byte_encoding
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    random_prose,
    with_colliding_columns,
)

QUESTION = random_prose(Random(14), 30)
FOOTER = "All rights reserved by nobody"
RESULT_COLUMNS = (
    "score",
    "lang_pred",
    "kept_text",
    "n_removed",
    "n_links",
    "n_hit",
    "decoded",
)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_literal_table(
        spark, [(1, QUESTION), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_its_injected_rows(spark, folder):
    rng = Random(15)
    clean_texts = {
        doc_id: random_prose(rng, 120, ("north", "south")[doc_id % 2])
        for doc_id in range(12)
    }
    clean_texts |= {
        12: random_prose(rng, 9000),
        None: f"{random_prose(rng, 40)}\n{random_prose(rng, 40, 'south')}",
    }
    rows = [
        (n, f"{clean_texts[n]}\n{FOOTER}", ("north", "south")[n % 2], f"site{n}")
        for n in range(12)
    ]
    rows += [
        (12, clean_texts[12], None, None),
        (None, clean_texts[None], None, "site0"),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (20, None),
            (21, ""),
            (22, "404"),
            (23, "ภาษาไทย ภาษาไทย ภาษาไทย the"),
        ],
        "line_dedup": [(30, f"{FOOTER}\n")],
        "near_duplicates": [
            (3, clean_texts[3]),
            (40, clean_texts[1]),
            (41, apply_random_edits(rng, clean_texts[2], 1)),
        ],
        "decontamination": [(50, f"{random_prose(rng, 80)} {QUESTION.upper()}")],
        "bpe_encoding": [],
    }
    rows += [
        (*row, None, "site0")
        for bad_rows in bad_rows_by_stage.values()
        for row in bad_rows
    ]
    docs_df = input_df = with_colliding_columns(documents(spark, rows), *RESULT_COLUMNS)

    remaining_ids = [row[:1] for row in rows]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = store(stage(spark, docs_df, folder))
        for row in bad_rows_by_stage[name]:
            remaining_ids.remove(row[:1])
        assert collect_sorted(docs_df, "doc_id") == sort_rows(remaining_ids), name

    clean_texts[0] += f"\n{FOOTER}"
    encode = byte_encoding(vocabulary_path(BYTE_RANKS)).encode_ordinary
    assert collect_sorted(
        docs_df, "doc_id", "text", "n_chars", "token_ids", "round_trip"
    ) == sort_rows(
        (doc_id, text, len(text), encode(text), True)
        for doc_id, text in clean_texts.items()
    )
    longest_doc = docs_df.filter("doc_id = 12").first()
    assert longest_doc.lang == "north"
    assert all(
        longest_doc[name] == name for name in (*COLLIDING_COLUMN_NAMES, *RESULT_COLUMNS)
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns[-3:], result_df.collect()) == (
        ["token_ids", "n_tokens", "round_trip"],
        [],
    )


def test_cross_source_deduplication_keeps_one_intact_article_and_ignores_shared_footer(
    spark, folder
):
    rng = Random(16)
    article_lines = [random_prose(rng, 40) for _ in range(12)]
    footer = random_prose(rng, 60, "south")
    pages = {n: random_prose(rng, 30) for n in range(12)}
    near_duplicates = {
        100
        + n: "\n".join(
            [*article_lines[:n], f"edit{n} {article_lines[n]}", *article_lines[n + 1 :]]
        )
        for n in range(12)
    }
    rows = [
        (n, f"{text}\n{footer}", None, str(n % 100))
        for n, text in (pages | near_duplicates).items()
    ]
    cleaned_df = store(
        corpus_pipeline.strip_boilerplate(spark, documents(spark, rows), folder)
    )
    pages[0] += f"\n{footer}"
    assert dict(collect_sorted(cleaned_df, "doc_id", "text")) == pages | near_duplicates
    deduplicated_df = corpus_pipeline.keep_one_of_each_family(spark, cleaned_df, folder)
    assert dict(collect_sorted(deduplicated_df, "doc_id", "text")) == pages | {
        100: near_duplicates[100]
    }


def test_language_filter_keeps_unlabelled_corpus_unless_model_is_given(
    spark, folder, caplog
):
    rng = Random(17)
    raw_df = documents(
        spark, [(1, random_prose(rng, 50), None, "a"), (2, "404", None, "a")]
    )
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, raw_df, folder)
    ) == collect_sorted(raw_df)
    assert "all are kept" in caplog.text

    model = fit_language_model(
        documents(spark, [(1, random_prose(rng, 500), "north", None)])
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, raw_df, folder, model)
    assert collect_sorted(filtered_df, "doc_id", "lang") == [(1, "north")]
