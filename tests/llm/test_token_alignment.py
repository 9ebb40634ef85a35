"""Tests for token alignments and scores against a byte-level, full-text reference."""

from random import Random

import pyarrow as pa
import pytest

from gleanery.llm import token_alignment, token_memo
from gleanery.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from gleanery.llm.token_alignment import align_tokens, count_links, score_links
from gleanery.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from gleanery.llm.vocabularies import read_vocabulary, vocabulary_path
from gleanery.sources.tables import create_literal_table
from tests.builders import sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    random_edge_case_text,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
)


def run_alignment(spark, rows):
    paths = map(vocabulary_path, (BYTE_TOKENIZER, PIECE_MODEL))
    return align_tokens(make_texts_df(spark, rows), *paths).drop("text")


@pytest.mark.parametrize(
    "max_broadcast_pairs", [token_alignment.MAX_BROADCAST_PAIRS, 300, 0]
)
def test_groups_and_scores_match_brute_force_for_any_broadcast_limit(
    spark, max_broadcast_pairs
):
    rng = Random(5)
    texts = [random_edge_case_text(rng, rng.randint(1, 40)) for _ in range(400)]
    texts += [" ", "  a", "a ", "a ▁b", "<s> <unk> <0x41>", "a 　b   c \x85d", "ꙮ" * 9]
    texts += [
        "".join(rng.choices([*"a,. ", "\n", "\r", "'s"], k=12)) for _ in range(300)
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    scored_df = score_links(run_alignment(spark, rows), max_broadcast_pairs)
    scored_df = scored_df.selectExpr(
        "doc_id", "length(steps)", "n_best", "count_sum", "groups"
    )
    assert collect_sorted(scored_df) == sort_rows(
        (row[0], *row[4:]) for row in brute_force.compute_alignments(rows)
    )


def test_null_empty_and_non_round_trippable_texts_have_no_tokens(spark):
    rows = [(1, None), (2, ""), (3, "a piece mark ▁ reads as a space")]
    assert collect_sorted(run_alignment(spark, rows)) == [
        (doc_id, [], [], "") for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    ("kind", "name"),
    [(ByteLevelTokenizer, BYTE_TOKENIZER), (PieceTokenizer, PIECE_MODEL)],
)
def test_token_widths_match_decoded_bytes_for_split_characters(kind, name):
    samples = ["ꙮ", "a𓀀é ꙮꙮ", "plain"]
    tokenizer = kind(read_vocabulary(vocabulary_path(name)))
    tokens = tokenizer.tokens(
        pa.array([f" {text}" for text in samples], pa.large_binary())
    )
    expected = [
        token
        for text in samples
        for token in brute_force.tokenize_with_bytes(name, text)
    ]
    assert [*zip(tokens.ids, tokens.widths)] == [
        (token_id, len(token_bytes)) for token_id, token_bytes in expected
    ]


def test_alignment_is_unchanged_by_cache_eviction_or_full_text_encoding(monkeypatch):
    rng = Random(6)
    vocabularies = [
        read_vocabulary(vocabulary_path(name)) for name in (BYTE_TOKENIZER, PIECE_MODEL)
    ]
    batches = [
        pa.array([random_prose(rng, 50), random_edge_case_text(rng, 90)], pa.binary())
        for _ in range(6)
    ]
    expected = [*map(token_alignment._Aligner(*vocabularies), batches)]
    monkeypatch.setattr(token_memo, "REMEMBERED_BYTES", 1500)
    monkeypatch.setattr(token_memo, "SLOTS", 64)
    small_cache_aligner = token_alignment._Aligner(*vocabularies)
    full_text_aligner = token_alignment._Aligner(*vocabularies)
    full_text_aligner._tokenizers[1].splits_words = False
    assert (
        [*map(small_cache_aligner, batches)]
        == expected
        == [*map(full_text_aligner, batches)]
    )


def test_count_links_counts_pairs_once_per_row_and_marks_all_ties_best(spark):
    rows = [
        ([1, 1], [7, 7], "=="),
        ([1], [8, 9], "b="),
        ([1], [8], "="),
        ([1, 2], [7], "a="),
    ]
    alignments_df = create_literal_table(
        spark, rows, "a_ids array<int>, b_ids array<int>, steps string"
    )
    assert collect_sorted(count_links(alignments_df)) == [
        (1, 7, 2, True),
        (1, 8, 2, True),
        (1, 9, 1, False),
        (2, 7, 1, True),
    ]


def test_rejects_non_byte_level_tokenizer():
    definition = read_vocabulary(vocabulary_path(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(definition)
