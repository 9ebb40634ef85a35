"""Tests that chunked encoding and counting match full-text results for any chunk boundaries."""

from random import Random

import pytest
import sentencepiece
import tokenizers

from gleanery.llm import bpe
from gleanery.llm.chunks import ChunkingConfig
from gleanery.llm.token_counts import count_tokens
from gleanery.llm.vocabularies import vocabulary_path
from gleanery.sources.tables import create_literal_table
from tests.builders import sort_rows, collect_sorted
from tests.llm.brute_force import byte_encoding
from tests.llm.corpus import random_edge_case_text, make_edge_case_rows, make_texts_df

TINY_CHUNKS = ChunkingConfig(stride=80, overlap=60)


@pytest.fixture(scope="module")
def rows():
    """Build texts with hundreds of edge-case chunk boundaries and runs too long for a small overlap."""
    rng = Random(1)
    long_run_texts = [
        f"start {fragment * 450} end {random_edge_case_text(rng, 40)}"
        for fragment in ("a", " ", "7", "\u0301", "'s")
    ]
    texts = [
        *long_run_texts,
        *(random_edge_case_text(rng, rng.randrange(400)) for _ in range(60)),
    ]
    return [*make_edge_case_rows(), *enumerate(texts, start=100)]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(stride=16, overlap=9)]
)
def test_chunked_encoding_matches_full_text_and_round_trips(
    spark, rows, ranks, chunking
):
    decoded_df = bpe.decode(
        bpe.encode(make_texts_df(spark, rows), ranks, chunking), ranks
    )
    encode_full_text = byte_encoding(ranks).encode_ordinary
    assert collect_sorted(decoded_df) == sort_rows(
        (doc_id, text, encode_full_text(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_encodes_whitespace_runs_of_any_length(spark, ranks):
    lengths = [*range(254, 260), *range(511, 516)]
    rows = [
        (n, f"a{space * n}{suffix}")
        for n in lengths
        for space in " \n"
        for suffix in ("", "b")
    ]
    decoded_df = bpe.decode(
        bpe.encode(make_texts_df(spark, [*rows, (0, "\n" * 1_100_000)]), ranks), ranks
    )
    longest_row, *other_rows = collect_sorted(decoded_df)
    assert longest_row[-1] == b"\n" * 1_100_000
    assert all(
        ids == byte_encoding(ranks).encode_ordinary(text)
        for _, text, ids, _ in other_rows
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranks):
    byte_token_id = byte_encoding(ranks).encode_single_token(b"\xf0")
    token_rows = enumerate([[byte_token_id], [], None, [5, 10**6], [-1], [5, None]])
    decoded_df = bpe.decode(
        create_literal_table(spark, token_rows, "doc_id long, token_ids array<int>"),
        ranks,
    )
    assert [row[-1] for row in collect_sorted(decoded_df)] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_ids_are_packed_little_endian(spark):
    token_ids_df = create_literal_table(
        spark, enumerate([[1, 258], [], None]), "doc_id long, token_ids array<int>"
    )
    packed = [row[-1] for row in collect_sorted(bpe.with_packed_ids(token_ids_df))]
    assert packed == [b"\x01\x00\x00\x00\x02\x01\x00\x00", b"", None]


@pytest.mark.parametrize(
    "name, chunking, drops_spaces",
    [
        ("word_bpe_49k.json", ChunkingConfig(), True),
        ("word_bpe_49k.json", ChunkingConfig(stride=300, overlap=60), True),
        ("word_bpe_49k.json", TINY_CHUNKS, False),
        ("byte_bpe_50k.json", TINY_CHUNKS, False),
        ("piece_bpe_32k.model", TINY_CHUNKS, False),
    ],
)
def test_chunked_token_counts_match_full_text(
    spark, rows, name, chunking, drops_spaces
):
    path = vocabulary_path(name)
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encodings = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encodings = tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    counts_df = count_tokens(make_texts_df(spark, rows), path, chunking, drops_spaces)
    assert collect_sorted(counts_df) == sort_rows(
        (*row, len(ids)) for row, ids in zip(rows, encodings)
    )


def test_rejects_drops_spaces_for_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(
            make_texts_df(spark, []),
            vocabulary_path("byte_bpe_50k.json"),
            drops_spaces=True,
        )


def test_rejects_overlap_longer_than_stride():
    with pytest.raises(ValueError, match="overlap"):
        ChunkingConfig(stride=10, overlap=11)
