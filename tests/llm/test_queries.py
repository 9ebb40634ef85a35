"""Test each query's counts and digests against brute-force results on the sample tables."""

import re
import struct
from statistics import mean
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import tokenizers

from gleanery.llm import queries
from gleanery.llm.ngram_trie import WEIGHT_STEP
from gleanery.llm.vocabularies import vocabulary_path
from tests.builders import get_executed_plan, sort_rows, collect_sorted
from tests.llm import brute_force, plain_reputation
from tests.llm.brute_force import sha256_hex


def read(folder, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=[*columns])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def rows(sample_dir):
    return [
        (doc_id, text or "")
        for doc_id, text in read(sample_dir, "documents", "doc_id", "text")
    ]


def test_bpe_round_trip(spark, sample_dir, rows):
    encode = brute_force.byte_encoding(
        vocabulary_path(queries.BYTE_RANKS)
    ).encode_ordinary
    encoded = [(doc_id, encode(text), text) for doc_id, text in rows]
    assert collect_sorted(queries.bpe_round_trip(spark, sample_dir)) == sort_rows(
        (
            doc_id,
            len(token_ids),
            sha256_hex(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256_hex(text),
        )
        for doc_id, token_ids, text in encoded
    )


def test_token_counts(spark, sample_dir, rows):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    assert collect_sorted(queries.token_counts(spark, sample_dir)) == sort_rows(
        (doc_id, len(text.encode()), len(encoding), len(encoding) > 2048)
        for (doc_id, text), encoding in zip(rows, encodings)
    )


def test_similar_documents(spark, sample_dir, rows):
    expected = sort_rows(
        row[:3] for row in brute_force.find_near_duplicates(rows, 3, "0.9")
    )
    assert collect_sorted(queries.similar_documents(spark, sample_dir)) == expected


def test_document_languages(spark, sample_dir):
    labels = dict(read(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (doc_id, crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.95
    )


def test_benchmark_overlap(spark, sample_dir, rows):
    expected = brute_force.find_contamination(
        rows, read(sample_dir, "benchmark", "item_id", "text"), 10
    )
    assert collect_sorted(queries.benchmark_overlap(spark, sample_dir)) == sort_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256_hex(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected
    )


def test_boilerplate_removal(spark, sample_dir):
    expected = brute_force.without_boilerplate(
        read(sample_dir, "documents", "doc_id", "text", "source"), 10
    )
    result_df = queries.boilerplate_removal(spark, sample_dir)
    assert collect_sorted(result_df, "doc_id", "kept_text", "n_removed") == sort_rows(
        expected
    )


def test_repeated_passages(spark, sample_dir, rows):
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == sort_rows(
        (*counts, sha256_hex(" ".join(kept_words)))
        for *counts, kept_words in brute_force.without_repeats(rows, 35)
    )


def test_credential_findings(spark, sample_dir, rows):
    expected = []
    for doc_id, text in rows:
        spans = brute_force.find_credentials(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256_hex(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    result_df = queries.credential_findings(spark, sample_dir)
    assert collect_sorted(result_df, *result_df.columns[:5]) == sort_rows(expected)
    rows_with_source = read(sample_dir, "documents", "doc_id", "text", "source")
    assert collect_sorted(result_df, "doc_id", "spans", "n_live") == sort_rows(
        (
            doc_id,
            ",".join("{}:{}:{}".format(*finding) for finding in findings),
            sum("live" in finding for finding in findings),
        )
        for doc_id, findings in brute_force.classify_credentials(rows_with_source)
    )
    assert "Python" not in get_executed_plan(result_df)


def test_url_verdicts(spark, sample_dir):
    expected = []
    for page_id, url in read(sample_dir, "pages", "page_id", "url"):
        host, slash, rest = (
            (url or "").partition("://")[2].split("#")[0].split("?")[0].partition("/")
        )
        host, path = brute_force.lower(host), slash + rest
        matching_rules = [
            host_suffix + path_prefix
            for host_suffix, path_prefix, _ in queries.URL_RULES
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        expected.append(
            (page_id, host, path, max(matching_rules, key=len, default=None))
        )
    result_df = queries.url_verdicts(spark, sample_dir)
    assert collect_sorted(result_df, "page_id", "host", "path", "rule") == sort_rows(
        expected
    )
    assert "Python" not in get_executed_plan(result_df)

    labels = read(sample_dir, "labels", "doc_id", "quality", "toxic")
    is_bad = {
        str(doc_id): quality == 0 or toxic == 1 for doc_id, quality, toxic in labels
    }
    host_doc_ids = [
        (row[1], re.sub(r".*/(\d+)(/|\.html?)?$", r"\1", row[2])) for row in expected
    ]
    outcomes = [
        (host, is_bad[doc_id]) for host, doc_id in host_doc_ids if doc_id in is_bad
    ]
    reputations = plain_reputation.compute_reputations(
        {host for host, _ in host_doc_ids}, outcomes
    )
    verdicts = {
        host_suffix + path_prefix: verdict
        for host_suffix, path_prefix, verdict in queries.URL_RULES
    }
    for row in result_df.collect():
        rate, bound = reputations[row.host]
        assert (row.bad_rate, row.bad_rate_bound) == pytest.approx(
            (rate, bound), abs=0.002
        )
        assert row.verdict == verdicts.get(
            row.rule, "block" if bound > 0.5 else "allow"
        )


def test_token_alignments(spark, sample_dir, rows):
    assert collect_sorted(queries.token_alignments(spark, sample_dir)) == sort_rows(
        (*counts, alignment and sha256_hex(alignment))
        for *counts, alignment in brute_force.compute_alignments(rows)
    )


def test_language_model_scores(spark, sample_dir, rows):
    is_held_out = {doc_id: crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows}
    training_rows = [row for row in rows if not is_held_out[row[0]]]
    expected = sort_rows(
        brute_force.compute_ngram_scores(training_rows, rows, 3, WEIGHT_STEP)
    )
    train_tokens = sum(
        n_tokens for doc_id, n_tokens, *_ in expected if not is_held_out[doc_id]
    )
    assert collect_sorted(queries.language_model_scores(spark, sample_dir)) == [
        (
            doc_id,
            is_held_out[doc_id],
            n_tokens,
            n_known,
            train_tokens,
            *map(pytest.approx, scores),
        )
        for doc_id, n_tokens, n_known, *scores in expected
    ]
