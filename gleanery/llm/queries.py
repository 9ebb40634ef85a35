"""Queries that apply each operator to a directory of tables, as functions of `(spark, data_dir)`.

The operators return texts, ids and spans. These queries reduce them to counts and SHA-256
digests, which are small enough to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm import bpe
from gleanery.llm.boilerplate import remove_boilerplate
from gleanery.llm.credentials import DETECTORS, find_credentials
from gleanery.llm.decontamination import mark_contamination
from gleanery.llm.execution import corpus_job
from gleanery.llm.jaccard import SimilarityConfig, link_similar
from gleanery.llm.language import fit_language_model, identify_languages
from gleanery.llm.ngram_model import fit_ngram_model, score_texts
from gleanery.llm.substrings import remove_duplicate_substrings
from gleanery.llm.token_alignment import align_tokens, group_count, score_links
from gleanery.llm.token_counts import count_tokens
from gleanery.llm.url_reputation import classify_urls, extract_path
from gleanery.llm.vocabularies import vocabulary_path
from gleanery.operators.joins import lookup
from gleanery.sources.tables import table_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
LANGUAGE_FOLDS = 5
SCORING_FOLDS, HELD_OUT_SCORING_FOLD = 7, 2

# Allow and block rules by host and path, which override the host's reputation.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark`, `pages` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, table))


@corpus_job
def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return digests of the token ids and the decoded bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS)
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    encoded = bpe.encode(texts, ranks_path).drop("text")
    return bpe.with_packed_ids(bpe.decode(encoded, ranks_path)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256("packed_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


@corpus_job
def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir)
    clustered = link_similar(docs, SimilarityConfig(3, 0.9), count_links=False)
    return clustered.select("doc_id", "n_shingles", "component_id")


@corpus_job
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by `URL_RULES`, falling back to its host's reputation.

    Pages have no labels of their own. A page whose path ends in the id of a labeled document
    inherits that document's label, and counts as bad if the document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_path("url"), r"/([0-9]+)(?:/|\.html?)?$", 1
    ).try_cast("long")
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(quality = 0 OR toxic = 1)").alias("bad"))
    )
    labeled_pages = lookup(pages.withColumn("doc_id", doc_id), labels, "doc_id")
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return classify_urls(pages, labeled_pages, rules).drop("url")


@corpus_job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained with one of five folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", fold == 0)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    n_spans = F.size("lang_spans").cast("long").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


@corpus_job
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and flag documents that exceed the context window."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return count_tokens(
        texts, vocabulary_path(WORD_TOKENIZER), drops_spaces=True
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


@corpus_job
def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_removed", "kept_text")


@corpus_job
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return mark_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


@corpus_job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and hash the remaining words."""
    kept_words = F.regexp_extract_all(
        F.coalesce("kept_text", F.lit("")), F.lit(r"\S+"), 0
    )
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(F.array_join(kept_words, " ")).alias("kept_sha256"),
    )


@corpus_job
def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's credentials by kind and by verdict (live, shared, example or weak)."""
    certain_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    def count_by(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    return find_credentials(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *count_by("kind", *certain_kinds),
        _sha256(format_spans(filter_findings("kind", *certain_kinds))).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *count_by("verdict", "live", "shared", "example", "weak"),
    )


@corpus_job
def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for every document and score the links by frequency."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    aligned = align_tokens(
        texts, vocabulary_path(BYTE_TOKENIZER), vocabulary_path(PIECE_MODEL)
    )
    return score_links(aligned.drop("text")).select(
        "doc_id",
        F.size("a_ids").cast("long").alias("n_a"),
        F.size("b_ids").cast("long").alias("n_b"),
        group_count("steps").cast("long").alias("n_groups"),
        F.octet_length("steps").cast("long").alias("n_links"),
        "n_best",
        "count_sum",
        F.when(F.col("groups") != "", _sha256("groups"))
        .otherwise("")
        .alias("groups_sha256"),
    )


@corpus_job
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained with one of seven folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % SCORING_FOLDS
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_SCORING_FOLD)
    )
    model = fit_ngram_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
