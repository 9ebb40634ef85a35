"""Stages of the training-data pipeline, from raw documents to token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables, and
processes the full output of the previous stage. All but the last return their input columns.
In every stage:

- empty input produces an empty DataFrame with the usual schema;
- texts are never truncated, regardless of length;
- extra columns of any name pass through unchanged, unless the stage documents that it sets them;
- ids may be null or duplicated, since rows are evaluated by their text.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm import bpe
from gleanery.llm.boilerplate import remove_boilerplate
from gleanery.llm.decontamination import decontaminate
from gleanery.llm.execution import corpus_job
from gleanery.llm.jaccard import drop_near_duplicates, families
from gleanery.llm.language import LanguageModel, fit_language_model, identify_languages
from gleanery.llm.queries import BYTE_RANKS, read_corpus_table
from gleanery.llm.rows import unpack_with_results
from gleanery.llm.vocabularies import vocabulary_path
from gleanery.sources.filesystem import TemporaryFolder
from gleanery.sources.scratch import scratch_scope, get_shared_folder
from gleanery.sources.tables import table_path

logger = logging.getLogger(__name__)

# Low enough to accept a text split evenly across two or three known languages.
MIN_LANGUAGE_SCORE = 0.3


@corpus_job
def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents in languages unknown to the model, and set `lang` to the detected language.

    If no `model` is given, one is fitted on the documents that have a `lang`. Texts that are null
    or contain no letters are dropped, and duplicate rows are kept or dropped together. If there are
    no labels to train on, a warning is logged and all rows are returned unchanged.
    """
    model = model or fit_language_model(docs)
    if not model.languages:
        logger.warning("no document has a language to learn from, so all are kept")
        return docs
    predictions = identify_languages(_pack_input_rows(docs, "text"), model)
    accepted = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return unpack_with_results(accepted, {"lang": F.col("lang_pred")})


@corpus_job
def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by distinct pages across many sources, and drop pages left empty.

    Duplicates and near-duplicates of a page count as one source, so a widely copied article reaches
    the deduplication stage intact instead of being reduced to the lines in which its copies differ.
    The first occurrence of each boilerplate line is kept, and `n_chars` is recomputed. Null or
    blank input texts pass through unchanged, and duplicate rows are cleaned identically.
    """
    pages = _pack_input_rows(docs, "doc_id", "text", "source")
    cleaned = remove_boilerplate(pages, spare_first=True, families=families)
    retained = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S")
    )
    n_chars = F.length("kept_text").cast("long")
    return unpack_with_results(
        retained, {"text": F.col("kept_text"), "n_chars": n_chars}
    )


@corpus_job
def keep_one_of_each_family(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingles are at least 80% similar. Identical rows are
    deduplicated to one. Texts without words match no other text, so they are all kept.
    """
    return drop_near_duplicates(docs)


@corpus_job
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a `benchmark` item, or an entire shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@corpus_job
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the tokens decode back to the text).

    Null texts are encoded as empty strings, and duplicate rows are each encoded.
    """
    ranks_path = vocabulary_path(BYTE_RANKS)
    decoded = bpe.decode(
        bpe.encode(_pack_input_rows(docs, "text"), ranks_path), ranks_path
    )
    return unpack_with_results(
        decoded,
        {
            "token_ids": F.col("token_ids"),
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trip": F.col("decoded")
            == F.coalesce("text", F.lit("")).cast("binary"),
        },
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_family),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written as Parquet to the shared folder and deleted once the next stage
    completes.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, get_shared_folder(spark), name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(
                table_path(folder.path, "documents")
            )
        if previous_folder:
            previous_folder.remove()
        docs = read_corpus_table(spark, folder.path)
        previous_folder = folder
    return docs


def _pack_input_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct to avoid name conflicts."""
    return docs.select(F.struct("*").alias("row"), *input_columns)
