"""A positional inverted index over a corpus, with batched phrase search.

The index is a table of postings: a term's 64-bit hash, and the document and position where it
occurs. Each task sorts its own postings by term, so indexing shuffles only texts, and each term's
postings are contiguous within a file. A phrase's candidates are the postings of its rarest term,
shifted back by that term's offset in the phrase. They are intersected with the shifted postings of
the second rarest term, and the few remaining with those of the other terms. Postings for unrelated
terms or non-candidate documents are filtered out during the scan. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.llm.execution import (
    get_shuffle_partitions,
    store,
    store_thin,
    stored_result,
)
from gleanery.llm.rows import split_by_bloom_filter, row_key
from gleanery.operators.joins import lookup, salted_lookup
from gleanery.sizing import is_small
from gleanery.sources.store import open_store

# Sorting postings takes ten times the memory of their text, so use smaller partitions than usual.
_FILES_PER_PARTITION = 3
_ASCII = "".join(map(chr, range(128)))
_NORMALIZED_ASCII = "".join(
    character.lower() if character.isalnum() else " " for character in _ASCII
)
_CANDIDATE_COLUMNS = ["doc_no", "phrase_id", "n_terms", "start"]


@dataclass(frozen=True)
class PhraseIndex:
    """The `postings`, and `documents` mapping `doc_no` to `ROW_KEY`, `doc_id` and `n_words`."""

    postings: DataFrame
    documents: DataFrame


def tokenize(text: Column | str) -> Column:
    """Split a text into words, lowercasing ASCII letters; return null for null input.

    A word is a sequence of ASCII digits, ASCII letters and any non-ASCII characters.
    """
    return F.array_remove(
        F.split(F.translate(text, _ASCII, _NORMALIZED_ASCII), " "), ""
    )


def build_index(docs: DataFrame, folder: str | None = None) -> PhraseIndex:
    """Index every word of every text; a null or empty text is a document without words.

    If `folder` is given, the index overwrites any existing one there and can be read back with
    `load_index`. Otherwise it is stored as a scratch table.
    """
    keyed_docs = docs.select(
        *row_key(), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    id_schema = keyed_docs.drop("text").schema
    # Each text ends with a null-term sentinel posting that carries its ids, so one pass is enough.
    words = F.array_append(tokenize("text"), "")
    is_sentinel = F.col("word") == ""
    postings = (
        keyed_docs.repartition(_FILES_PER_PARTITION * get_shuffle_partitions(docs))
        .withColumn("doc_no", F.monotonically_increasing_id())
        .select(
            *id_schema.names, "doc_no", F.posexplode(words).alias("position", "word")
        )
        .select(
            F.when(~is_sentinel, F.xxhash64("word")).alias("term"),
            "doc_no",
            "position",
            F.when(is_sentinel, F.to_json(F.struct(*id_schema.names))).alias(
                "identity"
            ),
        )
        .sortWithinPartitions("term")
    )

    def extract_documents(stored_postings: DataFrame) -> DataFrame:
        sentinels = stored_postings.filter("term IS NULL").withColumn(
            "named", F.from_json("identity", id_schema)
        )
        return sentinels.selectExpr("doc_no", "named.*", "position AS n_words")

    if folder is None:
        postings = store(postings)
        return PhraseIndex(
            postings.drop("identity"), store_thin(extract_documents(postings))
        )
    index_store = open_store(docs.sparkSession, folder).emptied()
    staged = index_store.write({"postings": postings})
    documents = extract_documents(index_store.preview(staged).read("postings"))
    index_store.commit(replace={**staged, "documents": documents})
    return load_index(docs.sparkSession, folder)


def load_index(spark: SparkSession, folder: str) -> PhraseIndex:
    """Load the index that `build_index` committed to `folder`."""
    index_store = open_store(spark, folder)
    return PhraseIndex(
        index_store.read("postings").drop("identity"), index_store.read("documents")
    )


def filter_postings(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Filter postings to the `term` values in `query_terms`, without shuffling the postings.

    Large term sets use a Bloom filter, so the result may include a few false positives.
    """
    terms = store_thin(query_terms.select("term").distinct())
    if is_small(terms):
        return postings.join(F.broadcast(terms), "term", "left_semi")
    return split_by_bloom_filter(postings, terms, ["term"], ["term"])[0]


def find_phrases(index: PhraseIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of `phrases`, each given as a unique `phrase_id` and its `terms`.

    A match has the document's `ROW_KEY`, `doc_id` and `n_words`, the `phrase_id`, its `n_terms`,
    the `start` word offset and a `displacement`, which is 0 for an exact match. Each term may be up
    to `slop` positions from its expected position relative to the rarest term; the displacement is
    the largest such distance. A phrase without terms matches nothing, and duplicate rows match once.
    """
    if slop < 0:
        raise ValueError("the slop must not be negative")
    return _matches(phrases, index, slop)


@stored_result
def _matches(phrases: DataFrame, index: PhraseIndex, slop: int) -> DataFrame:
    phrase_terms = store_thin(_rank_terms_by_rarity(index.postings, phrases))
    rare_postings = store(
        filter_postings(index.postings, phrase_terms.filter("rank <= 2"))
    )
    candidates = store(
        salted_lookup(
            rare_postings,
            phrase_terms.filter("rank = 1"),
            "term",
            "inner",
            ["doc_no", "position"],
        )
        .withColumn("start", F.col("position") - F.col("offset"))
        .select(*_CANDIDATE_COLUMNS, F.lit(0).alias("displacement"))
    )
    candidates = store_thin(
        _intersect_postings(
            rare_postings, candidates, phrase_terms, slop, first_rank=2, last_rank=2
        )
    )
    matches = _intersect_postings(
        index.postings, candidates, phrase_terms, slop, first_rank=3
    )
    return (
        lookup(matches, index.documents.hint("merge"), "doc_no")
        .drop("doc_no")
        .distinct()
    )


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase term, with its `offset` and its `rank` by ascending frequency.

    Phrases with a term that is missing from the index are dropped.
    """
    phrase_terms = store_thin(
        phrases.select(
            "phrase_id",
            F.size("terms").alias("n_terms"),
            F.posexplode("terms").alias("offset", "term"),
        ).withColumn("term", F.xxhash64("term"))
    )
    frequencies = filter_postings(postings, phrase_terms).groupBy("term").count()
    phrase_window = Window.partitionBy("phrase_id")
    return (
        lookup(phrase_terms, frequencies, "term")
        .withColumn("n_found", F.count("*").over(phrase_window))
        .withColumn(
            "rank", F.row_number().over(phrase_window.orderBy("count", "offset"))
        )
        .filter("n_found = n_terms")
        .drop("count", "n_found")
    )


def _intersect_postings(
    postings: DataFrame,
    candidates: DataFrame,
    phrase_terms: DataFrame,
    slop: int,
    first_rank: int,
    last_rank: int | None = None,
) -> DataFrame:
    """Keep candidates whose terms in the rank range occur within `slop` of their expected positions."""
    max_rank = F.least("n_terms", F.lit(last_rank))
    phrase_terms = phrase_terms.filter(
        F.col("rank").between(first_rank, max_rank)
    ).drop("rank", "n_terms")
    probes = (
        salted_lookup(
            candidates, phrase_terms, "phrase_id", "inner", ["doc_no", "start"]
        )
        .withColumn("shift", F.explode(F.lit(list(range(-slop, slop + 1)))))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    pruned_postings, _ = split_by_bloom_filter(
        filter_postings(postings, phrase_terms), candidates, ["doc_no"], ["doc_no"]
    )
    confirmed = (
        probes.join(
            pruned_postings.hint("merge"), ["doc_no", "position", "term"], "left_semi"
        )
        .groupBy(*_CANDIDATE_COLUMNS, "offset")
        .agg(F.min(F.greatest("displacement", F.abs("shift"))).alias("displacement"))
        .groupBy(_CANDIDATE_COLUMNS)
        .agg(
            F.max("displacement").alias("displacement"), F.count("*").alias("n_placed")
        )
        .filter(F.col("n_placed") == max_rank - first_rank + 1)
        .drop("n_placed")
    )
    return confirmed.unionByName(candidates.filter(F.col("n_terms") < first_rank))
