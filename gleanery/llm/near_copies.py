"""Group near-duplicate texts using 1,024-bit SimHash fingerprints.

With 64 bits, no Hamming radius separates lightly edited copies from unrelated texts. A long
fingerprint therefore has 16 independent parts, each with its own block tables. The tables find
every pair of fingerprints within a Hamming radius of 2 in any part, using 32-bit keys that stay
selective across billions of texts. Pairs whose full fingerprints are also close become candidates
and are then verified.

The SimHash features are word bigrams. One edit changes five shingles but only two bigrams, so
duplicates at the similarity threshold still differ in just a tenth of their bits, and 95% of them
share a key. No key or radius guarantees full recall, so an exact pass finds the remaining links.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import make_batch_udf, store, store_thin, stored_result
from gleanery.llm.linking import (
    BOTH,
    links_in_tiles,
    find_spanning_edges,
    with_connected_components,
)
from gleanery.llm.missed_links import missed_links
from gleanery.llm.rows import ROW_KEY, row_key, salted_join, join_features
from gleanery.llm.shingles import to_utf8
from gleanery.llm.simhash import FINGERPRINT_BITS, table_masks, compute_simhashes
from gleanery.llm.similarity import SimilarityConfig, verify_candidate_pairs
from gleanery.operators.components import connected_components, with_component
from gleanery.operators.joins import lookup, union_by_name

FINGERPRINT_PARTS = 16
PART_RADIUS, BLOCKS_PER_PART = 2, 4
SHINGLE_WORDS = 2
# Texts with 80% similarity differ in about 100 bits, or 155 if all edits are contiguous.
HAMMING_RADIUS = 176

_FINGERPRINTS_PER_TILE = 512
_CHARACTERS_PER_WORD = 6


def long_fingerprint(text: Column | str) -> Column:
    """Return an array of `FINGERPRINT_PARTS` SimHashes, computed as in `simhash.with_simhash`.

    A text with no words gets all zeros.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            compute_simhashes(value, SHINGLE_WORDS, FINGERPRINT_PARTS)
            for value in texts.to_pylist()
        ]

    return make_batch_udf(lambda: fingerprint_batch, "array<long>")(to_utf8(text))


def long_fingerprint_similarity(
    fingerprint: Column | str, other: Column | str
) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    distances = F.zip_with(
        fingerprint, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    return 1 - F.aggregate(distances, F.lit(0), lambda acc, x: acc + x) / (
        FINGERPRINT_PARTS * FINGERPRINT_BITS
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Add each text's long `fingerprint`, and its component's minimum `doc_id` as `component_id`.

    Two rows are linked if and only if their texts meet the `similarity` threshold, so identical
    texts, including duplicate rows, are always linked. `radius` controls how many links are found
    by fingerprint and how many are left to the exact pass; it affects cost but never the result.
    Null texts and texts with no words are never linked. `component_id` is null only if every
    `doc_id` in the component is null.
    """
    fingerprinted = store(_compute_fingerprints(docs))
    components = _groups(fingerprinted, docs, similarity, radius).dropDuplicates(
        ROW_KEY
    )
    feature_cols = ("fingerprint", "component_id")
    return join_features(
        docs, components, lambda row: {name: row[name] for name in feature_cols}
    )


def compare_revisions(docs: DataFrame, *revisions: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with those of its edited text and of the next document.

    The `revisions` are processed sequentially and together contain one row per document: `doc_id`,
    `text`, the `edited` text, and `next_hash`, the `xxhash64` of another row's text. The result has
    `n_chars`, the SHA-256 of the edited text, both fingerprints in hex, the two similarity scores,
    and `component_id` as in `group_near_duplicates`. Null texts are treated as empty.
    """
    revision_cols = (
        "next_hash",
        F.sha2(to_utf8("edited"), 256).alias("edited_sha256"),
        long_fingerprint("edited").alias("edited_fingerprint"),
    )
    fingerprinted = union_by_name(
        *(store(_compute_fingerprints(df, *revision_cols)) for df in revisions)
    )
    next_fingerprints = fingerprinted.selectExpr(
        "text_hash AS next_hash", "fingerprint AS next"
    ).distinct()
    grouped = _groups(fingerprinted, docs, SimilarityConfig(), HAMMING_RADIUS)
    return salted_join(grouped, next_fingerprints, "next_hash", "left", ROW_KEY).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        *(
            _fingerprint_to_hex(name).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        long_fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        long_fingerprint_similarity("fingerprint", "next").alias("near_next"),
        "component_id",
    )


@stored_result
def hamming_components(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return a `component` for each `vertex` that shares a key with a fingerprint within `radius`.

    The input must be materialized, with one row per distinct long `fingerprint`. `centrality` sums
    the bucket sizes of a vertex's shared keys and is highest for the original text in a cluster.
    The components are only candidates: close fingerprints that share no key are not connected
    here, and `missed_links` links their texts later.
    """
    masks = table_masks(PART_RADIUS, BLOCKS_PER_PART).view(np.int64).tolist()
    keys = (
        F.xxhash64("part_no", F.lit(mask), F.col("bits").bitwiseAND(mask))
        for mask in masks
    )
    parts = fingerprints.select(
        "vertex", F.posexplode("fingerprint").alias("part_no", "bits")
    )
    entries = parts.select("vertex", F.explode(F.array(*keys)).alias("key"))
    shared_keys = store(entries.groupBy("key").count().filter("count > 1"))
    entries = store(salted_join(entries, shared_keys, "key", "inner", ["vertex"]))
    centralities = store_thin(
        entries.groupBy("vertex").agg(F.sum("count").alias("centrality"))
    )
    members = entries.join(centralities, "vertex").selectExpr(
        "key", "vertex", "centrality", f"{BOTH} AS side", "1 AS weight", "1 AS copies"
    )
    contents = fingerprints.select(
        "vertex", F.unhex(_fingerprint_to_hex("fingerprint")).alias("content")
    )

    def find_links(tiled_members: DataFrame) -> DataFrame:
        return links_in_tiles(
            lookup(tiled_members, contents, "vertex"),
            partial(_within_hamming_radius, radius),
        )

    links = find_spanning_edges(
        store(members), ["key"], _FINGERPRINTS_PER_TILE, find_links
    )
    components = connected_components(_compact_edges(links, centralities), store_thin)
    return components.join(centralities, "vertex")


def _compact_edges(links: DataFrame, centralities: DataFrame) -> DataFrame:
    """Reduce the edges to one per vertex instead of one per table, preserving the components.

    Each vertex keeps the edge to its most central root, and its other roots link to that root.
    """
    links_with_centrality = lookup(
        links, centralities.withColumnRenamed("vertex", "root"), "root"
    )
    most_central_root = F.max(F.struct("centrality", "root"))["root"].alias("b")
    vertex_edges = store_thin(
        links_with_centrality.groupBy("vertex").agg(most_central_root)
    )
    root_edges = lookup(links, vertex_edges, "vertex").select("root", "b")
    return vertex_edges.union(root_edges).toDF("a", "b")


def _compute_fingerprints(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return docs.select(
        *row_key(),
        "doc_id",
        F.zeroifnull(F.length("text")).cast("long").alias("n_chars"),
        F.col("text").rlike(r"\S").alias("has_words"),
        long_fingerprint("text").alias("fingerprint"),
        *extra_cols,
    )


@stored_result
def _groups(
    described: DataFrame, docs: DataFrame, similarity: SimilarityConfig, radius: int
) -> DataFrame:
    """Add `component_id` to the fingerprinted rows, deduplicating texts before the search."""
    distinct_texts = store(
        described.filter("has_words")
        .groupBy("text_hash", "n_chars", "fingerprint")
        .agg(F.min("id_hash").alias("id_hash"))
        .withColumn("vertex", F.xxhash64("fingerprint"))
    )
    components = hamming_components(
        store(distinct_texts.select("vertex", "fingerprint").distinct()), radius
    )
    clustered_texts = store_thin(
        with_component(
            distinct_texts.drop("fingerprint"), "vertex", components, ROW_KEY
        )
    )
    multi_text_components = (
        clustered_texts.groupBy("component").count().filter("count > 1")
    )
    members = salted_join(
        clustered_texts, multi_text_components, "component", "left_semi", ROW_KEY
    ).selectExpr(
        *ROW_KEY,
        "component",
        "text_hash AS vertex",
        "centrality",
        f"{BOTH} AS side",
        "1 AS copies",
        f"n_chars DIV {_CHARACTERS_PER_WORD} AS size",
    )
    links = verify_candidate_pairs(
        docs.select("doc_id", "text"),
        store_thin(members),
        ["component"],
        similarity,
        False,
    )
    (n_chars,) = described.agg(F.zeroifnull(F.sum("n_chars"))).first()
    recovered_links = missed_links(
        docs, _compared(described, clustered_texts), similarity, n_chars
    )
    rows = described.withColumn(
        "vertex", F.when(F.col("has_words"), F.col("text_hash"))
    )
    return with_connected_components(
        rows, union_by_name(links, recovered_links)
    ).select(*described.columns, "component_id")


@stored_result
def _compared(described: DataFrame, near: DataFrame) -> DataFrame:
    """Return the `ROW_KEY` and `family` of each row with an exact duplicate or candidate match."""
    keys = described.select(ROW_KEY)
    families = near.selectExpr("text_hash", "component AS family")
    rows = store_thin(salted_join(keys, families, "text_hash", "inner", ROW_KEY))
    multi_row_families = rows.groupBy("family").count().filter("count > 1")
    return salted_join(
        rows, multi_row_families, "family", "left_semi", ROW_KEY
    ).dropDuplicates(ROW_KEY)


def _within_hamming_radius(
    radius: int, _: tuple, *sides: Sequence[bytes]
) -> np.ndarray:
    left, right = (
        np.frombuffer(b"".join(side), np.uint64).reshape(-1, FINGERPRINT_PARTS)
        for side in sides
    )
    return (
        np.bitwise_count(left[:, None] ^ right).sum(axis=2, dtype=np.uint16) <= radius
    )


def _fingerprint_to_hex(col_name: str) -> Column:
    hex_parts = (
        F.lpad(F.hex(F.col(col_name)[part]), FINGERPRINT_BITS // 4, "0")
        for part in range(FINGERPRINT_PARTS)
    )
    return F.lower(F.concat(*hex_parts))
