"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

When shingles are globally ordered by ascending frequency, two similar sets must share shingles in
their *prefixes*. The ordering comes from counting every shingle, with the number of shards scaled
to the corpus, so the filter is equally selective at any size. Shingles unique to one text sort
first in its prefix and are dropped immediately. The join has three steps.

1. Documents with the same prefix and set size are collapsed into one group.
2. Candidate pairs of groups are filtered by prefix overlap, size and position. Groups are bucketed
   into bundles by their most frequent prefix shingle, and each group is compared with a whole
   bundle at once, so a cluster of near-duplicates does not produce one row per pair.
3. The remaining groups are expanded to their members, which are verified on their full sets.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", VLDB 2012, for grouping, and Wang,
Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012, for extended prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gleanery.llm.execution import (
    get_shuffle_partitions,
    store,
    store_thin,
    stored_result,
)
from gleanery.llm.linking import BOTH, LEFT, RIGHT, with_connected_components
from gleanery.llm.parcels import (
    MESSAGE_SCHEMA,
    map_shards,
    decode_varints,
    hash_split_points,
    map_blocks,
    build_messages,
    store_blocks,
    encode_varints,
    map_blocks_with_responses,
)
from gleanery.llm.rows import (
    ROW_KEY,
    row_key,
    semi_join_keys,
    anti_join_keys,
    salted_join,
    join_features,
)
from gleanery.llm.shingles import shingle_set, to_utf8
from gleanery.llm.similarity import SimilarityConfig, verify_candidate_pairs
from gleanery.llm.words import flatten_binary, to_binary_array, lengths_to_offsets
from gleanery.operators.joins import lookup, union_by_name
from gleanery.sources.scratch import scratch_scope

# Prefixes are extended so that similar sets share this many prefix shingles; others rarely do.
REQUIRED_MATCHES = 4
# Each shard counts the shingles of about this many bytes of text.
TEXT_BYTES_PER_SHARD = 12 << 20

_BUCKET_PAIR_KEY = ("low_bundle", "high_bundle")
_SIZE_CLASSES_PER_DOUBLING = 6


def link_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Link similar documents and add `n_shingles`, `component_id` and `n_links`.

    `component_id` is the minimum id in the row's connected component, and `n_links` is the number
    of other rows it is linked to. Counting links requires a tiled all-pairs comparison within each
    cluster of near-duplicates. With `count_links=False`, `n_links` is omitted and the same
    components are computed in roughly linear time.

    A text's set contains its distinct shingles with A to Z lowercased, or its full word sequence if
    that is shorter than one shingle. Shingles are compared by 64-bit hash. Texts that are null or
    have no words are never linked. Identical rows are linked like any other duplicates. Rows with a
    null id still take part in links, but `component_id` is null only if all ids in the component are.
    """
    output_columns = ["n_shingles", "component_id", *["n_links"] * count_links]
    components = _groups(docs, similarity, count_links)
    return join_features(
        docs, components, lambda row: {name: row[name] for name in output_columns}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by keeping the row with the minimum id in each `link_similar` component.

    Ties are broken by text hash, and only one of several identical rows is kept. All unlinked rows
    are kept, including those with no words.
    """
    linked = _groups(docs, similarity, count_links=False).filter("n_links > 0")
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", *ROW_KEY, "repeats")
    representatives = store_thin(
        linked.groupBy("component").agg(F.min(sort_key).alias("row")).select("row.*")
    )
    keys_to_drop = store_thin(
        linked.join(representatives.filter("repeats = 1"), ROW_KEY, "left_anti").select(
            ROW_KEY
        )
    )
    deduplicated = semi_join_keys(
        docs, representatives.filter("repeats > 1")
    ).dropDuplicates(["doc_id", "text"])
    return anti_join_keys(docs, keys_to_drop).unionByName(deduplicated)


def families(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the `ROW_KEY` and `component` label of each row with an exact or near duplicate."""
    linked = _groups(docs, similarity, count_links=False).filter("n_links > 0")
    return linked.select(*ROW_KEY, "component")


@stored_result
def _groups(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return the row count (`repeats`), set size, link count and component of each `ROW_KEY`."""
    texts = docs.select("doc_id", "text")
    rows = _with_prefixes(texts, similarity)
    candidate_rows = rows.filter(F.size("prefix") > 0).withColumn(
        "group", F.xxhash64("size", "prefix")
    )
    has_multiple_sets = (F.min("vertex") != F.max("vertex")).alias("several_sets")
    groups = store(
        candidate_rows.groupBy("group", "size", "n_dropped", "prefix").agg(
            has_multiple_sets
        )
    )
    members = _expand_group_members(
        candidate_rows, _candidate_cells(groups, similarity)
    )
    links = verify_candidate_pairs(
        texts, members, _BUCKET_PAIR_KEY, similarity, count_links
    )
    return (
        with_connected_components(
            rows.select(*ROW_KEY, "doc_id", "vertex", "size"), links
        )
        .withColumnRenamed("size", "n_shingles")
        .groupBy(
            *ROW_KEY, "doc_id", "n_shingles", "n_links", "component", "component_id"
        )
        .agg(F.count("*").alias("repeats"))
    )


def _with_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and id with its shingle set's hash (`vertex`), `size` and `prefix`.

    The prefix omits its first `n_dropped` shingles, which are unique to that row.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    key_types = {"id_hash": "long", "text_hash": "long", "doc_id": id_type}
    with scratch_scope(texts.sparkSession) as persist_output:
        blocks = store_blocks(
            texts.select(*row_key(), "doc_id", to_utf8("text")),
            lambda batch: (
                *(column.to_pylist() for column in batch.columns),
                batch.nbytes,
            ),
            "".join(f"{name} array<{dtype}>, " for name, dtype in key_types.items())
            + "texts array<binary>, n_bytes long",
        )
        (n_bytes,) = blocks.agg(F.zeroifnull(F.sum("n_bytes"))).first()
        n_shards = max(
            get_shuffle_partitions(texts), math.ceil(n_bytes / TEXT_BYTES_PER_SHARD)
        )
        build_requests = partial(_shard_shingles, similarity.shingle_words, n_shards)
        requests = map_blocks(
            blocks.select("block", "texts"),
            build_requests,
            f"{MESSAGE_SCHEMA}, n binary",
        )
        freq_classes = store(
            map_shards(requests, n_shards, _frequency_classes, MESSAGE_SCHEMA)
        )
        schema = "".join(f"{name} {dtype}, " for name, dtype in key_types.items())
        schema += "vertex binary, size long, n_dropped long, prefix array<long>"
        return persist_output(
            map_blocks_with_responses(
                blocks, freq_classes, partial(_compute_set_prefixes, similarity), schema
            )
        )


@stored_result
def _candidate_cells(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `group` with its `bundle` and every `other` bundle that may contain a match.

    A group with `several_sets` counts twice, because its members may match each other.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
    has_enough_matches = F.col("matches") >= F.least(
        F.lit(REQUIRED_MATCHES), min_overlap
    )
    weighted_group_count = F.sum(F.when(F.col("several_sets"), 2).otherwise(1))

    def filter_shared_shingles(postings: DataFrame) -> DataFrame:
        shingle_counts = postings.groupBy("shingle").agg(
            weighted_group_count.alias("sharers")
        )
        shared_shingles = store(shingle_counts.filter("sharers > 1"))
        return store(
            salted_join(postings, shared_shingles, "shingle", "inner", ["group"])
        )

    postings = groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).selectExpr(
        "group", "size", "several_sets", "n_dropped + place AS position", "shingle"
    )
    postings = _run_in_passes(postings, similarity.waves, filter_shared_shingles)
    bundles = (
        postings.groupBy("group", "size")
        .agg(
            F.max(F.struct("sharers", "shingle"))["shingle"].alias("bundle"),
            F.count("*").alias("matches"),
            F.expr("float(sum(sharers) / size) AS centrality"),
        )
        .filter(has_enough_matches)
    )
    # Positional filter: if a shingle is among a pair's first matches, its position bounds their
    # overlap, and therefore the size of the other set.
    max_overlap = f"least(size, size - position + {REQUIRED_MATCHES - 1})"
    max_match_size = F.expr(
        f"{max_overlap} * {denominator + numerator} DIV {numerator} - size AS largest_partner"
    )
    postings = store(
        postings.join(bundles, ["group", "size"]).select(
            "shingle",
            "group",
            "size",
            "several_sets",
            "bundle",
            "centrality",
            max_match_size,
        )
    )
    bundle_postings = store(
        postings.groupBy("shingle", F.col("bundle").alias("other")).agg(
            weighted_group_count.alias("holders"),
            F.min("size").alias("least_size"),
            F.max("largest_partner").alias("largest_accepted"),
        )
    )
    return (
        salted_join(postings, bundle_postings, "shingle", "inner", ["group"])
        .filter("other <> bundle OR holders > 1")
        .filter("least_size <= largest_partner AND size <= largest_accepted")
        .groupBy("group", "size", "bundle", "centrality", "other")
        .agg(F.count("*").alias("matches"))
        .filter(has_enough_matches)
        .drop("matches")
    )


def _run_in_passes(
    postings: DataFrame, waves: int, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a materializing step on each hash partition of the shingles in turn; union the results."""
    if waves == 1:
        return step(postings)
    pass_id = F.pmod("shingle", waves)
    return union_by_name(*(step(postings.filter(pass_id == i)) for i in range(waves)))


def _expand_group_members(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Expand candidate groups to their distinct sets, each with the key of a representative row."""
    distinct_sets = rows.groupBy("group", "size", "vertex").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW_KEY)).alias("example")
    )
    bundle, other = F.col("bundle"), F.col("other")
    members = lookup(distinct_sets, candidates, ["group", "size"]).select(
        F.least(bundle, other).alias("low_bundle"),
        F.greatest(bundle, other).alias("high_bundle"),
        F.when(bundle < other, LEFT)
        .when(bundle > other, RIGHT)
        .otherwise(BOTH)
        .alias("side"),
        "size",
        "vertex",
        "copies",
        "centrality",
        "example.*",
    )
    return store_thin(members)


def _shard_shingles(shingle_words: int, n_shards: int, block: dict) -> list:
    """Build per-shard messages with a block's shingle hashes and counts.

    The upper 32 bits of a hash select the shard, and only the lower 32 bits are shuffled. About one
    shingle in 2,000 therefore collides with another and shares its count, regardless of corpus size.
    """
    shingle_sets = [shingle_set(text, shingle_words) for text in block["texts"]]
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    split_points = hash_split_points(shingles, n_shards)
    payload = shingles.astype("<u4").view(np.uint8), 4 * np.arange(len(shingles) + 1)
    return build_messages(block["block"], split_points, payload, encode_varints(counts))


def _frequency_classes(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a one-byte, log-scaled frequency class per requested shingle; 0 means a count of one."""
    requests = pa.concat_batches(batches)
    hash_bytes, payload_sizes = flatten_binary(requests["payload"])
    shingle_ids = np.unique(np.frombuffer(hash_bytes, "<u4"), return_inverse=True)[1]
    counts = np.bincount(shingle_ids, decode_varints(flatten_binary(requests["n"])[0]))
    freq_classes = (
        (_SIZE_CLASSES_PER_DOUBLING * np.log2(counts)).clip(max=255).astype(np.uint8)
    )
    yield requests["shard"], requests["block"], to_binary_array(
        freq_classes[shingle_ids], lengths_to_offsets(payload_sizes // 4)
    )


def _compute_set_prefixes(
    similarity: SimilarityConfig, block: dict, answers: np.ndarray
) -> list:
    numerator, denominator = similarity.ratio.as_integer_ratio()
    shingle_sets = [
        shingle_set(text, similarity.shingle_words) for text in block["texts"]
    ]
    all_freq_classes = answers[
        np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
    ]
    records = []
    for shingles, freq_classes in zip(
        shingle_sets, np.split(all_freq_classes, np.cumsum([*map(len, shingle_sets)]))
    ):
        size = len(shingles)
        prefix_length = (
            size * (denominator - numerator) // denominator + REQUIRED_MATCHES
        )
        n_dropped = min(size - np.count_nonzero(freq_classes), prefix_length)
        prefix = shingles[
            np.argsort(freq_classes, kind="stable")[n_dropped:prefix_length]
        ]
        vertex = xxh3_128_digest(shingles) if size else None
        records.append((vertex, size, n_dropped, prefix.view(np.int64)))
    return [*(block[name] for name in (*ROW_KEY, "doc_id")), *zip(*records)]
