"""Top-k dataset similarity by keywords, avoiding an all-pairs join on common keywords.

Among keyword sets that contain some given keywords, those with the smallest norm score highest on
those keywords. Sets are therefore grouped into one *block* per keyword (column `cell`), and each is
compared with the block's few smallest-norm *candidates* (column `leaders`). Another set can only
score higher by sharing more keywords, and that gain has a known upper bound. Where the bound could
still affect the result, the block is split by each additional keyword, from rare to common, and
the search continues in those much smaller blocks.

Each row carries its set's keyword list, so a pair is scored where it is generated. Only the score
is shuffled, and only if it can still reach the top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.analytics.datasets import latest_projects
from gleanery.analytics.keywords import join_project_keywords
from gleanery.functions.text import is_filled
from gleanery.operators.joins import (
    find_hot_keys,
    join_many_to_many,
    lookup,
    salted_lookup,
    union_by_name,
)
from gleanery.operators.ordering import RANGE_COLUMN, Ordering
from gleanery.sources.scratch import materialize, scratch_scope

_PAIR_COLUMNS = ["set_id", "other_id"]
# Maximum keywords stored per row. A block is split by at most log2(block size) keywords, so this is
# always enough for splitting. Pairs that involve a longer set are scored with a join.
_KEYWORDS_PER_ROW = 64
_FULL_KEYWORD_LIST_SQL = "if(is_long, NULL, keywords)"
_QUERY_SIDE_EXPRS = [
    "set_id",
    "norm",
    f"{_FULL_KEYWORD_LIST_SQL} AS keywords",
    "weights",
    "floor",
]
_CANDIDATE_SIDE_EXPRS = [
    "set_id AS other_id",
    "norm AS other_norm",
    f"{_FULL_KEYWORD_LIST_SQL} AS other_keywords",
]


def related_datasets(
    projects: DataFrame, keywords: DataFrame, k: int = 10, quality: float = 0.95
) -> DataFrame:
    """Return each dataset's `k` most similar datasets that share a keyword, or all if fewer do.

    A keyword used by n of N datasets has IDF weight ln(1 + N / n), and `similarity` is the exact
    cosine similarity of two weight vectors. At every `related_rank` it is at least `quality` times
    the optimum, so 1 gives the exact result. Datasets with identical keyword sets rank first.

    The cost is roughly linear as long as each dataset has few common keywords. A dataset with more
    of them than the logarithm of a block's size is compared with that entire block, in chunks.
    """
    if k < 1 or not 0 < quality <= 1:
        raise ValueError("k must be at least 1, and the quality in (0, 1]")
    with scratch_scope(projects.sparkSession) as keep:
        datasets = materialize(latest_projects(projects).selectExpr("id AS project_id"))
        dataset_keywords = _with_idf_weights(
            join_project_keywords(keywords.filter(is_filled("keyword")), datasets),
            datasets,
        )
        dataset_sets = _with_set_ids(dataset_keywords)
        top_pairs = _find_top_k_sets(
            _entries(dataset_keywords, dataset_sets), k, quality
        )
        return keep(
            _expand_sets_to_datasets(
                top_pairs, dataset_sets.select("project_id", "set_id"), k
            )
        )


def _with_idf_weights(dataset_keywords: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add each keyword's document frequency (`n_datasets`) and squared IDF (`weight`)."""
    dataset_keywords = materialize(dataset_keywords)
    weight = F.log1p(datasets.count() / F.count("*")) ** 2
    weights = dataset_keywords.groupBy("keyword").agg(
        F.count("*").alias("n_datasets"), weight.alias("weight")
    )
    return materialize(
        salted_lookup(dataset_keywords, weights, "keyword", "inner", ["project_id"])
    )


def _with_set_ids(dataset_keywords: DataFrame) -> DataFrame:
    """Return each dataset's `size`, `norm` and `set_id`, the lowest id with the same keywords."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "keyword")) for seed in (0, 1))
    signatures = materialize(
        dataset_keywords.groupBy("project_id").agg(
            F.array(*hashes).alias("signature"),
            F.count("*").alias("size"),
            F.sqrt(F.sum("weight")).alias("norm"),
        )
    )
    set_ids = signatures.groupBy("signature").agg(F.min("project_id").alias("set_id"))
    dataset_sets = salted_lookup(
        signatures, set_ids, "signature", "inner", ["project_id"]
    )
    return materialize(dataset_sets.drop("signature"))


def _entries(dataset_keywords: DataFrame, dataset_sets: DataFrame) -> DataFrame:
    """Return a row per set and shared keyword, with running totals of its more common keywords.

    `n_later` is their count and `later_weight` is their total weight.
    """
    distinct_sets = dataset_sets.filter("project_id = set_id")
    entries = salted_lookup(
        dataset_keywords.filter("n_datasets > 1"),
        distinct_sets,
        "project_id",
        "inner",
        ["keyword"],
    )
    common_first = Ordering(by=["weight", "keyword"], per=["set_id"])
    partitioned = common_first.split(entries.drop("project_id", "n_datasets"))
    running_totals = {"n_later": F.lit(1), "later_weight": F.col("weight")}
    return materialize(
        common_first.with_totals_before(partitioned, running_totals).drop(RANGE_COLUMN)
    )


def _find_top_k_sets(entries: DataFrame, k: int, quality: float) -> DataFrame:
    """Return the top `k` matches (`other_id`) for each `set_id`, with their `similarity`."""
    overflow = entries.filter(F.col("n_later") >= _KEYWORDS_PER_ROW)
    fallback_entries = None if overflow.isEmpty() else entries
    keyword_lists = materialize(_build_keyword_lists(entries))
    members = _assign_keyword_blocks(keyword_lists, overflow)
    results = []
    previous_top_pairs = []
    exhaustive_pairs = []
    while True:
        block_stats = materialize(_compute_block_stats(members, k))
        hot_keys = find_hot_keys(members, "cell")
        queries = members.filter("is_asking").selectExpr("cell", *_QUERY_SIDE_EXPRS)
        candidate_pairs = _join_block_stats(queries, block_stats, hot_keys).select(
            *queries.columns, F.inline("leaders")
        )
        pairs = (
            union_by_name(candidate_pairs, *exhaustive_pairs)
            .filter("set_id <> other_id")
            .drop("cell")
        )
        top_pairs = materialize(
            _top_k_pairs(
                union_by_name(*previous_top_pairs, _scored(pairs, fallback_entries)), k
            )
        )
        results.append(top_pairs)
        large_blocks = block_stats.filter(F.col("n_members") > k + 1).drop("leaders")
        unresolved = _get_unresolved_members(
            members.filter("n_later > 0"), large_blocks, hot_keys, top_pairs, k, quality
        )
        members = materialize(
            lookup(unresolved, keyword_lists.drop("norm").hint("merge"), "set_id")
        )
        if members.isEmpty():
            return _top_k_pairs(union_by_name(*results), k)
        active_set_ids = members.filter("is_asking").select("set_id").distinct()
        previous_top_pairs = [
            top_pairs.join(active_set_ids.hint("merge"), "set_id", "left_semi")
        ]
        mixed_blocks = members.filter("has_wide")
        is_wide = _is_too_wide_to_split()
        exhaustive_pairs = [
            _join_queries_to_candidates(mixed_blocks, is_wide, F.lit(True)),
            _join_queries_to_candidates(mixed_blocks, ~is_wide, is_wide),
        ]
        members = _split_blocks(members.filter(~is_wide))


def _build_keyword_lists(entries: DataFrame) -> DataFrame:
    """Collect each set's shared `keywords` and `weights`, common first; truncated if `is_long`."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("n_later", "keyword", "weight"))
    )
    return (
        entries.filter(F.col("n_later") <= _KEYWORDS_PER_ROW)
        .groupBy("set_id", "norm")
        .agg(
            F.slice(sorted_entries, 1, _KEYWORDS_PER_ROW).alias("own"),
            (F.count("*") > _KEYWORDS_PER_ROW).alias("is_long"),
        )
        .selectExpr(
            "set_id",
            "norm",
            "is_long",
            "own.keyword AS keywords",
            "own.weight AS weights",
        )
    )


def _assign_keyword_blocks(keyword_lists: DataFrame, overflow: DataFrame) -> DataFrame:
    """Assign each set to one block per keyword, including its `overflow` keywords."""
    query_cols = {"is_asking": F.lit(True), "floor": F.lit(0.0)}
    root_block_cols = {
        "cell": F.lit(0),
        "weight": F.lit(0.0),
        "n_later": F.size("keywords"),
    }
    overflow_block_cols = {
        "cell": F.xxhash64(F.lit(0), "keyword"),
        "is_long": F.lit(True),
    }
    return union_by_name(
        _split_blocks(keyword_lists.withColumns(query_cols | root_block_cols)),
        overflow.withColumns(query_cols | overflow_block_cols).drop("keyword", "size"),
    )


def _compute_block_stats(members: DataFrame, k: int) -> DataFrame:
    """Compute each block's `n_members`, top candidates (`leaders`) and `least_norm`.

    `least_norm` is a lower bound on the norm of all other members. Blocks with a single member or
    no active query are excluded.
    """
    norm_window = Window.partitionBy("cell").orderBy("other_norm", "other_id")
    candidate = F.struct("other_id", "other_norm", "other_keywords")
    top_candidates = (
        _top_n_per_group(
            members.selectExpr("cell", *_CANDIDATE_SIDE_EXPRS), norm_window, k + 1
        )
        .groupBy("cell")
        .agg(
            F.collect_list(candidate).alias("leaders"),
            F.max("other_norm").alias("least_norm"),
        )
    )
    n_members = F.when(F.bool_or("is_asking"), F.count("*")).alias("n_members")
    block_sizes = members.groupBy("cell").agg(n_members).filter("n_members > 1")
    return top_candidates.join(block_sizes.hint("merge"), "cell")


def _join_block_stats(
    members: DataFrame, block_stats: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Join block stats without broadcasting: keyword lists are far larger in memory than on disk."""
    return lookup(
        members, block_stats.hint("merge"), "cell", "inner", ["set_id"], hot_keys
    )


def _scored(pairs: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Score pairs by cosine similarity, pruning those scored inline that fall below `floor`.

    `entries` is required if any set's keyword list is truncated.
    """
    has_full_lists = F.isnotnull("keywords") & F.isnotnull("other_keywords")
    shared_weights = "zip_with(keywords, weights, (k, w) -> if(array_contains(other_keywords, k), w, 0))"
    dot_product = f"aggregate({shared_weights}, 0d, (total, w) -> total + w)"
    scored = (
        pairs.filter(has_full_lists)
        .withColumn(
            "similarity", F.expr(f"least({dot_product} / (norm * other_norm), 1)")
        )
        .filter("similarity >= floor")
        .select(*_PAIR_COLUMNS, "similarity")
    )
    if entries is None:
        return scored
    return union_by_name(
        scored,
        _score_pairs_by_join(
            pairs.filter(~has_full_lists).select(_PAIR_COLUMNS), entries
        ),
    )


def _score_pairs_by_join(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute cosine similarity by semi-joining the smaller set's keywords to the larger set's."""
    set_stats = entries.filter("n_later = 0").select("set_id", "size", "norm")
    sized_pairs = lookup(
        lookup(pairs.distinct(), set_stats, "set_id"),
        set_stats.toDF("other_id", "other_size", "other_norm"),
        "other_id",
    ).selectExpr(
        *_PAIR_COLUMNS,
        "norm * other_norm AS norms",
        "if(size <= other_size, set_id, other_id) AS smaller",
        "if(size <= other_size, other_id, set_id) AS larger",
    )
    smaller_keywords = lookup(
        sized_pairs,
        entries.selectExpr("set_id AS smaller", "keyword", "weight"),
        "smaller",
    )
    larger_keywords = entries.selectExpr("set_id AS larger", "keyword")
    shared_keywords = lookup(
        smaller_keywords, larger_keywords, ["larger", "keyword"], "left_semi"
    )
    # Decimal sums are order-independent, so a pair that is scored again gets an identical score.
    dot_product = "double(sum(CAST(weight AS decimal(28, 20))))"
    return shared_keywords.groupBy(_PAIR_COLUMNS).agg(
        F.expr(f"least({dot_product} / min(norms), 1) AS similarity")
    )


def _top_k_pairs(scored: DataFrame, k: int) -> DataFrame:
    """Return each set's top `k` pairs, deduplicated. Each task prunes before the shuffle."""
    ranked = scored.withColumn(
        "_rank", F.dense_rank().over(_similarity_window("other_id"))
    )
    return ranked.filter(F.col("_rank") <= k).drop("_rank").distinct()


def _get_unresolved_members(
    members: DataFrame,
    block_stats: DataFrame,
    hot_keys: list[int],
    top_pairs: DataFrame,
    k: int,
    quality: float,
) -> DataFrame:
    """Return the members of blocks where some query (`is_asking`) still needs better matches."""
    thresholds = top_pairs.groupBy("set_id").agg(
        F.expr(f"if(count(*) < {k}, 0, min(similarity)) AS floor")
    )
    max_shared_weight = F.col("weight") + F.col("later_weight")
    upper_bound = (
        max_shared_weight
        / F.col("norm")
        / F.greatest("least_norm", F.sqrt(max_shared_weight))
    )
    members_with_stats = _join_block_stats(
        members.drop("floor", "is_long", "keywords", "weights"), block_stats, hot_keys
    )
    flagged_members = materialize(
        lookup(members_with_stats, thresholds.hint("merge"), "set_id", "left")
        .withColumn("floor", F.zeroifnull("floor"))
        .withColumn(
            "is_asking", F.col("is_asking") & (quality * upper_bound > F.col("floor"))
        )
        .drop("least_norm", "later_weight")
    )
    block_flags = (
        flagged_members.filter(F.col("is_asking") | _is_too_wide_to_split())
        .groupBy("cell")
        .agg(
            F.bool_or("is_asking").alias("is_asked"),
            F.bool_or(_is_too_wide_to_split()).alias("has_wide"),
        )
    )
    return _join_block_stats(
        flagged_members, block_flags.filter("is_asked").drop("is_asked"), hot_keys
    )


def _is_too_wide_to_split() -> Column:
    """Check if splitting could cost at least as much as comparing a member with its whole block.

    Repeated splitting can put a member into one block per subset of its remaining keywords.
    """
    return F.col("n_later") >= F.log2("n_members")


def _join_queries_to_candidates(
    members: DataFrame, query_filter: Column, candidate_filter: Column
) -> DataFrame:
    queries = members.filter(F.col("is_asking") & query_filter).selectExpr(
        "cell", *_QUERY_SIDE_EXPRS
    )
    return join_many_to_many(
        queries,
        members.filter(candidate_filter).selectExpr("cell", *_CANDIDATE_SIDE_EXPRS),
        "cell",
    )


def _split_blocks(members: DataFrame) -> DataFrame:
    """Explode members into a sub-block per remaining keyword; `weight` is the block's total."""
    exploded = members.selectExpr(
        "*", "posexplode(slice(keywords, 1, n_later)) AS (place, keyword)"
    )
    return exploded.selectExpr(
        *("set_id", "norm", "is_long", "keywords", "weights", "is_asking", "floor"),
        "xxhash64(cell, keyword) AS cell",
        "weight + weights[place] AS weight",
        "place AS n_later",
        "aggregate(slice(weights, 1, place), 0d, (total, w) -> total + w) AS later_weight",
    )


def _expand_sets_to_datasets(
    top_pairs: DataFrame, dataset_sets: DataFrame, k: int
) -> DataFrame:
    """Expand matches between keyword sets into matches between datasets.

    Each set gets one ranked list with its own datasets first. Each dataset then takes its set's
    list, excluding itself.
    """
    representatives = _top_n_per_group(
        dataset_sets, Window.partitionBy("set_id").orderBy("project_id"), k + 1
    )
    representatives = representatives.toDF("related_id", "other_id")
    exact_matches = representatives.selectExpr(
        "*", "other_id AS set_id", "1d AS similarity"
    )
    rank_window = _similarity_window(F.expr("other_id <> set_id"), "related_id")
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("place", "related_id", "similarity"))
    )
    matches_by_set = (
        union_by_name(exact_matches, lookup(top_pairs, representatives, "other_id"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k + 1)
        .groupBy("set_id")
        .agg(sorted_matches.alias("related"))
    )
    non_self_matches = F.slice(
        F.filter("related", lambda x: x.related_id != F.col("project_id")), 1, k
    )
    return (
        salted_lookup(dataset_sets, matches_by_set, "set_id", "inner", ["project_id"])
        .select("project_id", F.posexplode(non_self_matches))
        .selectExpr(
            "project_id", "pos + 1 AS related_rank", "col.related_id", "col.similarity"
        )
    )


def _similarity_window(*tiebreakers: Column | str) -> WindowSpec:
    return Window.partitionBy("set_id").orderBy(F.desc("similarity"), *tiebreakers)


def _top_n_per_group(df: DataFrame, order: WindowSpec, n: int) -> DataFrame:
    """Return the first `n` rows of each group. Each task prunes before the shuffle."""
    return (
        df.withColumn("_rank", F.row_number().over(order))
        .filter(f"_rank <= {n}")
        .drop("_rank")
    )
