"""Compare candidates in bounded-size tiles and group the matches into connected components.

A *vertex* represents all documents that the comparison treats as identical. Candidates are grouped
into *buckets*: either all members of a bucket are compared, or its left side against its right.
Skewed buckets are split into tiles that run in separate tasks. Each tile emits a spanning forest
and a link count per member, so a cluster of near-duplicates never produces one row per pair. When
only the components are needed, most pairwise comparisons within such a cluster are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import (
    map_batches,
    get_shuffle_partitions,
    store_thin,
    iter_rows,
)
from gleanery.llm.rows import salted_join
from gleanery.operators.components import connected_components, with_component
from gleanery.operators.joins import union_by_name

LEFT, RIGHT, BOTH = 1, 2, 3

_MAX_TILE_SPLITS = 16

# Takes a bucket key and the contents of a tile's two sides; returns a boolean match matrix.
Comparator = Callable[[tuple, Sequence, Sequence], np.ndarray]


class _Member(NamedTuple):
    side: int
    vertex: Any
    copies: int
    content: Any


def assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], capacity: int
) -> DataFrame:
    """Replicate each member across its tiles, adding the `tile` and its `side` within that tile.

    `members` must have `bucket_cols`, `side`, `vertex` and `weight`, and should be cheap to scan
    twice. Each side of a tile has a total weight of at most roughly `capacity`, or holds about one
    oversized member. Buckets with no pair to compare are dropped.
    """

    def sum_weight_excluding(side: int) -> Column:
        return F.sum(F.when(F.col("side") != side, F.least("weight", F.lit(capacity))))

    def count_slices(side_weight: Column, opposite_weight: Column) -> Column:
        # Use smaller slices when the opposite side is small, since it is cheap to replicate.
        slice_weight = F.least(
            F.greatest(opposite_weight, F.lit(capacity / _MAX_TILE_SPLITS)),
            F.lit(capacity),
        )
        return F.ceil(side_weight / slice_weight)

    left_weight = sum_weight_excluding(RIGHT)
    right_weight = sum_weight_excluding(LEFT)
    grid_sizes = store_thin(
        members.groupBy(*bucket_cols)
        .agg(
            count_slices(left_weight, right_weight).alias("n_rows"),
            count_slices(right_weight, left_weight).alias("n_columns"),
            F.count("*").alias("n_members"),
        )
        .filter("n_rows > 0 AND n_columns > 0 AND n_members > 1")
        .drop("n_members")
    )
    is_right = F.col("side") == RIGHT

    def select_by_side(left_col: str, right_col: str) -> Column:
        return F.when(is_right, F.col(right_col)).otherwise(F.col(left_col))

    own_slice = F.col("own_slice")
    other_slice = F.col("other_slice")
    side_in_tile = (
        F.when((F.col("side") != BOTH) | (own_slice == other_slice), F.col("side"))
        .when(own_slice < other_slice, LEFT)
        .otherwise(RIGHT)
    )
    return (
        salted_join(members, grid_sizes, bucket_cols, "inner", ["vertex"])
        .withColumn(
            "own_slice",
            F.pmod(F.xxhash64("vertex"), select_by_side("n_rows", "n_columns")),
        )
        .withColumn(
            "other_slice",
            F.explode(F.sequence(F.lit(0), select_by_side("n_columns", "n_rows") - 1)),
        )
        .withColumn("side", side_in_tile)
        .select(
            *members.drop("weight").columns,
            F.struct(
                *bucket_cols,
                select_by_side("own_slice", "other_slice").alias("tile_row"),
                select_by_side("other_slice", "own_slice").alias("tile_column"),
            ).alias("tile"),
        )
    )


def links_in_tiles(placed: DataFrame, compare: Comparator) -> DataFrame:
    """Return the `vertex`, component `root` and `n_links` of each linked member of each tile.

    `placed` is the output of `assign_tiles` and must also have `content` and `copies` columns.
    """
    tile_cols = placed.schema["tile"].dataType.names
    vertex_type = placed.schema["vertex"].dataType.simpleString()
    partitioned = (
        placed.select("tile.*", *_Member._fields)
        .repartition(get_shuffle_partitions(placed), *tile_cols)
        .sortWithinPartitions(*tile_cols, "vertex")
    )
    schema = f"vertex {vertex_type}, root {vertex_type}, n_links long"
    return store_thin(
        map_batches(
            partitioned, partial(_compare_tiles, len(tile_cols), compare), schema
        )
    )


def find_spanning_edges(
    members: DataFrame,
    bucket_cols: Sequence[str],
    capacity: int,
    find_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a subset of links that preserves the connected components, but not the link counts.

    Each bucket is first compared against a pivot, its member with the highest `centrality`. Two
    members that both match the pivot need no comparison, so a cluster of near-duplicates takes
    linear time. All other pairs are then compared as usual. `find_links` takes the output of
    `assign_tiles` and returns its links.
    """
    most_central = F.max(F.struct("centrality", "vertex"))["vertex"]
    pivots = members.groupBy(*bucket_cols).agg(most_central.alias("root"))
    members = store_thin(salted_join(members, pivots, bucket_cols, "inner", ["vertex"]))
    is_pivot = F.col("vertex") == F.col("root")
    pivot_candidates = members.withColumn(
        "side", F.when(is_pivot, LEFT).otherwise(RIGHT)
    )
    pivot_links = find_links(assign_tiles(pivot_candidates, bucket_cols, capacity))

    # Split each bucket into sub-buckets: members that did not match the pivot are compared with
    # each other, and those on each side are compared with the matched members on the opposite side.
    opposite_side_sql = (
        f"CASE side WHEN {LEFT} THEN {RIGHT} WHEN {RIGHT} THEN {LEFT} ELSE {BOTH} END"
    )
    unmatched_sql = f"array(array(0, side), array(side, {LEFT}))"
    assignments_sql = (
        f"if(settled, array(array({opposite_side_sql}, {RIGHT})), {unmatched_sql})"
    )
    matched = pivot_links.selectExpr("vertex", "root", "true AS settled").distinct()
    remaining = store_thin(
        members.filter(~is_pivot)
        .join(matched, ["vertex", "root"], "left")
        .withColumn("place", F.explode(F.expr(assignments_sql)))
        .withColumns({"part": F.col("place")[0], "side": F.col("place")[1]})
    )
    return pivot_links.union(
        find_links(assign_tiles(remaining, [*bucket_cols, "part"], capacity))
    )


def with_connected_components(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, a `component` label, and the component's minimum `doc_id` as `component_id`.

    `df` must be materialized and have `doc_id` and `vertex` columns. Rows that share a vertex are
    linked to each other; rows with a null vertex have no links.
    """
    documents = df.filter("vertex IS NOT NULL").select("vertex", "doc_id")
    vertices = (
        union_by_name(documents.withColumn("n_links", F.lit(1)), links.drop("root"))
        .groupBy("vertex")
        .agg((F.sum("n_links") - 1).alias("n_links"), F.min("doc_id").alias("least_id"))
        .filter("n_links > 0")
    )
    components = connected_components(
        links.selectExpr("vertex AS a", "root AS b"), store_thin
    )
    linked_vertices = store_thin(with_component(vertices, "vertex", components))
    component_ids = linked_vertices.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labeled_vertices = store_thin(
        salted_join(linked_vertices, component_ids, "component", "inner", ["vertex"])
    )
    return salted_join(df, labeled_vertices, "vertex", "left", ["doc_id"]).withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _compare_tiles(
    key_length: int, compare: Comparator, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for (*bucket_key, _, _), rows in groupby(
        iter_rows(batches), key=lambda row: row[:key_length]
    ):
        members = [_Member(*row[key_length:]) for row in rows]
        left = [member for member in members if member.side != RIGHT]
        right = [member for member in members if member.side != LEFT]
        if not (left and right):
            continue
        adjacency = compare(
            tuple(bucket_key), [m.content for m in left], [m.content for m in right]
        )
        if members[0].side == BOTH:
            np.fill_diagonal(adjacency, False)
        else:
            members, adjacency = left + right, _bipartite_to_adjacency(adjacency)
        copies = np.array([member.copies for member in members])
        for member, root, n_links in zip(
            members, _find_component_roots(adjacency), (adjacency @ copies).tolist()
        ):
            if n_links:
                yield member.vertex, members[root].vertex, n_links


def _bipartite_to_adjacency(biadjacency: np.ndarray) -> np.ndarray:
    """Expand a left-by-right match matrix into a symmetric adjacency matrix over both sides."""
    n_left = len(biadjacency)
    adjacency = np.zeros((sum(biadjacency.shape),) * 2, bool)
    adjacency[:n_left, n_left:] = biadjacency
    adjacency[n_left:, :n_left] = biadjacency.T
    return adjacency


def _find_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the lowest index in each member's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots.tolist()
