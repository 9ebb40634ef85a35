"""Connected components by randomised contraction.

Each vertex takes the label of the best-ranked nearby vertex under a random ranking, and edges are
rewritten to connect labels. Each pass shrinks the graph by a constant fraction, so the number of
passes is logarithmic even for one long chain, and later passes are cheap. See Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import find_hot_keys, lookup
from gleanery.sources.scratch import materialize

_PASSES_PER_HASH = 4

Materializer = Callable[[DataFrame], DataFrame]


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return `vertex` and `component` for each vertex that an edge (`a`, `b`) links to another.

    The component id is one of its vertices, chosen deterministically. `materializer` truncates the
    lineage between passes.
    """
    remaining_edges = materializer(_canonicalize_edges(edges))
    labels_by_pass = []
    while not remaining_edges.isEmpty():
        labels_by_pass.append(
            _choose_labels(remaining_edges, pass_no=len(labels_by_pass))
        )
        remaining_edges = materializer(
            _canonicalize_edges(_contract_edges(remaining_edges, labels_by_pass[-1]))
        )

    components = remaining_edges.selectExpr("a AS vertex", "b AS component").limit(0)
    for labels in reversed(labels_by_pass):
        label_components = components.withColumnRenamed("vertex", "label")
        components = lookup(labels, label_components, "label", "left").select(
            "vertex", F.coalesce("component", "label").alias("component")
        )
    return components


def with_component(
    df: DataFrame, vertex_col: str, components: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add the `component` of the vertex in `vertex_col`; an isolated vertex is its own component.

    If `df` is materialized and may be skewed by vertex, pass the columns to salt by in `spread_by`.
    """
    component_lookup = components.withColumnRenamed("vertex", vertex_col)
    hot_key_hashes = find_hot_keys(df, vertex_col) if spread_by else ()
    return lookup(
        df, component_lookup, vertex_col, "left", spread_by, hot_key_hashes
    ).withColumn("component", F.coalesce("component", vertex_col))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _vertex_rank(vertex_col: str, pass_no: int) -> Column:
    """Return a distinct rank per vertex; the lowest rank takes priority when choosing labels.

    Callers link each group to its minimum id, so ranking by id contracts those star graphs in the
    first pass. Later passes rank by hash to break up chains. Each hash seed is reused for several
    passes, so that a hub chosen as a label keeps its priority.
    """
    if pass_no == 0:
        return F.col(vertex_col)
    return F.xxhash64(F.lit((pass_no - 1) // _PASSES_PER_HASH), vertex_col)


def _choose_labels(edges: DataFrame, pass_no: int) -> DataFrame:
    """Label each vertex with the best-ranked neighbour of its own best-ranked neighbour."""
    rank_a = _vertex_rank("a", pass_no)
    rank_b = _vertex_rank("b", pass_no)
    best_endpoint = F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b"))
    best_neighbours = (
        edges.withColumn("vertex", F.explode(F.array("a", "b")))
        .groupBy("vertex")
        .agg(F.min_by(best_endpoint, F.least(rank_a, rank_b)).alias("neighbour"))
    )
    return lookup(
        best_neighbours, best_neighbours.toDF("neighbour", "label"), "neighbour"
    ).select("vertex", "label")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(edges, labels.withColumnRenamed("vertex", endpoint), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges
