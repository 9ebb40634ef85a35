"""Operators for hot keys and long sequences return exact results and balance their partitions."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery import sizing
from gleanery.analytics import mirrors
from gleanery.operators import joins
from gleanery.operators.components import connected_components, with_component
from gleanery.operators.ordering import RANGE_COLUMN, Ordering
from gleanery.sources.store import open_store
from gleanery.sources.tables import create_literal_table
from tests.builders import get_executed_plan, collect_sorted, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_share(df, partition_col=None):
    sizes = Counter(
        row[0] for row in df.select(partition_col or F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_lookup_allows_aqe_skew_join_optimization(spark):
    range_df = spark.range(0, 60_000, 1, 12)
    skewed_df = range_df.selectExpr("if(id % 3 = 0, id, -1) AS key", "sha(string(id))")
    counts_df = skewed_df.groupBy("key").count()
    small_thresholds = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, small_thresholds):
        assert "skew=true" in get_executed_plan(
            joins.lookup(skewed_df, counts_df, "key", "left")
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key", "left")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_distributes_hot_keys_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "SAMPLE_BYTES", 20_000)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, id, -(id % 3)) AS key"
    )
    lookup_df = spark.range(-1, 3000).selectExpr("id AS key", "string(id) AS name")
    assert len(joins.find_hot_keys(skewed_df, "key")) == 2
    joined_df = joins.salted_lookup(skewed_df, lookup_df, "key", how, spread_by=["id"])
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    assert largest_partition_share(joined_df) < 0.45


def test_lookup_distributes_null_join_keys(spark):
    skewed_df = spark.range(400).selectExpr("id", "if(id = 0, 0L, NULL) AS key")
    lookup_df = create_literal_table(
        spark, [(0, "zero"), (None, "never")], "key bigint, name string"
    )
    joined_df = joins.lookup(skewed_df, lookup_df, "key", "left", spread_by=["id"])
    assert Counter(row.name for row in joined_df.collect()) == {"zero": 1, None: 399}
    assert largest_partition_share(joined_df) < 0.4


def test_many_to_many_join_splits_large_group_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MEMBERS_PER_SLICE", 2)
    members_df = spark.range(90).selectExpr("least(id, 3) AS key", "id AS member")
    skewed_df = members_df.withColumnRenamed("member", "row")
    joined_df = joins.join_many_to_many(skewed_df, members_df, "key")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(members_df, "key")
    )
    assert largest_partition_share(joined_df) < 0.5


def test_running_totals_and_lag_span_range_partitions_of_hot_key(spark):
    rng = Random(1)
    rows = [
        (rng.choice("abbbbbbc"), n, rng.randrange(5))
        for n in rng.sample(range(999), 300)
    ]
    ordering = Ordering(by=["step"], per=["key"])
    partitioned_df = ordering.split(
        create_literal_table(spark, rows, "key string, step int, amount int")
    )
    totals_df = ordering.with_totals_before(partitioned_df, {"before": F.col("amount")})

    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        keys, steps, amounts = zip(*group)
        expected += zip(keys, steps, accumulate(amounts, initial=0), (None, *amounts))
    result_df = ordering.with_previous(totals_df, "amount", "previous")
    assert collect_sorted(result_df, "key", "step", "before", "previous") == expected
    assert largest_partition_share(partitioned_df, RANGE_COLUMN) < 0.4


def test_row_numbering_balances_partitions(spark, monkeypatch):
    monkeypatch.setattr("gleanery.operators.ordering.ROWS_PER_RANGE", 16)
    ordering = Ordering(by=["id"])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        numbered_df = ordering.with_totals_before(
            ordering.split(spark.range(20_000).repartition(3)), {"n": F.lit(1)}
        )
        assert numbered_df.filter("n <> id").isEmpty()
        assert largest_partition_share(numbered_df.filter("n >= 0")) < 1.5 / 20


@pytest.fixture
def salting(monkeypatch):
    """Enable hot key detection on small tables and disable broadcast joins."""
    monkeypatch.setattr(joins, "SAMPLE_BYTES", 4000)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)


def test_with_component_distributes_hot_vertex(spark, salting):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 5 = 0, id, -1) AS vertex", "int(id)"
    )
    components_df = create_literal_table(
        spark, [(-1, 5), (5, 5)], "vertex bigint, component bigint"
    )
    labeled_df = with_component(skewed_df, "vertex", components_df, spread_by=["id"])
    assert labeled_df.filter("component = 5").count() == 7201
    assert largest_partition_share(labeled_df) < 0.45


def test_reading_upserted_table_distributes_hot_key(spark, tmp_path, salting):
    snapshot = open_store(spark, tmp_path)
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 5 = 0, id, -1) AS key")
    for batch_df in (skewed_df, skewed_df.filter("key = -1 AND id > 1")):
        snapshot = snapshot.commit(append={"files": batch_df}, keys={"files": ["key"]})
    assert snapshot.read("files").count() == 8999
    assert largest_partition_share(snapshot.read("files")) < 0.45


def test_mirror_candidates_distributes_token_common_to_all_titles(
    spark, salting, monkeypatch
):
    join_results = []
    monkeypatch.setattr(
        mirrors,
        "salted_lookup",
        lambda *args: join_results.append(joins.salted_lookup(*args))
        or join_results[0],
    )
    projects_df = spark.range(3000).selectExpr(
        "id",
        "string(id) AS project_url",
        "0 AS download_date",
        "string(id % 2) AS download_repository_folder",
        "concat('Data a', id DIV 2, ' b', id DIV 2, ' c', id DIV 2) AS title",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert mirrors.mirror_candidates(projects_df).count() == 1500
        assert largest_partition_share(join_results[0]) < 0.15


def test_connected_components_handles_long_chain_star_cycle_and_self_loop(spark):
    chain = list(range(-300, 0))
    star = [5000, *range(1000, 1400)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (7, 8),
        (8, 7),
        (9, 9),
    ]
    components_df = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("vertex")))
        .collect()
    )
    assert sorted(members for _, members in groups) == [chain, [7, 8], sorted(star)]
    assert all(component in members for component, members in groups)


def test_only_small_tables_are_broadcast_or_repartitioned(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_executed_plan(
        small_df.join(sizing.broadcast_if_small(small_df), "id")
    )
    assert sizing.broadcast_if_small(large_df) is large_df
    assert sizing.repartition_if_small(large_df) is large_df


def test_oversized_settings_are_rejected_instead_of_truncated(spark):
    with pytest.raises(ValueError, match="at most"):
        sizing.collect_settings(spark.range(sizing.MAX_SETTINGS_ROWS + 1), "rules")
