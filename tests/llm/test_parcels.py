"""Test that blocks are joined to their responses and distributed evenly across tasks."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gleanery.llm.execution import store
from gleanery.llm.parcels import map_blocks_with_responses
from tests.builders import session_settings


@pytest.mark.parametrize("n_partitions", [1, 6, 24])
def test_joins_blocks_to_responses_in_shard_order_with_balanced_tasks(
    spark, n_partitions
):
    ids_df = spark.range(24, numPartitions=n_partitions)
    blocks_df = store(ids_df.withColumn("block", F.monotonically_increasing_id()))
    responses_df = store(
        blocks_df.withColumn("shard", F.explode(F.lit([2, 0, 1]))).selectExpr(
            "shard", "block", "binary(concat(id, ':', shard, ' ')) AS payload"
        )
    )

    def capture_payload_and_partition(block, payload):
        return (
            [block["id"]],
            [payload.tobytes().decode()],
            [TaskContext.get().partitionId()],
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        result_df = map_blocks_with_responses(
            blocks_df,
            responses_df,
            capture_payload_and_partition,
            "id long, answers string, task int",
        )
        assert (
            result_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )
        rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (n, f"{n}:0 {n}:1 {n}:2 ") for n in range(24)
    ]
    blocks_per_task = Counter(row.task for row in rows)
    assert len(blocks_per_task) == 12 and max(blocks_per_task.values()) <= 3
