"""Monitor the harvester using its stream of API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gleanery.functions.dates import truncate_to_hour, minutes_interval, time_slot
from gleanery.operators.replies import LISTING, OUTCOMES, SEARCH, is_ok, triage
from gleanery.streaming.sink import create_upsert_writer

SOURCE_HEALTH = "source_health"
SOURCE_ACTIVITY = "source_activity"

# A source's harvest run ends after an inactivity gap longer than this.
RUN_GAP_MINUTES = 30

_ACTIVITY_COUNT_COLUMNS = ("n_replies", "n_searches", "n_listings", "n_failed")


def track_source_health(replies: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `source_health`: total and per-outcome response counts by source and hour."""
    counts = (
        triage(replies)
        .groupBy("source", truncate_to_hour(F.col("fetched_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_replies"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in OUTCOMES
            ),
        )
    )
    return create_upsert_writer(counts, folder, SOURCE_HEALTH, ["source", "hour_start"])


def track_source_activity(replies: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `source_activity`: response time range and counts by source and time slot.

    The slot length equals the inactivity gap, so a slot never spans two runs and
    `sessionize_harvest_runs` only has to merge slots. Unlike a session window, this avoids shuffling
    all of a source's responses to one task.
    """
    activity = (
        triage(replies)
        .groupBy(
            "source", time_slot(F.col("fetched_at"), RUN_GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("n_replies"),
            F.count_if(F.col("kind") == SEARCH).alias("n_searches"),
            F.count_if(F.col("kind") == LISTING).alias("n_listings"),
            F.count_if(~is_ok()).alias("n_failed"),
        )
    )
    return create_upsert_writer(activity, folder, SOURCE_ACTIVITY, ["source", "slot"])


def sessionize_harvest_runs(activity: DataFrame) -> DataFrame:
    """Sessionize the slots of `source_activity` into harvest runs, including runs in progress."""
    source_window = Window.partitionBy("source").orderBy("slot")
    session_expiry = F.lag("ended_at").over(source_window) + minutes_interval(
        RUN_GAP_MINUTES
    )
    return (
        activity.withColumn("after_gap", F.col("started_at") > session_expiry)
        .withColumn("run", F.count_if("after_gap").over(source_window))
        .groupBy("source", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _ACTIVITY_COUNT_COLUMNS),
        )
        .drop("run")
    )
