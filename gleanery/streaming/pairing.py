"""Join each hit to the file listing that the harvester fetched right after it.

A stream-stream outer join requires a watermark, which would drop late responses and never emit the
last hits. Instead, hits and listings are stored, and each batch rejoins the hits it may affect.
They are partitioned by day, so a batch reads only the days it has responses for.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gleanery.functions.dates import minutes_interval, time_slot
from gleanery.operators.hits import HIT_KEY, extract_valid_records
from gleanery.operators.joins import lookup, union_by_name
from gleanery.operators.listings import DATASET_KEY, parse_listings
from gleanery.settings import HarvestPlan
from gleanery.sources.scratch import materialize
from gleanery.sources.store import Snapshot
from gleanery.streaming.sink import BatchChanges, create_store_writer

PAIRS_TABLE = "hit_listings"
MATCH_WINDOW_MINUTES = 10

_EVENTS_TABLE = "hits_and_listings"
_SLOT_KEY = (*DATASET_KEY, "slot")
_DAY_PARTITION_EXPR = f"slot DIV {24 * 60 // MATCH_WINDOW_MINUTES}"


def pair_listings(
    replies: DataFrame, plan: HarvestPlan, folder: str
) -> DataStreamWriter:
    """Maintain `hit_listings`: each hit with its dataset's first listing in the match window.

    `listing_id`, `listed_at` and `n_files` are null until a matching listing arrives.
    """
    plan = plan.for_formats(*(api for api in plan.formats if api.listed_files))
    return create_store_writer(replies, folder, partial(_pair_batch, plan=plan))


def _pair_batch(store: Snapshot, replies: DataFrame, plan: HarvestPlan) -> BatchChanges:
    new_events = materialize(_build_events(replies, plan))
    events = new_events
    if _EVENTS_TABLE in store.tables:
        affected_slots = new_events.select(*_SLOT_KEY).distinct()
        stored_events = store.read(_EVENTS_TABLE, near=new_events)
        events = union_by_name(
            new_events, lookup(stored_events, affected_slots, _SLOT_KEY, "left_semi")
        )
    return BatchChanges(
        {_EVENTS_TABLE: new_events, PAIRS_TABLE: _join_hits_to_listings(events)},
        {PAIRS_TABLE: HIT_KEY},
        {_EVENTS_TABLE: _DAY_PARTITION_EXPR},
    )


def _build_events(replies: DataFrame, plan: HarvestPlan) -> DataFrame:
    """Union hits and listings into events keyed by dataset and time slot.

    Each listing is also copied to the previous slot, so a hit's slot contains all its candidates.
    """
    slot = time_slot(F.col("fetched_at"), MATCH_WINDOW_MINUTES)
    hits = extract_valid_records(replies, plan).select(
        *DATASET_KEY, slot.alias("slot"), "fetched_at", *HIT_KEY
    )
    listing = F.struct(
        F.col("response_id").alias("listing_id"),
        F.col("fetched_at").alias("listed_at"),
        F.size("files").cast("long").alias("n_files"),
    )
    listings = parse_listings(
        replies.filter(F.isnotnull("lookup_key")), plan.sources
    ).select(
        *DATASET_KEY,
        F.explode(F.array(slot - 1, slot)).alias("slot"),
        "fetched_at",
        listing.alias("listing"),
    )
    return union_by_name(hits, listings)


def _join_hits_to_listings(events: DataFrame) -> DataFrame:
    """As-of join by backward-filling over each slot's distinct timestamps, avoiding row explosion."""
    is_hit = F.isnull("listing")
    timestamps = (
        events.filter(F.isnotnull("lookup_key"))
        .groupBy(*_SLOT_KEY, "fetched_at")
        .agg(F.min("listing").alias("listing"), F.bool_or(is_hit).alias("has_hits"))
    )
    desc_window = Window.partitionBy(*_SLOT_KEY).orderBy(F.desc("fetched_at"))
    in_match_window = F.col("listing.listed_at") <= F.col(
        "fetched_at"
    ) + minutes_interval(MATCH_WINDOW_MINUTES)
    matches = (
        timestamps.withColumn(
            "listing", F.last("listing", ignorenulls=True).over(desc_window)
        )
        .filter(F.col("has_hits") & in_match_window)
        .select(*DATASET_KEY, "fetched_at", "listing")
    )
    hits = events.filter(is_hit).drop("listing")
    joined = lookup(
        hits, matches, [*DATASET_KEY, "fetched_at"], "left", spread_by=HIT_KEY
    )
    return joined.select(*HIT_KEY, *DATASET_KEY, "listing.*")
