"""Harvest monitoring from stored responses: outages, refetches, listing changes and imputation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import files
from gleanery.operators.decoding import parse_response_rows
from gleanery.operators.listings import DATASET_KEY, fill_empty_files, has_listings
from gleanery.operators.ordering import Ordering
from gleanery.operators.replies import (
    CHALLENGE,
    LISTING,
    OK,
    RATE_LIMITED,
    SEARCH,
    is_ok,
    triage,
)
from gleanery.settings import HarvestPlan
from gleanery.sources.scratch import materialize

MIN_EPISODE_LENGTH = 3

_REQUEST_KEY = ("source", "kind", "target")


def outage_episodes(
    responses: DataFrame, min_length: int = MIN_EPISODE_LENGTH
) -> DataFrame:
    """Find each source's runs of at least `min_length` consecutive failed responses.

    This is a gaps-and-islands query. Responses with the same number of preceding successes form one
    run of failures plus the success that ended it, so a running total and a single aggregation find
    all runs.
    """
    outcomes = materialize(
        triage(responses).select("source", "fetched_at", "response_id", "outcome")
    )
    ordering = Ordering(by=["fetched_at", "response_id"], per=["source"])
    runs = ordering.with_totals_before(
        ordering.split(outcomes), {"run": is_ok().cast("int")}
    )
    fetched_at = F.col("fetched_at")
    outcome = F.col("outcome")
    return (
        runs.groupBy("source", "run")
        .agg(
            F.min_by("response_id", F.struct(*ordering.by)).alias("first_response_id"),
            F.min(fetched_at).alias("started_at"),
            F.max(F.when(~is_ok(), fetched_at)).alias("ended_at"),
            F.count_if(~is_ok()).alias("n_failed"),
            F.count_if(outcome == RATE_LIMITED).alias("n_rate_limited"),
            F.count_if(outcome == CHALLENGE).alias("n_challenge"),
            F.max(F.when(is_ok(), fetched_at)).alias("recovered_at"),
        )
        .filter(F.col("n_failed") >= min_length)
        .selectExpr("first_response_id", "* EXCEPT (first_response_id, run)")
    )


def refetch_queue(responses: DataFrame, plan: HarvestPlan) -> DataFrame:
    """Return planned searches and required listings that were never attempted or last failed.

    Each response is a request attempt, and each hit with a lookup key requires a listing request.
    Both are extracted in one pass over the responses and combined in a single aggregation.
    """
    listing_formats = (
        tuple(api for api in plan.formats if api.listed_files) or plan.formats
    )
    listing_plan = replace(plan, formats=listing_formats, is_whole=False)
    events = parse_response_rows(responses, listing_plan).selectExpr(
        "source",
        f"""stack(2,
            coalesce(hit_pos, 0) = 0,
            kind, if(kind = '{SEARCH}', query_string, requested_key),
            struct(fetched_at, response_id, outcome),

            hit_pos IS NOT NULL AND reject_reason IS NULL,
            '{LISTING}', lookup_key,
            NULL
        ) AS (happened, kind, target, attempt)""",
    )
    planned = plan.searches().selectExpr(
        "source", f"'{SEARCH}' AS kind", "query_string AS target"
    )
    return (
        events.filter("happened AND target IS NOT NULL")
        .unionByName(planned, allowMissingColumns=True)
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.count("attempt").alias("n_attempts"),
            F.max("attempt")["outcome"].alias("last_outcome"),
            F.bool_or(F.col("attempt.outcome").eqNullSafe(OK)).alias("ever_ok"),
            F.bool_or(F.isnull("attempt")).alias("wanted"),
        )
        .filter(F.col("wanted") & ~F.col("last_outcome").eqNullSafe(OK))
        .drop("wanted")
    )


def listing_changes(listings: DataFrame) -> DataFrame:
    """Return the file names added and removed between consecutive listings of each dataset."""
    ordering = Ordering(by=["fetched_at", "response_id"], per=DATASET_KEY)
    keyed_listings = materialize(listings.filter("lookup_key <> ''"))
    return (
        ordering.with_previous(ordering.split(keyed_listings), "files", "previous")
        .selectExpr(
            "*",
            "stack(2, 'added', array_except(files, previous),"
            " 'removed', array_except(previous, files)) AS (change, names)",
        )
        .selectExpr(
            "response_id",
            "explode(names) AS file_name",
            *DATASET_KEY,
            "fetched_at",
            "change",
        )
    )


def imputation_audit(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the records with an imputed license or a placeholder file, per source.

    `records` must include their listed files and `placeholder`. Sources without records get zeros.
    """
    files_imputed = F.col("files_imputed")
    placeholder_implies_type = (
        files.file_class(files.extension("placeholder")) != files.ADDITIONAL_DATA
    )
    counts = (
        fill_empty_files(records)
        .groupBy("source")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if("license_imputed").alias("n_license_imputed"),
            F.count_if(files_imputed).alias("n_files_imputed"),
            F.count_if(has_listings() & F.isnull("listing_id")).alias("n_no_listing"),
            F.count_if(files_imputed & placeholder_implies_type).alias(
                "n_type_guessed"
            ),
        )
    )
    return sources.select("source").join(counts, "source", "left").fillna(0)
