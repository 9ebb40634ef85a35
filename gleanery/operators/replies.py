"""Validate stored HTTP responses and join them to the harvest plan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.evaluation import prevent_inlining
from gleanery.functions.json_values import (
    is_valid_document,
    parse_document,
    require_parser_settings,
)
from gleanery.functions.text import has_challenge_marker
from gleanery.settings import HarvestPlan
from gleanery.sizing import broadcast_if_small
from gleanery.sources.formats import ApiFormat

SEARCH = "search"
LISTING = "files"

OK = "ok"
NO_RESPONSE = "no_reply"
RATE_LIMITED = "rate_limited"
CHALLENGE = "challenge"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
OUTCOMES = (OK, NO_RESPONSE, RATE_LIMITED, CHALLENGE, HTTP_ERROR, BAD_JSON)


def is_ok() -> Column:
    """Return true for triaged responses whose outcome is `OK`."""
    return F.col("outcome") == OK


def value_by_format(values: Iterable[tuple[ApiFormat, Column]]) -> Column:
    """Select the value for the row's `api_format`, or null if no format matches."""
    return F.coalesce(
        *(F.when(F.expr(f"api_format = '{api.name}'"), value) for api, value in values)
    )


def flag_challenge_pages(replies: DataFrame) -> DataFrame:
    """Add `has_marker`: whether the body has a bot challenge marker, regardless of HTTP status."""
    return replies.withColumn("has_marker", has_challenge_marker("body"))


def triage(replies: DataFrame) -> DataFrame:
    """Classify each response, adding `outcome`, `has_marker` and the parsed body as `document`.

    A response is ok if its status is 200 and its body is exactly one JSON object or array. Bot
    challenges often return status 200, but a marker inside valid JSON is treated as ordinary text.
    """
    require_parser_settings(replies.sparkSession)
    status, body = F.col("status"), F.col("body")
    outcome = (
        F.when(is_valid_document("document", body), OK)
        .when(status.isNull(), NO_RESPONSE)
        .when(status == 429, RATE_LIMITED)
        .when(F.col("has_marker"), CHALLENGE)
        .when(status != 200, HTTP_ERROR)
        .otherwise(BAD_JSON)
    )
    parsed_df = replies.withColumn(
        "document", F.when(status == 200, parse_document(body))
    )
    return flag_challenge_pages(parsed_df).withColumn("outcome", outcome)


def filter_ok_responses(triaged_df: DataFrame) -> DataFrame:
    """Filter to ok responses without parsing their bodies a second time."""
    return triaged_df.withColumn("outcome", prevent_inlining(F.col("outcome"))).filter(
        is_ok()
    )


def attach_source(replies: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner join responses to `sources`, adding the repository, API format and run order."""
    return replies.join(broadcast_if_small(sources), "source")


def attach_provenance(replies: DataFrame, plan: HarvestPlan) -> DataFrame:
    """Filter to responses for planned searches, adding their source's columns and `term_ord`."""
    searches = attach_source(replies.filter(F.col("kind") == SEARCH), plan.sources)
    return searches.join(broadcast_if_small(plan.terms), ["source", "query_string"])
