"""Parse API responses once for jobs that derive several outputs from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.catalog_rows import match_and_truncate
from gleanery.operators.hits import (
    HIT_KEY,
    harvest_totals,
    explode_hits,
    with_record_fields,
    with_reject_reason,
)
from gleanery.operators.listings import (
    LISTING_COLUMNS,
    has_listings,
    listed_files,
    with_placeholder,
)
from gleanery.operators.replies import LISTING, SEARCH, is_ok, triage
from gleanery.schemas import conform_to_schema
from gleanery.settings import ClassificationScheme, HarvestPlan
from gleanery.sizing import broadcast_if_small
from gleanery.sources.formats import RecordFields
from gleanery.sources.scratch import materialize

_REQUEST_COLUMNS = (
    "source",
    "kind",
    "query_string",
    "requested_key",
    "fetched_at",
    "status",
    "outcome",
)
_RECORD_COLUMNS = (*RecordFields._fields, "placeholder")
_PROVENANCE_COLUMNS = (
    "repository_id",
    "repository_url",
    "api_format",
    "source_ord",
    "term_ord",
)


@dataclass(frozen=True)
class ParsedResponses:
    """Views over the output of `parse_response_rows`."""

    rows: DataFrame
    plan: HarvestPlan

    def records(self) -> DataFrame:
        """Return the valid hits as `match_and_truncate` records, with provenance columns."""
        return self.rows.filter(_is_record()).select(
            *HIT_KEY,
            "source",
            "query_string",
            "fetched_at",
            *_PROVENANCE_COLUMNS,
            *_RECORD_COLUMNS,
            "matched_rules",
        )

    def listings(self) -> DataFrame:
        """Return the valid file listings."""
        return (
            self.rows.filter(_is_listing())
            .withColumns(
                {"lookup_key": F.col("requested_key"), "files": F.col("listed_files")}
            )
            .select(*LISTING_COLUMNS)
        )

    def datasets(self) -> DataFrame:
        """Return the distinct dataset keys in `records` and `listings`, using a single scan."""
        key = F.when(_is_record(), F.col("lookup_key")).when(
            _is_listing(), F.col("requested_key")
        )
        return self.rows.select("source", key.alias("lookup_key")).dropna().distinct()

    def set_aside(self) -> dict[str, DataFrame]:
        """Return the quarantine tables `failed_replies` and `rejected_hits`, with error reasons."""
        failed_df = self.rows.filter(~is_ok()).select("response_id", *_REQUEST_COLUMNS)
        rejected_df = self.rows.filter(F.isnotnull("reject_reason"))
        tables = {
            "failed_replies": failed_df.withColumnRenamed(
                "requested_key", "lookup_key"
            ),
            "rejected_hits": rejected_df.select(
                *HIT_KEY, "source", "reject_reason", "hit_json"
            ),
        }
        # Rebalance to avoid small files: each input split contributes only a few of these rows.
        return {name: df.hint("rebalance") for name, df in tables.items()}

    def totals(self) -> DataFrame:
        """Count hits found and records kept per term, per source and overall."""
        return harvest_totals(self.rows, self.plan)


def parse_responses(
    responses: DataFrame, plan: HarvestPlan, scheme: ClassificationScheme
) -> ParsedResponses:
    """Parse the responses in a single scan, apply `match_and_truncate` and materialize the result.

    Response bodies dominate a harvest's size and parsing dominates its cost, so all downstream
    steps read this smaller, columnar table instead.
    """
    return ParsedResponses(
        materialize(match_and_truncate(parse_response_rows(responses, plan), scheme)),
        plan,
    )


def parse_response_rows(responses: DataFrame, plan: HarvestPlan) -> DataFrame:
    """Parse and flatten the responses into one table, without a shuffle.

    Each hit yields a row with its response's columns and either record fields or a reject reason.
    A response without hits yields one row, with `listed_files` if it is a listing. Responses from
    sources outside the plan are only triaged.
    """
    searches = plan.terms.withColumn("kind", F.lit(SEARCH))
    enriched_df = (
        conform_to_schema(responses, "api_responses")
        .join(
            broadcast_if_small(plan.sources),
            "source",
            "left" if plan.is_whole else "inner",
        )
        .join(broadcast_if_small(searches), ["source", "query_string", "kind"], "left")
        .withColumn("term_ord", F.when(F.isnotnull("source_ord"), F.col("term_ord")))
        .transform(triage)
        .withColumnRenamed("lookup_key", "requested_key")
        .withColumn("listed_files", F.when(F.col("kind") == LISTING, listed_files()))
    )
    hits = with_reject_reason(
        explode_hits(enriched_df, plan.formats, keep_hitless=True), plan.formats
    )
    return with_placeholder(with_record_fields(hits, plan.formats)).select(
        *HIT_KEY,
        *_REQUEST_COLUMNS,
        *_PROVENANCE_COLUMNS,
        *_RECORD_COLUMNS,
        "listed_files",
        "reject_reason",
        F.when(F.isnotnull("reject_reason"), F.to_json("hit")).alias("hit_json"),
    )


def _is_record() -> Column:
    return F.isnotnull("hit_pos") & F.isnull("reject_reason")


def _is_listing() -> Column:
    return (F.col("kind") == LISTING) & is_ok() & has_listings()
