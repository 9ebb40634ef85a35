"""Queries for each step of parsing API responses into records, and for monitoring the harvest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.analytics import monitoring
from gleanery.functions.json_values import if_string, value_at
from gleanery.functions.text import without_tags
from gleanery.operators import hits, listings, replies
from gleanery.operators.hits import HIT_KEY
from gleanery.queries import inputs
from gleanery.settings import read_plan
from gleanery.sources.formats import DATAVERSE, GITHUB, ZENODO, ApiFormat
from gleanery.sources.scratch import materialize, create_scratch_folder
from gleanery.sources.store import open_store
from gleanery.sources.tables import read_table

_DESCRIPTIVE_COLUMNS = (
    "title",
    "description",
    "project_url",
    "doi",
    "upload_date",
    "language",
)
_MAPPED_COLUMNS = (*_DESCRIPTIVE_COLUMNS, "keywords_raw", "creators")
_REPOSITORY_COLUMNS = ("repository_id", "repository_url")


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API response as usable or by failure type."""
    triaged = replies.triage(inputs.replies(spark, data_dir))
    return triaged.select("response_id", "source", "kind", "has_marker", "outcome")


def flag_challenge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag responses that look like bot challenge pages, without parsing them."""
    flagged = replies.flag_challenge_pages(inputs.replies(spark, data_dir))
    return flagged.select("response_id", "source", "status", "has_marker")


def attach_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses to planned searches, enriched with repository and run order."""
    responses = read_table(spark, data_dir, "api_responses")
    return replies.attach_provenance(responses, read_plan(spark, data_dir)).select(
        "response_id",
        "source",
        "query_string",
        "fetched_at",
        *_REPOSITORY_COLUMNS,
        "api_format",
        "source_ord",
        "term_ord",
    )


def cap_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 hits of each search page, in the order the server returned them."""
    plan = read_plan(spark, data_dir)
    top_hits = hits.cap_hits(
        hits.extract_planned_hits(inputs.replies(spark, data_dir), plan), plan.formats
    )
    hits_with_title = hits.with_raw_title(top_hits, plan.formats)
    return hits_with_title.select(*HIT_KEY, "source", "hits_on_page", "title")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed hits and their JSON to a quarantine table; return the rejection reasons."""
    rejected = hits.rejected_hits(
        inputs.replies(spark, data_dir), read_plan(spark, data_dir)
    )
    store = open_store(spark, create_scratch_folder(spark, "quarantine"))
    return (
        store.commit(replace={"rejected_hits": rejected})
        .read("rejected_hits")
        .drop("hit_json")
    )


def zenodo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Zenodo-format pages into records with their inline files and all creators."""
    return _load_accepted_records(spark, data_dir, ZENODO).select(
        *HIT_KEY, *_MAPPED_COLUMNS, "files"
    )


def dataverse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Dataverse-format pages into records with the first author and file listing join key."""
    return _load_accepted_records(spark, data_dir, DATAVERSE).select(
        *HIT_KEY, "lookup_key", *_MAPPED_COLUMNS
    )


def github_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse GitHub-format pages into records with the owner and file listing join key."""
    return _load_accepted_records(spark, data_dir, GITHUB).select(
        *HIT_KEY, "lookup_key", *_MAPPED_COLUMNS
    )


def union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from all sources and formats in a common schema, without deduplicating."""
    provenance_columns = ("source", *_REPOSITORY_COLUMNS, "query_string", "fetched_at")
    return _load_accepted_records(spark, data_dir).select(
        *HIT_KEY,
        *provenance_columns,
        *_DESCRIPTIVE_COLUMNS,
        "license",
        "keywords_raw",
        "creators",
    )


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from Zenodo-format hit descriptions and count the characters removed."""
    plan = read_plan(spark, data_dir).for_formats(ZENODO)
    return (
        hits.extract_planned_hits(inputs.replies(spark, data_dir), plan)
        .withColumn("html", if_string(value_at("hit", "metadata.description")))
        .filter(F.isnotnull("html"))
        .withColumn("description", without_tags("html"))
        .selectExpr(
            *HIT_KEY,
            "description",
            "length(html) - length(description) AS chars_removed",
        )
    )


def resolve_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's license as a single string, and whether it was imputed."""
    return _load_accepted_records(spark, data_dir).select(
        *HIT_KEY, "api_format", "license", "license_imputed"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's upload date as a string and a date, and harvest time to the second."""
    records = hits.normalize_dates(_load_accepted_records(spark, data_dir))
    return records.select(*HIT_KEY, "upload_date", "upload_day", "download_date")


def dataverse_file_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file names in each usable Dataverse-format listing."""
    return _load_file_lists(spark, data_dir, DATAVERSE)


def github_file_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the regular files in each usable GitHub-format root listing."""
    return _load_file_lists(spark, data_dir, GITHUB)


def attach_file_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's file names, either inline or from its dataset's latest valid listing."""
    return _load_records_with_files(spark, data_dir).select(
        *HIT_KEY, "source", "listing_id", "files"
    )


def harvest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, failures, hits and accepted records per term, per source and overall."""
    plan = read_plan(spark, data_dir)
    planned_hits = hits.extract_planned_hits(
        inputs.replies(spark, data_dir), plan, keep_hitless=True
    )
    return hits.harvest_totals(
        hits.with_reject_reason(planned_hits, plan.formats), plan
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each source's harvest uses imputed licenses and placeholder files."""
    records = _load_records_with_files(
        spark, data_dir, "api_format", "license_imputed", "placeholder"
    )
    return monitoring.imputation_audit(
        records, read_table(spark, data_dir, "harvest_sources")
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a source was down, rate limiting or blocking the harvester."""
    return monitoring.outage_episodes(inputs.replies(spark, data_dir))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches and listings that the next harvest needs to refetch."""
    return monitoring.refetch_queue(
        inputs.replies(spark, data_dir), read_plan(spark, data_dir)
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added to or removed from each dataset between consecutive listings."""
    return monitoring.listing_changes(_load_file_lists(spark, data_dir))


def _load_accepted_records(
    spark: SparkSession, data_dir: str, api: ApiFormat | None = None
) -> DataFrame:
    plan = read_plan(spark, data_dir)
    return hits.extract_valid_records(
        inputs.replies(spark, data_dir), plan.for_formats(api) if api else plan
    )


def _load_file_lists(
    spark: SparkSession, data_dir: str, api: ApiFormat | None = None
) -> DataFrame:
    sources = read_table(spark, data_dir, "harvest_sources")
    selected_sources = (
        sources.filter(F.col("api_format") == api.name) if api else sources
    )
    return listings.parse_listings(inputs.replies(spark, data_dir), selected_sources)


def _load_records_with_files(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    records = listings.with_placeholder(_load_accepted_records(spark, data_dir))
    materialized_records = materialize(
        records.select(*HIT_KEY, *listings.DATASET_KEY, "files", *columns)
    )
    return listings.attach_file_lists(
        materialized_records, _load_file_lists(spark, data_dir)
    )
