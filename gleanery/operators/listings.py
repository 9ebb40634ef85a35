"""Parse file listings and join them to records by dataset key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.files import file_names, placeholder_file
from gleanery.operators.hits import HIT_KEY
from gleanery.operators.joins import get_latest_per_key, salted_lookup
from gleanery.operators.replies import (
    LISTING,
    attach_source,
    value_by_format,
    filter_ok_responses,
    triage,
)
from gleanery.sources.formats import FORMATS

DATASET_KEY = ("source", "lookup_key")
LISTING_COLUMNS = ("response_id", *DATASET_KEY, "fetched_at", "files")

_LISTING_FORMATS = [api for api in FORMATS.values() if api.listed_files]


def has_listings() -> Column:
    """Return true if the row's API format provides files in separate listing responses."""
    return F.col("api_format").isin([api.name for api in _LISTING_FORMATS])


def listed_files() -> Column:
    """Extract the file names from a triaged listing, or an empty array if it has no file list."""
    names = value_by_format(
        (api, api.listed_files(F.col("document"))) for api in _LISTING_FORMATS
    )
    return F.coalesce(names, F.array())


def parse_listings(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per ok listing from the given sources, with ordered file names in `files`."""
    listings = attach_source(
        responses.filter(F.col("kind") == LISTING), sources.filter(has_listings())
    )
    return (
        filter_ok_responses(triage(listings))
        .withColumn("files", listed_files())
        .select(*LISTING_COLUMNS)
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the most recently fetched listing for each dataset, even if it is empty."""
    keyed_listings = listings.filter(F.isnotnull("lookup_key"))
    return get_latest_per_key(
        keyed_listings, DATASET_KEY, ["fetched_at", "response_id"]
    )


def attach_file_lists(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Set `files` and `listing_id` from the latest listing of each record's dataset.

    A record without a listing keeps its own files and gets a null `listing_id`. Hot key detection
    reads `records` a second time, so it should be materialized.
    """
    return attach_unique_file_lists(records, get_latest_listings(listings))


def attach_unique_file_lists(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Like `attach_file_lists`, but for listings already deduplicated by dataset key."""
    latest_listings = listings.select(
        *DATASET_KEY,
        F.col("response_id").alias("listing_id"),
        F.col("files").alias("_listed"),
    )
    return (
        salted_lookup(records, latest_listings, DATASET_KEY, "left", HIT_KEY)
        .withColumn("files", F.coalesce("_listed", "files"))
        .drop("_listed")
    )


def impute_files(records: DataFrame) -> DataFrame:
    """Drop null file names, then fill empty file lists with the API format's placeholder."""
    return fill_empty_files(
        with_placeholder(records).withColumn("files", file_names("files"))
    )


def with_placeholder(records: DataFrame) -> DataFrame:
    """Add `placeholder`, the fallback file name for a record with no files."""
    placeholder = placeholder_file(
        *map(F.col, ("api_format", "doi", "title", "description"))
    )
    return records.withColumn("placeholder", placeholder)


def fill_empty_files(records: DataFrame) -> DataFrame:
    """Fill empty `files` arrays with `placeholder` and flag those records in `files_imputed`."""
    is_empty = F.size("files") == 0
    files = F.when(is_empty, F.array("placeholder")).otherwise(F.col("files"))
    return records.withColumns({"files": files, "files_imputed": is_empty})
