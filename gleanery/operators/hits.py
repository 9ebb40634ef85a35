"""From search pages to records: split pages into hits, reject malformed ones, map the rest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import calendar_day, truncate_to_second
from gleanery.functions.evaluation import prevent_inlining
from gleanery.functions.json_shapes import validate_shape
from gleanery.functions.json_values import document_array, if_string, value_at
from gleanery.operators.replies import attach_provenance, value_by_format, is_ok, triage
from gleanery.settings import HarvestPlan
from gleanery.sources.formats import ApiFormat, RecordFields

HIT_KEY = ("response_id", "hit_pos")
PAGE_SIZE = 20

_TOTAL_COLUMNS = ("n_searches", "n_failed", "hits_found", "records_kept")


def explode_hits(
    replies: DataFrame, formats: Sequence[ApiFormat], keep_hitless: bool = False
) -> DataFrame:
    """One row per hit of each ok reply to a planned search: `hit`, `hit_pos`, `hits_on_page`.

    `replies` are triaged and carry `api_format` and `term_ord`. With `keep_hitless`, every other
    reply stays too, as one row without a hit.
    """
    hits = value_by_format(
        (api, document_array("document", api.hits_path)) for api in formats
    )
    is_page = is_ok() & F.isnotnull("term_ord")
    explode = F.posexplode_outer if keep_hitless else F.posexplode
    return (
        replies.withColumn("_hits", prevent_inlining(F.when(is_page, hits)))
        .withColumn("hits_on_page", F.size("_hits"))
        .select("*", explode("_hits").alias("hit_pos", "hit"))
        .drop("_hits", "body", "document")
    )


def extract_planned_hits(
    replies: DataFrame, plan: HarvestPlan, keep_hitless: bool = False
) -> DataFrame:
    """The hits of the plan's searches, malformed and repeated ones included."""
    return explode_hits(
        triage(attach_provenance(replies, plan)), plan.formats, keep_hitless
    )


def cap_hits(
    hits: DataFrame, formats: Sequence[ApiFormat], size: int = PAGE_SIZE
) -> DataFrame:
    """Keep each page's first hits in the server's order, for servers that ignore the page size."""
    api_limit = value_by_format((api, F.lit(api.max_page_size)) for api in formats)
    return hits.filter(F.col("hit_pos") < F.least(F.lit(size), api_limit))


def with_raw_title(hits: DataFrame, formats: Sequence[ApiFormat]) -> DataFrame:
    """Add `title` as the hit states it: null unless it is a JSON string."""
    return hits.withColumn(
        "title",
        value_by_format(
            (api, if_string(value_at("hit", api.title_path))) for api in formats
        ),
    )


def with_reject_reason(hits: DataFrame, formats: Sequence[ApiFormat]) -> DataFrame:
    """Add `reject_reason`, naming every wrongly typed field of a hit; null for a sound one."""
    problems = value_by_format(
        (api, validate_shape("hit", api.hit_shape)) for api in formats
    )
    return hits.withColumn("reject_reason", F.nullif(problems, F.lit("")))


def with_record_fields(hits: DataFrame, formats: Sequence[ApiFormat]) -> DataFrame:
    """Add the columns of `RecordFields`, each hit mapped by its own source's format.

    All formats are mapped in one pass, so their union costs one scan of the replies.
    """
    return hits.withColumns(
        _record_columns(hits.sparkSession.sparkContext, tuple(formats))
    )


@lru_cache(maxsize=8)
def _record_columns(
    _context: SparkContext, formats: tuple[ApiFormat, ...]
) -> dict[str, Column]:
    """Built once per application: it takes thousands of JVM calls, and streams ask every batch."""
    mapped = [(api, api.to_record(F.col("hit"))) for api in formats]
    return {
        name: value_by_format((api, getattr(fields, name)) for api, fields in mapped)
        for name in RecordFields._fields
    }


def extract_valid_records(replies: DataFrame, plan: HarvestPlan) -> DataFrame:
    """One record per sound hit of the plan's searches. Datasets found again stay separate."""
    hits = with_reject_reason(extract_planned_hits(replies, plan), plan.formats)
    return with_record_fields(hits.filter(F.isnull("reject_reason")), plan.formats)


def rejected_hits(replies: DataFrame, plan: HarvestPlan) -> DataFrame:
    """The malformed hits with their reason and JSON. The rest of their pages is unaffected."""
    hits = with_reject_reason(extract_planned_hits(replies, plan), plan.formats)
    return hits.filter(F.isnotnull("reject_reason")).select(
        *HIT_KEY, "source", "reject_reason", F.to_json("hit").alias("hit_json")
    )


def normalize_dates(records: DataFrame) -> DataFrame:
    """Add `upload_day`, the upload date if it is a real one, and `download_date` in seconds."""
    return records.withColumns(
        {
            "upload_day": calendar_day("upload_date"),
            "download_date": truncate_to_second(F.col("fetched_at")),
        }
    )


def harvest_totals(checked_hits: DataFrame, plan: HarvestPlan) -> DataFrame:
    """Searches, failures, hits and kept records per term, per source and in total.

    `checked_hits` has a `reject_reason` and still holds the replies without hits. Planned terms
    that brought nothing show zeros.
    """
    opens_reply = F.coalesce("hit_pos", F.lit(0)) == 0
    is_hit = F.isnotnull("hit_pos")
    counted = (
        checked_hits.filter(F.isnotnull("term_ord"))
        .groupBy("source", "query_string")
        .agg(
            F.count_if(opens_reply).alias("n_searches"),
            F.count_if(~is_ok()).alias("n_failed"),
            F.count_if(is_hit).alias("hits_found"),
            F.count_if(is_hit & F.isnull("reject_reason")).alias("records_kept"),
        )
    )
    levels = F.expr(
        "stack(3, 'term', source, query_string, 'source', source, '', 'total', '', '')"
        " AS (level, source, query_string)"
    )
    # A rollup of no rows is empty, but the total has to be there even for an empty plan.
    empty_total = plan.sources.sparkSession.sql(
        "SELECT 'total' level, '' source, '' query_string"
    )
    return (
        counted.unionByName(plan.searches(), allowMissingColumns=True)
        .select(levels, *_TOTAL_COLUMNS)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", "source", "query_string")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS))
    )
