"""Assign gapless, deterministic surrogate ids to projects and their child rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.files import file_names
from gleanery.functions.text import keyword_count
from gleanery.operators.joins import union_by_name
from gleanery.operators.ordering import Ordering
from gleanery.schemas import CATALOG_SCHEMAS, CHILD_TABLE_SCHEMAS, Catalog
from gleanery.settings import HarvestPlan
from gleanery.sizing import broadcast_if_small
from gleanery.sources.scratch import materialize

RUN_ORDER = ("source_ord", "term_ord")

# The column that holds the id of a record's first row in each catalog table.
ID_COLUMNS = {
    "projects": "project_id",
    "project_licenses": "license_id",
    "project_files": "first_file_id",
    "project_keywords": "first_keyword_id",
    "person_roles": "first_person_id",
}

# The maximum id in use, keyed by catalog table.
MaxIds = Mapping[str, int]
INITIAL_MAX_IDS: MaxIds = MappingProxyType(dict.fromkeys(CATALOG_SCHEMAS, 0))


def with_run_order(records: DataFrame, plan: HarvestPlan) -> DataFrame:
    """Add `source_ord` and `term_ord`; null where the source or term is not in the plan."""
    sources = broadcast_if_small(plan.sources.select("source", "source_ord"))
    terms = broadcast_if_small(plan.terms)
    return records.join(sources, "source", "left").join(
        terms, ["source", "query_string"], "left"
    )


def assign_ids(
    records: DataFrame, order_by: Sequence[str], after: MaxIds = INITIAL_MAX_IDS
) -> DataFrame:
    """Return each record's `order_by` columns, which must form a unique key, and its `ID_COLUMNS`.

    Each table's ids continue from `after` without gaps, in sort order and then by position within
    the record. The id is null if the record has no rows in that table. A record with a `stored_id`
    replaces that project: it reuses the id instead of consuming a new one.

    Only the sort keys and row counts are sorted, never the text columns.
    """
    row_counts = _with_row_counts(records).select(*order_by, *ID_COLUMNS, "stored_id")
    ordering = Ordering(by=order_by)
    offsets = ordering.with_totals_before(
        ordering.split(row_counts),
        {f"{table}_before": F.col(table) for table in ID_COLUMNS},
    )
    first_ids = {
        column: F.expr(f"if({table} > 0, {after[table]} + {table}_before + 1, NULL)")
        for table, column in ID_COLUMNS.items()
    }
    first_ids["project_id"] = F.coalesce("stored_id", first_ids["project_id"])
    return offsets.withColumns(first_ids).select(*order_by, *first_ids)


def with_ids(
    records: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = (),
    after: MaxIds = INITIAL_MAX_IDS,
    reused: bool = False,
) -> DataFrame:
    """Add the ids from `assign_ids`, assigned in order of `order_by` and then `key_cols`.

    Set `reused` if several jobs read the result, so the ids are computed once and materialized.
    """
    ids = assign_ids(records, [*order_by, *key_cols], after).drop(*order_by)
    return records.join(materialize(ids) if reused else ids, list(key_cols))


def advance_max_ids(records: DataFrame, max_ids: MaxIds) -> MaxIds:
    """Return each table's maximum id after assigning ids to the records from `max_ids` onward."""
    id_counts = _with_row_counts(records).agg(
        *(F.sum(table).alias(table) for table in ID_COLUMNS)
    )
    return {
        table: max_ids[table] + (count or 0)
        for table, count in id_counts.first().asDict().items()
    }


def get_max_ids(catalog: Catalog) -> MaxIds:
    """Return each table's maximum id, or 0 if it has none.

    For projects this includes ids referenced only by child rows, so that a new project never
    inherits the orphaned rows of a deleted one.
    """
    referenced_ids = [
        (
            df.selectExpr(
                f"stack(2, '{table}', id, 'projects', project_id) AS (name, id)"
            )
            if table in CHILD_TABLE_SCHEMAS
            else df.selectExpr(f"'{table}' AS name", "id")
        )
        for table, df in catalog.items()
    ]
    max_ids = union_by_name(*referenced_ids).groupBy("name").max("id").collect()
    return {**INITIAL_MAX_IDS, **dict(max_ids)}


def _with_row_counts(records: DataFrame) -> DataFrame:
    """Add one column per catalog table with the number of new ids the record needs there."""
    stored_id = (
        F.col("stored_id")
        if "stored_id" in records.columns
        else F.lit(None).cast("long")
    )
    return records.withColumns(
        {
            "stored_id": stored_id,
            "projects": stored_id.isNull().cast("int"),
            "project_licenses": F.lit(1),
            "project_files": F.size(file_names("files")),
            "project_keywords": keyword_count("keywords_raw"),
            "person_roles": F.zeroifnull(F.array_size("creators")),
        }
    )
