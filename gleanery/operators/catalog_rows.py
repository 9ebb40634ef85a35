"""Transform records into rows of the five catalog tables.

Each function passes through the input columns it doesn't set, so callers choose the key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import truncate_to_second
from gleanery.functions.files import (
    DEFAULT_FILE_KINDS,
    FileKinds,
    extension,
    file_class,
    file_names,
)
from gleanery.functions.text import (
    UNKNOWN_PERSON,
    default_if_empty,
    keyword_list,
    project_folder,
)
from gleanery.operators.classify import (
    classify,
    classify_matched,
    record_text,
    with_matched_rules,
)
from gleanery.schemas import CATALOG_SCHEMAS, Catalog, enforce_schema
from gleanery.settings import ClassificationScheme
from gleanery.sources.formats.api_format import UNKNOWN
from gleanery.sources.scratch import materialize

MAX_TITLE_LENGTH = 500
MAX_DESCRIPTION_LENGTH = 1000
DEFAULT_ROLE = "AUTHOR"
FILE_STATUS = "SUCCEEDED"
# Columns that are the same for every project harvested through an API.
PROJECT_CONSTANTS = {
    "version": "v1.0",
    "download_version_folder": "v1",
    "download_method": "API",
}


def with_author_roles(records: DataFrame) -> DataFrame:
    """Convert `creators` from the plain names the APIs return to (name, role) structs."""
    role = F.lit(DEFAULT_ROLE).alias("role")
    return records.withColumn(
        "creators",
        F.transform("creators", lambda name: F.struct(name.alias("name"), role)),
    )


def match_and_truncate(records: DataFrame, scheme: ClassificationScheme) -> DataFrame:
    """Match classification rules on each record's full text, then truncate title and description.

    This runs before any shuffle to avoid shuffling long descriptions.
    """
    return with_matched_rules(records, record_text(), scheme.rules).withColumns(
        {
            "title": F.substring("title", 1, MAX_TITLE_LENGTH),
            "description": F.substring(
                F.coalesce("description", F.lit("")), 1, MAX_DESCRIPTION_LENGTH
            ),
        }
    )


def build_project_rows(records: DataFrame, scheme: ClassificationScheme) -> DataFrame:
    """Build one project row per record, classified on its full text before truncation."""
    return _to_project_rows(match_and_truncate(records, scheme), scheme)


def _to_project_rows(
    truncated_records: DataFrame, scheme: ClassificationScheme
) -> DataFrame:
    return classify_matched(truncated_records, scheme).withColumns(
        {
            "class": F.col("primary_class"),
            "doi": F.coalesce("doi", F.lit("")),
            "download_date": truncate_to_second(F.col("fetched_at")),
            "download_repository_folder": F.col("source"),
            "download_project_folder": project_folder("repository_id", "title"),
            **{name: F.lit(value) for name, value in PROJECT_CONSTANTS.items()},
        }
    )


def file_rows(records: DataFrame, kinds: FileKinds = DEFAULT_FILE_KINDS) -> DataFrame:
    """Return one row per non-null file name, with `file_pos`, `file_type`, `class` and `status`."""
    return (
        records.select(
            "*", F.posexplode(file_names("files")).alias("file_pos", "file_name")
        )
        .withColumn("file_type", default_if_empty(extension("file_name"), UNKNOWN))
        .withColumns(
            {
                "class": file_class(F.col("file_type"), kinds),
                "status": F.lit(FILE_STATUS),
            }
        )
    )


def license_rows(records: DataFrame) -> DataFrame:
    """Return exactly one row per record, defaulting a missing `license` to 'unknown'."""
    return records.withColumn("license", default_if_empty("license", UNKNOWN))


def keyword_rows(records: DataFrame) -> DataFrame:
    """Return one row per normalised keyword, with `keyword_pos`. Duplicates are kept."""
    keywords = F.posexplode(keyword_list("keywords_raw"))
    return records.select("*", keywords.alias("keyword_pos", "keyword"))


def person_rows(records: DataFrame) -> DataFrame:
    """Return one row per creator, with `person_pos`, `name` and `role`.

    A null name stays null; the name defaults to 'Unknown' only if the creator struct is null.
    """
    return records.select(
        "*", F.posexplode("creators").alias("person_pos", "person")
    ).withColumns(
        {
            "name": F.nvl2("person", "person.name", F.lit(UNKNOWN_PERSON)),
            "role": F.coalesce("person.role", F.lit(DEFAULT_ROLE)),
        }
    )


def build_catalog_entries(
    records: DataFrame, scheme: ClassificationScheme
) -> DataFrame:
    """Classify and materialize `match_and_truncate` output so each table reads only its columns."""
    return materialize(_to_project_rows(records, scheme))


def build_catalog_table(
    entries: DataFrame, table: str, scheme: ClassificationScheme
) -> DataFrame:
    """Build one catalog table and enforce its declared schema."""
    build_rows, id_expr = {
        "projects": (lambda projects: projects, "project_id"),
        "project_files": (
            partial(file_rows, kinds=scheme.file_kinds),
            "first_file_id + file_pos",
        ),
        "project_licenses": (license_rows, "license_id"),
        "project_keywords": (keyword_rows, "first_keyword_id + keyword_pos"),
        "person_roles": (person_rows, "first_person_id + person_pos"),
    }[table]
    return enforce_schema(build_rows(entries).withColumn("id", F.expr(id_expr)), table)


def build_catalog_tables(entries: DataFrame, scheme: ClassificationScheme) -> Catalog:
    """Build all five catalog tables from `build_catalog_entries` rows with ids from `with_ids`."""
    return {
        table: build_catalog_table(entries, table, scheme) for table in CATALOG_SCHEMAS
    }


def with_classification_columns(
    records: DataFrame, scheme: ClassificationScheme
) -> DataFrame:
    """Add the classification sheet columns to records without materializing a catalog."""
    return classify(records, scheme).withColumns(
        {
            "project_type": F.col("type"),
            "project_title": F.substring("title", 1, MAX_TITLE_LENGTH),
            "secondary_class": F.coalesce("secondary_class", F.lit("")),
            "no_project_files": F.size(file_names("files")).cast("long"),
        }
    )
