"""Queries for each step of transforming staged records into catalog rows.

Redelivered records are exact duplicates, so most queries deduplicate last, after projecting to a
few columns. This avoids shuffling the records' long text columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import files, text
from gleanery.operators import catalog_rows, classify, ids, listings
from gleanery.queries import inputs
from gleanery.schemas import PROJECTS_SCHEMA
from gleanery.settings import read_plan, read_rules, read_scheme
from gleanery.sizing import broadcast_if_small
from gleanery.sources.tables import read_table

_CODE_COLUMNS = ("primary_code", "secondary_code")
_CLASS_COLUMNS = ("primary_class", "secondary_class")


def project_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's type, two industry classes and file count without building a catalog."""
    scheme = read_scheme(spark, data_dir)
    return _select_distinct(
        catalog_rows.with_classification_columns(
            inputs.staged_texts(spark, data_dir), scheme
        ),
        "repository_id",
        "project_type",
        "project_title",
        *_CLASS_COLUMNS,
        "no_project_files",
    )


def impute_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's file names, imputing a flagged placeholder when it has none."""
    source_formats = read_table(spark, data_dir, "harvest_sources").select(
        "source", "api_format"
    )
    records = inputs.read_staged(spark, data_dir).join(
        broadcast_if_small(source_formats), "source", "left"
    )
    return _select_distinct(listings.impute_files(records), "files", "files_imputed")


def file_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's lowercase file extensions, using '' for files without one."""
    extensions = F.transform(files.file_names("files"), files.extension)
    return _select_distinct(
        inputs.read_staged(spark, data_dir), extensions.alias("extensions")
    )


def normalize_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's raw keyword string into an array of normalized keywords."""
    keywords = text.keyword_list("keywords_raw")
    return _select_distinct(
        inputs.read_staged(spark, data_dir), keywords.alias("keywords")
    )


def project_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's download folder from its repository ID and title."""
    folder = text.project_folder("repository_id", "title")
    return _select_distinct(
        inputs.read_staged(spark, data_dir), folder.alias("download_project_folder")
    )


def files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file, classified by extension as analysis, primary or additional data."""
    rows = catalog_rows.file_rows(
        _select_distinct(inputs.read_staged(spark, data_dir), "files")
    )
    return rows.select(
        "record_id", "file_pos", "class", "file_name", "file_type", "status"
    )


def keywords_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and normalized keyword."""
    rows = catalog_rows.keyword_rows(
        _select_distinct(inputs.read_staged(spark, data_dir), "keywords_raw")
    )
    return rows.select("record_id", "keyword_pos", "keyword")


def person_roles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and contributor, with the contributor's role."""
    rows = catalog_rows.person_rows(
        _select_distinct(inputs.read_staged(spark, data_dir), "creators")
    )
    return rows.select("record_id", "person_pos", "name", "role")


def licenses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one license per record."""
    return _select_distinct(
        catalog_rows.license_rows(inputs.read_staged(spark, data_dir)), "license"
    )


def project_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's type from its highest-priority file class, with counts per class."""
    records = classify.with_project_type(inputs.read_staged(spark, data_dir))
    return _select_distinct(records, "type", "n_analysis", "n_primary", "n_additional")


def classify_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign primary and secondary divisions by applying ordered cue rules to all record text."""
    records = inputs.staged_texts(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return _select_distinct(
        classify.classify_industry(records, rules), *_CODE_COLUMNS, "is_fallback"
    )


def label_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's division codes with their section and division labels."""
    records = inputs.staged_texts(spark, data_dir)
    scheme = read_scheme(spark, data_dir)
    return _select_distinct(
        classify.classify(records, scheme), *_CODE_COLUMNS, *_CLASS_COLUMNS
    )


def projects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to a row of the catalog's `projects` table, keyed by record ID."""
    records = inputs.staged_texts(spark, data_dir)
    scheme = read_scheme(spark, data_dir)
    columns = [name for name in PROJECTS_SCHEMA.names if name != "id"]
    return _select_distinct(catalog_rows.build_project_rows(records, scheme), *columns)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record's project ID and first child IDs, contiguous from 1 in harvest order."""
    records = inputs.read_staged(spark, data_dir).dropDuplicates(["record_id"])
    records_with_order = ids.with_run_order(records, read_plan(spark, data_dir))
    records_with_ids = ids.assign_ids(records_with_order, [*ids.RUN_ORDER, "record_id"])
    return records_with_ids.drop(*ids.RUN_ORDER, "license_id")


def _select_distinct(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select("record_id", *columns).distinct()
