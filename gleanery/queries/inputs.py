"""Readers that load the queries' input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.json_values import PARSER_SETTINGS
from gleanery.schemas import CATALOG_SCHEMAS, Catalog
from gleanery.session import apply_default_settings
from gleanery.sizing import repartition_if_small
from gleanery.sources.tables import read_table, read_verified


def replies(spark: SparkSession, data_dir: str, verified: bool = False) -> DataFrame:
    """Read the stored API responses, repartitioning small inputs for parallel parsing.

    Also applies the default JSON parser settings so that parsing works in any session.
    """
    apply_default_settings(spark, PARSER_SETTINGS)
    reader = read_verified if verified else read_table
    return repartition_if_small(reader(spark, data_dir, "api_responses"))


def read_staged(
    spark: SparkSession, data_dir: str, verified: bool = False
) -> DataFrame:
    """Read the staged records, including duplicate deliveries."""
    reader = read_verified if verified else read_table
    return reader(spark, data_dir, "staged_records")


def staged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged records, repartitioning small inputs for parallel classification."""
    return repartition_if_small(read_staged(spark, data_dir))


def read_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored catalog's `projects` table."""
    return read_table(spark, data_dir, "projects")


def read_project_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `projects` table, repartitioning small inputs for parallel tokenization."""
    return repartition_if_small(read_projects(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str, *child_tables: str) -> Catalog:
    """Read the stored catalog's `projects` table and the given child tables (default: all four)."""
    table_names = ("projects", *child_tables) if child_tables else CATALOG_SCHEMAS
    return {table: read_table(spark, data_dir, table) for table in table_names}
