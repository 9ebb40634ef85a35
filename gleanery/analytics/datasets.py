"""Dataset-level views of search hits: latest records, upload trends, history and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.dates import leading_year
from gleanery.functions.files import QDA_PROJECT
from gleanery.functions.text import doi_key, default_if_empty, is_filled
from gleanery.operators.components import connected_components, with_component
from gleanery.operators.joins import get_latest_per_key, lookup, salted_lookup
from gleanery.operators.ordering import Ordering
from gleanery.sources.scratch import materialize

# Sort keys that order a dataset's projects from oldest to latest.
RECENCY_ORDER_COLUMNS = ("download_date", "id")


def latest_projects(projects: DataFrame, *columns: str) -> DataFrame:
    """Return the latest project per URL: `project_url`, `download_date`, `id` and `columns`."""
    with_url = projects.filter(is_filled("project_url"))
    return get_latest_per_key(
        with_url.select("project_url", *RECENCY_ORDER_COLUMNS, *columns),
        ["project_url"],
        RECENCY_ORDER_COLUMNS,
    )


def with_source_column(projects: DataFrame) -> DataFrame:
    """Rename `download_repository_folder` to `source` to match the harvest tables."""
    return projects.withColumnRenamed("download_repository_folder", "source")


def upload_trend(projects: DataFrame) -> DataFrame:
    """Count datasets published per source and year, with a running total and zero-filled gaps."""
    yearly_counts = (
        latest_projects(with_source_column(projects), "source", "upload_date", "type")
        .groupBy("source", leading_year("upload_date").alias("year"))
        .agg(
            F.count("*").alias("n_datasets"),
            F.count_if(F.col("type") == QDA_PROJECT).alias("n_qda"),
        )
        .filter(F.isnotnull("year"))
    )
    year_window = Window.partitionBy("source").orderBy("year")
    year_ranges = yearly_counts.withColumns(
        {
            "running_total": F.sum("n_datasets").over(year_window),
            "gap_end": F.coalesce(F.lead("year").over(year_window) - 1, "year"),
        }
    )
    return year_ranges.withColumn(
        "upload_year", F.explode(F.sequence("year", "gap_end"))
    ).selectExpr(
        "source",
        "upload_year",
        "if(upload_year = year, n_datasets, 0) AS n_datasets",
        "if(upload_year = year, n_qda, 0) AS n_qda",
        "running_total",
    )


def dataset_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each URL's title, license and files, one row per version.

    Reverting to an earlier state starts a new version. Late-arriving records are ordered by their
    fetch time.
    """
    snapshots = (
        staged.filter(is_filled("project_url"))
        .select(
            "project_url",
            "fetched_at",
            "record_id",
            F.struct("title", "license", "files"),
        )
        .toDF("project_url", "fetched_at", "record_id", "state")
        .distinct()
    )
    ordering = Ordering(by=["fetched_at", "record_id"], per=["project_url"])
    lagged = ordering.with_previous(ordering.split(snapshots), "state", "previous")
    change_flag = F.expr("int(NOT (state <=> previous))")
    versions = materialize(
        ordering.with_totals_before(lagged, {"earlier_versions": change_flag})
        .groupBy(
            "project_url",
            (F.col("earlier_versions") + change_flag).cast("int").alias("version_no"),
            "state.title",
            "state.license",
            F.expr(
                "bigint(zeroifnull(array_size(array_compact(state.files)))) AS n_files"
            ),
        )
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("n_sightings"))
    )
    end_times = versions.filter("version_no > 1").selectExpr(
        "project_url", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["project_url", "version_no"], "left").select(
        *versions.columns[:-1], "valid_to", "n_sightings"
    )


def dataset_clusters(projects: DataFrame) -> DataFrame:
    """Cluster projects into connected components, linked by shared URLs and DOIs.

    The graph has one vertex per URL, and an edge from each of a DOI's vertices to its lowest one.
    A dataset harvested a million times is thus a single vertex, and most datasets have no edges.
    """
    project_keys = with_source_column(projects).select(
        "id",
        "source",
        default_if_empty("project_url", None).alias("url"),
        doi_key("doi").alias("doi"),
    )
    url_vertices = (
        project_keys.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(F.min("id").alias("vertex"))
    )
    project_vertices = materialize(
        salted_lookup(project_keys, url_vertices, "url", "left", ["id"]).select(
            "id", "source", "doi", F.coalesce("vertex", "id").alias("vertex")
        )
    )
    doi_vertices = (
        project_vertices.filter("doi IS NOT NULL")
        .selectExpr("doi", "vertex AS a")
        .distinct()
    )
    edges = lookup(
        doi_vertices, doi_vertices.groupBy("doi").agg(F.min("a").alias("b")), "doi"
    )
    components = connected_components(edges)
    members = materialize(
        with_component(project_vertices.drop("doi"), "vertex", components, ["id"])
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("source").alias("n_sources"),
    )
    return salted_lookup(members, clusters, "component", "inner", ["id"]).select(
        "id", "cluster_id", "cluster_size", "n_sources"
    )
