"""Analytics for catalog curators: data quality, classes, terms, keywords, files and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.analytics import (
    classes,
    datasets,
    file_formats,
    keywords,
    mirrors,
    people,
    quality,
    related,
    search,
    sketches,
    terms,
)
from gleanery.queries import inputs
from gleanery.settings import read_rules
from gleanery.sources.scratch import create_scratch_folder
from gleanery.sources.store import open_store
from gleanery.sources.tables import read_table


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row that violates a validation rule, along with the rule."""
    divisions = read_table(spark, data_dir, "industry_divisions")
    return quality.validate_catalog(inputs.catalog(spark, data_dir), divisions)


def metadata_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metadata completeness per source and field."""
    child_tables = ("project_licenses", "project_keywords", "person_roles")
    return quality.metadata_completeness(inputs.catalog(spark, data_dir, *child_tables))


def license_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the license distribution of each source's projects and files."""
    return quality.license_mix(
        inputs.catalog(spark, data_dir, "project_licenses", "project_files")
    )


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the catalog's taxonomy coverage by division, by section and overall."""
    divisions = read_table(spark, data_dir, "industry_divisions")
    return classes.taxonomy_rollup(inputs.read_projects(spark, data_dir), divisions)


def class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secondary classes that co-occur with each primary class."""
    return classes.class_pairs(inputs.read_projects(spark, data_dir))


def cue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each cue matches, matches only within words, and sets the primary class."""
    return classes.cue_coverage(
        inputs.staged_texts(spark, data_dir), read_rules(spark, data_dir)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 20 projects per repository and class."""
    return classes.review_sample(inputs.read_projects(spark, data_dir))


def upload_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the datasets published per source and year, and how many contain analysis files."""
    return datasets.upload_trend(inputs.read_projects(spark, data_dir))


def dataset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dataset's title, license and file version history from repeated observations."""
    return datasets.dataset_history(read_table(spark, data_dir, "staged_records"))


def dataset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate hits, mirrors and versions that are transitively linked by URL or DOI."""
    return datasets.dataset_clusters(inputs.read_projects(spark, data_dir))


def mirror_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that appear in multiple repositories with near-duplicate titles."""
    return mirrors.mirror_candidates(inputs.read_projects(spark, data_dir))


def term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search term's hits, datasets, and datasets found by no other term."""
    search_terms = read_table(spark, data_dir, "search_terms")
    return terms.term_yield(inputs.read_projects(spark, data_dir), search_terms)


def term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search terms that return overlapping datasets."""
    return terms.term_overlap(inputs.read_projects(spark, data_dir))


def term_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's search terms so that the top terms cover the most datasets."""
    return terms.term_cover(inputs.read_projects(spark, data_dir))


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most relevant catalog datasets for each planned search term."""
    search_terms = read_table(spark, data_dir, "search_terms")
    return search.catalog_search(
        inputs.read_project_texts(spark, data_dir), search_terms
    )


def frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's most frequent keywords with approximate counts."""
    return keywords.frequent_keywords(read_table(spark, data_dir, "project_keywords"))


def class_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords characteristic of each primary class, as candidates for new cues."""
    project_keywords = read_table(spark, data_dir, "project_keywords")
    return keywords.class_keywords(
        inputs.read_projects(spark, data_dir), project_keywords
    )


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyword pairs that co-occur across distinct datasets."""
    project_keywords = read_table(spark, data_dir, "project_keywords")
    return keywords.keyword_pairs(
        inputs.read_projects(spark, data_dir), project_keywords
    )


def related_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's top 10 matches by keyword similarity, weighting rare keywords more."""
    project_keywords = read_table(spark, data_dir, "project_keywords")
    return related.related_datasets(
        inputs.read_projects(spark, data_dir), project_keywords
    )


def file_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file format by the projects, datasets and sources that contain it."""
    files = read_table(spark, data_dir, "project_files")
    return file_formats.file_type_profile(files, inputs.read_projects(spark, data_dir))


def file_type_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of file formats that are frequently deposited together."""
    return file_formats.file_type_bundles(read_table(spark, data_dir, "project_files"))


def approx_file_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of files per project, by source and project type."""
    files = read_table(spark, data_dir, "project_files")
    return file_formats.file_count_quantiles(
        files, inputs.read_projects(spark, data_dir)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable sketches per source and estimate distinct datasets, keywords and people."""
    store = sketches.merge_into_summaries(
        open_store(spark, create_scratch_folder(spark, "summaries")),
        inputs.catalog(spark, data_dir, "project_keywords", "person_roles"),
        name=str(data_dir),
    )
    return sketches.distinct_counts(store.read(sketches.SUMMARIES_TABLE))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contributor's datasets, sources, collaborators and main industry class."""
    roles = read_table(spark, data_dir, "person_roles")
    return people.author_profiles(roles, inputs.read_projects(spark, data_dir))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of contributors connected through shared projects."""
    return people.coauthor_groups(read_table(spark, data_dir, "person_roles"))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contributor's centrality in the co-authorship graph."""
    return people.author_influence(read_table(spark, data_dir, "person_roles"))
