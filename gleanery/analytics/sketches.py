"""Approximate distinct counts from HyperLogLog sketches that are updated with each harvest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.analytics.datasets import with_source_column
from gleanery.functions.text import is_filled, is_known_person
from gleanery.operators.joins import merge_bucket, salted_lookup, union_by_name
from gleanery.schemas import Catalog
from gleanery.sources.store import Snapshot

SUMMARIES_TABLE = "source_summaries"
# 2**15 HyperLogLog buckets: at most 32 KB per sketch, for a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

_MERGED_HARVESTS_KEY = "merged_harvests"
_SKETCH_COLUMNS = ("datasets", "keywords", "people")


def source_summaries(catalog: Catalog) -> DataFrame:
    """Return each source's project count and HLL sketches of its datasets, keywords and people.

    Values are hashed first because the sketch would treat an empty string as missing.
    """
    projects = with_source_column(catalog["projects"]).withColumnRenamed(
        "id", "project_id"
    )
    child_hashes = union_by_name(
        catalog["project_keywords"].select(
            "project_id", F.xxhash64("keyword").alias("keywords")
        ),
        catalog["person_roles"]
        .filter(is_known_person("name"))
        .select("project_id", F.xxhash64("name").alias("people")),
    )
    dataset_hash = F.when(is_filled("project_url"), F.xxhash64("project_url"))
    project_sources = projects.select("project_id", "source")
    hashed_values = union_by_name(
        projects.select(
            "source", F.lit(1).alias("n_projects"), dataset_hash.alias("datasets")
        ),
        salted_lookup(
            child_hashes, project_sources, "project_id", "inner", ["keywords", "people"]
        ),
    )
    partial_groups = hashed_values.withColumn("lane", merge_bucket()).groupBy(
        "source", "lane"
    )
    sketches = (
        F.hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name) for name in _SKETCH_COLUMNS
    )
    return _merge_summaries(
        partial_groups.agg(F.sum("n_projects").alias("n_projects"), *sketches), "source"
    )


def merge_into_summaries(store: Snapshot, harvest: Catalog, name: str) -> Snapshot:
    """Merge a harvest's catalog rows into the stored summaries without reading earlier harvests.

    The harvest's name is recorded in the same commit, which makes the merge idempotent.
    """
    merged_harvests = store.notes.get(_MERGED_HARVESTS_KEY, [])
    if name in merged_harvests:
        return store
    summaries = source_summaries(harvest)
    if SUMMARIES_TABLE in store.tables:
        summaries = _merge_summaries(
            store.read(SUMMARIES_TABLE).unionByName(summaries), "source"
        )
    return store.commit(
        replace={SUMMARIES_TABLE: summaries},
        notes={_MERGED_HARVESTS_KEY: [*merged_harvests, name]},
    )


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per source and in total; the total deduplicates across sources."""
    rollup = union_by_name(
        summaries.withColumn("level", F.lit("source")),
        _merge_summaries(summaries).withColumns(
            {"level": F.lit("total"), "source": F.lit("")}
        ),
    )
    estimates = (
        F.hll_sketch_estimate(name).alias(f"n_{name}") for name in _SKETCH_COLUMNS
    )
    return rollup.select("level", "source", "n_projects", *estimates).fillna(0)


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n_projects").alias("n_projects"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )
