"""Reclassify existing projects from their stored text and keyword rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.classify import (
    classifier_text,
    label_industry,
    with_division_codes,
    with_matched_rules,
)
from gleanery.operators.ordering import Ordering
from gleanery.schemas import enforce_schema
from gleanery.settings import ClassificationScheme
from gleanery.sources.scratch import materialize

KEYWORDS_PER_BLOCK = 1000


def reclassify_projects(
    projects: DataFrame,
    keywords: DataFrame,
    scheme: ClassificationScheme,
    block_size: int = KEYWORDS_PER_BLOCK,
) -> DataFrame:
    """Recompute the three class columns of each project, leaving other columns unchanged.

    A project's keyword count is unbounded, so keywords are never concatenated into one string.
    The first block is appended to the title and description; later blocks are matched separately.
    """
    rules = scheme.rules
    max_cue_length = max((len(cue) for rule in rules for cue in rule.cues), default=0)
    blocks = materialize(
        _build_keyword_blocks(keywords, block_size, overlap=max_cue_length)
    )

    later_blocks = blocks.filter("block > 0")
    later_matches = (
        with_matched_rules(later_blocks, F.lower(F.array_join("keywords", " ")), rules)
        .select("id", F.explode_outer("matched_rules").alias("place"))
        .groupBy("id")
        .agg(F.collect_set("place").alias("later_matches"))
    )
    joined_df = projects.join(blocks.filter("block = 0"), "id", "left").join(
        later_matches, "id", "left"
    )
    all_matches = F.sort_array(
        F.concat("matched_rules", F.coalesce("later_matches", F.array()))
    )
    matched_df = with_matched_rules(
        joined_df, classifier_text(F.col("keywords")), rules
    )
    coded_df = with_division_codes(
        matched_df.withColumn("matched_rules", all_matches), rules
    )
    labelled_df = label_industry(coded_df, scheme.divisions).withColumn(
        "class", F.col("primary_class")
    )
    return enforce_schema(labelled_df, "projects")


def _build_keyword_blocks(
    keywords: DataFrame, block_size: int, overlap: int
) -> DataFrame:
    """Split each project's keywords, ordered by keyword id, into numbered blocks of `block_size`.

    Each block also includes the next `overlap` keywords. A cue of n characters spans at most n + 1
    keywords, so every occurrence is fully contained in some block. The output `id` is the project's.
    """
    ordering = Ordering(by=["id"], per=["project_id"])
    indexed_df = ordering.with_totals_before(
        ordering.split(keywords), {"place": F.lit(1)}
    )
    block_ids = F.expr(
        f"sequence(greatest(place - {overlap}, 0) DIV {block_size}, place DIV {block_size})"
    )
    sorted_keywords = F.sort_array(F.collect_list(F.struct("place", "keyword")))[
        "keyword"
    ]
    return (
        indexed_df.withColumn("block", F.explode(block_ids))
        .groupBy("project_id", "block")
        .agg(sorted_keywords.alias("keywords"))
        .withColumnRenamed("project_id", "id")
    )
