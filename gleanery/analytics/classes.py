"""Distribution of industry classes and classifier cues across the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.cues import matching_group_indices, matches_at_word_start
from gleanery.functions.evaluation import prevent_inlining
from gleanery.functions.text import default_if_empty
from gleanery.operators.classify import division_labels, record_text
from gleanery.settings import ClassificationRule
from gleanery.sizing import broadcast_if_small
from gleanery.sources.tables import create_literal_table

SAMPLE_SIZE = 20

_TAXONOMY_ROW = (
    "named_struct('level', '{level}', 'section', {section}, 'division', {division})"
)
_DIVISION_ROW = _TAXONOMY_ROW.format(
    level="division", section="section", division="division"
)
_SECTION_ROW = _TAXONOMY_ROW.format(level="section", section="section", division="''")
_UNLISTED_ROW = _TAXONOMY_ROW.format(level="unlisted", section="''", division="''")
_TOTAL_ROW = _TAXONOMY_ROW.format(level="total", section="''", division="''")


def taxonomy_rollup(projects: DataFrame, divisions: DataFrame) -> DataFrame:
    """Count projects per division, per section, for unlisted labels and in total, including zeros.

    Each row has separate counts for matches on the primary class, the secondary class and either.
    """
    label_rollups = division_labels(divisions).selectExpr(
        "label", f"array({_DIVISION_ROW}, {_SECTION_ROW}, {_TOTAL_ROW}) AS rows"
    )
    unlisted = F.expr(f"array({_UNLISTED_ROW}, {_TOTAL_ROW})")

    pairs = projects.groupBy("primary_class", "secondary_class").count()
    for role in ("primary", "secondary"):
        label_col = f"{role}_class"
        pairs = pairs.join(
            broadcast_if_small(label_rollups.toDF(label_col, role)), label_col, "left"
        )
        pairs = pairs.withColumn(
            role, F.nvl2(label_col, F.coalesce(role, unlisted), F.array())
        )
    counts = pairs.withColumn(
        "row", F.explode(F.array_union("primary", "secondary"))
    ).selectExpr(
        "row",
        "if(array_contains(primary, row), count, 0) AS n_primary",
        "if(array_contains(secondary, row), count, 0) AS n_secondary",
        "count AS n_either",
    )

    default_rows = projects.sparkSession.range(1, numPartitions=1).select(
        unlisted.alias("rows")
    )
    all_rows = (
        label_rollups.select("rows")
        .union(default_rows)
        .select(F.explode("rows").alias("row"))
    )
    return (
        counts.unionByName(all_rows, allowMissingColumns=True)
        .groupBy("row.level", "row.section", "row.division")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:]))
    )


def class_pairs(projects: DataFrame) -> DataFrame:
    """Count projects and datasets per primary and secondary class.

    `share` is the pair's fraction of all projects with that primary class.
    """
    pairs = projects.groupBy(
        "primary_class",
        F.coalesce("secondary_class", F.lit("")).alias("secondary_class"),
    ).agg(
        F.count("*").alias("n_projects"),
        F.count_distinct(default_if_empty("project_url", None)).alias("n_datasets"),
    )
    primary_total = F.sum("n_projects").over(Window.partitionBy("primary_class"))
    return pairs.withColumn("share", F.col("n_projects") / primary_total)


def cue_coverage(staged: DataFrame, rules: Sequence[ClassificationRule]) -> DataFrame:
    """Count the records that each cue matches.

    Also counts those where it only matches inside other words, and those where its rule determines
    the classification.
    """
    cues = [(rule.rule_ord, cue, rule.division) for rule in rules for cue in rule.cues]
    cue_texts = [cue for _, cue, _ in cues]
    rule_ords = F.lit([rule_ord for rule_ord, _, _ in cues]).cast("array<bigint>")
    matched_indices = matching_group_indices("text", [[cue] for cue in cue_texts])
    matches = (
        staged.select("record_id", record_text().alias("text"))
        .withColumn("found", prevent_inlining(matched_indices))
        .withColumn("place", F.explode("found"))
        .select(
            "record_id",
            "place",
            (~matches_at_word_start("text", cue_texts, "place")).alias("inside_word"),
            (F.get(rule_ords, "place") == F.get(rule_ords, F.get("found", 0))).alias(
                "deciding"
            ),
        )
        .distinct()
    )
    counts = matches.groupBy("place").agg(
        F.count("*").alias("n_matched"),
        F.count_if("inside_word").alias("n_inside_word"),
        F.count_if("deciding").alias("n_deciding"),
    )
    all_cues = create_literal_table(
        staged.sparkSession,
        [(index, *cue) for index, cue in enumerate(cues)],
        "place int, rule_ord bigint, cue string, division string",
    )
    return all_cues.join(counts, "place", "left").drop("place").fillna(0)


def review_sample(
    projects: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to `size` projects per repository id and primary class for manual review.

    Rows are ranked by a hash of the id, so the sample is independent of row order and partitioning.
    Each task keeps only its top `size` rows per stratum before the shuffle.
    """
    stratum_keys = ["repository_id", "primary_class"]
    hash_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    ranked = projects.withColumn("draw_no", F.row_number().over(hash_window))
    stratum_sizes = projects.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        ranked.filter(F.col("draw_no") <= size)
        .join(stratum_sizes, stratum_keys)
        .select(*stratum_keys, "draw_no", "stratum_size", "id", "title")
    )
