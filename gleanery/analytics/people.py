"""Author metrics and analysis of the co-authorship network.

The network is always represented as bipartite person-project memberships. Person-to-person pairs
would grow quadratically with team size, and some projects list hundreds or thousands of people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.analytics.datasets import with_source_column
from gleanery.analytics.report import most_frequent_class
from gleanery.functions.files import QDA_PROJECT
from gleanery.functions.text import default_if_empty, is_known_person
from gleanery.operators.components import connected_components, with_component
from gleanery.operators.joins import find_hot_keys, lookup, salted_lookup
from gleanery.operators.ordering import Ordering
from gleanery.sources.scratch import materialize

# Above this team size, co-authors are counted with bitmaps instead of a self-join.
LARGE_TEAM_THRESHOLD = 24
DAMPING = 0.85
INFLUENCE_ITERATIONS = 20

_CHECKPOINT_INTERVAL = 4
_PEOPLE_BITMAP_BIT_SQL = (
    "getbit(int(conv(hex(substring(people, bit DIV 8 + 1, 1)), 16, 10)), bit % 8)"
)


def get_memberships(roles: DataFrame) -> DataFrame:
    """Return distinct (`name`, `project_id`) pairs for known people, matching names exactly."""
    return roles.filter(is_known_person("name")).select("name", "project_id").distinct()


def author_profiles(roles: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each person's project, dataset, source and co-author counts, and their top class."""
    project_attrs = with_source_column(projects).select(
        F.col("id").alias("project_id"),
        default_if_empty("project_url", None).alias("url"),
        (F.col("type") == QDA_PROJECT).alias("is_qda"),
        "source",
        "primary_class",
    )
    hot_projects = find_hot_keys(roles, "project_id")
    author_projects = materialize(
        lookup(
            get_memberships(roles),
            project_attrs,
            "project_id",
            "inner",
            ["name"],
            hot_projects,
        )
    )
    totals = author_projects.groupBy("name").agg(
        F.count("*").alias("n_projects"),
        F.count_distinct("url").alias("n_datasets"),
        F.count_distinct("source").alias("n_sources"),
        F.count_if("is_qda").alias("n_qda_projects"),
    )
    main_classes = (
        author_projects.groupBy("name", "primary_class")
        .agg(F.count("*").alias("n_projects"))
        .groupBy("name")
        .agg(most_frequent_class().alias("main_class"))
    )
    coauthors = coauthor_counts(author_projects.select("name", "project_id"))
    return totals.join(coauthors, "name", "left").fillna(0).join(main_classes, "name")


def coauthor_counts(
    memberships: DataFrame, crowd_size: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Return the exact `n_coauthors` of everyone who has any, without self-joining large teams.

    A team is large if it has more than `crowd_size` members. People in exactly the same large teams
    form a cohort (`circle`). A person's count is the sum of three disjoint sets: the other members
    of their largest team (`anchor`); people outside the anchor in the bitmap union of their
    cohort's other large teams; and small-team co-authors who are in neither set.
    """
    team_sizes = (
        memberships.groupBy("project_id")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    is_large_team = F.col("size") > crowd_size
    teams = salted_lookup(memberships, team_sizes, "project_id", "inner", ["name"])
    teams = materialize(
        lookup(teams, _assign_cohorts(teams.filter(is_large_team)), "name", "left")
    )

    large_teams = teams.filter(is_large_team)
    team_bitmaps = materialize(
        large_teams.groupBy("project_id", "bucket").agg(
            F.bitmap_construct_agg("bit").alias("people")
        )
    )
    cohort_teams = large_teams.select("project_id", "circle", "anchor")
    non_anchor_teams = cohort_teams.filter("project_id <> anchor").distinct()
    cohort_bitmaps = materialize(
        lookup(
            non_anchor_teams,
            team_bitmaps,
            "project_id",
            "inner",
            ["circle"],
            find_hot_keys(large_teams, "project_id"),
        )
        .groupBy("circle", "anchor", "bucket")
        .agg(F.bitmap_or_agg("people").alias("people"))
    )
    anchor_bitmaps = team_bitmaps.withColumnRenamed("project_id", "anchor")
    small_team_pairs = _get_small_team_coauthors(teams.filter(~is_large_team))
    for bitmaps, join_key in (
        (anchor_bitmaps, "anchor"),
        (cohort_bitmaps.drop("anchor"), "circle"),
    ):
        small_team_pairs = lookup(
            small_team_pairs,
            bitmaps,
            [join_key, "bucket"],
            "left",
            spread_by=["name", "mate"],
        )
        small_team_pairs = small_team_pairs.filter(
            f"people IS NULL OR {_PEOPLE_BITMAP_BIT_SQL} = 0"
        ).drop("people")

    anchor_members = teams.filter("project_id = anchor")
    non_anchor_counts = _count_coauthors_outside_anchor(cohort_bitmaps, anchor_bitmaps)
    return (
        anchor_members.selectExpr("name", "size - 1 AS n")
        .union(lookup(anchor_members, non_anchor_counts, "circle").select("name", "n"))
        .union(small_team_pairs.selectExpr("name", "1L AS n"))
        .groupBy("name")
        .agg(F.sum("n").alias("n_coauthors"))
    )


def coauthor_groups(roles: DataFrame) -> DataFrame:
    """Return each person's connected component in the co-authorship network.

    Vertices are projects. Each person adds an edge from their lowest project id to each of theirs.
    """
    people = materialize(
        get_memberships(roles).groupBy("name").agg(F.min("project_id").alias("home"))
    )
    edges = _join_memberships_to_people(roles, people).selectExpr(
        "home AS a", "project_id AS b"
    )
    components = materialize(connected_components(edges))
    person_components = materialize(with_component(people, "home", components))
    groups = (
        person_components.groupBy("component")
        .agg(F.min("name").alias("group_name"), F.count("*").alias("group_size"))
        .join(components.groupBy("component").count(), "component", "left")
        .withColumn("group_projects", F.coalesce("count", F.lit(1)))
    )
    return salted_lookup(
        person_components, groups, "component", "inner", ["name"]
    ).select("name", "group_name", "group_size", "group_projects")


def author_influence(
    roles: DataFrame, iterations: int = INFLUENCE_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each person's PageRank `score` on the bipartite person-project graph.

    Scores sum to 1. Names are replaced with numeric ids while iterating, and the lineage is
    truncated every few iterations to limit recomputation after an executor failure.
    """
    known_roles = roles.filter(is_known_person("name"))
    people = materialize(
        known_roles.groupBy("name").agg(
            F.min("id").alias("person"),
            F.count_distinct("project_id").alias("n_projects"),
        )
    )
    team_sizes = get_memberships(roles).groupBy("project_id").count()
    hot_projects = find_hot_keys(roles, "project_id")
    edges = materialize(
        lookup(
            _join_memberships_to_people(roles, people),
            team_sizes,
            "project_id",
            "inner",
            ["name"],
            hot_projects,
        ).selectExpr(
            "person", "project_id", "1 / n_projects AS given", "1 / count AS received"
        )
    )
    hot_keys = {key: find_hot_keys(edges, key) for key in ("person", "project_id")}

    def propagate_scores(
        scores: DataFrame, src_col: str, weight_col: str, dst_col: str
    ) -> DataFrame:
        spread_by = [dst_col] if hot_keys[src_col] else []
        contributions = lookup(
            edges, scores, src_col, "inner", spread_by, hot_keys[src_col]
        )
        return contributions.groupBy(dst_col).agg(
            F.expr(f"sum(score * {weight_col}) AS score")
        )

    # Scores are scaled by the number of people while iterating, so everyone starts at 1.
    scores = people.selectExpr("person", "1D AS score")
    for iteration in range(1, iterations + 1):
        project_scores = propagate_scores(scores, "person", "given", "project_id")
        scores = propagate_scores(
            project_scores, "project_id", "received", "person"
        ).withColumn("score", (1 - damping) + damping * F.col("score"))
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    normalized_score = F.col("score") / people.agg(F.count("*")).scalar()
    return people.join(scores, "person").select(
        "name", "n_projects", normalized_score.alias("score")
    )


def _join_memberships_to_people(roles: DataFrame, people: DataFrame) -> DataFrame:
    """Join memberships to `people` on `name`, salting hot keys to avoid skew."""
    hot_names = find_hot_keys(roles, "name")
    return lookup(
        get_memberships(roles), people, "name", "inner", ["project_id"], hot_names
    )


def _assign_cohorts(large_teams: DataFrame) -> DataFrame:
    """Assign each member a cohort (`circle`, a 128-bit hash of their large teams) and an `anchor`.

    `bucket` and `bit` give the person's bitmap position. People are numbered in anchor order so
    that each large team spans few buckets.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), "project_id")) for seed in range(2)
    ]
    people = large_teams.groupBy("name").agg(
        F.concat_ws(":", *fingerprint).alias("circle"),
        F.max_by("project_id", F.struct("size", "project_id")).alias("anchor"),
    )
    ordering = Ordering(by=["anchor", "name"])
    numbered = ordering.with_totals_before(ordering.split(people), {"before": F.lit(1)})
    return numbered.selectExpr(
        *people.columns,
        "bitmap_bucket_number(before + 1) AS bucket",
        "int(bitmap_bit_position(before + 1)) AS bit",
    )


def _count_coauthors_outside_anchor(
    cohort_bitmaps: DataFrame, anchor_bitmaps: DataFrame
) -> DataFrame:
    """Count, as `n`, the people in each cohort's other large teams who are not in its anchor."""
    already_counted = anchor_bitmaps.withColumnRenamed("people", "known")
    return (
        lookup(cohort_bitmaps, already_counted, ["anchor", "bucket"], "left")
        .withColumn("n_known", F.zeroifnull(F.bitmap_count("known")))
        .withColumn("either", F.explode(F.array("people", "known")))
        .groupBy("circle", "bucket", "n_known")
        .agg(F.expr("bitmap_count(bitmap_or_agg(either)) - n_known AS n"))
        .groupBy("circle")
        .agg(F.sum("n").alias("n"))
    )


def _get_small_team_coauthors(small_teams: DataFrame) -> DataFrame:
    """Return distinct co-authors (`mate`) with bitmap positions; team size bounds the self-join."""
    coauthors = small_teams.selectExpr("project_id", "name AS mate", "bucket", "bit")
    pairs = (
        small_teams.drop("bucket", "bit")
        .join(coauthors, "project_id")
        .filter("name <> mate")
    )
    return pairs.select("name", "circle", "anchor", "mate", "bucket", "bit").distinct()
