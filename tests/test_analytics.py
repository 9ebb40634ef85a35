"""Tests for estimates against their error bounds and large-group optimizations against brute force."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random
from statistics import mean

import pytest

from gleanery.analytics import (
    classes,
    file_formats,
    keywords,
    mirrors,
    people,
    sketches,
)
from gleanery.sources.store import open_store
from gleanery.sources.tables import create_literal_table
from tests.builders import at, make_child_rows, project, collect_sorted, table


def random_groups(seed, sizes, n_values):
    rng = Random(seed)
    return [
        {f"v{value}" for value in rng.sample(range(n_values), size)} for size in sizes
    ]


def as_pairs(groups):
    return [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]


def test_coauthor_counts_are_exact_for_overlapping_large_teams(spark):
    teams = random_groups(1, [40, 25, 25, 9, 6, *[1, 2, 3, 4] * 10], 120)
    teams.append(teams[1])
    members_df = create_literal_table(
        spark, as_pairs(teams), "project_id bigint, name string"
    )
    coauthors_by_name = defaultdict(set)
    for team in teams:
        for name in team:
            coauthors_by_name[name] |= team - {name}
    expected = sorted(
        (name, len(coauthors))
        for name, coauthors in coauthors_by_name.items()
        if coauthors
    )
    assert collect_sorted(people.coauthor_counts(members_df, crowd_size=4)) == expected


def test_coauthor_counts_avoid_pair_explosion_for_overlapping_large_teams(spark):
    members_df = spark.range(150_000).selectExpr(
        "id DIV 50000 AS project_id", "string(id - 25000 * (id DIV 50000)) AS name"
    )
    counts_df = people.coauthor_counts(members_df).groupBy("n_coauthors").count()
    assert collect_sorted(counts_df) == [(49_999, 50_000), (74_999, 50_000)]


def test_coauthor_counts_avoid_pair_explosion_for_distinct_membership_sets(spark):
    # Person n joins one project per set bit of n, so their coauthors are all who share a set bit.
    n_bits = 13
    members_df = spark.range(1, 2**n_bits).selectExpr(
        "string(id) AS name", f"explode(sequence(0, {n_bits - 1})) AS bit"
    )
    members_df = members_df.filter("getbit(bigint(name), bit) = 1").selectExpr(
        "name", "bigint(bit) AS project_id"
    )
    expected = f"{2**n_bits - 1} - shiftleft(1, {n_bits} - bit_count(bigint(name)))"
    assert (
        people.coauthor_counts(members_df).filter(f"n_coauthors = {expected}").count()
        == 2**n_bits - 1
    )


def test_keyword_pairs_are_exact_when_long_lists_are_handled_separately(spark):
    keyword_sets = random_groups(2, [30, 25, 20, 20, 8, *[2, 3, 4] * 12], 40)
    pair_counts = Counter(
        pair
        for keyword_set in keyword_sets
        for pair in combinations(sorted(keyword_set), 2)
    )
    pairs_df = keywords.keyword_pairs(
        table(spark, "projects", map(project, range(len(keyword_sets)))),
        table(
            spark,
            "project_keywords",
            make_child_rows("keyword", as_pairs(keyword_sets)),
        ),
        long_list=4,
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    assert collect_sorted(pairs_df, "keyword_a", "keyword_b", "n_both") == expected


def test_keyword_pairs_avoid_pair_explosion_for_dataset_with_many_keywords(spark):
    n = 60_000
    projects_df = spark.range(-1, 2 * n).selectExpr(
        "id", "string(id) project_url", "0 download_date"
    )
    keywords_df = spark.range(n).selectExpr(
        f"explode(array(-1, id DIV 2, id DIV 2 + {n})) AS project_id",
        "string(id) AS keyword",
    )
    assert collect_sorted(
        keywords.keyword_pairs(projects_df, keywords_df).groupBy("n_both").count()
    ) == [(3, n / 2)]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_mirror_candidates_match_brute_force_title_jaccard(spark, threshold):
    titles = random_groups(3, [3, 4, 5, 8, 9, 10, 11, 12] * 15, 12)
    projects = [
        project(
            project_id,
            title=" ".join(title),
            download_repository_folder=str(project_id % 3),
        )
        for project_id, title in enumerate(titles)
    ]
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(titles), 2)
        if a % 3 != b % 3
        and min(len(x), len(y)) >= 4
        and len(x & y) >= threshold * len(x | y)
    ]
    candidates_df = mirrors.mirror_candidates(
        table(spark, "projects", projects), threshold
    )
    assert collect_sorted(candidates_df) == expected


def test_frequent_keywords_meet_error_bounds_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    total = 400_000
    keywords_df = spark.range(0, total, 1, 8).selectExpr(
        "if(id % 2 = 0, concat('rare', id), string(int(ln(id) * 10))) AS keyword"
    )
    exact_counts = dict(
        keywords_df.groupBy("keyword")
        .count()
        .filter(f"count >= {total * 0.001}")
        .collect()
    )
    actual = collect_sorted(keywords.frequent_keywords(keywords_df))
    assert {word for word, n in exact_counts.items() if n >= total * 0.002} <= {
        row[0] for row in actual
    }
    assert all(
        abs(n - exact_counts[word]) <= total * 0.001 and reported_total == total
        for word, n, reported_total in actual
    )
    assert collect_sorted(keywords.frequent_keywords(keywords_df.limit(0))) == []


def test_file_count_quantiles_have_rank_error_within_half_a_percent(spark):
    n = 30_000
    projects_df = spark.range(n).selectExpr(
        "id", "'s' AS download_repository_folder", "'t' AS type"
    )
    files_df = spark.range(n + 9).selectExpr(
        "id AS project_id", f"explode(array_repeat(0, int({n // 2} DIV (id + 1))))"
    )
    file_counts = sorted(n // 2 // (project_id + 1) for project_id in range(n))
    (row,) = file_formats.file_count_quantiles(files_df, projects_df).collect()
    assert (row.n_projects, row.max_files) == (n, n // 2)
    for name, q in file_formats.QUANTILES.items():
        assert (
            row[name]
            in file_counts[math.floor((q - 0.005) * n) - 1 : math.ceil((q + 0.005) * n)]
        )


def test_summaries_of_two_harvests_merge_into_distinct_counts(spark, tmp_path):
    def make_harvest_tables(start, end):
        ids_df = spark.range(start, end)
        return {
            "projects": ids_df.selectExpr(
                "id",
                "string(id % 2) download_repository_folder",
                "string(id DIV 2) project_url",
            ),
            "project_keywords": ids_df.selectExpr(
                "2 * id AS project_id", "'' AS keyword"
            ),
            "person_roles": ids_df.selectExpr("id AS project_id", "'Unknown' AS name"),
        }

    store = open_store(spark, tmp_path)
    for start, end in ((0, 120_000), (80_000, 200_000), (0, 120_000)):
        store = sketches.merge_into_summaries(
            store, make_harvest_tables(start, end), name=f"from {start}"
        )
    summaries_df = store.read(sketches.SUMMARIES_TABLE)
    expected_datasets = pytest.approx(100_000, rel=0.03)
    assert collect_sorted(sketches.distinct_counts(summaries_df)) == [
        ("source", "0", 120_000, expected_datasets, 1, 0),
        ("source", "1", 120_000, expected_datasets, 0, 0),
        ("total", "", 240_000, expected_datasets, 1, 0),
    ]
    assert all(len(row.datasets) < 40_000 for row in summaries_df.collect())
    assert collect_sorted(sketches.distinct_counts(summaries_df.limit(0))) == [
        ("total", "", 0, 0, 0, 0)
    ]


def test_stratified_sample_is_unbiased_and_independent_of_row_order(spark):
    strata = [(f"class {i}", 100) for i in range(30)] + [("small", 7)]
    rows = [
        project(1000 * i + rank, primary_class=label, download_date=at(rank))
        for i, (label, size) in enumerate(strata)
        for rank in range(size)
    ]
    sample = collect_sorted(classes.review_sample(table(spark, "projects", rows)))
    assert [row[1:4] for row in sample] == sorted(
        (label, draw + 1, size)
        for label, size in strata
        for draw in range(min(size, 20))
    )
    assert len({row[4] for row in sample}) == len(sample)
    assert (
        0.45
        < mean((row[4] % 1000 + 0.5) / 100 for row in sample if row[3] == 100)
        < 0.55
    )
    reordered_df = table(spark, "projects", rows[::-1]).repartition(5)
    assert collect_sorted(classes.review_sample(reordered_df)) == sample
