"""Test related-dataset search against brute-force pairwise cosine similarity."""

from collections import Counter, defaultdict
from math import log, sqrt
from random import Random

import pytest

from gleanery.analytics import related
from gleanery.queries import insights
from gleanery.queries.definitions import build_query_sql
from gleanery.sources.scratch import materialize
from tests.builders import make_child_rows, project, collect_sorted, run_sql, table


def exact_cosine_similarities(
    keyword_sets: dict[int, set],
) -> dict[int, dict[int, float]]:
    doc_freq = Counter(
        keyword for keywords in keyword_sets.values() for keyword in keywords
    )

    def sum_squared_idf(keywords):
        return sum(
            log(1 + len(keyword_sets) / doc_freq[keyword]) ** 2 for keyword in keywords
        )

    norm = {a: sqrt(sum_squared_idf(keywords)) for a, keywords in keyword_sets.items()}
    return {
        a: {
            b: sum_squared_idf(keywords & keyword_sets[b]) / norm[a] / norm[b]
            for b in keyword_sets
            if b != a and keywords & keyword_sets[b]
        }
        for a, keywords in keyword_sets.items()
    }


def assert_top_k(rows, keyword_sets, k, quality):
    neighbors = defaultdict(list)
    for project_id, *neighbor in rows:
        neighbors[project_id].append(neighbor)
    assert neighbors.keys() <= keyword_sets.keys()
    for project_id, exact_scores in exact_cosine_similarities(keyword_sets).items():
        top_scores = sorted(exact_scores.values(), reverse=True)[:k]
        ranks, neighbor_ids, scores = (
            map(list, zip(*neighbors[project_id])) if top_scores else ([], [], [])
        )
        assert ranks == list(range(1, len(neighbors[project_id]) + 1))
        assert len(set(neighbor_ids)) == len(ranks) == len(top_scores)
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx([*map(exact_scores.get, neighbor_ids)])
        )
        assert all(
            score >= quality * top_score - 1e-12
            for score, top_score in zip(scores, top_scores)
        )
        n_identical = min(
            k,
            sum(
                keyword_sets[other_id] == keyword_sets[project_id]
                for other_id in exact_scores
            ),
        )
        assert all(
            keyword_sets[other_id] == keyword_sets[project_id]
            for other_id in neighbor_ids[:n_identical]
        )


def search(spark, keyword_sets, k, quality):
    pairs = [
        (project_id, keyword)
        for project_id, keyword_set in keyword_sets.items()
        for keyword in [*keyword_set, ""]
    ]
    keywords = table(spark, "project_keywords", make_child_rows("keyword", pairs * 2))
    projects = table(spark, "projects", map(project, keyword_sets))
    return collect_sorted(related.related_datasets(projects, keywords, k, quality))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_meets_top_k_guarantees(request, spark, tables):
    folder = request.getfixturevalue(tables)
    keywords_sql = f"""
        SELECT d.id, list(keyword) FILTER (keyword <> '')
        FROM ({build_query_sql("datasets")}) d LEFT JOIN project_keywords ON project_id = d.id
        GROUP BY d.id"""
    keyword_sets = {
        project_id: set(keywords or ())
        for project_id, keywords in run_sql(folder, keywords_sql).fetchall()
    }
    assert_top_k(
        collect_sorted(insights.related_datasets(spark, folder)), keyword_sets, 10, 0.95
    )


def test_full_quality_is_exact_with_common_keywords_duplicates_and_long_list(
    spark, monkeypatch
):
    monkeypatch.setattr("gleanery.sizing.MAX_BROADCAST_BYTES", -1)
    rng = Random(4)
    common = [f"common-{n}" for n in range(12)]
    keyword_lists = [
        [*rng.sample(common, rng.randint(0, 10)), f"own-{n}"] for n in range(250)
    ]
    keyword_lists += [common[:2]] * 20 + [
        [],
        [*common, *(f"own-{n}" for n in range(0, 900, 2))],
    ]
    keyword_sets = dict(enumerate(map(set, keyword_lists)))
    assert_top_k(search(spark, keyword_sets, 3, 1), keyword_sets, 3, 1)


def test_common_keywords_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts, original_scored = [], related._scored

    def count_and_score(pairs, entries):
        pair_counts.append(pairs.distinct().count())
        return original_scored(pairs, entries)

    monkeypatch.setattr(related, "_scored", count_and_score)
    keyword_sets = {
        n: {"data", "study", f"a{n % 3}", f"b{n % 5}", f"own-{n}"} for n in range(900)
    }
    assert_top_k(search(spark, keyword_sets, 5, 0.95), keyword_sets, 5, 0.95)
    assert sum(pair_counts) < 40 * len(keyword_sets)


def test_short_keyword_lists_are_scored_without_shuffle(spark, monkeypatch, capsys):
    original_scored = related._scored

    def score_and_explain(pairs, entries):
        result = original_scored(materialize(pairs), entries)
        result.explain()
        return result

    monkeypatch.setattr(related, "_scored", score_and_explain)
    keyword_sets = {
        n: {"data", f"a{n % 3}", f"b{n % 5}", f"own-{n}"} for n in range(60)
    }
    assert_top_k(search(spark, keyword_sets, 3, 1), keyword_sets, 3, 1)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Exchange" not in plans


def test_keyword_lists_near_per_row_limit_are_scored_without_truncation(spark):
    words = [f"word-{n}" for n in range(70)]
    keyword_lists = [words[:length] for length in (1, 2, 63, 64, 65, 66, 70)] + [
        words[3:],
        words[-2:],
    ]
    keyword_sets = dict(enumerate(map(set, keyword_lists)))
    assert_top_k(search(spark, keyword_sets, 3, 1), keyword_sets, 3, 1)
