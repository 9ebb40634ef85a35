"""Test that the missed-link check flags every text with a match in another cluster, and few others."""

from itertools import permutations
from random import Random

import pytest

from gleanery.llm import missed_links
from gleanery.llm.rows import row_key, semi_join_keys
from gleanery.llm.similarity import SimilarityConfig
from gleanery.sources.tables import create_literal_table
from tests.llm import brute_force


def find_suspect_texts(spark, rows, config) -> set[str]:
    df = create_literal_table(
        spark, rows, "doc_id long, text string, family long"
    ).repartition(3)
    clustered_df = df.filter("family IS NOT NULL").select(*row_key(), "family")
    candidates_df = missed_links._suspects(df.drop("family"), clustered_df, config, 0)
    return {row.text for row in semi_join_keys(df, candidates_df).collect()}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_flags_every_text_with_match_in_another_cluster(spark, threshold):
    rng = Random(31)
    rows = []
    config = SimilarityConfig(1, threshold)
    for size in [*range(1, 60)] * 3:
        words = [f"w{rng.getrandbits(40)}" for _ in range(size)]
        cluster_ids = [None, rng.getrandbits(60), -rng.getrandbits(60)]
        for length in (size, max(1, round(size * threshold)), rng.randint(1, size)):
            rows.append((len(rows), " ".join(words[:length]), rng.choice(cluster_ids)))
    shingle_sets = {
        text: brute_force.shingle_set(text.split(), 1) for _, text, _ in rows
    }
    expected = {
        text
        for (_, text, cluster_id), (_, other_text, other_cluster_id) in permutations(
            rows, 2
        )
        if (cluster_id is None or cluster_id != other_cluster_id)
        and (shared := shingle_sets[text] & shingle_sets[other_text])
        if len(shared)
        >= config.ratio * len(shingle_sets[text] | shingle_sets[other_text])
    }
    assert len(expected) > 100
    assert expected <= find_suspect_texts(spark, rows, config) < shingle_sets.keys()


def test_ignores_texts_that_share_words_only_within_their_cluster(spark):
    rows = [(1, "a b c d", 7), (2, "a b c d e", 7), (3, "x y z", None), (4, None, None)]
    assert (
        find_suspect_texts(
            spark, [*rows, (5, " ", None), (6, "", None)], SimilarityConfig(1)
        )
        == set()
    )
    assert find_suspect_texts(spark, rows[3:], SimilarityConfig(1)) == set()
