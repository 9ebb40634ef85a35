"""Test that the Jaccard join and the Hamming search find every link and count it exactly once."""

from collections import Counter
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from gleanery.llm import jaccard, linking, similarity
from gleanery.llm.jaccard import SimilarityConfig, drop_near_duplicates, link_similar
from gleanery.llm.shingles import shingle_set
from gleanery.llm.simhash import with_simhash, simhash_similarity, near_fingerprints
from gleanery.sources.tables import create_literal_table
from tests.builders import sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
)


def make_duplicate_clusters() -> list[tuple]:
    """Build exact and borderline duplicates, an edit chain, short texts and shared passages."""
    rng = Random(2)
    texts = []
    for size in (4, 12, 40, 150):
        original = random_prose(rng, size)
        texts += [original] * 3 + [
            apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(30)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = random_prose(rng, 60)
    texts += [f"{random_prose(rng, rng.randrange(12))} {passage}" for _ in range(30)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(60)]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, start=100)]


def assert_links_are_exact(
    spark, shingle_words, threshold, count_links, **tuning_options
):
    config = SimilarityConfig(shingle_words, float(threshold), **tuning_options)
    rows = make_duplicate_clusters()
    result_df = link_similar(make_texts_df(spark, rows), config, count_links).drop(
        "text"
    )
    expected = brute_force.find_near_duplicates(rows, shingle_words, threshold)
    assert collect_sorted(result_df) == sort_rows(
        row if count_links else row[:-1] for row in expected
    )


@pytest.mark.parametrize(
    "length, threshold, count_links", [(3, "0.9", True), (5, "0.8", False)]
)
def test_jaccard_join_matches_brute_force(spark, length, threshold, count_links):
    assert_links_are_exact(spark, length, threshold, count_links)


@pytest.fixture
def crowded_order(monkeypatch):
    """Assign every shingle the same frequency class, so that rare shingles don't sort first."""

    def uniform_frequency_classes(_, batches):
        for batch in batches:
            responses = [
                b"\x01" * (len(request) // 4)
                for request in batch["payload"].to_pylist()
            ]
            yield batch["shard"], batch["block"], responses

    monkeypatch.setattr(jaccard, "_frequency_classes", uniform_frequency_classes)


@pytest.mark.usefixtures("without_broadcasts", "crowded_order")
@pytest.mark.parametrize("threshold, count_links", [("0.55", True), ("0.75", False)])
def test_links_are_exact_with_small_tiles_uniform_frequencies_and_shuffle_joins(
    spark, threshold, count_links
):
    assert_links_are_exact(spark, 2, threshold, count_links, tile_shingles=600)


def test_links_are_exact_when_prefixes_are_shuffled_in_multiple_waves(spark):
    assert_links_are_exact(spark, 5, "0.8", True, waves=3)


def make_isolated_pairs() -> list[tuple]:
    """Pair each synthetic article with two common endings; only long pairs are near-duplicates."""
    rng = Random(6)
    articles = [random_prose(rng, size) for size in (200, 16) * 30]
    endings = ("posted in news", "filed under sport")
    return list(
        enumerate(f"{article} {ending}" for article in articles for ending in endings)
    )


@pytest.mark.usefixtures("crowded_order")
@pytest.mark.parametrize("count_links", [True, False])
def test_compares_isolated_pairs_with_same_size_and_prefix(spark, count_links):
    rows = make_isolated_pairs()
    result_df = link_similar(make_texts_df(spark, rows), count_links=count_links).drop(
        "text"
    )
    expected = brute_force.find_near_duplicates(rows, 5, "0.8")
    assert collect_sorted(result_df) == sort_rows(
        row if count_links else row[:-1] for row in expected
    )


@pytest.mark.usefixtures("crowded_order")
def test_deduplicates_isolated_pairs_with_same_size_and_prefix(spark):
    rows = make_isolated_pairs()
    deduplicated_df = drop_near_duplicates(make_texts_df(spark, rows))
    expected_ids = {
        (component,)
        for _, _, component, _ in brute_force.find_near_duplicates(rows, 5, "0.8")
    }
    assert len(expected_ids) == 90
    assert collect_sorted(deduplicated_df, "doc_id") == sort_rows(expected_ids)


def test_groups_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    original = random_prose(Random(3), 150).split()
    rows = [
        (n, " ".join([*original[: n % 150], f"edit{n}", *original[n % 150 + 1 :]]))
        for n in range(6000)
    ]
    tiled_row_counts = []
    original_links_in_tiles = linking.links_in_tiles
    monkeypatch.setattr(
        similarity,
        "links_in_tiles",
        lambda *args: tiled_row_counts.append(args[0].count())
        or original_links_in_tiles(*args),
    )
    linked_df = link_similar(make_texts_df(spark, rows), count_links=False)
    assert collect_sorted(linked_df.select("component_id").distinct()) == [(0,)]
    assert sum(tiled_row_counts) < 4 * len(rows)


def test_prefixes_contain_rarest_shingles_excluding_singletons(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TEXT_BYTES_PER_SHARD", 2000)
    rows = make_duplicate_clusters()[len(make_edge_case_rows()) :]
    shingle_sets = {
        doc_id: shingle_set(text.encode(), 3).view("i8").tolist()
        for doc_id, text in rows
    }
    doc_freqs = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    for row in jaccard._with_prefixes(
        make_texts_df(spark, rows), SimilarityConfig(3, 0.8)
    ).collect():
        expected_freqs = sorted(map(doc_freqs.get, shingle_sets[row.doc_id]))[
            : row.size // 5 + 4
        ]
        actual_freqs = [1] * row.n_dropped + sorted(map(doc_freqs.get, row.prefix))
        assert row.n_dropped == expected_freqs.count(
            1
        ) and actual_freqs == pytest.approx(expected_freqs, rel=0.13)


def test_candidate_count_scales_linearly_on_corpus_with_shared_phrases(
    spark, monkeypatch
):
    rng = Random(7)
    original_join = jaccard.salted_join
    candidate_counts = []
    phrases = [random_prose(rng, 12) for _ in range(300)]

    def spy_join(postings_df, lookup_df, *args):
        if "other" in lookup_df.columns:
            candidate_counts.append(
                original_join(postings_df, lookup_df, *args).count()
            )
            raise InterruptedError
        return original_join(postings_df, lookup_df, *args)

    monkeypatch.setattr(jaccard, "salted_join", spy_join)
    for size in (1000, 4000, 16_000):
        texts = [
            " ".join([*rng.choices(phrases, k=6), random_prose(rng, 30)])
            for _ in range(size)
        ]
        texts[::10] = [apply_random_edits(rng, text, 1) for text in texts[1::10]]
        with pytest.raises(InterruptedError):
            link_similar(make_texts_df(spark, enumerate(texts)))
    assert all(
        0 < current < 4.5 * previous
        for previous, current in zip(candidate_counts, candidate_counts[1:])
    )


def test_links_pair_exactly_at_threshold(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A B c d e f g h i"),
        (3, "b c d e f g h j"),
        (4, "É"),
        (5, "é"),
    ]
    linked_df = link_similar(
        make_texts_df(spark, rows), SimilarityConfig(shingle_words=1, threshold=0.9)
    )
    assert collect_sorted(linked_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = Random(3)
    first, second, third = (random_prose(rng, 80) for _ in range(3))
    rows = [
        (7, first),
        (3, f"{first} more"),
        (None, first),
        (5, second),
        (5, second),
        (6, second),
    ]
    rows += [(None, third), (None, third), (8, None), (9, ""), (9, ""), (10, "alone")]
    assert collect_sorted(
        drop_near_duplicates(make_texts_df(spark, rows))
    ) == sort_rows(
        [
            (3, f"{first} more"),
            (5, second),
            (None, third),
            (8, None),
            (9, ""),
            (9, ""),
            (10, "alone"),
        ]
    )


def test_splits_skewed_cell_into_bounded_tiles(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS vertex",
        "if(id % 3 = 0, -1, id) AS cell",
        f"{linking.BOTH} AS side",
        "1 AS weight",
    )
    tiles_df = linking.assign_tiles(members_df, ["cell"], capacity=100)
    tile_sizes = collect_sorted(
        tiles_df.groupBy("cell", "tile").count(), "cell", "count"
    )
    assert len(tile_sizes) == 10 * 11 // 2
    assert all(cell == -1 and size < 280 for cell, size in tile_sizes)


def test_simhash_similarity_increases_with_text_overlap(spark):
    rng = Random(4)
    originals = [random_prose(rng, 300) for _ in range(40)]
    rows = [
        (
            text,
            text.upper().replace(" ", "\n "),
            apply_random_edits(rng, text, 3),
            random_prose(rng, 300),
        )
        for text in originals
    ]
    df = create_literal_table(
        spark, rows, "original string, shouted string, near string, other string"
    )
    for name in df.columns:
        df = with_simhash(df, name, name)
    similarity_cols = [
        simhash_similarity(F.col("original"), F.col(name)) for name in df.columns[1:]
    ]
    uppercase_scores, edited_scores, unrelated_scores = zip(
        *df.select(similarity_cols).collect()
    )
    assert set(uppercase_scores) == {1.0}
    assert min(edited_scores) > max(unrelated_scores)
    assert mean(unrelated_scores) == pytest.approx(0.5, abs=0.04)


def test_simhash_bits_follow_higher_weight_term_and_are_zero_on_ties(spark):
    rows = enumerate(["x", "y", "x x y", "x y", None, "", " \n"])
    result_df = with_simhash(make_texts_df(spark, rows), shingle_words=1)
    x, y, weighted, tied, *empty = (
        fingerprint
        for _, fingerprint in collect_sorted(result_df, "doc_id", "fingerprint")
    )
    assert (weighted, tied, empty) == (x, x & y, [0, 0, 0])


@pytest.mark.parametrize("radius, blocks, tile_size", [(3, 6, 1024), (5, 7, 9)])
def test_hamming_search_finds_every_fingerprint_within_radius(
    spark, radius, blocks, tile_size
):
    rng = Random(5)
    fingerprints = [None, None]
    for centre in (0, -1, *(rng.getrandbits(63) for _ in range(4))):
        for _ in range(35):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            fingerprints.append(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    doc_ids = [rng.choice([None, 5, i, i, i]) for i in range(len(fingerprints))]

    def is_linked(a: int, b: int) -> bool:
        pair = fingerprints[a], fingerprints[b]
        return None not in pair and ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius

    df = create_literal_table(
        spark, zip(doc_ids, fingerprints), "doc_id long, fingerprint long"
    )
    assert collect_sorted(
        near_fingerprints(df, radius, blocks, tile_size)
    ) == sort_rows(
        (doc_id, fingerprint, *component)
        for doc_id, fingerprint, component in zip(
            doc_ids, fingerprints, brute_force.connected_components(doc_ids, is_linked)
        )
    )
