"""Tests that URL rules take precedence and other hosts are blocked only with enough evidence."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.llm.public_suffixes import read_suffix_list, with_domains
from gleanery.llm.queries import URL_RULES
from gleanery.llm.url_reputation import beta_quantile, classify_urls
from gleanery.sources.tables import create_literal_table
from tests.builders import sort_rows, collect_sorted
from tests.llm import plain_reputation
from tests.llm.corpus import RULES_SCHEMA


def run_judge_urls(spark, urls, outcomes=(), rules=(), **options):
    return classify_urls(
        create_literal_table(spark, zip(urls), "url string"),
        create_literal_table(spark, outcomes, "url string, bad boolean"),
        create_literal_table(spark, rules, RULES_SCHEMA),
        **options,
    )


def make_labelled_urls(host, n_bad, n_good):
    return [(f"https://{host}/{page}", page < n_bad) for page in range(n_bad + n_good)]


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://example.com/de/://org/fr/",
            "example.com",
            "/de/://org/fr/",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"http://{'a.' * 5000}net/", f"{'a.' * 5000}net", "/", "net/", "block"),
    ]
    classified_df = run_judge_urls(spark, [row[0] for row in expected], rules=URL_RULES)
    assert collect_sorted(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/ab", "block"),
        ("test", "/ab", "block"),
        (None, None, None),
    ]
    assert collect_sorted(
        run_judge_urls(spark, ["http://a.test/abc"], rules=rules), "rule", "verdict"
    ) == [("test/ab", "block")]


@pytest.mark.parametrize("joins", ["as_if_large", "without_broadcasts"])
def test_reputation_shrinks_towards_domain_and_verdict_uses_lower_bound(
    request, spark, joins
):
    request.getfixturevalue(joins)
    outcomes = [(None, True), ("https://new.fine0.co.uk/", None)]
    for i in range(8):
        outcomes += make_labelled_urls(f"h{i}.spam.co.uk", 19, 1) + make_labelled_urls(
            f"www.fine{i}.co.uk", 1, 19
        )
        outcomes += make_labelled_urls(f"h{i}.mixed.test", 1, 19)
    outcomes += make_labelled_urls("unlucky.fine0.co.uk", 1, 0) + make_labelled_urls(
        "huge.mixed.test", 2700, 300
    )
    expected = {
        "h0.spam.co.uk": "block",
        "user@h0.spam.co.uk.:8080": "block",
        "huge.mixed.test": "block",
        "h0.mixed.test": "allow",
        "new.mixed.test": "allow",
        "unlucky.fine0.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    hosts = [*expected, "new.spam.co.uk", "new.fine0.co.uk"]
    rows_by_host = {
        row.host: row
        for row in run_judge_urls(
            spark, [f"http://{host}/" for host in hosts], outcomes
        ).collect()
    }
    assert {host: rows_by_host[host].verdict for host in expected} == expected
    assert rows_by_host["new.spam.co.uk"].bad_rate > 0.75
    assert (
        rows_by_host["new.mixed.test"].bad_rate < 0.3
    ), "one huge host must not speak for its domain"
    assert (
        rows_by_host["new.fine0.co.uk"].bad_rate
        < rows_by_host["unlucky.fine0.co.uk"].bad_rate
        < 1
    )
    assert all(0 <= row.bad_rate_bound <= row.bad_rate for row in rows_by_host.values())


def make_crawl_outcomes():
    """Generate outcomes for synthetic hosts whose bad rates vary more between domains than within."""
    rng, outcomes = Random(11), []
    for suffix, domain in product(("com", "org", "test"), range(6)):
        domain_rate = rng.betavariate(0.6, 1.2)
        for host in range(rng.randint(1, 5)):
            n_pages, host_rate = rng.choice([1, 2, 9, 150]), rng.betavariate(
                20 * domain_rate, 20 - 20 * domain_rate
            )
            n_bad = sum(rng.random() < host_rate for _ in range(n_pages))
            outcomes += make_labelled_urls(
                f"h{host}.d{domain}.{suffix}", n_bad, n_pages - n_bad
            )
    return outcomes


@pytest.mark.parametrize(
    "others", [[], make_crawl_outcomes()], ids=["alone", "in a crawl"]
)
def test_single_bad_page_is_counted_once_and_does_not_block_host(spark, others):
    (row,) = run_judge_urls(
        spark, ["http://a.b.new/"], others + make_labelled_urls("a.b.new", 1, 0)
    ).collect()
    assert row.bad_rate == pytest.approx(0.75, abs=0.1 if others else 1e-9)
    assert row.verdict == "allow" and row.bad_rate_bound < 0.25


def test_rates_bounds_and_verdicts_match_reference_model(spark):
    outcomes = make_crawl_outcomes()
    labels = [(url.split("/")[2], is_bad) for url, is_bad in outcomes]
    hosts = {host for host, _ in labels} | {
        "new.d0.com",
        "d1.org",
        "a.new.org",
        "b.new",
        "",
    }
    expected = plain_reputation.compute_reputations(hosts, labels)
    actual = run_judge_urls(
        spark, [f"http://{host}/" for host in hosts], outcomes
    ).collect()
    for row in actual:
        rate, bound = expected[row.host]
        assert row.bad_rate == pytest.approx(rate)
        assert row.bad_rate_bound == pytest.approx(bound, abs=0.002)
        assert row.verdict == ("block" if bound > 0.5 else "allow")
    assert {row.verdict for row in actual} == {"allow", "block"} and len(actual) == len(
        hosts
    )


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5])
def test_beta_quantile_handles_flat_peaked_and_skewed_distributions(spark, probability):
    shapes = list(product([1e-9, 0.02, 0.5, 1.0, 1.5, 12.0, 900.0, 3e6], repeat=2))
    shapes_df = create_literal_table(
        spark, [row for row in shapes if sum(row) >= 1], "a double, b double"
    )
    quantiles_df = shapes_df.withColumn(
        "x", beta_quantile(F.col("a"), F.col("b"), probability)
    )
    for a, b, quantile in quantiles_df.collect():
        assert quantile == pytest.approx(
            plain_reputation.quantile(a, b, probability), abs=0.002
        )


def test_public_suffix_list_supports_wildcards_and_exceptions(spark, tmp_path):
    (tmp_path / "list.dat").write_text(
        "// made up\nco.id\n\n*.ck a remark\n!www.ck\na.b.co.id\n"
    )
    suffixes = read_suffix_list(spark, str(tmp_path / "list.dat"))
    expected = [
        ("www.shop.co.id:80", "co.id", "shop.co.id"),
        ("x.y.a.b.co.id", "a.b.co.id", "y.a.b.co.id"),
        ("co.id", "co.id", "co.id"),
        ("a.b.c.ck", "c.ck", "b.c.ck"),
        ("a.www.ck", "ck", "www.ck"),
        ("ck", "ck", "ck"),
        ("a.b.co.uk", "uk", "co.uk"),
        ("[::1]:80", "", "[::1]"),
        ("", "", ""),
    ]
    hosts_df = create_literal_table(spark, [row[:1] for row in expected], "host string")
    assert collect_sorted(
        with_domains(hosts_df, suffixes), "host", "suffix", "domain"
    ) == sort_rows(expected)

    outcomes = make_crawl_outcomes() + make_labelled_urls("spam.co.id", 200, 0)
    rate_with_list, rate_without_list = (
        run_judge_urls(spark, ["http://shop.co.id/"], outcomes, suffixes=suffix_list)
        .first()
        .bad_rate
        for suffix_list in (suffixes, None)
    )
    assert rate_with_list < 0.6 < rate_without_list


def test_rule_matches_at_any_subdomain_depth(spark):
    deep_domain = "a." * 300 + "test"
    classified_df = run_judge_urls(
        spark, [f"http://b.{deep_domain}/"], rules=[(deep_domain, "/", "block")]
    )
    assert collect_sorted(classified_df, "verdict") == [("block",)]
