"""Tests for queries over stored API responses, using synthetic data with hand-computed results."""

from tests.builders import at, make_listing, make_search_page, reply


def settings(*terms):
    """Build config tables for three sources (two sharing an ID) and the given (source, term) pairs."""
    formats = {"zenodo": "zenodo", "ada": "dataverse", "github": "github"}
    sources = [
        {
            "source_ord": source_ord,
            "source": name,
            "repository_id": min(source_ord, 2),
            "repository_url": f"https://{name}.example/",
            "api_format": api_format,
        }
        for source_ord, (name, api_format) in enumerate(formats.items(), start=1)
    ]
    source_term_pairs = terms or [(name, "refi-qda") for name in formats]
    search_terms = [
        {"source": source, "query_string": term, "term_ord": term_ord}
        for term_ord, (source, term) in enumerate(source_term_pairs, start=1)
    ]
    return {"harvest_sources": sources, "search_terms": search_terms}


def make_root_listing_response(
    response_id, lookup_key, body, source="github", **fields
):
    request = {"kind": "files", "query_string": None, "lookup_key": lookup_key}
    return reply(response_id, body, source, **request, **fields)


def make_tree_entry(name, entry_type="file"):
    return {"name": name, "type": entry_type}


def test_github_file_lists_include_only_regular_files_from_valid_listings(answer):
    mixed_entries = [
        make_tree_entry("b"),
        make_tree_entry("docs", "dir"),
        make_tree_entry("c", "File"),
        make_tree_entry(7),
        "d",
        make_tree_entry(""),
        make_tree_entry("b"),
    ]
    responses = [
        make_root_listing_response(1, "o/r", mixed_entries),
        make_root_listing_response(2, "o/r", make_tree_entry("alone")),
        make_root_listing_response(3, None, []),
        make_root_listing_response(4, "o/r", [make_tree_entry("a")], status=404),
        make_root_listing_response(
            5, "o/r", '[{"name": "a", "type": "file"}] and more'
        ),
        make_root_listing_response(6, "o/r", [make_tree_entry("a")], source="ada"),
    ]
    assert answer("github_file_lists", api_responses=responses, **settings()) == [
        (1, "github", "o/r", at(1), ["b", "", "b"]),
        (2, "github", "o/r", at(2), []),
        (3, "github", None, at(3), []),
    ]


def test_attach_provenance_matches_only_configured_searches(answer):
    requests = [
        ("ada", "b"),
        ("ada", "b"),
        ("github", "a"),
        ("github", "b"),
        ("ada", "B"),
        ("ada", "b "),
    ]
    requests += [("ada", None), ("unlisted", "a")]
    responses = [
        reply(response_id, None, source, query_string=term, status=None)
        for response_id, (source, term) in enumerate(requests)
    ]
    responses.append(reply(9, "{}", "ada", query_string="a", kind="files"))
    config = settings(("ada", "a"), ("ada", "b"), ("github", "a"), ("unlisted", "a"))
    assert answer("attach_provenance", api_responses=responses, **config) == [
        (0, "ada", "b", at(0), 2, "https://ada.example/", "dataverse", 2, 2),
        (1, "ada", "b", at(1), 2, "https://ada.example/", "dataverse", 2, 2),
        (2, "github", "a", at(2), 2, "https://github.example/", "github", 3, 3),
    ]


def test_harvest_totals_roll_up_from_terms_to_sources(answer):
    responses = [
        make_search_page(1, "ada", {}, {}, "malformed"),
        make_search_page(2, "ada"),
        reply(3, None, "ada", status=429),
    ]
    responses += [
        make_search_page(4, "ada", {}, query_string="other"),
        make_search_page(5, "ada", {}, query_string="unplanned"),
    ]
    config = settings(("ada", "refi-qda"), ("ada", "other"), ("zenodo", "never asked"))
    assert answer("harvest_totals", api_responses=responses, **config) == [
        ("source", "ada", "", 4, 1, 4, 3),
        ("source", "zenodo", "", 0, 0, 0, 0),
        ("term", "ada", "other", 1, 0, 1, 1),
        ("term", "ada", "refi-qda", 3, 1, 3, 2),
        ("term", "zenodo", "never asked", 0, 0, 0, 0),
        ("total", "", "", 4, 1, 4, 3),
    ]


def make_repository_payload(name, **fields):
    return {"name": name, "owner": {"login": "o"}, **fields}


def test_imputation_audit_counts_imputed_licenses_and_files_per_source(answer):
    responses = [
        make_search_page(
            1,
            "ada",
            {"global_id": "full", "license": "CC0"},
            {"global_id": "bare"},
            {"global_id": "x"},
        ),
        make_listing(2, "full", "a.pdf"),
        make_listing(3, "bare"),
        make_search_page(
            4,
            "github",
            make_repository_payload("qdpx-reader"),
            make_repository_payload("plain"),
        ),
    ]
    assert answer("imputation_audit", api_responses=responses, **settings()) == [
        ("ada", 3, 2, 2, 1, 0),
        ("github", 2, 0, 2, 2, 1),
        ("zenodo", 0, 0, 0, 0, 0),
    ]


def test_harvest_github_uses_listed_or_inferred_files(answer):
    repo_with_listing = make_repository_payload(
        "tools", html_url="u", topics=["Open Coding"], license={"spdx_id": "MIT"}
    )
    responses = [
        make_search_page(1, "ada", {"name": "Left out"}),
        make_search_page(
            2,
            "github",
            repo_with_listing,
            make_repository_payload("reader", description="Reads QDPX"),
        ),
        make_root_listing_response(
            3, "o/tools", [make_tree_entry("z.py"), make_tree_entry("a.csv")]
        ),
    ]
    rules = [{"rule_ord": 1, "division": "62", "cues": ["open_coding"]}]
    first, second = answer(
        "harvest_github", api_responses=responses, class_rules=rules, **settings()
    )
    assert first[:8] == (
        1,
        "github",
        "u",
        "tools",
        "QD_PROJECT",
        "Div 62 - Unknown",
        None,
        "MIT",
    )
    assert first[8:] == (["z.py", "a.csv"], ["open-coding"], ["o"])
    assert second[:8] == (
        2,
        "github",
        "",
        "reader",
        "QDA_PROJECT",
        "Div 72 - Unknown",
        None,
        "unknown",
    )
    assert second[8:] == (["data.qdpx"], ["refi-qda"], ["o"])


def test_outage_episodes_require_three_consecutive_failures_by_fetch_time(answer):
    responses = [
        reply(1, None, status=None),
        reply(2, None, status=500),
        reply(3, "{}"),
        reply(9, "", status=429, fetched_at=at(4)),
        reply(5, "Solve this captcha"),
        reply(6, '{"cut', fetched_at=at(700)),
        reply(7, "{}", fetched_at=at(700)),
        *(
            reply(response_id, None, "unlisted", status=503)
            for response_id in (20, 21, 22)
        ),
    ]
    assert answer("outage_episodes", api_responses=responses) == [
        (9, "zenodo", at(4), at(700), 3, 1, 1, at(700)),
        (20, "unlisted", at(20), at(22), 3, 0, 0, None),
    ]


def test_refetch_queue_includes_requests_whose_latest_attempt_failed(answer):
    responses = [
        make_search_page(
            1, "ada", *({"global_id": key} for key in ("never", "mended", "broke")), {}
        ),
        make_listing(2, "mended", status=500),
        make_listing(3, "mended"),
        make_listing(4, "broke"),
        make_listing(5, "broke", status=429, fetched_at=at(4)),
        make_listing(6, "NEVER"),
        make_listing(7, "unwanted", status=500),
        reply(8, None, status=None),
    ]
    assert answer("refetch_queue", api_responses=responses, **settings()) == [
        ("ada", "files", "broke", 2, "rate_limited", True),
        ("ada", "files", "never", 0, None, False),
        ("github", "search", "refi-qda", 0, None, False),
        ("zenodo", "search", "refi-qda", 1, "no_reply", False),
    ]


def test_listing_changes_compare_consecutive_listings_as_sets(answer):
    responses = [
        make_listing(1, "k", "a", "b"),
        make_listing(2, "k", "b", "a", "a"),
        make_listing(3, "k", "lost in transit", status=500),
        make_listing(9, "k", "a", "B", fetched_at=at(4)),
        make_listing(5, "k"),
        make_listing(6, "K", "first of another dataset"),
        make_listing(7, "", "a"),
        make_listing(8, "", "b"),
    ]
    assert answer("listing_changes", api_responses=responses, **settings()) == [
        (5, "B", "ada", "k", at(5), "removed"),
        (5, "a", "ada", "k", at(5), "removed"),
        (9, "B", "ada", "k", at(4), "added"),
        (9, "b", "ada", "k", at(4), "removed"),
    ]
