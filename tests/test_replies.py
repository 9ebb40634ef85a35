"""Test triage and per-API field mapping. Bodies are synthetic, some deliberately malformed."""

import json

import pytest

from gleanery.functions.json_values import PARSER_SETTINGS
from gleanery.operators import hits, listings, replies
from gleanery.queries.definitions import build_query_sql
from gleanery.queries.replies import quarantine_records
from tests.builders import (
    at,
    sort_rows,
    make_listing,
    make_search_page,
    reply,
    collect_sorted,
    run_sql,
    session_settings,
    table,
)


def test_triage_assigns_first_matching_outcome(spark):
    cases = [
        (200, ' \r\n{"a": 1, "a": 2}\t', "ok"),
        (200, '["solve the CAPTCHA"]', "ok"),
        (None, "captcha", "no_reply"),
        (429, "captcha", "rate_limited"),
        (200, "403 captcha", "challenge"),
        (503, "Making sure you're not a bot!", "challenge"),
        (202, "{}", "http_error"),
    ]
    invalid_documents = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "[]]",
        "[],1]",
    ]
    non_strict_json = [
        "[1,]",
        "[NaN]",
        "{'a': 1}",
        "[01]",
        '["\n"]',
        "﻿{}",
        "{}\x0c",
        "{}//",
    ]
    cases += [(200, body, "bad_json") for body in invalid_documents + non_strict_json]
    responses = [
        reply(n, body, status=status) for n, (status, body, _) in enumerate(cases)
    ]
    triaged = replies.triage(table(spark, "api_responses", responses))
    assert collect_sorted(triaged, "status", "body", "outcome") == sort_rows(cases)


def test_json_exceeding_parser_limits_is_rejected(spark, plan):
    bodies = [
        "[" * 900 + "]" * 900,
        "[" * 1100 + "]" * 1100,
        f"[{'9' * 1100}]",
        {"k" * 60_000: 1},
    ]
    triaged = replies.triage(
        table(spark, "api_responses", map(reply, range(4), bodies))
    )
    assert [row[1] for row in collect_sorted(triaged, "response_id", "outcome")] == [
        "ok",
        *["bad_json"] * 3,
    ]
    long_ids = table(
        spark,
        "api_responses",
        [make_search_page(1, "zenodo", {"id": 10**37}, {"id": 10**38})],
    )
    assert collect_sorted(hits.rejected_hits(long_ids, plan), "hit_pos") == [(1,)]


def nest_at_path(path, value):
    for key in reversed(path.split(".")):
        value = [value] if key == "0" else {key: value}
    return value


REJECTED = object()

# Cases per source: (JSON path in the hit, output column, expected if missing, expected if null).
FIELD_CASES = {
    "zenodo": [
        (
            "id",
            "project_url",
            "https://zenodo.org/record/",
            "https://zenodo.org/record/None",
        ),
        ("files", "files", [], REJECTED),
        ("files.0.key", "files", ["file"], REJECTED),
        ("metadata", "title", "Untitled", REJECTED),
        ("metadata.title", "title", "Untitled", REJECTED),
        ("metadata.description", "description", "", REJECTED),
        ("metadata.doi", "doi", "", ""),
        ("metadata.publication_date", "upload_date", "", None),
        ("metadata.language", "language", "en", None),
        ("metadata.keywords", "keywords_raw", "", REJECTED),
        ("metadata.creators", "creators", [], REJECTED),
        ("metadata.creators.0.name", "creators", ["Unknown"], [None]),
        ("metadata.license", "license", "CC-BY", "CC-BY"),
        ("metadata.license.id", "license", "CC-BY", "unknown"),
        ("metadata.license.0.id", "license_imputed", True, False),
    ],
    "ada": [
        ("name", "title", "Untitled", REJECTED),
        ("description", "description", "", ""),
        ("url", "project_url", "", None),
        ("global_id", "doi", "", ""),
        ("global_id", "lookup_key", None, None),
        ("published_at", "upload_date", "", REJECTED),
        ("license", "license", "CC-BY", "unknown"),
        ("subjects", "keywords_raw", "", REJECTED),
        ("authors", "creators", ["Unknown"], ["Unknown"]),
    ],
    "github": [
        ("name", "title", "", REJECTED),
        ("description", "description", "", ""),
        ("html_url", "project_url", "", None),
        ("updated_at", "upload_date", "", REJECTED),
        ("language", "language", "unknown", "unknown"),
        ("license", "license", "unknown", "unknown"),
        ("topics", "keywords_raw", "refi-qda", "refi-qda"),
        ("owner", "creators", ["Unknown"], REJECTED),
        ("owner.login", "creators", ["Unknown"], [None]),
    ],
}


@pytest.mark.parametrize("source", FIELD_CASES)
def test_missing_and_null_keys_map_differently(spark, plan, source):
    cases = []
    for path, column, expected_if_missing, expected_if_null in FIELD_CASES[source]:
        cases.append((nest_at_path(f"{path}_misspelt", 1), column, expected_if_missing))
        cases.append((nest_at_path(path, None), column, expected_if_null))
    responses = table(
        spark,
        "api_responses",
        [make_search_page(1, source, *(hit for hit, _, _ in cases))],
    )
    rows_by_pos = {
        row.hit_pos: row
        for row in hits.extract_valid_records(responses, plan).drop("hit").collect()
    }
    for pos, (hit, column, expected) in enumerate(cases):
        assert (
            rows_by_pos[pos][column] if pos in rows_by_pos else REJECTED
        ) == expected, hit


def test_record_ids_must_be_integers_or_strings(spark, plan):
    ids = [7, "x", 10**25, 7.0, 1e30, True]
    responses = table(
        spark,
        "api_responses",
        [make_search_page(1, "zenodo", *({"id": value} for value in ids))],
    )
    assert collect_sorted(
        hits.extract_valid_records(responses, plan), "hit_pos", "project_url"
    ) == [
        (pos, f"https://zenodo.org/record/{value}") for pos, value in enumerate(ids[:3])
    ]


def test_page_size_is_capped_at_api_limit(spark, plan):
    page_hits = [{}] * 50
    pages = table(
        spark,
        "api_responses",
        [
            make_search_page(1, "ada", *page_hits),
            make_search_page(2, "github", *page_hits),
        ],
    )
    capped = hits.cap_hits(
        hits.extract_planned_hits(pages, plan), plan.formats, size=40
    )
    assert collect_sorted(capped.groupBy("source").count()) == [
        ("ada", 40),
        ("github", 30),
    ]


def test_duplicate_json_keys_use_last_value(spark, plan):
    body = '{"items": [1], "items": [{"name": null, "name": "kept"}]}'
    responses = table(spark, "api_responses", [reply(1, body, "github")])
    assert collect_sorted(hits.extract_valid_records(responses, plan), "title") == [
        ("kept",)
    ]


def test_rejected_hit_retains_json_and_does_not_invalidate_page(spark, plan):
    invalid_hit = {"metadata": {"keywords": ["a", 1, 2], "title": 5}}
    responses = table(
        spark,
        "api_responses",
        [make_search_page(1, "zenodo", {}, invalid_hit, None, {})],
    )
    rejected = collect_sorted(
        hits.rejected_hits(responses, plan), "hit_pos", "reject_reason", "hit_json"
    )
    assert [(pos, reason, json.loads(hit)) for pos, reason, hit in rejected] == [
        (
            1,
            "hit.metadata.title is not a string; hit.metadata.keywords[] is not a string",
            invalid_hit,
        ),
        (2, "hit is not an object", None),
    ]
    assert collect_sorted(hits.extract_valid_records(responses, plan), "hit_pos") == [
        (0,),
        (3,),
    ]


def test_quarantine_contains_exactly_the_invalid_hits(spark, awkward_dir):
    select_prefix = "SELECT response_id, hit_pos, source FROM"
    sql = f"{select_prefix} ({build_query_sql('all_hits')}) EXCEPT {select_prefix} ({build_query_sql('sound_hits')})"
    quarantined = collect_sorted(quarantine_records(spark, awkward_dir))
    assert [row[:3] for row in quarantined] == sort_rows(
        run_sql(awkward_dir, sql).fetchall()
    )
    assert quarantined and all(reason for *_, reason in quarantined)


def test_uses_latest_successful_listing_even_if_empty(spark, plan):
    responses = table(
        spark,
        "api_responses",
        [
            make_search_page(
                5, "ada", {"global_id": "a"}, {"global_id": "b"}, {"global_id": "A"}, {}
            ),
            make_listing(1, "a", "old.pdf"),
            make_listing(2, "a", "new.pdf", "", "new.pdf", fetched_at=at(1)),
            make_listing(9, "a", "failed.pdf", status=500),
            make_listing(10, "a", "elsewhere.pdf", source="uni-halle"),
            make_listing(6, "b", "gone.pdf"),
            make_listing(7, "b"),
            make_listing(8, None, "keyless.pdf"),
        ],
    )
    attached = listings.attach_file_lists(
        hits.extract_valid_records(responses, plan),
        listings.parse_listings(responses, plan.sources),
    )
    assert collect_sorted(attached, "hit_pos", "listing_id", "files") == [
        (0, 2, ["new.pdf", "new.pdf"]),
        (1, 7, []),
        (2, None, []),
        (3, None, []),
    ]


def test_triage_raises_without_changing_config_if_duplicate_keys_are_disallowed(spark):
    (setting,) = PARSER_SETTINGS
    with session_settings(spark, {setting: "false"}):
        with pytest.raises(RuntimeError, match=setting):
            replies.triage(table(spark, "api_responses", []))
        assert spark.conf.get(setting) == "false"
