"""End-to-end harvest tests using synthetic API responses and the default settings."""

import logging
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from gleanery.analytics.quality import validate_catalog
from gleanery.plans import resume
from gleanery.plans.catalog import read_catalog
from gleanery.plans.harvest import (
    build_catalog,
    harvest_and_report,
    build_harvest_tables,
)
from gleanery.plans.publish import read_report
from gleanery.schemas import CATALOG_SCHEMAS, SchemaMismatchError
from gleanery.sources.sheet import read_sheet
from gleanery.sources.store import UncommittedTableError, open_store
from tests.builders import (
    collect_tables,
    get_executed_plan,
    make_listing,
    make_search_page,
    reply,
    collect_sorted,
    scanned_paths,
    table,
)

RESEARCH_LABEL = "Sec M / Div 72 - Scientific research and development"
OFFICE_LABEL = (
    "Sec N / Div 82 - Office administrative, office support and other business support"
)
HEALTH_LABEL = "Sec Q / Div 86 - Human health activities"
EDUCATION_LABEL = "Sec P / Div 85 - Education"
LEGAL_LABEL = "Sec M / Div 69 - Legal and accounting activities"

NURSING_HIT = {
    "id": 101,
    "files": [{"key": "study.QDPX"}, {"key": "t1.pdf"}],
    "metadata": {
        "title": "Nursing interviews",
        "description": "<p>Ward notes</p>",
        "license": {"id": "cc0"},
        "keywords": ["Field Notes"],
        "creators": [{"name": "A"}, {"name": "B"}],
    },
}
SCHOOLS_HIT = {
    "name": "Rural schools",
    "global_id": "AAA",
    "subjects": ["Law"],
    "authors": ["C", "D"],
}
REPLIES = [
    make_search_page(
        6,
        "zenodo",
        NURSING_HIT,
        "not a hit",
        {"id": 102, "metadata": {"doi": "10.5555/demo.102"}},
    ),
    make_search_page(
        2, "dataverse-no", SCHOOLS_HIT, {"name": "Tide tables", "global_id": "BBB"}
    ),
    make_listing(3, "AAA", "data.csv", "", source="dataverse-no"),
    make_listing(4, "BBB", "hidden.qdpx", source="dataverse-no", status=404),
    reply(5, "<html>Are you a robot?</html>", "uni-halle"),
    reply(7, None, "unlisted", status=503),
    make_search_page(8, "unlisted", SCHOOLS_HIT),
]


@pytest.fixture(scope="module")
def replies(spark):
    return table(spark, "api_responses", REPLIES)


@pytest.fixture(scope="module")
def outputs(replies, plan, scheme, tmp_path_factory):
    return harvest_and_report(
        replies, plan, scheme, tmp_path_factory.mktemp("run") / "new folder"
    )


def test_catalog_contains_all_valid_hits_in_run_order(spark, scheme, outputs):
    catalog = read_catalog(open_store(spark, outputs.catalog))
    assert collect_sorted(catalog["projects"], "id", "title", "description") == [
        (1, "Nursing interviews", "Ward notes"),
        (2, "Untitled", ""),
        (3, "Rural schools", ""),
        (4, "Tide tables", ""),
    ]
    assert collect_sorted(
        catalog["project_files"], "id", "project_id", "file_name"
    ) == [
        (1, 1, "study.QDPX"),
        (2, 1, "t1.pdf"),
        (3, 2, "demo.102.zip"),
        (4, 3, "data.csv"),
        (5, 4, "dataset.zip"),
    ]
    assert [row[2] for row in collect_sorted(catalog["project_licenses"])] == [
        "cc0",
        *["CC-BY"] * 3,
    ]
    assert collect_sorted(catalog["project_keywords"]) == [
        (1, 1, "field-notes"),
        (2, 3, "law"),
    ]
    assert [row[2] for row in collect_sorted(catalog["person_roles"])] == [
        "A",
        "B",
        "C",
        "Unknown",
    ]
    assert collect_sorted(validate_catalog(catalog, scheme.divisions)) == []


def test_failures_are_quarantined_and_counted(spark, outputs):
    store = open_store(spark, outputs.catalog)
    failed = collect_sorted(
        store.read("failed_replies"), "response_id", "lookup_key", "outcome"
    )
    assert failed == [
        (4, "BBB", "http_error"),
        (5, None, "challenge"),
        (7, None, "http_error"),
    ]
    assert collect_sorted(store.read("rejected_hits")) == [
        (6, 1, "zenodo", "hit is not an object", '"not a hit"')
    ]
    assert ("total", "", "", 3, 1, 5, 4) in collect_sorted(store.read("harvest_totals"))


def test_sheet_and_report_match_catalog(spark, outputs):
    assert collect_sorted(read_sheet(spark, outputs.export)) == [
        (1, 1, "OTHER_PROJECT", "Untitled", OFFICE_LABEL, "", 1),
        (2, 1, "QDA_PROJECT", "Nursing interviews", RESEARCH_LABEL, HEALTH_LABEL, 2),
        (3, 6, "OTHER_PROJECT", "Tide tables", OFFICE_LABEL, "", 1),
        (4, 6, "QD_PROJECT", "Rural schools", EDUCATION_LABEL, LEGAL_LABEL, 1),
    ]
    report = read_report(spark, outputs.report).filter(
        "section IN ('summary', 'findings')"
    )
    assert collect_sorted(
        report, "section", "line_no", "n_projects", "n_distinct", "label"
    ) == [
        ("findings", 1, 2, 2, RESEARCH_LABEL),
        ("findings", 2, 2, 2, OFFICE_LABEL),
        ("summary", 1, 4, 2, None),
    ]


def test_rerun_with_reordered_replies_produces_same_outputs(
    spark, plan, scheme, outputs
):
    def collect_outputs():
        stores = [
            collect_tables(open_store(spark, path))
            for path in (outputs.catalog, outputs.report)
        ]
        return stores, collect_sorted(read_sheet(spark, outputs.export))

    before = collect_outputs()
    reordered = table(spark, "api_responses", REPLIES[::-1]).repartition(3)
    harvest_and_report(
        reordered, plan, scheme, outputs.catalog.removesuffix("/catalog")
    )
    assert open_store(spark, outputs.catalog).version == 2
    assert collect_outputs() == before


def test_invalid_arguments_fail_fast(replies, plan, scheme, tmp_path):
    (tmp_path / "file").write_text("precious")
    with pytest.raises(NotADirectoryError):
        harvest_and_report(replies, plan, scheme, tmp_path / "file")
    with pytest.raises(SchemaMismatchError, match="status"):
        harvest_and_report(replies.drop("status"), plan, scheme, tmp_path)
    assert (tmp_path / "file").read_text() == "precious"


def test_resumed_build_matches_uninterrupted_build(
    spark, replies, plan, scheme, outputs, tmp_path
):
    def interrupt_second_source(step, stage):
        if (step, stage) == (["dataverse-no"], resume.PROJECTS_WRITTEN):
            raise InterruptedError

    build = partial(
        resume.resume_build, plan=plan, scheme=scheme, folder=tmp_path, input_name="May"
    )
    with pytest.raises(InterruptedError):
        build(replies, on_progress=interrupt_second_source)
    assert len(list(tmp_path.rglob("projects/*/_SUCCESS"))) == 2
    with pytest.raises(UncommittedTableError):
        read_catalog(open_store(spark, tmp_path))

    # Resuming does not require replies from the completed source.
    remaining_replies = replies.filter("source <> 'zenodo'")
    store = build(remaining_replies, sources_per_step=4)
    assert collect_tables(store) == collect_tables(open_store(spark, outputs.catalog))

    files = sorted(tmp_path.rglob("*"))
    assert build(replies).version == store.version
    assert sorted(tmp_path.rglob("*")) == files


def test_catalog_tables_do_not_recompute_ids(replies, plan, scheme):
    tables = build_harvest_tables(replies, plan, scheme)
    assert not [
        name for name in CATALOG_SCHEMAS if "Window" in get_executed_plan(tables[name])
    ]


def test_ids_continue_after_empty_source_without_scanning_earlier_steps(
    spark, replies, plan, scheme, outputs, tmp_path
):
    def run_one_source():
        def interrupt_after_step(step, stage):
            if stage == resume.FINISHED:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            resume.resume_build(
                replies,
                three_source_plan,
                scheme,
                tmp_path,
                on_progress=interrupt_after_step,
                input_name="x",
            )
        return open_store(spark, tmp_path / "_build")

    # Run the blocked source, which adds no rows, between the other two.
    order = ["zenodo", "uni-halle", "dataverse-no"]
    position = F.array_position(F.lit(order), F.col("source"))
    three_source_plan = replace(
        plan, sources=plan.sources.withColumn("source_ord", position)
    ).for_sources(order)

    # Without checkpointed ID offsets, the build recovers them from its tables.
    run_one_source().commit(notes={"ids_so_far": None})
    run_one_source()
    with scanned_paths(spark) as paths:
        resumed = run_one_source()
    uninterrupted = open_store(spark, outputs.catalog)
    for name in CATALOG_SCHEMAS:
        assert collect_sorted(resumed.read(name)) == collect_sorted(
            uninterrupted.read(name)
        )
    assert paths and not [path for path in paths if "/_build/" in path]


def test_resume_rejects_changed_replies_or_settings(
    spark, replies, plan, scheme, tmp_path
):
    store = resume.resume_build(replies, plan, scheme, tmp_path, sources_per_step=9)
    changed_replies = table(
        spark, "api_responses", [*REPLIES[1:], REPLIES[0] | {"body": "{}"}]
    )
    for arguments, error_pattern in [
        ((changed_replies, plan, scheme), "replies"),
        (
            (replies, replace(plan, terms=plan.terms.filter("term_ord > 1")), scheme),
            "settings",
        ),
        ((replies, plan, replace(scheme, rules=scheme.rules[1:])), "settings"),
    ]:
        with pytest.raises(resume.BuildMismatchError, match=error_pattern):
            resume.resume_build(*arguments, tmp_path)
    reordered = replies.repartition(3)
    assert (
        resume.resume_build(reordered, plan, scheme, tmp_path).version == store.version
    )


def test_totals_logging_ignores_settings_row_limit(
    replies, plan, scheme, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr("gleanery.sizing.MAX_SETTINGS_ROWS", 1)
    with caplog.at_level(logging.INFO, "gleanery"):
        build_catalog(replies, plan, scheme, tmp_path)
    assert (
        "all sources: 5 hits found, 4 projects stored, 1 of 3 searches failed"
        in caplog.messages
    )
