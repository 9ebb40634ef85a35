"""Test physical plan properties that affect query scalability."""

import re
from random import Random

import pytest

from gleanery.operators.decoding import parse_response_rows
from gleanery.plans.catalog import write_catalog
from gleanery.plans.harvest import build_catalog
from gleanery.queries.registry import get_all_queries
from gleanery.settings import read_plan
from gleanery.sources.tables import read_table
from tests.builders import (
    make_listing,
    make_search_page,
    make_record,
    session_settings,
    shuffled_bytes,
    write_tables,
)


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch):
    """Yield a function that explains a query or DataFrame with small-input repartitioning off."""
    monkeypatch.setattr("gleanery.sizing.SPLIT_BYTES", 0)

    def explain(query):
        df = (
            get_all_queries()[query](spark, sample_dir)
            if isinstance(query, str)
            else query
        )
        return df._jdf.queryExecution().executedPlan().toString()

    truncation_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    with session_settings(spark, dict.fromkeys(truncation_keys, "10000")):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        "triage_responses",
        "cap_hits",
        "union_records",
        "dataverse_file_lists",
        "strip_tags",
    ],
)
def test_bodies_are_parsed_once_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert not re.search(r"\bExchange", plan)


def test_harvest_scans_and_parses_replies_once(spark, sample_dir, plan_of):
    replies = read_table(spark, sample_dir, "api_responses")
    plan = plan_of(parse_response_rows(replies, read_plan(spark, sample_dir)))
    assert plan.count("parseJson") == plan.count("api_responses.parquet") == 1
    assert plan.index("parseJson") < plan.index(
        "Join"
    ), "other sources' bodies are parsed too"
    assert not re.search(r"\bExchange", plan)


@pytest.mark.parametrize(
    "name", ["project_classifications", "label_industry", "cue_coverage"]
)
def test_texts_are_searched_once_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"Contains\([^,]+, orchard\)", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning\(.*(description|text)#", plan)
    assert "Python" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "build, name", [(build_catalog, "api_responses"), (write_catalog, "staged_records")]
)
def test_untruncated_descriptions_are_never_shuffled(
    spark, plan, scheme, tmp_path, monkeypatch, build, name
):
    monkeypatch.setattr("gleanery.sizing.SPLIT_BYTES", 0)
    monkeypatch.setattr("gleanery.operators.joins.is_small", lambda table: False)
    length = 500_000
    text = f"{Random(0).randbytes(length // 2).hex()} school"
    replies = [
        make_search_page(1, "ada", {"description": text, "global_id": "a"}),
        make_listing(2, "a", "a.pdf"),
    ]
    replies.append(make_search_page(3, "zenodo", {"metadata": {"description": text}}))
    write_tables(
        tmp_path,
        {
            "api_responses": replies,
            "staged_records": [make_record(1, description=text)],
        },
    )
    with shuffled_bytes(spark) as sizes:
        store = build(
            read_table(spark, tmp_path, name), plan, scheme, tmp_path / "catalog"
        )
    assert 0 < sum(sizes) < length / 10
    assert {row.primary_class for row in store.read("projects").collect()} == {
        "Sec P / Div 85 - Education"
    }


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    provenance_plan = plan_of("attach_provenance")
    assert "EqualTo(kind,search)" in provenance_plan
    assert "body" not in provenance_plan
    assert "ReadSchema: struct<repository_id:bigint,primary_class:string>" in plan_of(
        "top_classes"
    )


def test_sample_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("review_sample"))


@pytest.mark.parametrize(
    "name",
    [
        "attach_file_lists",
        "refetch_queue",
        "validate_catalog",
        "class_keywords",
        "taxonomy_rollup",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))
