"""Test catalog maintenance jobs for data preservation, updates and idempotency."""

from dataclasses import replace

import pytest

from gleanery.analytics.quality import validate_catalog
from gleanery.functions.files import FileKinds
from gleanery.operators.fingerprints import table_fingerprint
from gleanery.operators.reclassify import reclassify_projects
from gleanery.plans import maintenance, repair
from gleanery.plans.catalog import copy_catalog, read_catalog, write_catalog
from gleanery.schemas import CATALOG_SCHEMAS, SchemaMismatchError
from gleanery.settings import ClassificationScheme, ClassificationRule
from gleanery.sources.store import open_store
from tests.builders import (
    at,
    make_child_rows,
    collect_tables,
    project,
    make_record,
    collect_sorted,
    table,
    write_tables,
)

DELETED_PROJECT_ID = 9


@pytest.fixture
def stored(spark, tmp_path):
    tables = {
        "projects": [
            project(1, project_url="a", download_date=at(0)),
            project(2, project_url="a", download_date=at(1), title="School"),
            project(3, project_url="b", download_date=at(5)),
            project(4, project_url=None),
        ],
        "project_files": make_child_rows(
            "file_name", [(1, "1"), (2, "2"), (DELETED_PROJECT_ID, "orphan")]
        ),
        "project_licenses": make_child_rows("license", [(2, "old"), (3, "kept")]),
        "project_keywords": make_child_rows("keyword", [(2, "old")]),
        "person_roles": [],
    }
    return copy_catalog(
        spark, write_tables(tmp_path / "tables", tables), tmp_path / "catalog"
    )


def test_write_overwrites_existing_rows_and_preserves_input_values(
    spark, stored, plan, scheme
):
    edge_case = make_record(
        1, title='"😀"\r\n', language="", creators=[{"name": None}, None], files=[None]
    )
    written = write_catalog(
        table(spark, "staged_records", [edge_case, edge_case]),
        plan,
        scheme,
        stored.folder,
    )
    assert collect_sorted(
        written.read("projects"), "id", "title", "language", "upload_date"
    ) == [(1, '"😀"\r\n', "", None)]
    tables = collect_tables(written)
    assert tables["person_roles"] == [
        (1, 1, None, "AUTHOR"),
        (2, 1, "Unknown", "AUTHOR"),
    ]
    assert tables["project_licenses"] == [(1, 1, "unknown")]
    assert tables["project_files"] == tables["project_keywords"] == []


def test_scheme_supports_custom_analysis_extensions(spark, plan, scheme, tmp_path):
    custom_scheme = replace(
        scheme, file_kinds=FileKinds(analysis=("rqda",), primary=())
    )
    staged = table(spark, "staged_records", [make_record(1, files=["a.RQDA", "b.pdf"])])
    written = write_catalog(staged, plan, custom_scheme, tmp_path)
    assert collect_sorted(written.read("projects"), "type") == [("QDA_PROJECT",)]
    classes = collect_sorted(written.read("project_files"), "id", "class")
    assert classes == [(1, "ANALYSIS_DATA"), (2, "ADDITIONAL_DATA")]


def test_append_continues_from_max_known_id_and_is_idempotent(
    spark, stored, plan, scheme
):
    records = [make_record(1, files=["new"]), make_record(2)]
    before = collect_tables(stored)
    staged = table(spark, "staged_records", records)
    after = maintenance.append_catalog(stored, staged, plan, scheme)
    tables = collect_tables(after)
    assert all(tables[name][: len(rows)] == rows for name, rows in before.items())
    assert [row[0] for row in tables["projects"]] == [1, 2, 3, 4, 10, 11]
    assert tables["project_files"][-1][:2] == (4, DELETED_PROJECT_ID + 1)

    replayed_batch = table(spark, "staged_records", records[::-1] * 2)
    reopened = open_store(spark, stored.folder)
    assert (
        maintenance.append_catalog(reopened, replayed_batch, plan, scheme).version
        == after.version
    )
    with pytest.raises(SchemaMismatchError):
        maintenance.append_catalog(reopened, replayed_batch.drop("title"), plan, scheme)


def test_batches_differing_in_any_value_are_not_deduplicated(
    spark, stored, plan, scheme
):
    variants = [
        {"files": ["a", "b"]},
        {"files": ["a", None, "b"]},
        {"files": ["b"], "keywords_raw": "a"},
        {"doi": "a"},
        {"language": "a"},
        {"language": "a", "fetched_at": at(1 + 1 / 60e6)},
    ]
    batches = [
        table(spark, "staged_records", [make_record(1, **fields)])
        for fields in variants
    ]
    assert len(set(map(table_fingerprint, batches))) == len(variants)
    for batch in batches[:2]:
        stored = maintenance.append_catalog(stored, batch, plan, scheme)
    assert stored.read("projects").count() == 4 + 2


def test_repair_quarantines_invalid_rows_and_is_idempotent(stored, scheme):
    before = collect_tables(stored)
    repaired = repair.repair_catalog(stored)
    tables = collect_tables(repaired)
    assert tables["projects_set_aside"] == [
        (*row, "no_files") for row in before["projects"][2:]
    ]
    assert tables["project_files_set_aside"] == [
        (*before["project_files"][2], "orphan")
    ]
    assert tables["project_licenses"] == [(1, 2, "old"), (3, 1, "unknown")]
    problems = validate_catalog(read_catalog(repaired), scheme.divisions)
    assert set(collect_sorted(problems, "problem")) == {("unknown_label",)}
    assert collect_tables(stored) == before

    repaired_again = repair.repair_catalog(repaired)
    assert collect_sorted(repair.read_repair_log(repaired_again)) == []
    assert collect_tables(repaired_again) == tables


def test_upsert_updates_only_stale_projects_and_is_idempotent(spark, stored, scheme):
    staged = table(
        spark,
        "staged_records",
        [
            make_record(
                1, project_url="a", fetched_at=at(3), files=["x", "y"], license="new"
            ),
            make_record(2, project_url="a", fetched_at=at(2), files=["overtaken"]),
            make_record(
                3,
                project_url="b",
                fetched_at=at(5.01),
                files=["within the same second"],
            ),
            make_record(4, project_url="c"),
            make_record(5, project_url=""),
        ],
    )
    merged = maintenance.upsert_catalog(stored, staged, scheme)
    tables = collect_tables(merged)
    assert tables["merge_log"] == [(2, "updated"), (10, "inserted")]
    assert collect_sorted(
        merged.read("project_files"), "id", "project_id", "file_name"
    ) == [
        (1, 1, "1"),
        (3, DELETED_PROJECT_ID, "orphan"),
        (4, 2, "x"),
        (5, 2, "y"),
    ]
    assert tables["project_licenses"] == [
        (2, 3, "kept"),
        (3, 2, "new"),
        (4, 10, "unknown"),
    ]
    assert tables["project_keywords"] == []
    assert [row[0] for row in tables["records_without_url"]] == [5]
    assert maintenance.upsert_catalog(merged, staged, scheme).version == merged.version


def test_compaction_drops_older_duplicates_and_orphans_and_is_idempotent(stored):
    compacted = maintenance.compact_catalog(stored)
    tables = collect_tables(compacted)
    assert [row[0] for row in tables["projects"]] == [2, 3, 4]
    assert [row[:2] for row in tables["project_files"]] == [(2, 2)]
    assert tables["dataset_sightings"][0] == (2, 2, 1, at(0))
    rerun_tables = collect_tables(maintenance.compact_catalog(compacted))
    assert all(rerun_tables[name] == tables[name] for name in CATALOG_SCHEMAS)


def test_reclassify_updates_only_class_columns_and_is_idempotent(stored, scheme):
    class_columns = ("primary_class", "secondary_class", "class")
    reclassified = maintenance.reclassify_catalog(stored, scheme)
    before = stored.read("projects")
    after = reclassified.read("projects")
    assert collect_sorted(after.drop(*class_columns)) == collect_sorted(
        before.drop(*class_columns)
    )
    education = "Sec P / Div 85 - Education"
    assert collect_sorted(after.filter("id = 2"), *class_columns) == [
        (education, None, education)
    ]
    assert (
        collect_sorted(
            maintenance.reclassify_catalog(reclassified, scheme).read("class_changes")
        )
        == []
    )


def test_cue_matches_across_keyword_block_boundaries(spark, scheme, as_if_large):
    def make_keywords_with_cue_at(offset):
        return [*["x"] * offset, "a", "", "b", *["x"] * (20 - offset), "z"]

    pairs = [
        (offset, keyword)
        for offset in range(20)
        for keyword in make_keywords_with_cue_at(offset)
    ]
    rules = (
        ClassificationRule(1, "no", ("b_a", "z_")),
        ClassificationRule(2, "ab", ("a__b",)),
        ClassificationRule(3, "z", ("z",)),
    )
    reclassified = reclassify_projects(
        table(spark, "projects", map(project, range(20))),
        table(spark, "project_keywords", make_child_rows("keyword", pairs)[::-1]),
        ClassificationScheme(rules, scheme.divisions),
        block_size=3,
    )
    assert set(collect_sorted(reclassified, "primary_class", "secondary_class")) == {
        ("Div ab - Unknown", "Div z - Unknown")
    }
