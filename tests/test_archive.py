"""Tests that a catalog round-trips through JSON documents and corrupt archives overwrite nothing."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from gleanery.cli import main
from gleanery.plans import archive
from gleanery.plans.catalog import copy_catalog
from gleanery.plans.repair import quarantine_table_name
from gleanery.queries import inputs
from gleanery.queries.catalog import export_catalog_documents
from gleanery.schemas import CHILD_TABLE_SCHEMAS, PROJECT_KEYS
from gleanery.sources.store import open_store
from tests.builders import (
    at,
    make_child_rows,
    collect_tables,
    project,
    collect_sorted,
    scanned_paths,
    write_tables,
)

# Synthetic values that need JSON escaping or that a parser could misinterpret.
EDGE_CASE_TEXTS = ["", " ", "null", '"\\\r\n\t\0\x1f', "﻿😀 \x85é", '{"id": 1}', "007"]


@pytest.fixture
def tables(tmp_path):
    timestamps = [
        at(1e-7),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    rows = {
        "projects": [
            project(
                n,
                title=text,
                language=text,
                project_url=None,
                download_date=timestamps[n % 3],
            )
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "project_files": make_child_rows(
            "file_name",
            [
                *((1, text) for text in EDGE_CASE_TEXTS),
                *[(2, "same")] * 3,
                (99, "lost"),
            ],
        )[::-1],
        "project_licenses": make_child_rows(
            "license", [(1, "b"), (1, "a"), (99, "lost")]
        ),
        "project_keywords": make_child_rows("keyword", [(3, "")]),
        "person_roles": make_child_rows("name", [(1, None), (1, ""), (1, "Doe")]),
    }
    return write_tables(tmp_path / "tables", rows)


def get_archive_folder(archive_store) -> Path:
    return Path(archive_store.paths(archive.DOCUMENTS)[0].removeprefix("file:"))


def read_archive_lines(archive_store) -> list[bytes]:
    files = get_archive_folder(archive_store).glob("*.json")
    return [line for path in files for line in path.read_bytes().splitlines()]


@pytest.mark.parametrize("folder", ["tables", "awkward_dir", "sample_dir", "empty_dir"])
def test_documents_alone_restore_all_but_quarantined_rows(
    request, spark, tmp_path, folder
):
    catalog = inputs.catalog(spark, request.getfixturevalue(folder))
    archive_store = archive.write_archive(
        catalog, tmp_path / "archive", files_per_document=3
    )
    copied_dir = shutil.copytree(
        get_archive_folder(archive_store), tmp_path / "handed over"
    )
    documents_df = archive.read_documents(spark, copied_dir)
    restored = collect_tables(
        archive.restore_catalog(documents_df, tmp_path / "restored")
    )

    assert restored["projects"] == collect_sorted(catalog["projects"])
    project_ids = {row[0] for row in restored["projects"]}
    for table in CHILD_TABLE_SCHEMAS:
        source_rows, quarantined_rows = collect_sorted(catalog[table]), collect_sorted(
            archive_store.read(quarantine_table_name(table))
        )
        assert restored[table] == [row for row in source_rows if row[1] in project_ids]
        assert quarantined_rows == [
            row for row in source_rows if row[1] not in project_ids
        ]


def test_files_are_split_into_documents_in_order_across_ranges(
    spark, tables, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("gleanery.operators.ordering.ROWS_PER_RANGE", 2)
    monkeypatch.setattr("gleanery.sizing.MAX_BROADCAST_BYTES", -1)
    archive_store = archive.write_archive(
        inputs.catalog(spark, tables), tmp_path, files_per_document=3
    )
    parts = {
        (document["id"], document["part_no"], document["n_parts"]): (
            [row["id"] for row in document["files"]],
            [row["name"] for row in document["people"]],
        )
        for document in map(json.loads, read_archive_lines(archive_store))
        if document["id"] < 3
    }
    assert parts == {
        (0, 1, 1): ([], []),
        (1, 1, 3): ([1, 2, 3], [None, "", "Doe"]),
        (1, 2, 3): ([4, 5, 6], []),
        (1, 3, 3): ([7], []),
        (2, 1, 1): ([8, 9, 10], []),
    }


def test_export_scans_project_files_three_times_and_parses_documents_once(
    spark, tmp_path
):
    files = [
        *[(1, "many")] * (archive.FILES_PER_DOCUMENT + 1),
        (2, "one"),
        (99, "lost"),
    ]
    rows = {
        "projects": map(project, [1, 2]),
        "project_files": make_child_rows("file_name", files),
    }
    tables_dir = write_tables(tmp_path, dict.fromkeys(CHILD_TABLE_SCHEMAS, ()) | rows)
    with scanned_paths(spark) as paths:
        documents_df = export_catalog_documents(spark, tables_dir)
        assert collect_sorted(documents_df, "project_id", "part_no") == [
            (1, 1),
            (1, 2),
            (2, 1),
        ]
    assert sum(path.endswith("/project_files.parquet") for path in paths) == 3
    assert sum(f"/{archive.DOCUMENTS}/" in path for path in paths) == 1


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_archive_handles_null_keys_duplicate_rows_and_orphans(
    spark, tmp_path, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("gleanery.sizing.MAX_BROADCAST_BYTES", broadcast_bytes)
    files = make_child_rows("file_name", zip([1, 1, 1, 2, 9, 9, 9, 0], "abcdefgh"))
    rows = dict.fromkeys(CHILD_TABLE_SCHEMAS, ()) | {
        "projects": map(project, [0, 1, 2, 2, 3]),
        "project_files": [*files, files[0], files[4]],
        "project_keywords": make_child_rows(
            "keyword", [(1, "kept"), (0, "no key"), (9, "lost")]
        ),
    }
    # Project id 0 is a placeholder for null.
    catalog = inputs.catalog(spark, write_tables(tmp_path / "tables", rows))
    for table, (key,) in PROJECT_KEYS.items():
        catalog[table] = catalog[table].replace(0, None, key)

    archive_store = archive.write_archive(
        catalog, tmp_path / "archive", files_per_document=2
    )
    documents_df = archive.read_documents(spark, archive_store.folder)
    columns = ("id", "part_no", "n_parts", "files.file_name", "keywords.keyword")
    assert collect_sorted(documents_df, *columns) == [
        (None, 1, 1, [], []),
        (1, 1, 2, ["a", "a"], ["kept"]),
        (1, 2, 2, ["b", "c"], []),
        *[(2, 1, 1, ["d"], [])] * 2,
        (3, 1, 1, [], []),
    ]
    quarantined_files_df = archive_store.read(quarantine_table_name("project_files"))
    assert collect_sorted(quarantined_files_df, "file_name") == [
        (name,) for name in "eefgh"
    ]
    quarantined_keywords_df = archive_store.read(
        quarantine_table_name("project_keywords")
    )
    assert collect_sorted(quarantined_keywords_df) == [
        (2, None, "no key"),
        (3, 9, "lost"),
    ]


def test_missing_duplicate_or_truncated_documents_leave_catalog_unchanged(
    spark, tables, tmp_path
):
    catalog_dir = str(tmp_path / "catalog")
    archive_dir = str(tmp_path / "archive")
    copy_catalog(spark, tables, catalog_dir)
    assert (
        main(["archive", catalog_dir, archive_dir])
        == main(["restore", archive_dir, catalog_dir])
        == 0
    )
    archive_store = archive.write_archive(
        inputs.catalog(spark, catalog_dir), archive_dir, files_per_document=3
    )
    lines = read_archive_lines(archive_store)
    version = open_store(spark, catalog_dir).version
    (second_part,) = [line for line in lines if b'"part_no":2' in line]
    other_lines = [line for line in lines if line != second_part]

    corruption_cases = {
        "twice": [*lines, second_part],
        "lacks": other_lines,
        "MALFORMED": [*other_lines, second_part[:-9]],
    }
    for i, (message, corrupt_lines) in enumerate(corruption_cases.items()):
        (corrupt_dir := tmp_path / str(i)).mkdir()
        (corrupt_dir / "documents.json").write_bytes(b"\n".join(corrupt_lines))
        with pytest.raises(Exception, match=message):
            archive.restore_catalog(
                archive.read_documents(spark, corrupt_dir), catalog_dir
            )
    next(get_archive_folder(archive_store).glob("*.json")).unlink()
    assert main(["restore", archive_dir, catalog_dir]) == 2
    assert open_store(spark, catalog_dir).version == version
