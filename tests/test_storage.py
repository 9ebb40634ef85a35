"""Tests for table stores, CSV sheets, landing file ingestion and scratch tables."""

import csv
import json
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from gleanery.schemas import (
    REPLIES_SCHEMA,
    SchemaMismatchError,
    conform_to_schema,
    enforce_schema,
)
from gleanery.sources import landing, scratch, store
from gleanery.sources.sheet import read_sheet, write_sheet
from gleanery.sources.store import (
    ConcurrentCommitError,
    UncommittedTableError,
    open_store,
)
from gleanery.sources.tables import create_literal_table
from gleanery.streaming.replay import run_available_now
from tests.builders import (
    at,
    collect_tables,
    reply,
    collect_sorted,
    scanned_paths,
    table,
)


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def make_key_value_df(spark, *rows):
    return create_literal_table(spark, rows, "key int, value string")


def test_writes_are_invisible_until_committed(spark, tmp_path):
    snapshot = open_store(spark, tmp_path)
    staged_tables = snapshot.write({"a": make_key_value_df(spark, (1, "x"))})
    with pytest.raises(UncommittedTableError):
        open_store(spark, tmp_path).read("a")
    snapshot.commit(replace=staged_tables)
    assert collect_tables(open_store(spark, tmp_path)) == {"a": [(1, "x")]}


def test_failed_table_write_leaves_all_tables_unchanged(spark, tmp_path):
    df = make_key_value_df(spark, (1, "x"))
    snapshot = open_store(spark, tmp_path).commit(replace={"a": df, "b": df})
    failing_df = spark.range(1).selectExpr(
        "int(id) AS key", "string(raise_error('made up')) AS value"
    )
    with pytest.raises(Exception, match="made up"):
        snapshot.commit(append={"a": df, "b": failing_df})
    assert collect_tables(open_store(spark, tmp_path)) == {
        "a": [(1, "x")],
        "b": [(1, "x")],
    }


def test_replace_keeps_old_snapshots_readable_and_rejects_stale_writers(
    spark, tmp_path
):
    first_snapshot = open_store(spark, tmp_path).commit(
        replace={"a": make_key_value_df(spark, (1, "old"))}
    )
    second_snapshot = first_snapshot.commit(
        replace={"a": make_key_value_df(spark, (2, "new"))}
    )
    assert collect_tables(first_snapshot) == {"a": [(1, "old")]}
    assert second_snapshot.unused_folders() == first_snapshot.paths("a")
    with pytest.raises(ConcurrentCommitError):
        first_snapshot.commit(replace={"a": make_key_value_df(spark, (3, "lost"))})
    assert collect_tables(open_store(spark, tmp_path)) == {"a": [(2, "new")]}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    snapshot = open_store(spark, tmp_path).commit(
        replace={"a": make_key_value_df(spark, (1, "x"))}
    )
    with pytest.raises(SchemaMismatchError):
        snapshot.commit(
            append={"a": spark.range(1).selectExpr("id AS key", "'y' AS value")}
        )


def test_upsert_replaces_all_rows_with_matching_keys_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 3)
    snapshot, expected = open_store(spark, tmp_path), {}
    for batch_id, keys in enumerate([(1, 1, 2), (1, 3), (3, 3), (), (2,)]):
        rows = [(key, f"batch {batch_id}") for key in keys]
        snapshot = snapshot.commit(
            append={"a": make_key_value_df(spark, *rows)}, keys={"a": ["key"]}
        )
        expected |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert collect_sorted(snapshot.read("a")) == sorted(sum(expected.values(), []))
    assert [to_local_path(path).name[:10] for path in snapshot.paths("a")] == [
        f"{n:010d}" for n in (1, 4, 5)
    ]


def test_read_with_near_prunes_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    snapshot = open_store(spark, tmp_path)
    for batch_id, keys in enumerate([(1, 2, 11, 21), (), (2, 21), (31,)]):
        batch_df = make_key_value_df(
            spark, *((key, f"batch {batch_id}") for key in keys)
        )
        snapshot = snapshot.commit(
            append={"a": batch_df}, keys={"a": ["key"]}, layouts={"a": "key DIV 10"}
        )
    pruned_df = snapshot.read("a", near=make_key_value_df(spark, (5, "")))
    assert collect_sorted(pruned_df) == [(1, "batch 0"), (2, "batch 2")]
    assert {to_local_path(path).parent.name for path in pruned_df.inputFiles()} == {
        "part=0"
    }
    assert (
        collect_sorted(snapshot.read("a", near=make_key_value_df(spark, (99, ""))))
        == []
    )
    assert snapshot.read("a").count() == 5


@pytest.mark.parametrize(
    "layout, sought, found, passes",
    [
        ("key % 2", [], [], 1),
        ("key % 2", [3, 3, 5], [3, 5], 1),
        ("key % 2", [0, 1, 2, 3], [0, 1, 2, 3, 4, 5], 1),
        ("key % 2", [1, 3, 5], [1, 3, 5], 2),
        ("key % 6", [0, 1, 2, 3, 4], [0, 1, 2, 3, 4], 2),
        (None, [3], [3], 1),
        (None, [1, 3, 5], [0, 1, 2, 3, 4, 5], 1),
    ],
)
def test_partition_and_page_pruning_takes_one_pass_unless_inconclusive(
    spark, tmp_path, monkeypatch, layout, sought, found, passes
):
    monkeypatch.setattr(store, "MAX_SOUGHT_VALUES", 2)
    tables = {
        "stored": make_key_value_df(spark, *((key, "") for key in range(6))),
        "sought": make_key_value_df(spark, *((key, "") for key in sought)),
    }
    snapshot = open_store(spark, tmp_path).commit(
        replace=tables, layouts={"stored": layout}, locators={"stored": "bigint(key)"}
    )
    with scanned_paths(spark) as paths:
        pruned_df = snapshot.read("stored", near=snapshot.read("sought"))
    assert [key for key, _ in collect_sorted(pruned_df)] == found
    assert len(paths) == passes


def test_schema_validation_errors_identify_the_violation(spark):
    with pytest.raises(
        SchemaMismatchError, match="project_id should be bigint but is int.*missing"
    ):
        conform_to_schema(
            spark.range(1).selectExpr("id", "1 AS project_id"), "project_licenses"
        )
    df = spark.range(1).selectExpr("id", "id AS project_id", "string(NULL) AS license")
    with pytest.raises(Exception, match="project_licenses.license must not be null"):
        enforce_schema(df, "project_licenses").collect()


def test_sheet_round_trip_preserves_special_characters_and_sort_order(
    spark, tmp_path, as_if_large
):
    rng = Random(3)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        "a",
        "😀",
        "～",
    ]
    rows = [
        ("".join(rng.choices(fragments, k=rng.randrange(5))), n % 2) for n in range(900)
    ]
    rows += [("text", 0), ("null", 0), ('""', 0), ("x" * 70_000, 0)]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = create_literal_table(spark, rows_with_ids, "id int, text string, n bigint")
    write_sheet(df.limit(1), "id", tmp_path)
    sheet_uri = write_sheet(df, "id", tmp_path, rows_per_file=100)

    expected = [(line_no, *row) for line_no, row in enumerate(sorted(rows), start=1)]
    assert collect_sorted(read_sheet(spark, tmp_path)) == expected
    csv_rows = []
    for path in sorted(to_local_path(sheet_uri).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        assert header == ["text", "n"] and len(body) <= 100
        csv_rows += [(text, int(n)) for text, n in body]
    assert csv_rows == sorted(rows)


def test_write_sheet_distributes_duplicate_rows_across_tasks(
    spark, tmp_path, as_if_large
):
    sheet_uri = write_sheet(
        spark.range(400).selectExpr("-id AS id", "'same' AS text"), "id", tmp_path
    )
    assert len(list(to_local_path(sheet_uri).glob("*.csv"))) == 4


def test_landing_files_are_ingested_losslessly_and_exactly_once(spark, tmp_path):
    first_batch = [
        reply(1, '{"cut\n ', "007", fetched_at=at(0.0000001)),
        reply(2, None, status=None),
    ]
    second_batch = [
        reply(3, "", "a/b=c", query_string="", fetched_at=at(3000)),
        reply(4, "{}", ""),
    ]
    # Intentionally malformed lines.
    corrupt_lines = [
        '{"response_id": 1, "sou',
        '{"response_id": 9}',
        "[]",
        "plain text",
    ]
    corrupt_lines.append(
        json.dumps(reply(5, "{}", status="late"), default=lambda ts: ts.isoformat())
    )

    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "replies")
    landing_dir.mkdir()
    for name, (valid_rows, invalid_lines) in {
        "1": (first_batch, corrupt_lines),
        "2": (second_batch, []),
    }.items():
        lines = [
            json.dumps(row, default=lambda ts: ts.isoformat()) for row in valid_rows
        ]
        (landing_dir / f"{name}.jsonl").write_text("\n".join(lines + invalid_lines))
        run_available_now(
            landing.load_lines(
                landing.read_landing_stream(spark, str(landing_dir)), output_dir
            )
        )
    run_available_now(
        landing.load_lines(
            landing.read_landing_stream(spark, str(landing_dir)), output_dir
        )
    )

    replies_df = landing.read_replies(spark, output_dir)
    assert collect_sorted(replies_df, *REPLIES_SCHEMA.names) == collect_sorted(
        table(spark, "api_responses", first_batch + second_batch)
    )
    assert collect_sorted(
        landing.read_corrupt_lines(spark, output_dir), "line"
    ) == sorted(zip(corrupt_lines))
    assert list(tmp_path.rglob("source=007/day=2025-03-30/*.parquet"))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_path = to_local_path(scratch.materialize(spark.range(3)).inputFiles()[0])
        assert to_local_path(scratch.get_shared_folder(spark)) in inner_path.parents
    assert not inner_path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
