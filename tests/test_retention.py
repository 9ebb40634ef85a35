"""Retention lists all superseded output and only deletes files written by this application."""

import csv
import shutil
from pathlib import Path

import pytest

from gleanery.plans.retention import (
    CleanupResult,
    retire_old_outputs,
    find_superseded_outputs,
)
from gleanery.sources.sheet import write_sheet
from gleanery.sources.store import link_external_table, open_store
from tests.builders import collect_tables


def local(uri):
    return Path(uri.removeprefix("file:"))


def make_single_cell_df(spark, value):
    return spark.range(1).selectExpr("id", f"'{value}' AS cell")


def read_csv_rows(folder):
    files = [path.read_text().splitlines() for path in folder.rglob("*.csv")]
    return [row for lines in files for row in csv.DictReader(lines)]


def test_csv_reader_sees_only_current_sheet_at_stable_path(spark, tmp_path):
    for value in ("first", "second", "third"):
        assert (
            local(write_sheet(make_single_cell_df(spark, value), "id", tmp_path))
            == tmp_path / "sheet"
        )
        assert read_csv_rows(tmp_path / "sheet") == [{"cell": value}]
    assert len(retire_old_outputs(spark, tmp_path).removed) == 2
    assert read_csv_rows(tmp_path) == [{"cell": "third"}]


def test_write_sheet_refuses_to_replace_unmanaged_folder(spark, tmp_path):
    (tmp_path / "sheet").mkdir()
    with pytest.raises(FileExistsError):
        write_sheet(make_single_cell_df(spark, "new"), "id", tmp_path)


def test_cleanup_removes_replaced_dropped_and_uncommitted_tables_idempotently(
    spark, tmp_path
):
    old_snapshot = open_store(spark, tmp_path / "catalog").commit(
        replace=dict.fromkeys("ab", make_single_cell_df(spark, "old"))
    )
    current = old_snapshot.emptied().commit(
        replace={"a": make_single_cell_df(spark, "new")}
    )
    uncommitted_paths = current.preview(
        current.write({"c": make_single_cell_df(spark, "never committed")})
    ).paths("c")
    assert find_superseded_outputs(spark, tmp_path) == old_snapshot.paths(
        "a"
    ) + old_snapshot.paths("b")

    result = retire_old_outputs(spark, tmp_path, idle=True)
    assert result == CleanupResult(
        old_snapshot.paths("a") + old_snapshot.paths("b") + uncommitted_paths, left=[]
    )
    assert {path.parent for path in tmp_path.rglob("*.parquet")} == {
        local(current.paths("a")[0])
    }
    assert collect_tables(open_store(spark, current.folder)) == {"a": [(0, "new")]}
    assert retire_old_outputs(spark, tmp_path, idle=True) == CleanupResult([], [])


def test_cleanup_preserves_unmanaged_linked_and_previous_application_files(
    spark, tmp_path
):
    df = make_single_cell_df(spark, "old")
    df.write.parquet(f"{tmp_path}/given")
    tables = {
        "noted": df,
        "shared": df,
        "given": link_external_table(spark, tmp_path / "given", df.schema),
    }
    old_snapshot = open_store(spark, tmp_path / "catalog").commit(replace=tables)
    shallow_copy = open_store(spark, tmp_path / "copy").commit(
        replace={"shared": old_snapshot.linked("shared")}
    )
    modified_dir = local(old_snapshot.paths("noted")[0])
    previous_app_dir = shutil.copytree(
        modified_dir, modified_dir.with_name(f"{1:010d}-{'0' * 32}")
    )
    (modified_dir / "part-00009-by-hand.parquet").write_text("precious")
    old_snapshot.emptied().commit(replace={"noted": make_single_cell_df(spark, "new")})

    preserved_paths = {
        path for path in tmp_path.rglob("*") if path.parent != modified_dir
    }
    result = retire_old_outputs(spark, tmp_path)
    assert set(tmp_path.rglob("*")) == preserved_paths | {
        modified_dir / "part-00009-by-hand.parquet"
    }
    assert set(map(local, result.left)) == {
        modified_dir,
        previous_app_dir,
        local(shallow_copy.paths("shared")[0]),
    }
