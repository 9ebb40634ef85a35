"""After a crash at any publishing step, the next read or run recovers a complete sheet."""

import csv
import shutil
from itertools import count
from pathlib import Path

import pytest

from gleanery.cli import main
from gleanery.plans.retention import retire_old_outputs, find_superseded_outputs
from gleanery.sources.filesystem import Folder
from gleanery.sources.sheet import (
    finish_publishing,
    find_pending_folder,
    read_sheet,
    write_sheet,
)
from gleanery.sources.store import UncommittedTableError, open_store
from tests.builders import collect_sorted

N_ROWS = 3


class SimulatedCrash(BaseException):
    """Simulates process termination by bypassing `except Exception` handlers."""


def publish_sheet(spark, folder, value):
    df = spark.range(N_ROWS, numPartitions=1).selectExpr("id", f"'{value}' AS cell")
    return write_sheet(df, "id", folder, rows_per_file=1)


def read_csv_cells(folder):
    files = [path.read_text().splitlines() for path in folder.rglob("*.csv")]
    return [row["cell"] for lines in files for row in csv.DictReader(lines)]


def at_once(folder, name, new_name):
    yield lambda: (folder / name).rename(folder / new_name)


def file_by_file(folder, name, new_name):
    """Yield the steps of a non-atomic object store rename: copy all files, then delete each."""
    source, target = folder / name, folder / new_name
    if source.is_file():
        yield from at_once(folder, name, new_name)
        return
    files = sorted(source.glob("*.csv"))
    for file in files:
        yield lambda: target.mkdir(exist_ok=True) or shutil.copy(file, target)
    for file in files:
        yield file.unlink
    yield lambda: shutil.rmtree(source)


def crash_before_step(job, crash_step, rename_steps=at_once):
    """Run a job with a crash injected before the given rename step; return whether it crashed."""
    step_counter = count()

    def rename(folder, name, new_name):
        for step in rename_steps(
            Path(folder.path.removeprefix("file:")), name, new_name
        ):
            if next(step_counter) == crash_step:
                raise SimulatedCrash
            step()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename)
        try:
            job()
        except SimulatedCrash:
            return True
    return False


@pytest.mark.parametrize(("step", "expected"), [(0, "old"), (1, "new"), (2, "new")])
def test_read_returns_complete_sheet_after_crash(spark, tmp_path, step, expected):
    publish_sheet(spark, tmp_path, "old")
    assert crash_before_step(lambda: publish_sheet(spark, tmp_path, "new"), step)
    assert collect_sorted(read_sheet(spark, tmp_path), "cell") == [(expected,)] * N_ROWS
    assert read_csv_cells(tmp_path / "sheet") == [expected] * N_ROWS


@pytest.mark.parametrize(("earlier", "step"), [(1, 0), (1, 1), (1, 2), (0, 0), (0, 1)])
def test_publish_after_crash_succeeds_and_allows_full_cleanup(
    spark, tmp_path, earlier, step
):
    for _ in range(earlier):
        publish_sheet(spark, tmp_path, "old")
    assert crash_before_step(lambda: publish_sheet(spark, tmp_path, "stopped"), step)
    publish_sheet(spark, tmp_path, "new")
    assert retire_old_outputs(spark, tmp_path, idle=True).left == []
    assert (
        read_csv_cells(tmp_path)
        == read_csv_cells(tmp_path / "sheet")
        == ["new"] * N_ROWS
    )


def test_non_atomic_renames_tolerate_crashes_during_publish_and_recovery(
    spark, tmp_path
):
    def recover():
        finish_publishing(open_store(spark, tmp_path))

    publish_sheet(spark, tmp_path, "first")
    for step in count(1):
        if not crash_before_step(
            lambda: publish_sheet(spark, tmp_path, step), step, file_by_file
        ):
            break
        while crash_before_step(recover, 1, file_by_file) and crash_before_step(
            recover, N_ROWS + 2, file_by_file
        ):
            pass
        assert read_csv_cells(tmp_path / "sheet") == [str(step)] * N_ROWS
    assert step == 1 + 2 * (2 * N_ROWS + 1)


def test_failed_write_preserves_previous_sheet(spark, tmp_path):
    publish_sheet(spark, tmp_path, "old")
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('made up')) AS cell"
    )
    with pytest.raises(Exception, match="made up"):
        write_sheet(failing_df, "id", tmp_path)
    assert collect_sorted(read_sheet(spark, tmp_path), "cell") == [("old",)] * N_ROWS


def test_pending_sheet_is_not_listed_as_superseded(spark, tmp_path, capsys):
    export_dir = tmp_path / "export"
    publish_sheet(spark, export_dir, "old")
    assert crash_before_step(lambda: publish_sheet(spark, export_dir, "new"), 1)
    assert find_pending_folder(open_store(spark, export_dir))
    assert find_superseded_outputs(spark, tmp_path, idle=True) == []

    assert main(["recover", str(tmp_path)]) == main(["recover", str(tmp_path)]) == 0
    assert capsys.readouterr().out == f"file:{export_dir}\n"
    assert crash_before_step(lambda: publish_sheet(spark, export_dir, "newer"), 2)
    assert len(retire_old_outputs(spark, tmp_path).removed) == 2
    assert (
        read_csv_cells(tmp_path)
        == read_csv_cells(export_dir / "sheet")
        == ["newer"] * N_ROWS
    )


@pytest.mark.parametrize("overtaken_at", [1, 2])
def test_writer_preserves_new_sheet_when_concurrent_reader_finishes_publishing(
    spark, tmp_path, monkeypatch, overtaken_at
):
    publish_sheet(spark, tmp_path, "old")
    step_counter = count()
    original_rename = Folder.rename

    def rename_with_concurrent_recovery(folder, name, new_name):
        if next(step_counter) == overtaken_at:
            finish_publishing(open_store(spark, tmp_path))
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_with_concurrent_recovery)
    publish_sheet(spark, tmp_path, "new")
    assert read_csv_cells(tmp_path / "sheet") == ["new"] * N_ROWS


def test_stale_snapshot_does_not_restore_old_sheet(spark, tmp_path):
    publish_sheet(spark, tmp_path, "old")
    stale_snapshot = open_store(spark, tmp_path)
    publish_sheet(spark, tmp_path, "new")
    finish_publishing(stale_snapshot)
    assert read_csv_cells(tmp_path / "sheet") == ["new"] * N_ROWS


def test_read_rejects_sheet_with_missing_file(spark, tmp_path):
    publish_sheet(spark, tmp_path, "old")
    next((tmp_path / "sheet").glob("*.csv")).unlink()
    with pytest.raises(UncommittedTableError, match="other files"):
        read_sheet(spark, tmp_path)
