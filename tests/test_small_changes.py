"""With default settings, small updates to a large catalog have low read and write amplification."""

from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gleanery.plans import maintenance
from gleanery.plans.catalog import copy_catalog
from gleanery.schemas import CATALOG_SCHEMAS
from gleanery.session import temporary_settings
from gleanery.sources import store
from gleanery.sources.tables import create_literal_table
from gleanery.streaming.catalog import PROJECT_HITS, ingest_into_catalog
from tests.builders import (
    at,
    make_child_rows,
    make_listing,
    make_search_page,
    project,
    make_record,
    collect_sorted,
    table,
    write_tables,
)
from tests.test_streaming import StreamFeeder

N_PROJECTS = 3000
N_EARLIER_DATASETS = 1_000_000


@pytest.fixture
def tables(tmp_path):
    child_values = [(n // 2, "old") for n in range(2 * N_PROJECTS)]
    rows_by_table = {
        "projects": map(project, range(N_PROJECTS)),
        "project_files": make_child_rows("file_name", child_values),
        "project_licenses": make_child_rows("license", child_values[::2]),
        "project_keywords": make_child_rows("keyword", child_values),
        "person_roles": make_child_rows("name", child_values),
    }
    return write_tables(tmp_path / "tables", rows_by_table)


@pytest.fixture
def upsert(spark, scheme):
    def upsert_project(snapshot, project_id, minute, **fields):
        record = make_record(project_id, fetched_at=at(minute), **fields)
        return maintenance.upsert_catalog(
            snapshot, table(spark, "staged_records", [record]), scheme
        )

    return upsert_project


def get_project_file_names(snapshot, project_id):
    files_df = snapshot.read("project_files").filter(F.col("project_id") == project_id)
    return [name for (name,) in collect_sorted(files_df, "file_name")]


def test_single_project_upsert_writes_only_its_rows(spark, tables, tmp_path, upsert):
    snapshot = upsert(
        copy_catalog(spark, tables, tmp_path / "catalog"), 7, 1, files=["new"]
    )
    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "catalog").rglob("*.parquet")
    ]
    # One project, one file, one license, one log entry, and a tombstone per child table.
    assert sum(metadata.num_rows for metadata in file_metadata) == 8
    extra_row_counts = [
        snapshot.read(name).count() - N_PROJECTS for name in CATALOG_SCHEMAS
    ]
    assert extra_row_counts == [0, N_PROJECTS - 1, 0, N_PROJECTS - 2, N_PROJECTS - 2]
    assert (
        get_project_file_names(snapshot, 7),
        get_project_file_names(snapshot, 8),
    ) == (["new"], ["old", "old"])


def test_deleted_child_rows_stay_deleted_after_compaction_and_copy(
    spark, tables, tmp_path, upsert, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    snapshot = upsert(copy_catalog(spark, tables, tmp_path / "catalog"), 7, 1)
    snapshot = upsert(snapshot, 8, 1, files=["first"])
    assert len(snapshot.paths("project_files")) == 2
    assert (
        get_project_file_names(snapshot, 7),
        get_project_file_names(snapshot, 8),
    ) == ([], ["first"])

    copy = upsert(
        copy_catalog(spark, snapshot.folder, tmp_path / "copy"), 8, 2, files=["second"]
    )
    assert (get_project_file_names(copy, 7), get_project_file_names(copy, 8)) == (
        [],
        ["second"],
    )
    assert get_project_file_names(snapshot, 8) == ["first"]


def test_upsert_preserves_partition_columns_of_linked_table(spark, tmp_path):
    df = spark.range(3).selectExpr("id % 2 AS side", "id AS key")
    df.write.partitionBy("side").parquet(f"{tmp_path}/given")
    linked_table = store.link_external_table(spark, tmp_path / "given", df.schema)
    first_snapshot = store.open_store(spark, tmp_path / "store").commit(
        replace={"a": linked_table}
    )
    changes = store.with_tombstones(
        df.filter("key = 0").withColumn("side", F.expr("5L")), df.limit(2)
    )
    second_snapshot = first_snapshot.commit(append={"a": changes}, keys={"a": ["key"]})
    assert collect_sorted(second_snapshot.read("a")) == [(0, 2), (5, 0)]


@contextmanager
def scanned(spark):
    """Yield a dict populated on exit with total `bytes` read and the max `rows` read by a stage."""
    sc, metrics = spark.sparkContext, {}

    def get_stage_ids() -> set[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        latest_job_id = sc._jsc.sc().statusStore().jobsList(None).head().jobId()
        return set(
            range(max(sc.statusTracker().getJobInfo(latest_job_id).stageIds) + 1)
        )

    previous_stage_ids = get_stage_ids()
    # Vectored reads run in separate threads, so task input metrics would miss their bytes.
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield metrics
    tracked_stage_ids = filter(
        sc.statusTracker().getStageInfo, get_stage_ids() - previous_stage_ids
    )
    stages = [*map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_stage_ids)]
    metrics["rows"] = max(stage.inputRecords() for stage in stages)
    metrics["bytes"] = sum(stage.inputBytes() for stage in stages)


def test_thousand_dataset_batch_scans_small_fraction_of_history(
    spark, tmp_path, plan, scheme
):
    job = partial(ingest_into_catalog, plan=plan, scheme=scheme)
    stream = StreamFeeder(spark, tmp_path, "api_responses", job)
    keys = [f"dataset-{n}" for n in range(1000)]
    hits = [{"global_id": key} for key in keys]
    first_snapshot = stream.deliver(
        *(make_search_page(n, "ada", *hits[n : n + 20]) for n in range(0, 1000, 20)),
        *(make_listing(n, key, "a.pdf") for n, key in enumerate(keys, start=1000)),
    )

    id_col = F.col("number")
    key_columns = {
        "id": id_col,
        "project_id": id_col,
        "lookup_key": F.md5(id_col.cast("string")),
    }
    history = {}
    for name in ("listings", PROJECT_HITS, "projects"):
        template_df = first_snapshot.read(name).limit(1)
        ids_df = spark.range(10_000, 10_000 + N_EARLIER_DATASETS, 1, 4).toDF("number")
        history[name] = (
            ids_df.join(template_df)
            .withColumns(key_columns)
            .select(*template_df.columns)
        )
    backfilled_snapshot = first_snapshot.commit(
        append=history,
        layouts={name: first_snapshot.tables[name].layout for name in history},
        locators={name: first_snapshot.tables[name].locator for name in history},
    )

    with scanned(spark) as metrics:
        final_snapshot = stream.deliver(
            *(make_listing(n, key, "b.qdpx") for n, key in enumerate(keys, 2000))
        )
    assert metrics["rows"] < N_EARLIER_DATASETS / 8
    assert final_snapshot.read("projects").filter(
        "type = 'QDA_PROJECT'"
    ).count() == len(keys)
    assert collect_sorted(final_snapshot.read("project_files"), "file_name") == [
        ("b.qdpx",)
    ] * len(keys)

    # The file system reads ahead 64 KB per seek, so skipping saves bytes only between distant pages.
    datasets = [("ada", key) for key in keys[:10]]
    lookup_keys_df = create_literal_table(
        spark, datasets, "source string, lookup_key string"
    )
    with scanned(spark) as metrics:
        assert (
            len(final_snapshot.read("listings", near=lookup_keys_df).collect())
            == 2 * 10
        )
    stored_bytes = sum(
        file.stat().st_size for file in stream.output.glob("listings/**/*.parquet")
    )
    assert metrics["bytes"] < stored_bytes / 8
