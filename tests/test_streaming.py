"""Micro-batch tests for streaming jobs: late data, duplicates and crash recovery."""

from collections import Counter
from functools import partial

import pytest

from gleanery.analytics.quality import validate_catalog
from gleanery.plans.catalog import read_catalog
from gleanery.sources.store import Snapshot, open_store
from gleanery.sources.tables import read_stream
from gleanery.streaming import monitors, pairing, records
from gleanery.streaming.catalog import PROJECT_HITS, ingest_into_catalog
from gleanery.streaming.replay import run_available_now
from gleanery.streaming.sink import CHECKPOINT_FOLDER
from tests.builders import (
    at,
    collect_tables,
    make_listing,
    make_search_page,
    make_record,
    reply,
    collect_sorted,
    scanned_paths,
    write_tables,
)


class StreamFeeder:
    """Feeds batches of rows to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder, table, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.inbox = folder / "inbox"
        self.output = folder / "output"
        self.batches = 0

    def deliver(self, *rows):
        write_tables(self.inbox / str(self.batches), {self.table: rows})
        self.batches += 1
        return self.run()

    def run(self):
        stream_df = read_stream(self.spark, f"{self.inbox}/*", self.table)
        run_available_now(self.job(stream_df, folder=str(self.output)))
        return open_store(self.spark, self.output)

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between the store and checkpoint commits."""
        for commit_file in (self.output / CHECKPOINT_FOLDER / "commits").glob(
            f"*{self.batches - 1}*"
        ):
            commit_file.unlink()
        return self.run()


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamFeeder, spark, tmp_path)


@pytest.mark.parametrize("expect_floods", [False, True])
def test_registry_deduplicates_and_keeps_latest_record(feed, expect_floods):
    stream = feed(
        "staged_records", partial(records.track_datasets, expect_floods=expect_floods)
    )
    latest_record = make_record(5, project_url="a", title="new", license=None)
    stream.deliver(latest_record, latest_record)
    stream.deliver(
        latest_record,
        make_record(1, project_url="a", title="old", license="x", query_string="q"),
    )
    stream.repeat_last_batch()
    snapshot = stream.deliver(
        latest_record, make_record(3, project_url="a"), make_record(4, project_url="")
    )
    assert collect_sorted(snapshot.read(records.DATASET_REGISTRY)) == [
        ("a", at(1), "q", at(5), 5, "new", None, 3)
    ]
    assert snapshot.version == 3

    state_reader = stream.spark.read.format("statestore").option("operatorId", 1)
    assert collect_sorted(
        state_reader.load(str(stream.output / CHECKPOINT_FOLDER)), "key.record_id"
    ) == [(1,), (3,), (5,)]


def test_single_run_processes_backlog_in_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gleanery.sources.store.MAX_FOLDERS", 2)
    for response_id, status in enumerate([200, 429, None, 200]):
        replies = [reply(response_id, "{}", status=status)]
        write_tables(tmp_path / "inbox" / str(response_id), {"api_responses": replies})
    backlog_df = read_stream(
        spark, f"{tmp_path}/inbox/*", "api_responses", batch_bytes=1
    )
    run_available_now(monitors.track_source_health(backlog_df, f"{tmp_path}/output"))
    snapshot = open_store(spark, tmp_path / "output")
    assert snapshot.version == 4
    assert collect_sorted(snapshot.read(monitors.SOURCE_HEALTH)) == [
        ("zenodo", at(0), 4, 2, 1, 1, 0, 0, 0)
    ]


def test_class_counts_are_current_after_each_batch(feed, scheme):
    stream = feed("staged_records", partial(records.track_class_counts, scheme=scheme))
    columns = ("n_projects", "n_fallback", "last_fetched_at")
    first_snapshot = stream.deliver(make_record(9, files=["a.pdf"]))
    assert collect_sorted(first_snapshot.read(records.CLASS_COUNTS), *columns) == [
        (1, 1, at(9))
    ]
    second_snapshot = stream.deliver(
        make_record(9, files=["a.pdf"]), make_record(2, title="NVivo", files=["b.csv"])
    )
    assert collect_sorted(second_snapshot.read(records.CLASS_COUNTS), *columns) == [
        (2, 1, at(9))
    ]


def test_late_reply_merges_two_harvest_runs(feed):
    def collect_harvest_runs(snapshot):
        runs_df = monitors.sessionize_harvest_runs(
            snapshot.read(monitors.SOURCE_ACTIVITY)
        )
        return collect_sorted(
            runs_df, "started_at", "ended_at", "n_replies", "n_failed"
        )

    stream = feed("api_responses", monitors.track_source_activity)
    assert (
        len(
            collect_harvest_runs(
                stream.deliver(reply(0, "{}"), reply(60, "{}"), reply(99999, "{}"))
            )
        )
        == 3
    )
    assert collect_harvest_runs(stream.deliver(reply(30, None))) == [
        (at(0), at(60), 3, 1),
        (at(99999), at(99999), 1, 0),
    ]


def test_hit_matches_earliest_listing_within_join_window(feed, plan):
    def collect_matches(snapshot):
        return dict(
            collect_sorted(
                snapshot.read(pairing.PAIRS_TABLE), "lookup_key", "listing_id"
            )
        )

    stream = feed("api_responses", partial(pairing.pair_listings, plan=plan))
    search_page = make_search_page(5, "ada", {"global_id": "a"}, {"global_id": "b"}, {})
    unmatched_listings = [
        make_listing(4, "b"),
        make_listing(16, "b", fetched_at=at(15.0000001)),
        make_listing(7, None),
    ]
    assert (
        collect_matches(stream.deliver(make_listing(15, "a"), *unmatched_listings))
        == {}
    )
    assert collect_matches(stream.deliver(search_page)) == {
        "a": 15,
        "b": None,
        None: None,
    }
    assert (
        collect_matches(stream.deliver(make_listing(99, "a", fetched_at=at(5))))["a"]
        == 99
    )


def test_late_listings_update_stored_projects(feed, plan, scheme):
    def collect_projects_and_files(snapshot):
        projects = collect_sorted(
            snapshot.read("projects"), "title", "type", "primary_class"
        )
        files = collect_sorted(snapshot.read("project_files"), "file_name")
        return [
            (title, project_type, label[12:14])
            for title, project_type, label in projects
        ], files

    stream = feed(
        "api_responses", partial(ingest_into_catalog, plan=plan, scheme=scheme)
    )
    hits = [
        {"name": "Plain", "global_id": "a"},
        {"name": "School", "global_id": "a"},
        7,
    ]
    assert collect_projects_and_files(
        stream.deliver(make_search_page(1, "ada", *hits), reply(2, None, status=429))
    ) == (
        [("Plain", "OTHER_PROJECT", "82"), ("School", "OTHER_PROJECT", "85")],
        [("dataset.zip",)] * 2,
    )
    updated_snapshot = stream.deliver(make_listing(9, "a", "x.qdpx"))
    expected = [("Plain", "QDA_PROJECT", "72"), ("School", "QDA_PROJECT", "85")]
    assert collect_projects_and_files(updated_snapshot) == (expected, [("x.qdpx",)] * 2)
    assert stream.repeat_last_batch().version == updated_snapshot.version

    final_snapshot = stream.deliver(
        make_listing(8, "a", "older.pdf"), make_search_page(3, "ada", hits[1])
    )
    assert collect_projects_and_files(final_snapshot) == (
        expected + expected[1:],
        [("x.qdpx",)] * 3,
    )
    tables = collect_tables(final_snapshot)
    assert len(tables["failed_replies"]) == len(tables["rejected_hits"]) == 1
    for name in read_catalog(final_snapshot):
        assert len({row[0] for row in tables[name]}) == len(tables[name])
    assert (
        collect_sorted(validate_catalog(read_catalog(final_snapshot), scheme.divisions))
        == []
    )


def test_batch_with_invalid_and_duplicate_rows_scans_history_once(
    spark, feed, plan, scheme
):
    stream = feed(
        "api_responses", partial(ingest_into_catalog, plan=plan, scheme=scheme)
    )
    stream.deliver(
        make_search_page(
            1, "ada", {"name": "Early", "global_id": "a"}, {"name": "No key"}
        ),
        make_listing(2, "b", "b.pdf"),
        make_listing(3, None, "nobody.pdf"),
    )
    with scanned_paths(spark) as paths:
        snapshot = stream.deliver(
            make_search_page(
                4, "ada", {"name": "Late", "global_id": "b"}, {"name": "No key"}, 7
            ),
            *[make_listing(5, "a", "a.qdpx")] * 2,
            make_listing(6, "b", "failed.pdf", status=500),
            make_listing(7, None, "nobody.pdf"),
        )
    titles_df = snapshot.read("projects").selectExpr("id AS project_id", "title")
    files_df = snapshot.read("project_files").join(titles_df, "project_id")
    assert collect_sorted(files_df, "title", "file_name") == [
        ("Early", "a.qdpx"),
        ("Late", "b.pdf"),
        *[("No key", "dataset.zip")] * 2,
    ]
    assert sum(f"/{PROJECT_HITS}/" in path for path in paths) == 1
    # The classified entries table is scanned most often because it feeds six output tables.
    assert max(Counter(paths).values()) <= 10


@pytest.fixture
def rows_read(monkeypatch):
    """Track the total row count of the input files for each table's most recent read."""
    row_counts, original_read = {}, Snapshot.read

    def counting_read(snapshot, name, near=None):
        df = original_read(snapshot, name, near)
        row_counts[name] = (
            snapshot.spark.read.schema("id long").parquet(*df.inputFiles()).count()
        )
        return df

    monkeypatch.setattr(Snapshot, "read", counting_read)
    return row_counts


def test_pairing_reads_only_date_partitions_of_current_batch(feed, plan, rows_read):
    stream = feed("api_responses", partial(pairing.pair_listings, plan=plan))
    stream.deliver(
        *(
            make_search_page(day * 24 * 60, "ada", {"global_id": "a"})
            for day in range(10)
        )
    )
    snapshot = stream.deliver(make_listing(3, "a"))
    assert rows_read == {"hits_and_listings": 1}
    assert collect_sorted(
        snapshot.read(pairing.PAIRS_TABLE).dropna(), "response_id", "listing_id"
    ) == [(0, 3)]


def test_late_listing_reads_only_partitions_of_its_dataset(
    feed, plan, scheme, rows_read, monkeypatch
):
    monkeypatch.setattr("gleanery.streaming.catalog._PROJECTS_PER_PART", 10)
    stream = feed(
        "api_responses", partial(ingest_into_catalog, plan=plan, scheme=scheme)
    )
    hits = [{"global_id": str(n)} for n in range(80)]
    stream.deliver(
        make_search_page(100, "ada", *hits),
        *(make_listing(n, str(n), "a.pdf") for n in range(80)),
    )
    snapshot = stream.deliver(make_listing(200, "42", "a.qdpx"))
    assert rows_read.keys() == {"listings", "project_hits", "projects"}
    assert all(0 < count <= 10 for count in rows_read.values())
    assert collect_sorted(
        snapshot.read("projects").filter("type = 'QDA_PROJECT'"), "doi"
    ) == [("42",)]
