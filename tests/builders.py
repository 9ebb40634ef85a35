"""Helpers that build small input tables. All rows are synthetic test data."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.schemas import TABLE_SCHEMAS
from gleanery.sources.tables import table_path

# Start of the one-hour DST gap in Europe/Berlin, the test session's time zone.
START_TIME = datetime(2025, 3, 30, 2, 0)

# Force the plans used for large tables: no automatic broadcast joins or partition coalescing.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def reply(response_id: int, body, source: str = "zenodo", **fields) -> dict:
    """Build a search response row. The body is serialized as JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "source": source,
        "kind": "search",
        "query_string": "refi-qda",
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "fetched_at": at(response_id),
        **fields,
    }


def make_search_page(response_id: int, source: str, *hits, **fields) -> dict:
    """Build a search results page in the API format of one of the default sources."""
    body = {"zenodo": {"hits": {"hits": hits}}, "github": {"items": hits}}
    return reply(
        response_id, body.get(source, {"data": {"items": hits}}), source, **fields
    )


def make_listing(
    response_id: int, lookup_key: str, *file_names: str, source: str = "ada", **fields
) -> dict:
    """Build a file listing response in the Dataverse format."""
    files = [{"dataFile": {"filename": name}} for name in file_names]
    body = {"data": {"latestVersion": {"files": files}}}
    request = {"kind": "files", "query_string": None, "lookup_key": lookup_key}
    return reply(response_id, body, source, **request, **fields)


def make_record(record_id: int, **fields) -> dict:
    return {
        "record_id": record_id,
        "source": "zenodo",
        "repository_id": 1,
        "repository_url": "https://repository.example/",
        "query_string": "qdpx",
        "fetched_at": at(record_id),
        "title": f"Title {record_id}",
        "project_url": f"https://repository.example/{record_id}",
        **fields,
    }


def project(project_id: int, **fields) -> dict:
    return {
        **dict.fromkeys(TABLE_SCHEMAS["projects"].names, ""),
        "id": project_id,
        "repository_id": 1,
        "project_url": f"https://repository.example/{project_id}",
        "type": "OTHER_PROJECT",
        "secondary_class": None,
        "download_date": START_TIME,
        "download_repository_folder": "zenodo",
        **fields,
    }


def make_child_rows(column: str, pairs: Iterable[tuple[int, str]]) -> list[dict]:
    """Build rows for any child table from (project id, column value) pairs."""
    defaults = {
        "class": "",
        "file_name": "",
        "file_type": "",
        "status": "",
        "role": "AUTHOR",
    }
    return [
        {**defaults, "id": row_id, "project_id": project_id, column: value}
        for row_id, (project_id, value) in enumerate(pairs, start=1)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), table_path(folder, name))
    return str(folder)


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Execute DuckDB SQL over a folder of tables."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(folder, name)).create_view(name)
    return connection.execute(sql)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted plain tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(selected_df.collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, (list, tuple)):
            return (True, [sort_key(item) for item in value])
        return (value is not None, value)

    return sorted(map(tuple, rows), key=sort_key)


def collect_tables(snapshot) -> dict[str, list[tuple]]:
    """Collect the sorted rows of every table in a store snapshot."""
    return {name: collect_sorted(snapshot.read(name)) for name in snapshot.tables}


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the size of each new shuffle file."""
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    local_dirs = block_manager.diskBlockManager().localDirs()

    def get_shuffle_file_sizes() -> dict[Path, int]:
        size_by_path = {}
        for local_dir in local_dirs:
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data"):
                with suppress(FileNotFoundError):
                    size_by_path[path] = path.stat().st_size
        return size_by_path

    existing_files = get_shuffle_file_sizes()
    sizes = []
    yield sizes
    sizes += [
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    ]


@contextmanager
def scanned_paths(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the first path of each file scan in the executed plans."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    existing_ids, paths = get_execution_ids(), []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield paths
    for execution_id in get_execution_ids() - existing_ids:
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            paths += re.findall(r"Location: [^\[]*\[([^,\]]+)", node.desc())


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
