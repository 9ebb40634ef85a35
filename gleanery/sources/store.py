"""A versioned store of Parquet tables with atomic multi-table commits.

Spark commits each write independently, so a job that fails between two tables would leave projects
without their child rows. Here every write goes to a new folder, and a small versioned manifest,
published last, lists the folders that make up each table:

    store/_manifests/0000000002.json
    store/projects/0000000001-6f1c.../part-....parquet

Readers only see the data listed in the latest manifest. A commit never modifies or deletes files,
so readers of an older snapshot are unaffected; `Snapshot.unused_folders` lists the folders that can
be cleaned up.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from dataclasses import replace as changed
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from gleanery.operators.joins import salted_lookup, union_by_name
from gleanery.schemas import SchemaMismatchError
from gleanery.sources.filesystem import Folder, release_output_ownership, own_output

# Recent folders are compacted once a table has more than this many, e.g. from a long-running stream.
MAX_FOLDERS = 256

# A `near` read with at most this many locator values reads only the pages that contain them.
MAX_SOUGHT_VALUES = 4096

_ROWS_PER_PAGE = 100
_MAX_IN_LIST_SIZE = 128
# For IN lists longer than this threshold, Parquet filters only on the minimum and maximum value.
PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_IN_LIST_SIZE)
}
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": _ROWS_PER_PAGE,
    "parquet.enable.dictionary": False,
}

_MANIFESTS_FOLDER = "_manifests"
_VERSION = "_version"
_CLEARED = "_cleared"
_LOCATOR = "_locator"
_INTERNAL_FIELDS = (
    StructField(_VERSION, LongType()),
    StructField(_CLEARED, BooleanType()),
    StructField(_LOCATOR, LongType()),
)
_PART = "part"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-[0-9a-f]{32}")


class UncommittedTableError(LookupError):
    """The store has no committed version of the requested table."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this snapshot was opened."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata describing where and how a table is stored.

    `folders` are relative to the store, or full URIs for external files. If `key` is set, rows in a
    later folder replace all earlier rows with the same key. `layout` is a low-cardinality integer
    SQL expression that each folder is partitioned by. `locator` is a bigint SQL expression that
    files are sorted by, using small pages to allow page skipping. Rows with the same key must have
    the same layout and locator values.
    """

    schema: dict
    folders: Sequence[str]
    key: Sequence[str] = ()
    layout: str | None = None
    locator: str | None = None

    def struct(self) -> StructType:
        """Return the stored schema as a `StructType`."""
        return StructType.fromJson(self.schema)

    def followed_by(self, appended: StoredTable) -> StoredTable:
        """Return this table with another table's folders appended. The schemas must match."""
        expected = self.struct().simpleString()
        actual = appended.struct().simpleString()
        if actual != expected:
            raise SchemaMismatchError(
                f"rows of {actual} can't be added to a table of {expected}"
            )
        folders = [*self.folders, *appended.folders]
        layout = self.layout if self.layout == appended.layout else None
        locator = self.locator if self.locator == appended.locator else None
        return StoredTable(
            self.schema, folders, appended.key or self.key, layout, locator
        )


Tables = Mapping[str, DataFrame | StoredTable]


def open_store(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest committed snapshot, or an empty one at version 0 if there is none."""
    root = Folder(spark, folder).path
    manifest_folder = Folder(spark, f"{root}/{_MANIFESTS_FOLDER}")
    manifest_names = [
        name for name in manifest_folder.names() if name.endswith(".json")
    ]
    if not manifest_names:
        return Snapshot(spark, root)
    manifest = json.loads(manifest_folder.read_text(manifest_names[-1]))
    tables = {name: StoredTable(**table) for name, table in manifest["tables"].items()}
    return Snapshot(spark, root, manifest["version"], tables, manifest["notes"])


def link_external_table(
    spark: SparkSession, path: str, schema: StructType
) -> StoredTable:
    """Reference existing Parquet files as a table. Stores never modify files, so no copy is needed."""
    return StoredTable(schema.jsonValue(), [Folder(spark, path).path])


def with_tombstones(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add tombstones so an upsert removes the existing rows for `keys`, even without replacements."""
    return union_by_name(df, keys.withColumn(_CLEARED, F.lit(True)))


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of a store. `notes` holds small metadata committed with the tables."""

    spark: SparkSession
    folder: str
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        """Return the full paths of a table's folders, oldest first."""
        if name not in self.tables:
            raise UncommittedTableError(f"{self.folder} holds no finished table {name}")
        return [
            folder if ":/" in folder else f"{self.folder}/{folder}"
            for folder in self.tables[name].folders
        ]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows with its stored schema.

        If `near` is given, the read is pruned to the partitions its rows belong to. If it has few
        distinct locator values, only rows with those values are read.
        """
        df = self._current(name, near)
        return df.filter(F.isnull(_CLEARED)).select(*self.tables[name].struct().names)

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `like` if it doesn't exist."""
        return self.read(name) if name in self.tables else like.limit(0)

    def linked(self, name: str) -> StoredTable:
        """Return a table reference that another store can commit without copying the data."""
        for path in self.paths(name):
            release_output_ownership(path)
        return changed(self.tables[name], folders=self.paths(name))

    def new_folder(self, name: str) -> str:
        """Return a unique path, relative to the store, for a table's next write."""
        return f"{name}/{self.version + 1:010d}-{uuid.uuid4().hex}"

    def write(
        self,
        tables: Tables,
        keys: Mapping[str, Sequence[str]] | None = None,
        layouts: Mapping[str, str | None] | None = None,
        locators: Mapping[str, str | None] | None = None,
    ) -> dict[str, StoredTable]:
        """Write tables in parallel. Readers don't see them until they are passed to `commit`."""
        Folder(self.spark, self.folder).create()

        def write_table(name: str) -> StoredTable:
            data = tables[name]
            key = tuple((keys or {}).get(name, ()))
            if isinstance(data, StoredTable):
                return data
            layout = (layouts or {}).get(name)
            locator = (locators or {}).get(name)
            schema = data.drop(_CLEARED).schema.jsonValue()
            table = StoredTable(schema, [self.new_folder(name)], key, layout, locator)
            partition_cols = [_PART] if layout else []
            if key:
                data = data.withColumn(_VERSION, F.lit(self.version + 1).cast("long"))
            if layout:
                data = data.withColumn(_PART, F.expr(layout)).hint("rebalance", _PART)
            if locator:
                data = data.withColumn(_LOCATOR, F.expr(locator))
                data = data.sortWithinPartitions(*partition_cols, _LOCATOR)
            with own_output(self.spark, f"{self.folder}/{table.folders[0]}") as path:
                writer = (
                    data.write.options(**_SMALL_PAGE_OPTIONS) if locator else data.write
                )
                writer.parquet(path, partitionBy=partition_cols or None)
            return table

        with ThreadPoolExecutor(max(len(tables), 1)) as pool:
            inheritable = inheritable_thread_target(self.spark)
            futures = {
                name: pool.submit(inheritable(write_table), name) for name in tables
            }
        return {name: future.result() for name, future in futures.items()}

    def commit(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        keys: Mapping[str, Sequence[str]] | None = None,
        layouts: Mapping[str, str] | None = None,
        locators: Mapping[str, str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Atomically replace some tables and append to others, leaving the rest unchanged.

        Appending to a table listed in `keys` upserts on those columns. Only the given rows are
        written, regardless of the table's size.
        """
        replace, append = replace or {}, append or {}
        tables = {
            **self.tables,
            **self.write({**replace, **append}, keys, layouts, locators),
        }
        for name in append.keys() & self.tables.keys():
            tables[name] = self._tidied(
                name, self.tables[name].followed_by(tables[name])
            )
        return self._publish(tables, {**self.notes, **(notes or {})})

    def preview(self, staged_tables: Mapping[str, StoredTable]) -> Snapshot:
        """Return this snapshot overlaid with staged tables, so they can be read before a commit."""
        tables = {**self.tables, **staged_tables}
        return Snapshot(self.spark, self.folder, self.version, tables, self.notes)

    def emptied(self) -> Snapshot:
        """Return this snapshot without tables or notes. Committing to it overwrites the store."""
        return Snapshot(self.spark, self.folder, self.version)

    def ahead_of(self, other: Snapshot) -> Snapshot:
        """Return this snapshot, versioned so that its upserts supersede those in `other`."""
        return changed(self, version=max(self.version, other.version))

    def unused_folders(self, idle: bool = False) -> list[str]:
        """List folders this snapshot doesn't reference: replaced, dropped or partially written.

        Folders that a running job may still commit are excluded, unless `idle` indicates that no
        job is writing to the store.
        """
        used_paths = {path for name in self.tables for path in self.paths(name)}
        max_version = self.version + 1 if idle else self.version
        written_paths = [
            f"{self.folder}/{name}/{entry}"
            for name in Folder(self.spark, self.folder).names()
            for entry in Folder(self.spark, f"{self.folder}/{name}").names()
            if 0 < _parse_folder_version(entry) <= max_version
        ]
        return [path for path in written_paths if path not in used_paths]

    def _current(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Return the rows not superseded by an upsert, including tombstones."""
        paths, table = self.paths(name), self.tables[name]
        delta_paths = paths[1:]
        locator_filter = F.lit(True)
        if near is not None:
            partitions, locator_filter = self._locate(name, near)
            if table.layout:
                delta_paths = self._part_paths(delta_paths, partitions)
                paths = self._part_paths(paths[:1], partitions) + delta_paths
        df = self._scan(table, paths).filter(locator_filter)
        if not (table.key and delta_paths):
            return df
        changes = self._scan(table, delta_paths).filter(locator_filter)
        latest_versions = changes.groupBy(*table.key).agg(
            F.max(_VERSION).alias("_newest")
        )
        joined = salted_lookup(df, latest_versions, table.key, "left", df.columns[:1])
        return joined.filter(
            F.isnull("_newest") | (F.col(_VERSION) == F.col("_newest"))
        )

    def _locate(self, name: str, near: DataFrame) -> tuple[set[int], Column]:
        """Return the partitions to read for `near`, and a locator filter if it has few values.

        This takes one pass over `near`, unless it has more than `MAX_SOUGHT_VALUES` distinct values
        and those collected don't cover every stored partition.
        """
        table = self.tables[name]
        layout = table.layout or "0"
        if table.locator:
            locations = (
                near.selectExpr(layout, table.locator)
                .distinct()
                .take(MAX_SOUGHT_VALUES + 1)
            )
            partitions = {partition for partition, _ in locations}
            if len(locations) <= MAX_SOUGHT_VALUES:
                return partitions, _build_locator_filter(
                    sorted({value for _, value in locations})
                )
            if self._part_names(name) <= {
                f"{_PART}={partition}" for partition in partitions
            }:
                return partitions, F.lit(True)
        partition_rows = (
            near.selectExpr(layout).distinct().collect() if table.layout else []
        )
        return {partition for (partition,) in partition_rows}, F.lit(True)

    def _scan(self, table: StoredTable, paths: Sequence[str]) -> DataFrame:
        """Scan paths, using partition discovery only for external tables, whose columns may need it."""
        internal_fields = _INTERNAL_FIELDS if table.key or table.locator else ()
        schema = StructType([*table.struct(), *internal_fields])
        external_paths = [
            path
            for path in paths
            if path in table.folders and not _parse_folder_version(path)
        ]
        managed_paths = [path for path in paths if path not in external_paths]
        scans = [
            self.spark.read.schema(schema).parquet(path) for path in external_paths
        ]
        if managed_paths or not external_paths:
            scans.append(
                self.spark.read.schema(schema).parquet(
                    *managed_paths, recursiveFileLookup=True
                )
            )
        df = union_by_name(*(scan.select(*schema.names) for scan in scans))
        return (
            df
            if internal_fields
            else df.withColumn(_CLEARED, F.lit(None).cast("boolean"))
        )

    def _part_names(self, name: str) -> set[str]:
        entries = (
            entry
            for path in self.paths(name)
            for entry in Folder(self.spark, path).names()
        )
        return {entry for entry in entries if entry.startswith(f"{_PART}=")}

    def _part_paths(
        self, folders: Sequence[str], partitions: Collection[int]
    ) -> list[str]:
        partition_names = {f"{_PART}={partition}" for partition in partitions}
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in Folder(self.spark, folder).names()
            if name in partition_names
        ]

    def _tidied(self, name: str, table: StoredTable) -> StoredTable:
        """Compact a table's recent folders if it has more than `MAX_FOLDERS`.

        Compaction starts at the oldest folder with no more commits than all later ones combined, so
        each row is rewritten a logarithmic number of times. The first folder, which may hold a whole
        catalog, is never rewritten.
        """
        if len(table.folders) <= MAX_FOLDERS:
            return table
        versions = [_parse_folder_version(folder) for folder in table.folders]
        indices = range(1, len(versions) - 1)
        candidates = (
            i
            for i in indices
            if versions[i] - versions[i - 1] <= versions[-1] - versions[i]
        )
        start = next(candidates, indices[-1])
        recent_df = self.preview(
            {name: changed(table, folders=table.folders[start:])}
        )._current(name)
        df = recent_df.select(*table.struct().names, _CLEARED)
        write_args = (
            {name: value} for value in (df, table.key, table.layout, table.locator)
        )
        compacted = self.write(*write_args)[name]
        return changed(table, folders=[*table.folders[:start], *compacted.folders])

    def _publish(
        self, tables: Mapping[str, StoredTable], notes: Mapping[str, Any]
    ) -> Snapshot:
        version = self.version + 1
        table_metadata = {name: asdict(table) for name, table in tables.items()}
        manifest = json.dumps(
            {"version": version, "tables": table_metadata, "notes": notes}
        )
        manifest_folder = Folder(self.spark, f"{self.folder}/{_MANIFESTS_FOLDER}")
        try:
            manifest_folder.publish_text(f"{version:010d}.json", manifest)
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.folder} already has a version {version}"
            ) from exc
        return Snapshot(self.spark, self.folder, version, tables, notes)


def _build_locator_filter(values: Sequence[int]) -> Column:
    """Build a balanced OR tree of short IN lists that Parquet can check against page statistics."""
    if len(values) <= _MAX_IN_LIST_SIZE:
        return F.expr(
            f"{_LOCATOR} IN ({', '.join(f'{value}L' for value in values) or 'NULL'})"
        )
    return _build_locator_filter(values[: len(values) // 2]) | _build_locator_filter(
        values[len(values) // 2 :]
    )


def _parse_folder_version(folder: str) -> int:
    """Return the version in a folder's name, or 0 if the folder wasn't written by a store."""
    match = _VERSION_FOLDER_PATTERN.fullmatch(folder.rpartition("/")[2])
    return int(match[1]) if match else 0
