"""Sorted, lossless CSV exports (sheets) published to a fixed path.

A sheet is written to a staging folder, committed with a list of its files, and then swapped in. A
failure before the commit leaves the previous sheet intact. After the commit, the manifest holds
everything needed for recovery, so the next reader or writer completes the swap, even partway
through a non-atomic rename that an object store performs file by file.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.operators.ordering import RANGE_COLUMN, Ordering
from gleanery.sources.filesystem import Folder, own_output
from gleanery.sources.store import (
    Snapshot,
    StoredTable,
    UncommittedTableError,
    open_store,
)

SHEET = "sheet"
# Holds both staged sheets and archived sheets that a newer version has replaced.
SHEET_VERSIONS = "sheet_versions"
# Spreadsheet programs are limited to 2**20 rows, and multiline CSV files aren't splittable.
MAX_ROWS_PER_FILE = 1_000_000

# Manifest metadata keys: the staging folder, the file sizes, and the previous sheet's archive folder.
_WRITTEN_AT = "written_at"
_FILES = "files"
_EARLIER_GOES_TO = "earlier_goes_to"

# Explicit RFC 4180 quoting: with default options, the parser rewrites line endings inside cells,
# trims whitespace, and treats a NUL next to a quote as an escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheet(
    df: DataFrame,
    row_id_column: str,
    folder: str,
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> str:
    """Publish a null-free DataFrame sorted by all columns, replacing the folder's previous sheet.

    `row_id_column` isn't written. It breaks ties so that identical rows can go to different tasks.
    Returns the output path, which is always `folder/sheet`. Each CSV file has a header, and file
    names sort in row order. The previous sheet is archived intact once the new one is complete;
    an interrupted swap is recovered by the next read or write, or by `finish_publishing`.
    """
    spark = df.sparkSession
    root = Folder(spark, folder).create()
    store = finish_publishing(open_store(spark, root.path))
    if SHEET in root.names() and SHEET not in store.tables:
        raise FileExistsError(
            f"{root.path}/{SHEET} exists but is not an earlier export"
        )
    staging_folder = store.new_folder(SHEET_VERSIONS)
    sorted_df = df.orderBy(*df.drop(row_id_column).columns, row_id_column).drop(
        row_id_column
    )
    with own_output(spark, f"{root.path}/{staging_folder}") as path:
        sorted_df.write.options(maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS).csv(
            path, quoteAll=True
        )

    sheet_table = StoredTable(sorted_df.schema.jsonValue(), [SHEET])
    metadata = {
        _WRITTEN_AT: staging_folder,
        _FILES: _get_csv_file_sizes(store, staging_folder),
        _EARLIER_GOES_TO: store.notes.get(_WRITTEN_AT),
    }
    return finish_publishing(
        store.commit(replace={SHEET: sheet_table}, notes=metadata)
    ).paths(SHEET)[0]


def finish_publishing(store: Snapshot) -> Snapshot:
    """Move a committed sheet to its fixed path, or do nothing if it is already there.

    This is idempotent, is safe to retry after an interruption, and never deletes files.
    """
    root = Folder(store.spark, store.folder)
    while renames := _plan_next_renames(store):
        try:
            for name, new_name in renames:
                root.rename(name, new_name)
        except FileExistsError:
            # A reader and the writer may run this concurrently; resume if the other made progress.
            if not root.has(new_name) or _plan_next_renames(store) == renames:
                raise
    return store


def find_pending_folder(store: Snapshot) -> str | None:
    """Return the staging folder if it has files awaiting `finish_publishing`, otherwise None."""
    return (
        f"{store.folder}/{store.notes[_WRITTEN_AT]}"
        if _find_files_to_move(store)
        else None
    )


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's current sheet, adding `line_no`: the 1-based row number, excluding headers.

    Raises `UncommittedTableError` if files were removed, resized or added after publishing.
    """
    store = finish_publishing(open_store(spark, folder))
    (path,) = store.paths(SHEET)
    actual_sizes = _get_csv_file_sizes(store, SHEET)
    if actual_sizes != store.notes.get(_FILES, actual_sizes):
        raise UncommittedTableError(
            f"{path} holds other files than were published there"
        )
    schema = store.tables[SHEET].struct()
    # Each file is read sequentially by a single task, so the files act as range partitions.
    position_columns = {
        RANGE_COLUMN: F.col("_metadata.file_name"),
        "_row": F.monotonically_increasing_id(),
    }
    df = read_csv(spark, path, schema).withColumns(position_columns)
    numbered_df = Ordering(by=["_row"]).with_totals_before(df, {"_before": F.lit(1)})
    return numbered_df.select(
        (F.col("_before") + 1).alias("line_no"), *schema.names
    ).fillna("")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read all CSV files under a folder using the sheet CSV options."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.csv", **_CSV_OPTIONS
    )
    return reader.csv(path, schema, multiLine=True, mode="FAILFAST")


def _get_csv_file_sizes(store: Snapshot, subfolder: str) -> dict[str, int]:
    return Folder(store.spark, f"{store.folder}/{subfolder}").file_sizes(".csv")


def _find_files_to_move(store: Snapshot) -> list[str]:
    """List staged files missing from the published path; empty if the snapshot is stale."""
    staged_files = (
        _get_csv_file_sizes(store, store.notes[_WRITTEN_AT])
        if _WRITTEN_AT in store.notes
        else {}
    )
    if (
        not staged_files
        or open_store(store.spark, store.folder).version != store.version
    ):
        return []
    return sorted(staged_files.keys() - _get_csv_file_sizes(store, SHEET).keys())


def _plan_next_renames(store: Snapshot) -> list[tuple[str, str]]:
    """Return the renames for the next step of the swap, inferring progress from the files alone."""
    root = Folder(store.spark, store.folder)
    staging_folder = store.notes.get(_WRITTEN_AT)
    # Resolve this first so the rename fails if another process archives the previous sheet meanwhile.
    archive_folder = store.notes.get(_EARLIER_GOES_TO)
    if not archive_folder or root.has(archive_folder):
        archive_folder = replace(store, version=store.version - 1).new_folder(
            SHEET_VERSIONS
        )
    pending_files = _find_files_to_move(store)
    if not pending_files:
        return []
    if not root.has(SHEET):
        return [(staging_folder, SHEET)]
    if _get_csv_file_sizes(store, SHEET).keys().isdisjoint(store.notes.get(_FILES, ())):
        return [(SHEET, archive_folder)]
    return [(f"{staging_folder}/{name}", f"{SHEET}/{name}") for name in pending_files]
