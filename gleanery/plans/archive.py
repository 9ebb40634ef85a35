"""Export a catalog to an archive of nested JSON documents, and restore a catalog from one.

A document is one JSON line: a project's columns, `part_no` and `n_parts`, and an array for each
child table. A project with many files is split across several documents to bound the line size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from gleanery.operators.joins import lookup, salted_lookup, union_by_name
from gleanery.operators.ordering import Ordering
from gleanery.plans.catalog import replace_catalog
from gleanery.plans.repair import quarantine_table_name
from gleanery.schemas import (
    CHILD_TABLE_SCHEMAS,
    PROJECTS_SCHEMA,
    Catalog,
    conform_to_schema,
    enforce_schema,
)
from gleanery.sources.filesystem import Folder, own_output
from gleanery.sources.landing import JSON_LINE_OPTIONS
from gleanery.sources.scratch import materialize, scratch_scope
from gleanery.sources.store import Snapshot, StoredTable, open_store

DOCUMENTS = "documents"
FILES_PER_DOCUMENT = 1000

# Maps each child table to the array column that holds its rows in a document.
LIST_COLUMNS = {
    "project_files": "files",
    "project_licenses": "licenses",
    "project_keywords": "keywords",
    "person_roles": "people",
}
DOCUMENT_SCHEMA = StructType(
    [
        *PROJECTS_SCHEMA,
        StructField("part_no", IntegerType()),
        StructField("n_parts", IntegerType()),
        *(
            StructField(name, ArrayType(CHILD_TABLE_SCHEMAS[table]))
            for table, name in LIST_COLUMNS.items()
        ),
    ]
)

# Child tables whose rows are all stored in a project's first document.
_UNSPLIT_TABLES = tuple(table for table in LIST_COLUMNS if table != "project_files")
_FILES = "files"
_JSON_OPTIONS = {
    **JSON_LINE_OPTIONS,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreNullFields": False,
}


class CorruptArchiveError(ValueError):
    """Raised when an archive has missing or duplicate documents."""


@dataclass(frozen=True)
class FileAssignment:
    """The assignment of a catalog's files to documents.

    `placed` holds the files that belong to a project, each with a `part_no`, and `orphans` holds
    the rest. `large` holds the `id` and `n_parts` of projects that span multiple documents.
    """

    placed: DataFrame
    orphans: DataFrame
    large: DataFrame


def assign_files_to_documents(
    catalog: Catalog, files_per_document: int = FILES_PER_DOCUMENT
) -> FileAssignment:
    """Assign each file to one of its project's documents.

    Most files belong to a single-document project and need no numbering. Files of large or missing
    projects are materialized in one scan, which is reused for both numbering and quarantining.
    """
    if files_per_document < 1:
        raise ValueError("a document must have room for a file")
    files = conform_to_schema(catalog["project_files"], "project_files")
    part_counts = _count_documents(
        conform_to_schema(catalog["projects"], "projects"), files, files_per_document
    )
    large_or_missing = materialize(part_counts.filter("n_parts <> 1"))
    with_n_parts = salted_lookup(
        files, large_or_missing, "project_id", "left", ["id"]
    ).withColumn("n_parts", F.expr("if(project_id IS NULL, 0, coalesce(n_parts, 1))"))
    split_or_orphaned = materialize(with_n_parts.filter("n_parts <> 1"))
    numbered = _with_part_no(
        split_or_orphaned.filter("n_parts > 1"), files_per_document
    )
    return FileAssignment(
        placed=union_by_name(
            numbered, with_n_parts.filter("n_parts = 1").withColumn("part_no", F.lit(1))
        ),
        orphans=split_or_orphaned.filter("n_parts = 0"),
        large=large_or_missing.filter("n_parts > 1").toDF("id", "n_parts"),
    )


def catalog_to_documents(
    catalog: Catalog,
    files_per_document: int = FILES_PER_DOCUMENT,
    files: FileAssignment | None = None,
) -> DataFrame:
    """Convert the catalog to `DOCUMENT_SCHEMA` rows, excluding orphaned child rows.

    Arrays are sorted by id and never null. Files fill a project's documents sequentially; all other
    child rows go in its first document. A project without files has one document. Pass the result
    of `assign_files_to_documents` as `files` to avoid recomputing it.
    """
    files = files or assign_files_to_documents(catalog, files_per_document)
    unsplit_tables = {
        table: conform_to_schema(catalog[table], table).withColumn("part_no", F.lit(1))
        for table in _UNSPLIT_TABLES
    }
    child_lists = _collect_child_lists(
        {"project_files": files.placed, **unsplit_tables}
    )
    project_parts = (
        lookup(
            conform_to_schema(catalog["projects"], "projects"),
            files.large,
            "id",
            "left",
        )
        .fillna(1, ["n_parts"])
        .withColumn("part_no", F.explode(F.sequence(F.lit(1), "n_parts")))
    )
    # The join has its own shuffles, so no task holds project text while collecting the arrays.
    return (
        lookup(project_parts, child_lists, ["id", "part_no"], "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in LIST_COLUMNS.values()}
        )
        .select(*DOCUMENT_SCHEMA.names)
    )


def documents_to_catalog(documents: DataFrame) -> Catalog:
    """Flatten the documents into the five catalog tables."""
    child_tables = {
        table: documents.select(F.inline(name)) for table, name in LIST_COLUMNS.items()
    }
    return {
        "projects": documents.filter("part_no = 1").select(*PROJECTS_SCHEMA.names),
        **child_tables,
    }


def write_archive(
    catalog: Catalog, folder: str, files_per_document: int = FILES_PER_DOCUMENT
) -> Snapshot:
    """Write `catalog_to_documents` as JSON Lines, replacing any existing archive in the folder.

    The files are located at `paths(DOCUMENTS)` of the returned snapshot. Orphaned child rows are
    quarantined in `<table>_set_aside` in the same commit.
    """
    spark = catalog["projects"].sparkSession
    store = open_store(spark, Folder(spark, folder).create().path).emptied()
    data_folder = store.new_folder(DOCUMENTS)
    with scratch_scope(spark):
        files = assign_files_to_documents(catalog, files_per_document)
        with own_output(spark, f"{store.folder}/{data_folder}") as path:
            catalog_to_documents(catalog, files=files).write.options(
                **_JSON_OPTIONS
            ).json(path)
        project_ids = catalog["projects"].selectExpr("id AS project_id")
        orphans = {"project_files": files.orphans} | {
            table: salted_lookup(
                catalog[table], project_ids, "project_id", "left_anti", ["id"]
            )
            for table in _UNSPLIT_TABLES
        }
        tables = {
            DOCUMENTS: StoredTable(DOCUMENT_SCHEMA.jsonValue(), [data_folder])
        } | {
            quarantine_table_name(table): conform_to_schema(df, table)
            for table, df in orphans.items()
        }
        return store.commit(
            replace=tables, notes={_FILES: Folder(spark, path).file_sizes(".json")}
        )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from an archive or a plain folder of its JSON files, failing on malformed lines.

    Raises `CorruptArchiveError` if an archive file was removed, resized or added after the commit.
    """
    store = open_store(spark, folder)
    (path,) = store.paths(DOCUMENTS) if store.version else [store.folder]
    if store.version and Folder(spark, path).file_sizes(".json") != store.notes[_FILES]:
        raise CorruptArchiveError(f"{path} holds other files than were published there")
    return spark.read.options(**_JSON_OPTIONS).json(
        path, DOCUMENT_SCHEMA, mode="FAILFAST"
    )


def restore_catalog(
    documents: DataFrame, folder: str, materialized: bool = False
) -> Snapshot:
    """Restore the five tables from the documents, replacing any existing catalog in the folder.

    Nothing is replaced if any project in the input has a missing or duplicate document. The
    documents are read several times, so they are materialized first unless `materialized` is set.
    """
    with scratch_scope(documents.sparkSession):
        documents = documents if materialized else materialize(documents)
        completeness = documents.groupBy("id").agg(
            F.expr(
                "count(*) = max(n_parts) AND count(*) = count(DISTINCT part_no) AS is_whole"
            )
        )
        if corrupt_project := completeness.filter("is_whole IS NOT TRUE").first():
            raise CorruptArchiveError(
                f"project {corrupt_project.id} lacks a document or has one twice"
            )
        tables = {
            table: enforce_schema(df, table)
            for table, df in documents_to_catalog(documents).items()
        }
        return replace_catalog(tables, folder)


def _count_documents(
    projects: DataFrame, files: DataFrame, files_per_document: int
) -> DataFrame:
    """Compute `n_parts` for each `project_id` in either table; 0 if it appears only in `files`."""
    project_refs = union_by_name(
        projects.selectExpr("id AS project_id", "false AS is_file"),
        files.selectExpr("project_id", "true AS is_file"),
    )
    parts_needed = F.ceil(F.count_if("is_file") / files_per_document).cast("int")
    n_parts = F.when(F.every("is_file"), 0).otherwise(
        F.greatest(parts_needed, F.lit(1))
    )
    return project_refs.groupBy("project_id").agg(n_parts.alias("n_parts"))


def _with_part_no(files: DataFrame, files_per_document: int) -> DataFrame:
    """Add `part_no` to the files of large projects, split into ranges to spread the work across tasks."""
    ordering = Ordering(by=["id"], per=["project_id"])
    numbered = ordering.with_totals_before(
        ordering.split(files), {"n_before": F.lit(1)}
    )
    part_no = F.expr(f"int(n_before DIV {files_per_document} + 1) AS part_no")
    return numbered.select(*files.columns, part_no)


def _collect_child_lists(child_tables: Catalog) -> DataFrame:
    """Collect each document's arrays from all child tables in a single aggregation."""
    struct_dfs = [
        df.select(
            "project_id",
            "part_no",
            F.struct(*CHILD_TABLE_SCHEMAS[name].names).alias(LIST_COLUMNS[name]),
        )
        for name, df in child_tables.items()
    ]
    sorted_arrays = [
        F.sort_array(F.collect_list(name)).alias(name) for name in LIST_COLUMNS.values()
    ]
    child_lists = (
        union_by_name(*struct_dfs).groupBy("project_id", "part_no").agg(*sorted_arrays)
    )
    return child_lists.withColumnRenamed("project_id", "id")
