"""Jobs that build or modify a stored catalog and return results read back from storage."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from gleanery.analytics import comparison
from gleanery.analytics.datasets import with_source_column
from gleanery.operators.joins import union_by_name
from gleanery.plans import (
    archive,
    catalog,
    contributors,
    harvest,
    maintenance,
    publish,
    repair,
    resume,
    retention,
)
from gleanery.queries import inputs
from gleanery.schemas import CATALOG_SCHEMAS, Catalog
from gleanery.settings import HarvestPlan, read_plan, read_scheme
from gleanery.sources.formats import DATAVERSE, GITHUB, ZENODO, ApiFormat
from gleanery.sources.scratch import materialize, create_scratch_folder
from gleanery.sources.sheet import SHEET, read_csv, read_sheet
from gleanery.sources.store import Snapshot, open_store
from gleanery.sources.tables import create_literal_table


class _SimulatedInterrupt(Exception):
    """Simulates an operator or scheduler killing a build."""


def harvest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog, sheet and report from data repository API responses; return the sheet.

    Code repositories are excluded from this regular run; use `build_catalog` to include them.
    """
    outputs = harvest.harvest_and_report(
        inputs.replies(spark, data_dir, verified=True),
        read_plan(spark, data_dir).for_formats(*harvest.REGULAR_FORMATS),
        read_scheme(spark, data_dir),
        create_scratch_folder(spark, "harvest"),
    )
    return read_sheet(spark, outputs.export)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from all API formats; return projects with license and child row counts."""
    tables = _harvest_catalog(spark, data_dir, read_plan(spark, data_dir))
    projects = catalog.with_license(tables["projects"], tables)
    return catalog.with_child_counts(
        projects, tables, "n_files", "n_keywords", "n_people"
    )


def harvest_zenodo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest only Zenodo-format sources; return each project with its child rows."""
    return _harvest_format(spark, data_dir, ZENODO)


def harvest_dataverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest only Dataverse-format sources; return each project with its child rows."""
    return _harvest_format(spark, data_dir, DATAVERSE)


def harvest_github(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest only GitHub-format sources; return each project with its child rows."""
    return _harvest_format(spark, data_dir, GITHUB)


def resume_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart by interrupting a build during its second source and then resuming it.

    Returns each source's row counts, ID range and the run that completed it.
    """
    responses = inputs.replies(spark, data_dir, verified=True)
    plan = read_plan(spark, data_dir)
    scheme = read_scheme(spark, data_dir)
    folder = create_scratch_folder(spark, "catalog")
    sources = resume.get_ordered_sources(plan)

    def interrupt_second_source(step_sources: list[str], stage: str) -> None:
        if (
            step_sources
            and step_sources == sources[1:2]
            and stage == resume.PROJECTS_WRITTEN
        ):
            raise _SimulatedInterrupt

    with suppress(_SimulatedInterrupt):
        resume.resume_build(
            responses, plan, scheme, folder, on_progress=interrupt_second_source
        )
    snapshot = resume.resume_build(
        responses, plan, scheme, folder, sources_per_step=len(sources)
    )
    return resume.summarize_build(snapshot)


def write_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the staged records and write them as a new catalog; return its table sizes."""
    return catalog.compute_table_sizes(
        _write_staged_catalog(spark, data_dir, create_scratch_folder(spark, "catalog"))
    )


def append_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged records to a copy of the stored catalog; return each table's growth."""
    before = _copy_catalog_to_scratch(spark, data_dir)
    after = maintenance.append_catalog(
        before,
        inputs.read_staged(spark, data_dir, verified=True),
        read_plan(spark, data_dir),
        read_scheme(spark, data_dir),
    )
    previous_ids = maintenance.get_ids_before_last_append(after)
    return catalog.compute_table_growth(
        catalog.read_catalog(before), catalog.read_catalog(after), previous_ids
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records into a copy of the catalog; return each project's merge action."""
    staged = inputs.read_staged(spark, data_dir, verified=True)
    store = maintenance.upsert_catalog(
        _copy_catalog_to_scratch(spark, data_dir), staged, read_scheme(spark, data_dir)
    )
    merged = catalog.read_catalog(store)
    projects = merged["projects"].select(
        "id", "project_url", "title", "type", "primary_class", "download_date"
    )
    projects_with_counts = catalog.with_child_counts(projects, merged, "n_files")
    return maintenance.with_merge_action(projects_with_counts, store)


def reclassify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to a copy of the catalog; return projects whose classes changed."""
    store = maintenance.reclassify_catalog(
        _copy_catalog_to_scratch(spark, data_dir), read_scheme(spark, data_dir)
    )
    return store.read("class_changes")


def compact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the catalog to one project per dataset; return the retained ones."""
    store = maintenance.compact_catalog(_copy_catalog_to_scratch(spark, data_dir))
    compacted = catalog.read_catalog(store)
    projects = compacted["projects"].select("id", "project_url")
    projects_with_sightings = projects.join(store.read("dataset_sightings"), "id")
    return catalog.with_child_counts(
        projects_with_sightings, compacted, *catalog.CHILD_COUNTS
    )


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the catalog, quarantining unrepairable rows; return the repair log."""
    return repair.read_repair_log(
        repair.repair_catalog(_copy_catalog_to_scratch(spark, data_dir))
    )


def compare_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets that a rebuild from the staged records would add, remove or change."""
    rebuilt = catalog.build_tables_from_staged(
        inputs.read_staged(spark, data_dir),
        read_plan(spark, data_dir),
        read_scheme(spark, data_dir),
    )
    return comparison.compare_catalogs(inputs.catalog(spark, data_dir), rebuilt)


def retire_old_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog and its sheet, replace both, and delete the old versions; return row counts.

    The first catalog is built from the staged records and then replaced by the stored catalog.
    `rows_stored` counts rows in all remaining data files, whether or not a manifest lists them.
    """
    folder = create_scratch_folder(spark, "outputs")
    catalog_path = f"{folder}/catalog"
    export_path = f"{folder}/export"

    def read_sheet_csv(path: str) -> DataFrame:
        return read_csv(
            spark, path, open_store(spark, export_path).tables[SHEET].struct()
        )

    def count_current_rows() -> Counter:
        tables = catalog.read_catalog(open_store(spark, catalog_path))
        return _count_rows_by_table(
            {**tables, SHEET: read_sheet_csv(f"{export_path}/{SHEET}")}
        )

    publish.export_classifications(
        _write_staged_catalog(spark, data_dir, catalog_path), export_path
    )
    rows_before = count_current_rows()
    snapshot = catalog.replace_catalog(inputs.catalog(spark, data_dir), catalog_path)
    publish.export_classifications(catalog.read_catalog(snapshot), export_path)
    retention.retire_old_outputs(spark, folder, idle=True)
    rows_after = count_current_rows()

    recursive_reader = spark.read.schema("id bigint").option(
        "recursiveFileLookup", True
    )
    tables_on_disk = {
        table: recursive_reader.parquet(f"{catalog_path}/{table}")
        for table in CATALOG_SCHEMAS
    }
    rows_stored = _count_rows_by_table(
        {**tables_on_disk, SHEET: read_sheet_csv(folder)}
    )
    return create_literal_table(
        spark,
        [
            (name, rows_before[name], rows_after[name], rows_stored[name])
            for name in (*CATALOG_SCHEMAS, SHEET)
        ],
        "output_name string, rows_before bigint, rows_after bigint, rows_stored bigint",
    )


def export_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the catalog as JSON documents and restore it from them; return the documents."""
    folder = create_scratch_folder(spark, "archive")
    archive.write_archive(inputs.catalog(spark, data_dir), folder)
    documents = materialize(archive.read_documents(spark, folder))
    archive.restore_catalog(
        documents, create_scratch_folder(spark, "catalog"), materialized=True
    )
    return documents.selectExpr(
        "id AS project_id",
        "part_no",
        "n_parts",
        "project_url",
        "title",
        "files.file_name AS files",
        "licenses.license AS licenses",
        "keywords.keyword AS keywords",
        "people.name AS people",
    )


def resolve_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name variants and logins into a contributor registry; return its people table."""
    tables = inputs.catalog(spark, data_dir, "person_roles")
    registry = contributors.resolve_contributors(
        tables["person_roles"],
        tables["projects"],
        create_scratch_folder(spark, "people"),
    )
    return registry.read(contributors.PEOPLE)


def _count_rows_by_table(tables: Mapping[str, DataFrame]) -> Counter:
    tagged_rows = union_by_name(
        *(df.selectExpr(f"'{name}' AS name") for name, df in tables.items())
    )
    return Counter(dict(tagged_rows.groupBy("name").count().collect()))


def _write_staged_catalog(spark: SparkSession, data_dir: str, folder: str) -> Catalog:
    staged = inputs.read_staged(spark, data_dir, verified=True)
    plan = read_plan(spark, data_dir)
    scheme = read_scheme(spark, data_dir)
    return catalog.read_catalog(catalog.write_catalog(staged, plan, scheme, folder))


def _copy_catalog_to_scratch(spark: SparkSession, data_dir: str) -> Snapshot:
    return catalog.copy_catalog(
        spark, data_dir, create_scratch_folder(spark, "catalog")
    )


def _harvest_catalog(spark: SparkSession, data_dir: str, plan: HarvestPlan) -> Catalog:
    responses = inputs.replies(spark, data_dir, verified=True)
    scheme = read_scheme(spark, data_dir)
    folder = create_scratch_folder(spark, "catalog")
    return catalog.read_catalog(harvest.build_catalog(responses, plan, scheme, folder))


def _harvest_format(spark: SparkSession, data_dir: str, api: ApiFormat) -> DataFrame:
    tables = _harvest_catalog(
        spark, data_dir, read_plan(spark, data_dir).for_formats(api)
    )
    projects = with_source_column(tables["projects"]).select(
        "id",
        "source",
        "project_url",
        "title",
        "type",
        "primary_class",
        "secondary_class",
    )
    return catalog.with_child_lists(catalog.with_license(projects, tables), tables)
