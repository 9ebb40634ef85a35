"""Command-line interface: one subcommand per job that writes data, plus `query` for the rest."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from gleanery import defaults, settings
from gleanery.analytics.comparison import compare_catalogs
from gleanery.analytics.quality import validate_catalog
from gleanery.functions.json_values import PARSER_SETTINGS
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
from gleanery.queries.registry import get_all_queries
from gleanery.schemas import SchemaMismatchError
from gleanery.session import start_session, apply_default_settings
from gleanery.sources import landing
from gleanery.sources.formats import FORMATS
from gleanery.sources.store import (
    ConcurrentCommitError,
    UncommittedTableError,
    open_store,
)
from gleanery.sources.tables import read_stream
from gleanery.streaming.jobs import STREAMING_JOBS
from gleanery.streaming.replay import run_available_now

Arguments = argparse.Namespace

# Errors caused by bad arguments or data, where a message is more useful than a stack trace.
_USER_ERRORS = (
    AnalysisException,
    ConcurrentCommitError,
    FileExistsError,
    NotADirectoryError,
    SchemaMismatchError,
    UncommittedTableError,
    archive.CorruptArchiveError,
    resume.BuildMismatchError,
)

_ARGUMENT_HELP = {
    "landing": "folder of JSON-lines files, one reply per line",
    "replies": "Parquet table of stored replies",
    "records": "Parquet table of staged records",
    "inbox": "folder in which Parquet files of replies or staged records arrive",
    "catalog": "folder of a stored catalog",
    "other": "folder of another stored catalog",
    "archive": "folder of an archive, or of its JSON files alone",
    "outputs": "folder that earlier commands wrote to",
    "output": "folder to write to; created if missing",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:26} {query.__doc__.splitlines()[0]}")
        return 0
    spark = apply_default_settings(
        SparkSession.getActiveSession() or start_session(), PARSER_SETTINGS
    )
    try:
        return args.run(spark, args) or 0
    except _USER_ERRORS as error:
        print(f"gleanery: {error}", file=sys.stderr)
        return 2


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load new reply files from the landing folder into a table partitioned by source and day."""
    run_available_now(
        landing.load_lines(
            landing.read_landing_stream(spark, args.landing), args.output
        )
    )


def _harvest(spark: SparkSession, args: Arguments) -> None:
    """Build a new catalog, the classification sheet and the report from stored replies."""
    outputs = harvest.harvest_and_report(
        landing.read_replies(spark, args.replies),
        *_load_settings(spark, args),
        args.output,
    )
    print(
        f"catalog: {outputs.catalog}\nsheet:   {outputs.sheet_files}\nreport:  {outputs.report}"
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Build a catalog one source at a time, resuming where a previous run stopped."""
    replies = landing.read_replies(spark, args.replies)
    resume.resume_build(replies, *_load_settings(spark, args), args.catalog)


def _write(spark: SparkSession, args: Arguments) -> None:
    """Classify staged records and write them as a new catalog."""
    catalog.write_catalog(
        spark.read.parquet(args.records), *_load_settings(spark, args), args.catalog
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append staged records to a catalog as new projects."""
    store = open_store(spark, args.catalog)
    records = spark.read.parquet(args.records)
    maintenance.append_catalog(store, records, *_load_settings(spark, args))


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert staged records into a catalog, keyed by dataset URL."""
    store = open_store(spark, args.catalog)
    records = spark.read.parquet(args.records)
    maintenance.upsert_catalog(store, records, _load_scheme(spark, args))


def _reclassify(spark: SparkSession, args: Arguments) -> None:
    """Reclassify a catalog's projects after the rules have changed."""
    store = maintenance.reclassify_catalog(
        open_store(spark, args.catalog), _load_scheme(spark, args)
    )
    print(f"{store.read('class_changes').count()} projects changed class")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate a catalog to one project per dataset."""
    maintenance.compact_catalog(open_store(spark, args.catalog))


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Repair a catalog's constraint violations and quarantine the rows that can't be fixed."""
    repair_log = repair.read_repair_log(
        repair.repair_catalog(open_store(spark, args.catalog))
    )
    for table, action, count in sorted(
        repair_log.groupBy("table_name", "action").count().collect()
    ):
        print(f"{table}: {count} x {action}")


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Diff two catalogs and write the datasets added, removed or changed in the second."""
    old, new = (
        catalog.read_catalog(open_store(spark, path))
        for path in (args.catalog, args.other)
    )
    compare_catalogs(old, new).write.parquet(args.output)


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List folders that no current output references, one per line, for retention cleanup."""
    for path in retention.find_superseded_outputs(spark, args.outputs, args.idle):
        print(path)


def _validate(spark: SparkSession, args: Arguments) -> int:
    """Count a catalog's constraint violations; exit with status 1 if there are any."""
    stored_catalog = catalog.read_catalog(open_store(spark, args.catalog))
    violations = validate_catalog(stored_catalog, _load_scheme(spark, args).divisions)
    counts = sorted(violations.groupBy("table_name", "problem").count().collect())
    for table, problem, count in counts:
        print(f"{table}: {count} x {problem}")
    return 1 if counts else 0


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a catalog's classification sheet as sorted CSV."""
    stored_catalog = catalog.read_catalog(open_store(spark, args.catalog))
    print(publish.export_classifications(stored_catalog, args.output))


def _recover(spark: SparkSession, args: Arguments) -> None:
    """Recover sheets to their published paths after an export was interrupted mid-swap."""
    for path in retention.recover_outputs(spark, args.outputs):
        print(path)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive a catalog as nested JSON documents from which it can be restored."""
    stored_catalog = catalog.read_catalog(open_store(spark, args.catalog))
    print(
        archive.write_archive(stored_catalog, args.output).paths(archive.DOCUMENTS)[0]
    )


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a catalog's five tables from its JSON documents."""
    archive.restore_catalog(archive.read_documents(spark, args.archive), args.catalog)


def _people(spark: SparkSession, args: Arguments) -> None:
    """Write a registry of a catalog's contributors, with their name variants and projects."""
    store = open_store(spark, args.catalog)
    roles = store.read("person_roles")
    projects = store.read("projects")
    registry = contributors.resolve_contributors(roles, projects, args.output)
    for table in registry.tables:
        print(f"{table}: {registry.paths(table)[0]}")


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write the tables of a catalog's repository report."""
    report = publish.write_report(
        open_store(spark, args.catalog).read("projects"), args.output
    )
    for section in report.tables:
        print(f"{section}: {report.paths(section)[0]}")


def _write_settings(spark: SparkSession, args: Arguments) -> None:
    """Write the built-in sources, terms, rules and taxonomy as tables for editing or querying."""
    plan = defaults.default_plan(spark)
    scheme = defaults.default_scheme(spark)
    settings.write_settings(plan, scheme, args.output)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = STREAMING_JOBS[args.job]
    input_stream = read_stream(spark, args.inbox, job.table)
    writer = job.writer(input_stream, *_load_settings(spark, args), args.output)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of tables."""
    result = get_all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _load_scheme(spark: SparkSession, args: Arguments) -> settings.ClassificationScheme:
    if args.settings:
        return settings.read_scheme(spark, args.settings)
    return defaults.default_scheme(spark)


def _load_settings(
    spark: SparkSession, args: Arguments
) -> tuple[settings.HarvestPlan, settings.ClassificationScheme]:
    settings_dir = args.settings
    plan = (
        settings.read_plan(spark, settings_dir)
        if settings_dir
        else defaults.default_plan(spark)
    )
    if getattr(args, "formats", None):
        plan = plan.for_formats(*(FORMATS[name] for name in args.formats))
    return plan, _load_scheme(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arguments: str, with_settings: bool = False
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, help=_ARGUMENT_HELP[argument])
        if with_settings:
            command.add_argument(
                "--settings", help="folder of settings tables; default: built in"
            )
        if "replies" in arguments:
            formats_help = "default: the data repositories for harvest, else all"
            command.add_argument(
                "--formats", nargs="+", choices=FORMATS, help=formats_help
            )
        return command

    add_command("load", _load, "landing", "output")
    harvest_parser = add_command(
        "harvest", _harvest, "replies", "output", with_settings=True
    )
    harvest_parser.set_defaults(formats=[api.name for api in harvest.REGULAR_FORMATS])
    add_command("resume", _resume, "replies", "catalog", with_settings=True)
    add_command("write", _write, "records", "catalog", with_settings=True)
    add_command("append", _append, "records", "catalog", with_settings=True)
    add_command("upsert", _upsert, "records", "catalog", with_settings=True)
    add_command("reclassify", _reclassify, "catalog", with_settings=True)
    add_command("compact", _compact, "catalog")
    add_command("repair", _repair, "catalog")
    add_command("compare", _compare, "catalog", "other", "output")
    superseded_parser = add_command("superseded", _superseded, "outputs")
    superseded_parser.add_argument(
        "--idle", action="store_true", help="no job is writing there now"
    )
    add_command("validate", _validate, "catalog", with_settings=True)
    add_command("export", _export, "catalog", "output")
    add_command("recover", _recover, "outputs")
    add_command("archive", _archive, "catalog", "output")
    add_command("restore", _restore, "archive", "catalog")
    add_command("people", _people, "catalog", "output")
    add_command("report", _report, "catalog", "output")
    add_command("settings", _write_settings, "output")
    stream_parser = add_command(
        "stream", _stream, "inbox", "output", with_settings=True
    )
    stream_parser.add_argument(
        "--job", choices=STREAMING_JOBS, default="catalog", help="default: catalog"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: take what is there and stop"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "tables", help="a stored catalog, or a folder of <name>.parquet tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: show it"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser
