"""The command line: one command per ready-made job, and a few that take their inputs one by one."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewarden.gazetteer import (
    API_COUNTRY,
    COUNT_UNITS,
    GAZETTEER,
    SCHEMAS,
    DataFolder,
)
from tablewarden.jobs import JOBS, Job
from tablewarden.operators.gate import LEDGER, current_rows
from tablewarden.operators.keyed import ReferencedKeyError, UnknownKeyError, count_rows
from tablewarden.plans.api.exports import export_countries
from tablewarden.plans.changes.applying import publish_changes
from tablewarden.plans.dumps.backup import back_up
from tablewarden.plans.dumps.loading import publish_dumps, refresh_statistics
from tablewarden.plans.dumps.promotion import promote_lines, promote_load
from tablewarden.plans.output import QUARANTINE
from tablewarden.session import build_session
from tablewarden.sources.dump_files import read_dump_files
from tablewarden.sources.jdbc import SqlDatabase
from tablewarden.sources.store import ConcurrentPublishError, Store
from tablewarden.spec import DatabaseSpec, TableSpec
from tablewarden.streaming.changes import (
    CountryChangeScreen,
    CurrentCities,
    HourlyChangeCounts,
)
from tablewarden.streaming.clients import LatestCards, LookupAnswers
from tablewarden.streaming.deliveries import DumpedCities, KeyConflicts
from tablewarden.streaming.runner import ChangedSourceError

STANDALONE_STREAMS = {
    "change-counts": HourlyChangeCounts,
    "change-quarantine": CountryChangeScreen,
    "dump-loads": DumpedCities,
    "key-conflicts": KeyConflicts,
    "latest-cards": LatestCards,
}
TABLE_DEPENDENT_STREAMS = {
    "city-changes": CurrentCities,
    "lookup-answers": LookupAnswers,
}

_OPTION_TYPES = {"int": int, "float": float, "str": str, "bool": bool}
_DATA_HELP = "folder that holds the input tables as <name>.parquet"
_OUTPUT_HELP = "store folder to publish in"
_RULES_HELP = "JSON file that declares the tables; by default the gazetteer's"
_SAVE_HELP = "write the result there as Parquet instead of showing its first rows"
_SOURCE_HELP = "a Parquet path, a store folder, or `database` for the one in spark.tablewarden.jdbc.url"


def main(arguments: Sequence[str] | None = None, more_jobs: Sequence[Job] = ()) -> int:
    """Run one command. `more_jobs` become commands too, beside the library's own."""
    options = build_parser(more_jobs).parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablewarden").setLevel(logging.INFO)
    spark = build_session(master=options.master, settings=dict(options.conf))
    try:
        options.command(spark, options)
    except (
        UnknownKeyError,
        ReferencedKeyError,
        ConcurrentPublishError,
        ChangedSourceError,
    ) as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 1
    if (
        getattr(options, "output", None)
        and (store := Store.open(spark, options.output)).version
    ):
        _print_store_contents(store)
    return 0


def build_parser(more_jobs: Sequence[Job] = ()) -> ArgumentParser:
    parser = ArgumentParser(
        prog="tablewarden",
        description="Load, validate, change and publish related tables.",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str,
        command: Callable[[SparkSession, Namespace], None],
        described: Callable,
    ) -> ArgumentParser:
        description = inspect.getdoc(described)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = commands.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        return subparser

    command = add("load", load, load)
    command.add_argument("dumps", help="folder of dump files, or of a backup")
    command.add_argument("output", help=_OUTPUT_HELP)
    command.add_argument("--rules", help=_RULES_HELP)
    command.add_argument(
        "--waves", type=int, default=1, help="commit progress this many times"
    )
    command.add_argument(
        "--dump-id",
        type=int,
        help="take the files as the parts of one dump with this id",
    )

    command = add("promote", promote, promote)
    command.add_argument(
        "source",
        help="folder of dump files, or the store to which a load has published them",
    )
    command.add_argument("output", help=_OUTPUT_HELP)
    command.add_argument("--rules", help=_RULES_HELP)

    command = add("backup", backup, backup)
    command.add_argument(
        "tables", help=f"store folder with the published tables, or {_DATA_HELP}"
    )
    command.add_argument("output", help=_OUTPUT_HELP)

    command = add("apply", apply, apply)
    command.add_argument(
        "tables", help=f"store folder with the published tables, or {_DATA_HELP}"
    )
    command.add_argument("changes", help="Parquet path of the city change log")
    command.add_argument("output", help=_OUTPUT_HELP)

    command = add("export", export, export)
    command.add_argument("source", help=_SOURCE_HELP)
    command.add_argument("output", help=_OUTPUT_HELP)

    command = add("count", count, count)
    command.add_argument("source", help=_SOURCE_HELP)
    command.add_argument("--table", choices=GAZETTEER.names, default="country")
    command.add_argument("--unit", help="the word after the number")

    command = add("follow", follow, follow)
    command.add_argument(
        "stream", choices=sorted({**STANDALONE_STREAMS, **TABLE_DEPENDENT_STREAMS})
    )
    command.add_argument("inbox", help="folder in which Parquet files arrive")
    command.add_argument("output", help=_OUTPUT_HELP)
    command.add_argument(
        "--tables",
        help=f"the published tables, for {' and '.join(TABLE_DEPENDENT_STREAMS)}",
    )
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default catch up once",
    )
    command.add_argument(
        "--batch-bytes", type=int, help="cut a backlog into batches of about this size"
    )
    command.add_argument("--save", metavar="PATH", help=_SAVE_HELP)

    command = add("show", show, show)
    command.add_argument("store", help="store folder")
    command.add_argument("table", nargs="?")
    command.add_argument("--version", type=int, help="by default the latest")

    for job in (*JOBS.values(), *more_jobs):
        command = add(job.__name__, run_job, job)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help=_DATA_HELP)
        command.add_argument("--save", metavar="PATH", help=_SAVE_HELP)
        for option, (kind, default) in _get_job_options(job).items():
            flag = "--" + option.replace("_", "-")
            takes = (
                {"action": argparse.BooleanOptionalAction}
                if kind is bool
                else {"type": kind}
            )
            command.add_argument(
                flag, **takes, default=default, help="default: %(default)s"
            )
    return parser


def load(spark: SparkSession, options: Namespace) -> None:
    """Load the new dump files of a folder, each whole or not at all, and count all dumps by status."""
    database = DatabaseSpec.from_file(options.rules) if options.rules else GAZETTEER
    lines = read_dump_files(spark, options.dumps, options.dump_id)
    store = publish_dumps(
        lines, Store.open(spark, options.output), database, options.waves
    )
    refresh_statistics(store, database).read(LEDGER).groupBy("status").count().show()


def promote(spark: SparkSession, options: Namespace) -> None:
    """Merge valid dumps into served tables that hold each key once, from the dump with the highest id."""
    database = DatabaseSpec.from_file(options.rules) if options.rules else GAZETTEER
    loaded = Store.open(spark, options.source)
    served = Store.open(spark, options.output)
    if LEDGER in loaded:
        promote_load(loaded, served, database)
    else:
        promote_lines(read_dump_files(spark, options.source), served, database)


def backup(spark: SparkSession, options: Namespace) -> None:
    """Write the published tables as one dump, which `load` restores."""
    back_up(
        _read_published_tables(spark, options.tables), Store.open(spark, options.output)
    )


def apply(spark: SparkSession, options: Namespace) -> None:
    """Apply a change log to the city table, publish the result, and count the refused changes by reason."""
    changes = spark.read.schema(SCHEMAS["city_changes"]).parquet(options.changes)
    store = publish_changes(
        _read_published_tables(spark, options.tables),
        changes,
        Store.open(spark, options.output),
    )
    store.read(QUARANTINE).groupBy("refusal").count().show()


def export(spark: SparkSession, options: Namespace) -> None:
    """Export a stored or database table of countries as the API's JSON."""
    export_countries(
        _read_source(spark, options.source, API_COUNTRY),
        Store.open(spark, options.output),
    )


def count(spark: SparkSession, options: Namespace) -> None:
    """Print the number of rows of a stored or database table, with its unit."""
    rows = _read_source(spark, options.source, GAZETTEER[options.table])
    print(count_rows(rows, options.unit or COUNT_UNITS[options.table]).first().label)


def follow(spark: SparkSession, options: Namespace) -> None:
    """Run a stream on the files that arrive in a folder, going on from where it last stopped."""
    if options.stream in STANDALONE_STREAMS:
        job = STANDALONE_STREAMS[options.stream]()
    elif options.tables:
        job = TABLE_DEPENDENT_STREAMS[options.stream](
            _read_published_tables(spark, options.tables)
        )
    else:
        raise SystemExit(f"the stream {options.stream} needs --tables")
    job.start(
        spark, options.inbox, options.output, options.every, options.batch_bytes
    ).awaitTermination()
    _write_or_show(job.result(Store.open(spark, options.output)), options.save)


def show(spark: SparkSession, options: Namespace) -> None:
    """List the tables of a store, or show the first rows of one."""
    store = Store.open(spark, options.store, options.version)
    if options.table:
        store.read(options.table).show()
    else:
        _print_store_contents(store)


def run_job(spark: SparkSession, options: Namespace) -> None:
    parameters = {
        name: getattr(options, name) for name in _get_job_options(options.job)
    }
    _write_or_show(options.job(spark, options.data_dir, **parameters), options.save)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show()


def _get_job_options(job: Job) -> dict[str, tuple[type, object]]:
    """The job's optional parameters that can be typed in, with their types and defaults."""
    return {
        name: (_OPTION_TYPES[kind], parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and (kind := parameter.annotation.removesuffix(" | None")) in _OPTION_TYPES
    }


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _read_source(spark: SparkSession, source: str, table: TableSpec) -> DataFrame:
    if source == "database":
        return SqlDatabase.from_session(spark).read(table)
    store = Store.open(spark, source)
    return current_rows(store, table) if store.version else spark.read.parquet(source)


def _read_published_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    store = Store.open(spark, folder)
    if store.version:
        return {
            table.name: current_rows(store, table).select(table.columns)
            for table in GAZETTEER
        }
    return DataFolder(spark, folder).published()


def _print_store_contents(store: Store) -> None:
    print(f"version {store.version} of {store.folder}")
    for name in store.tables:
        print(f"  {name}: {' '.join(store.paths(name))}")
    for name, view in store.views.items():
        print(f"  {name}: merged from {view.updates} by {', '.join(view.key)}")
