"""Command-line interface with one command per job, callable from any scheduler.

A command exits with 1 when its data needs attention: a failed poll, a rejected or missing
delivery, a failed check or a stale source.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chargelens import catalog
from chargelens.defaults import POPULATION_YEAR
from chargelens.history.city_totals import CityTotals
from chargelens.history.station_versions import StationVersions
from chargelens.jobs import full_run, merges, rebuild, small_loads
from chargelens.jobs.feed_archive import FeedArchive
from chargelens.plans.models import MODEL_LAYERS
from chargelens.quality.freshness import source_freshness
from chargelens.quality.report import CheckReport
from chargelens.schemas import INPUT_TABLES
from chargelens.session import build_session
from chargelens.sources.inputs import Inputs
from chargelens.sources.landed_files import LandedFiles
from chargelens.storage.tables import Table
from chargelens.storage.warehouse import RAW, Warehouse
from chargelens.streaming.launch import STREAM_NAMES, prepare_stream

Command = Callable[[SparkSession, Namespace], bool]

_ARGUMENTS = {
    "--inputs": {"required": True, "help": "folder of input tables"},
    "--loose-files": {
        "action": "store_true",
        "help": "the landed inputs are JSON and CSV files",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--namespace": {
        "default": "chargelens",
        "help": "prefix of the layers' database names",
    },
    "--location": {"required": True, "help": "folder of the job's tables and progress"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "last day of the series; today by default",
    },
    "--year": {
        "type": int,
        "default": POPULATION_YEAR,
        "help": "year that the population is of",
    },
    "--if-requested": {
        "action": "store_true",
        "help": "only if a load has asked for it",
    },
    "--polls": {"type": int, "nargs": "+", "help": "only these polls"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--batch-bytes": {"type": int, "help": "most input bytes per batch"},
    "--state-stores": {
        "type": int,
        "help": "for current-stations; fixed by the first start",
    },
    "--output": {"help": "write Parquet to this new folder instead of printing"},
    "--rows": {"type": int, "default": 60, "help": "rows to print"},
    "--width": {
        "type": int,
        "default": 80,
        "help": "characters to print per value; 0 for all",
    },
    "model": {"choices": list(MODEL_LAYERS)},
    "stream": {"choices": STREAM_NAMES},
    "query": {
        "choices": list(catalog.get_all_queries()),
        "metavar": "QUERY",
        "help": "see `list`",
    },
    "table": {"help": "folder of one table, which holds `commits` and `data`"},
    "statement": {"help": "a Spark SQL query"},
}
_INPUTS = ("--inputs", "--loose-files")
_WAREHOUSE = ("--warehouse", "--namespace")
_STREAM = ("--every", "--batch-bytes", "--state-stores")
_RESULT = ("--output", "--rows", "--width")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register the decorated function as a command handler. Handlers return True on success."""

    def register(handler: Command) -> Command:
        _commands[name] = (handler, arguments)
        return handler

    return register


@_register_command("run-all", *_INPUTS, *_WAREHOUSE, "--as-of", "--year")
def _run_all(spark: SparkSession, args: Namespace) -> bool:
    """Load all four sources, then build and check the models."""
    result = full_run.run_all(
        _get_inputs(spark, args),
        _get_warehouse(spark, args),
        _resolve_as_of(args),
        args.year,
    )
    for source in result.behind:
        print(f"{source}: the newest delivery is missing or was not loaded")
    return _report_checks(result.report) and not result.behind


@_register_command("refresh-stations", *_INPUTS, *_WAREHOUSE)
def _refresh_stations(spark: SparkSession, args: Namespace) -> bool:
    """Replace the raw stations if the feed's version has changed, and request a build."""
    return full_run.refresh_raw_stations(
        _get_inputs(spark, args), _get_warehouse(spark, args)
    ).is_current


@_register_command("refresh-population", *_INPUTS, *_WAREHOUSE, "--year")
def _refresh_population(spark: SparkSession, args: Namespace) -> bool:
    """Replace the raw population from the latest well-formed payload."""
    payloads = _get_inputs(spark, args).read("population_payloads")
    return small_loads.refresh_population(
        payloads, _get_warehouse(spark, args), args.year
    ).is_current


@_register_command("load-csv", *_INPUTS, *_WAREHOUSE)
def _load_csv(spark: SparkSession, args: Namespace) -> bool:
    """Replace the states and the registrations from their CSV files, and request a build."""
    load_results = full_run.load_reference_files(
        _get_inputs(spark, args), _get_warehouse(spark, args)
    )
    return all(result.is_current for result in load_results)


@_register_command("build", *_WAREHOUSE, "--as-of", "--if-requested")
def _build(spark: SparkSession, args: Namespace) -> bool:
    """Build and check the models from the source tables in the warehouse."""
    warehouse = _get_warehouse(spark, args)
    report = full_run.process_rebuild_requests(
        warehouse, _resolve_as_of(args), not args.if_requested
    )
    return report is None or _report_checks(report)


@_register_command("rebuild", "--inputs", *_WAREHOUSE, "--as-of")
def _rebuild(spark: SparkSession, args: Namespace) -> bool:
    """Build and check the models from externally loaded raw tables."""
    inputs = Inputs(spark, args.inputs)
    return _report_checks(
        rebuild.rebuild(inputs, _get_warehouse(spark, args), _resolve_as_of(args))
    )


@_register_command("check", *_WAREHOUSE)
def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality checks on the published models."""
    return _report_checks(rebuild.check_warehouse(_get_warehouse(spark, args)))


@_register_command("failures", "model", *_WAREHOUSE, *_RESULT)
def _show_failures(spark: SparkSession, args: Namespace) -> bool:
    """List the rows and keys that failed a model's checks."""
    return _output_result(
        rebuild.explain_failures(_get_warehouse(spark, args), args.model), args
    )


@_register_command("freshness", *_WAREHOUSE)
def _check_freshness(spark: SparkSession, args: Namespace) -> bool:
    """Check the freshness of the raw station and population tables."""
    stations, population = (
        _get_warehouse(spark, args).table(RAW, name, INPUT_TABLES[name]).read()
        for name in ("stations", "state_population")
    )
    results = source_freshness(stations, population, datetime.now(UTC)).collect()
    for result in results:
        print(f"{result.source}: {result.status}, age in seconds: {result.age_seconds}")
    return all(result.status != "error" for result in results)


@_register_command("archive", *_INPUTS, "--location", "--polls")
def _archive(spark: SparkSession, args: Namespace) -> bool:
    """Write the landed station files to the typed archive and its quarantine."""
    inputs = _get_inputs(spark, args)
    files = (
        inputs.read_pulls(args.polls) if args.polls else inputs.read("station_payloads")
    )
    FeedArchive(spark, args.location).backfill(files)
    return True


@_register_command("upsert", "--inputs", "--location")
def _upsert(spark: SparkSession, args: Namespace) -> bool:
    """Upsert station updates into a copy of the raw table."""
    inputs = Inputs(spark, args.inputs)
    target = merges.init_station_table(inputs.read("stations"), args.location)
    merges.upsert_stations(inputs.read("station_updates"), target)
    return True


@_register_command("history", "--inputs", "--location")
def _update_history(spark: SparkSession, args: Namespace) -> bool:
    """Apply new snapshots to the station versions and the city totals."""
    inputs = Inputs(spark, args.inputs)
    snapshots = inputs.read("station_snapshots")
    StationVersions(spark, f"{args.location}/station_versions").apply(snapshots)
    CityTotals(spark, f"{args.location}/city_totals").apply(
        snapshots, inputs.read("dim_states")
    )
    return True


@_register_command("stream", "stream", "--inputs", "--location", *_STREAM)
def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Start or resume a streaming job. It stops once caught up unless --every is set."""
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    inputs = Inputs(spark, args.inputs)
    job, stream = prepare_stream(
        args.stream, inputs, args.location, args.state_stores, **options
    )
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.drain(stream)
    return True


@_register_command("unused", "table")
def _list_unused_folders(spark: SparkSession, args: Namespace) -> bool:
    """List a table's folders from earlier or failed writes, for a retention policy to remove."""
    for folder in Table(spark, args.table).unused_folders():
        print(folder)
    return True


@_register_command("sql", "statement", *_WAREHOUSE, *_RESULT)
def _run_sql(spark: SparkSession, args: Namespace) -> bool:
    """Query the published models, such as chargelens_analytics.mart_top_cities."""
    rebuild.register_warehouse(_get_warehouse(spark, args))
    return _output_result(spark.sql(args.statement), args)


@_register_command("query", "query", "--inputs", *_RESULT)
def _run_query(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in query on a folder of input tables."""
    return _output_result(
        catalog.get_all_queries()[args.query](spark, args.inputs), args
    )


def _get_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    return (LandedFiles if args.loose_files else Inputs)(spark, args.inputs)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _resolve_as_of(args: Namespace) -> date:
    return args.as_of or datetime.now(UTC).date()


def _report_checks(report: CheckReport) -> bool:
    if not report.passed:
        report.results.filter("NOT passed").drop("passed").show(
            report.failed_checks, truncate=False
        )
    return report.passed


def _output_result(df: DataFrame, args: Namespace) -> bool:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=args.width)
    return True


def _print_queries() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:32}{query.__doc__.splitlines()[0]}")


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chargelens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chargelens").setLevel(logging.INFO)
    handler, _ = _commands[args.command]
    return (
        0 if handler(spark or build_session(args.master, dict(args.conf)), args) else 1
    )
