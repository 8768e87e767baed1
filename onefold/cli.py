"""Command line for the jobs that a scheduler runs."""

from __future__ import annotations

import logging
import re
import sys
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from onefold.plans import configured, governed, history, loading, publishing, refresh
from onefold.plans.data_tests import run_data_tests
from onefold.plans.resolution import Resolution
from onefold.queries import get_all_queries
from onefold.rules import DEFAULT_VERSION, RuleError
from onefold.session import build_session
from onefold.sources.inputs import Inputs
from onefold.sources.schemas import TABLE_SCHEMAS, SchemaError
from onefold.sources.store import MissingTable, TableStore
from onefold.streaming.feed import read_feed
from onefold.streaming.jobs import STREAM_JOBS


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files of records, decisions and rules into typed tables."""
    loading.load_csv_tables(
        TableStore(spark, args.store), args.csv, args.tables, args.multiline
    )


def resolve(spark: SparkSession, args: Namespace) -> None:
    """Run the whole resolution, or resume a stopped one, and publish its tables together."""
    run = replace(
        _build_resolution(spark, args, args.run_time),
        every_exact_pair=args.every_exact_pair,
    )
    run = replace(run, rank_version=args.rank_version)
    store = TableStore(spark, args.store)
    if args.configured is None:
        refresh.resolve(run, store, args.run_id, args.stop_after)
    else:
        keys = args.configured or None
        configured.resolve_configured(run, store, keys, args.run_id, args.stop_after)


def govern(spark: SparkSession, args: Namespace) -> None:
    """Add a run with stewards' walls, survivorship by policy and stable keys to a store."""
    run = _build_resolution(spark, args, args.run_time)
    governed.resolve_governed(run, TableStore(spark, args.store), args.run_id)


def test(spark: SparkSession, args: Namespace) -> int:
    """Test the tables of a finished resolution. Exits with 1 if a test fails."""
    results = run_data_tests(TableStore(spark, args.store).current())
    for name, failures in results.failures.items():
        print(f"FAIL {name}: {failures}" if failures else f"pass {name}")
    return 0 if results.passed else 1


def publish(spark: SparkSession, args: Namespace) -> None:
    """Expose a finished resolution in the catalog, one namespace per layer."""
    inputs = _load_inputs(spark, args)
    publishing.publish_layers(TableStore(spark, args.store), inputs, args.prefix)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Record the runs of the given dates under stable keys, skipping those already recorded."""
    snapshot = _build_resolution(spark, args, args.snapshot_time)
    history.backfill(TableStore(spark, args.store), snapshot, args.dates)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from Parquet files of changes or decisions as they land."""
    job = STREAM_JOBS[args.name]
    feed = read_feed(spark, args.feed, job.feed, args.files_per_batch)
    snapshot = _build_resolution(spark, args, datetime.now(UTC))
    job.start(
        feed, TableStore(spark, args.store), snapshot, args.every
    ).awaitTermination()


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a store that only earlier releases read, so that they can be expired."""
    for folder in TableStore(spark, args.store).unused_folders():
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or save all of them."""
    result = get_all_queries()[args.name](spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="onefold", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--input": {
            "required": True,
            "help": "folder of <table>.parquet, or a loaded store",
        },
        "--store": {"required": True, "help": "folder of the output tables"},
        "--rule-version": {"default": DEFAULT_VERSION},
        "--column": {
            "action": "append",
            "type": _column_mapping,
            "metavar": "TABLE.COLUMN=NAME",
            "help": "a source's own name for a column",
        },
    }

    def command(job: Callable, *options: str) -> Callable:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for option in options:
            sub.add_argument(option, **shared[option])
        return sub.add_argument

    option = command(load, "--store")
    option("--csv", required=True, help="folder of <table>.csv")
    option(
        "--tables",
        nargs="+",
        choices=TABLE_SCHEMAS,
        default=loading.CSV_TABLES,
        metavar="TABLE",
    )
    option(
        "--multiline",
        action=BooleanOptionalAction,
        default=True,
        help="allow line breaks in cells, or let many tasks share one large file",
    )

    option = command(resolve, *shared)
    option(
        "--run-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO time; default: now",
    )
    option("--run-id", help="give the same id again to resume")
    option("--stop-after", choices=refresh.STAGES)
    option("--rank-version", help="take the source ranks from another rule version")
    option(
        "--configured",
        nargs="*",
        metavar="KEY",
        help="use the version's comparators, and these blocking keys or those of the rule table",
    )
    option(
        "--every-exact-pair",
        action=BooleanOptionalAction,
        default=True,
        help="list all pairs of a shared tax id or of copies in the evidence, or one per member",
    )

    option = command(govern, *shared)
    option(
        "--run-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO time; default: now",
    )
    option(
        "--run-id",
        type=int,
        required=True,
        help="a run that is already stored is skipped",
    )

    command(test, "--store")
    command(unused, "--store")

    option = command(publish, "--input", "--store", "--column")
    option("--prefix", default="", help="put in front of each namespace")

    option = command(backfill, *shared)
    option(
        "--snapshot-time", type=_instant, required=True, help="ISO time of the snapshot"
    )
    option("--dates", nargs="*", type=date.fromisoformat, default=[], metavar="DATE")

    option = command(stream, *shared)
    option("name", choices=STREAM_JOBS)
    option("--feed", required=True, help="folder in which the files land")
    option("--files-per-batch", type=int)
    option("--every", help="keep running with this interval, such as '5 minutes'")

    option = command(query)
    option("name", choices=get_all_queries(), metavar="name")
    option("--input", required=True, help="folder of <table>.parquet")
    option("--save", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit code: 2 if its inputs or rules are unusable."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("onefold").setLevel(logging.INFO)
    try:
        return args.job(SparkSession.getActiveSession() or build_session(), args) or 0
    except (MissingTable, RuleError, SchemaError) as error:
        print(f"onefold: {error}", file=sys.stderr)
        return 2


def _load_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    loaded = TableStore(spark, args.input).current()
    inputs = (
        Inputs.from_store(loaded)
        if loaded.tables
        else Inputs.from_parquet(spark, args.input)
    )
    columns: dict[str, dict[str, str]] = {}
    for table, column, own_name in args.column or ():
        columns.setdefault(table, {})[column] = own_name
    return inputs.replacing(columns)


def _build_resolution(
    spark: SparkSession, args: Namespace, run_ts: datetime
) -> Resolution:
    return Resolution(_load_inputs(spark, args), run_ts, args.rule_version)


def _column_mapping(text: str) -> tuple[str, ...]:
    parts = re.fullmatch(r"(\w+)\.(\w+)=(.+)", text)
    if not parts or parts[1] not in TABLE_SCHEMAS:
        raise ArgumentTypeError(f"{text!r} is not TABLE.COLUMN=NAME for an input table")
    return parts.groups()


def _instant(text: str) -> datetime:
    """An ISO date or time, which is in UTC unless it says otherwise."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
