"""Command-line interface for batch jobs, streaming jobs and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from playtide.functions.text import GAME_URL_PREFIX
from playtide.functions.times import as_utc
from playtide.jobs.cycle import NothingLandedError, run_cycle
from playtide.jobs.dashboard import export_dashboard, export_games_jsonl
from playtide.jobs.ingest import import_legacy, load_history, run_ingest
from playtide.jobs.onboarding import NewRule, current_rules, onboard_category
from playtide.jobs.reports import publish_reports, read_reports
from playtide.jobs.upkeep import compact_history, repair_history
from playtide.operators.ingest import MAX_CANDIDATES
from playtide.operators.movers import CUTOFF_MODES, DAILY, WEEKLY, Period
from playtide.operators.reports import DEFAULT_CHAT_ID
from playtide.operators.rules import UnknownCategoryError
from playtide.plans.catalog import get_named_queries
from playtide.session import build_session
from playtide.sources.tables import Tables
from playtide.sources.warehouse import Warehouse
from playtide.streaming import snapshots
from playtide.streaming.ingest import stream_ingest
from playtide.streaming.landing import Landing

_STREAMING_JOBS = {
    "ingest": stream_ingest,
    "metrics": snapshots.stream_game_metrics,
    "reports": snapshots.stream_movers_reports,
    "alerts": snapshots.stream_surge_alerts,
    "latest": snapshots.stream_latest_snapshots,
    "windows": snapshots.stream_category_windows,
    "sessions": snapshots.stream_presence_sessions,
}


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _ingest(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Ingest landed polls into the snapshot store."""
    rules = current_rules(tables.rules, warehouse)
    print(run_ingest(tables.feeds, rules, warehouse, args.category, args.cap))


def _load_history(_: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Load historical snapshots into the store."""
    load_history(tables.snapshots, warehouse)


def _import_legacy(
    args: argparse.Namespace, tables: Tables, warehouse: Warehouse
) -> None:
    """Merge legacy per-category dumps into the store."""
    legacy_df = replace(tables, legacy_stores=dict(args.dump) or None).legacy_snapshots
    import_legacy(legacy_df, warehouse).groupBy("outcome").count().show()


def _compact(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Copy the store to a new warehouse, downsampling old history to one sample per day."""
    target = Warehouse(tables.spark, args.into).store
    compact_history(warehouse.store.read(), target, args.keep_from)


def _repair(_: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Write a copy of the store with invalid counts removed and missing values filled."""
    print(
        f"Filled values in {repair_history(warehouse.store.read(), warehouse).count()} rows"
    )


def _onboard(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Add a category and backfill its history from existing snapshots."""
    rule = NewRule(
        args.category, args.label or args.category, args.min_players, args.keywords
    )
    onboard_category(rule, tables.rules, warehouse)


def _export(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Export the dashboard from the store."""
    samples = warehouse.store.samples()
    if args.lines:
        export_games_jsonl(samples, warehouse, args.url_prefix)
    else:
        rules = current_rules(tables.rules, warehouse)
        print(
            export_dashboard(
                samples, rules, warehouse, args.updated_at, args.url_prefix
            )
        )


def _report(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Write top-movers messages from the store to the outbox, and print them."""
    period = Period((WEEKLY if args.weekly else DAILY).hours, args.cutoff)
    samples = warehouse.store.samples(
        first_date=period.start(args.as_of).date(), last_date=args.as_of.date()
    )
    rules = current_rules(tables.rules, warehouse)
    publish_reports(
        samples, rules, warehouse, args.as_of, period, args.category, args.chat_id
    )
    messages = read_reports(warehouse, args.as_of, period, args.category)
    for message in messages.orderBy("category").toLocalIterator():
        print(message.text, end="\n\n")


def _cycle(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Ingest, export the dashboard and write the daily reports."""
    rules = current_rules(tables.rules, warehouse)
    as_of = run_cycle(tables.feeds, rules, warehouse, args.chat_id, args.url_prefix)
    print(f"Finished as of {as_of.isoformat()}")


def _stream(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Run a streaming job on the Parquet files in a landing directory."""
    options = {
        "ingest": lambda: {"tables": tables},
        "metrics": lambda: {"url_prefix": args.url_prefix},
        "reports": lambda: {
            "rules": current_rules(tables.rules, warehouse),
            "chat_id": args.chat_id,
        },
    }.get(args.job, dict)()
    landing = Landing(args.landing, args.interval)
    _STREAMING_JOBS[args.job](
        landing, warehouse=warehouse, **options
    ).awaitTermination()


def _query(args: argparse.Namespace, tables: Tables, warehouse: Warehouse) -> None:
    """Run a named query and either preview the result or write it to Parquet."""
    query = get_named_queries()[args.name]
    options = dict(_parse_query_option(query, setting) for setting in args.set)
    if "warehouse_dir" in inspect.signature(query).parameters:
        options["warehouse_dir"] = warehouse.root
    result = query(tables.spark, tables.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _parse_query_option(query: Callable, setting: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, inferring the value's type from the query parameter's default."""
    name, _, raw_value = setting.partition("=")
    parameter = inspect.signature(query).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise argparse.ArgumentTypeError(f"{query.__name__} has no option {name!r}")
    converters = {
        datetime: _moment,
        date: date.fromisoformat,
        tuple: lambda items: items.split(","),
    }
    return name, converters.get(type(parameter.default), str)(raw_value)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--warehouse", required=handler is not _query, help="folder to write to"
        )
        if handler is not _query:
            subparser.add_argument(
                "--rules", help="JSON file of rules; default: the input table"
            )
        subparser.set_defaults(run=handler, rules=None)
        return subparser

    add_command("load-history", _load_history)
    add_command("import-legacy", _import_legacy).add_argument(
        "--dump",
        nargs=2,
        action="append",
        default=[],
        metavar=("CATEGORY", "PATH"),
        help="one category's store as Parquet; default: the input table",
    )
    ingest = add_command("ingest", _ingest)
    export = add_command("export", _export)
    report = add_command("report", _report)
    cycle = add_command("cycle", _cycle)
    stream = add_command("stream", _stream)
    timestamp_kwargs = {
        "type": _moment,
        "default": datetime.now(UTC),
        "help": "ISO 8601 time; default: now",
    }
    for subparser in (ingest, report):
        subparser.add_argument("--category", help="default: all")
    for subparser in (export, cycle, stream):
        subparser.add_argument(
            "--url-prefix", default=GAME_URL_PREFIX, help="of a game's page"
        )
    for subparser in (report, cycle, stream):
        subparser.add_argument("--chat-id", default=DEFAULT_CHAT_ID)
    ingest.add_argument(
        "--cap", type=int, default=MAX_CANDIDATES, help="games kept per run"
    )
    export.add_argument("--updated-at", **timestamp_kwargs)
    export.add_argument("--lines", action="store_true", help="one JSON line per game")
    report.add_argument("--as-of", **timestamp_kwargs)
    report.add_argument(
        "--weekly", action="store_true", help="seven days instead of one"
    )
    report.add_argument("--cutoff", choices=CUTOFF_MODES, default=DAILY.cutoff)

    compact = add_command("compact", _compact)
    compact.add_argument("--into", required=True, help="folder of the new warehouse")
    compact.add_argument(
        "--keep-from", required=True, type=_moment, help="thin only before this"
    )

    add_command("repair", _repair)
    onboard = add_command("onboard", _onboard)
    onboard.add_argument("category")
    onboard.add_argument(
        "--keywords", nargs="+", required=True, help="parts of lower-cased names"
    )
    onboard.add_argument("--label", help="display name; default: the category")
    onboard.add_argument("--min-players", type=int, help="default: 5000")

    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    stream.add_argument(
        "--interval", help='such as "5 minutes"; default: stop when caught up'
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    query.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a SparkSession if none is given."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("playtide").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        args.run(
            args,
            Tables(spark, args.data, args.rules),
            Warehouse.at(spark, args.warehouse),
        )
    except (
        UnknownCategoryError,
        NothingLandedError,
        argparse.ArgumentTypeError,
    ) as error:
        print(f"playtide: {error}", file=sys.stderr)
        return 1
    return 0
