"""Build, maintain and query a taxi trip warehouse."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterhouse.catalog import ALL_TABLES, open_warehouse
from meterhouse.models import queries as model_queries
from meterhouse.plans import compaction, deliveries, gold, increments, lookup
from meterhouse.plans.bronze import EmptySource
from meterhouse.plans.refresh import (
    rebuild_from_bronze,
    refresh_incrementally,
    refresh_warehouse,
)
from meterhouse.reports import loads, questions
from meterhouse.reports import queries as report_queries
from meterhouse.reports.queries import REPORTING_MONTH
from meterhouse.session import build_session
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import records, summaries
from meterhouse.streaming.feed import Feed
from meterhouse.tables import LOAD_AUDIT, TRIPS, ZONES

log = logging.getLogger("meterhouse")

REPORTS = {
    name: query
    for module in (report_queries, model_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

RECORD_STREAMS = {
    "bronze": records.ingest_new_files,
    "deliveries": records.ingest_deliveries,
    "distinct": records.drop_repeats,
    "silver": records.split_trips,
}
SUMMARY_STREAMS = {
    "daily-mart": summaries.keep_daily_mart,
    "zone-performance": summaries.keep_zone_performance,
    "reject-alerts": summaries.keep_reject_alerts,
    "demand-windows": summaries.keep_demand_windows,
    "activity-spells": summaries.keep_activity_spells,
}


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver and gold from a trip file and a zone lookup."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    formats = args.trips_format, args.zones_format
    refresh_warehouse(
        warehouse, args.trips, args.zones, *formats, multiline=not args.split_csv
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Carry the new deliveries through bronze, silver and gold, without a rebuild."""
    files = spark.read.parquet(args.files)
    lines = spark.read.parquet(args.csv_lines)
    refresh_incrementally(
        _open(spark, args), files, deliveries.Landing(args.landing), lines
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Check and load into bronze the new deliveries of a list of paths and formats."""
    deliveries.load_file_deliveries(_open(spark, args), spark.read.parquet(args.files))


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from what bronze holds."""
    rebuild_from_bronze(_open(spark, args))


def ask(spark: SparkSession, args: Namespace) -> None:
    """Answer the ten business questions."""
    for name, answer in questions.answer_all(_open(spark, args), *args.month).items():
        _output_report(answer, name, args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """List the audit log, newest first."""
    entries = _open(spark, args).read(LOAD_AUDIT)
    _output_report(loads.audit_history(entries), "audit_history", args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the warehouse's tables and views."""
    _open(spark, args)
    _output_report(spark.sql(args.query), "result", args)


def receive(spark: SparkSession, args: Namespace) -> None:
    """Take in the deliveries that one of the incremental jobs has not seen yet."""
    warehouse = _open(spark, args)
    files = spark.read.parquet(args.files)
    if args.into == "csv":
        deliveries.load_csv_deliveries(
            warehouse, files, spark.read.parquet(args.landing)
        )
        return
    landed = deliveries.Landing(args.landing)
    match args.into:
        case "bronze":
            deliveries.load_once(warehouse, files, landed)
        case "corrections":
            deliveries.apply_corrections(warehouse, files, landed)
        case "silver":
            increments.append_new_trips(warehouse, files, landed)
        case "mart":
            increments.merge_late_trips(warehouse, files, landed, warehouse.read(ZONES))


def revise(spark: SparkSession, args: Namespace) -> None:
    """Merge zone revisions, release the trips that waited for them, and rebuild gold."""
    warehouse = _open(spark, args)
    revisions = spark.read.parquet(args.revisions)
    lookup.revise_zones(warehouse, revisions)
    lookup.replay_quarantine(warehouse, revisions)
    gold.refresh_gold(warehouse, warehouse.read(TRIPS))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current as trip files arrive."""
    warehouse = _open(spark, args)
    feed = Feed(args.feed, args.files_per_batch, args.every)
    running = [
        (
            RECORD_STREAMS[job](warehouse, feed)
            if job in RECORD_STREAMS
            else SUMMARY_STREAMS[job](warehouse, feed, warehouse.read(ZONES))
        )
        for job in args.jobs
    ]
    # Waiting in turns raises the error of any stream, not only that of the first.
    while not all([query.awaitTermination(timeout=1) for query in running]):
        pass


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a table's small files, and list the folders that it no longer needs."""
    warehouse = _open(spark, args)
    table = ALL_TABLES[args.table]
    compaction.compact(warehouse, table)
    print(*warehouse.superseded_folders(table), sep="\n")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or a model on a folder of raw inputs."""
    query = REPORTS[args.name]
    # Models learn from everything before the month's last week, and are tried on that week.
    timing = {"period": args.month, "cutoff": args.month[1] - timedelta(weeks=1)}
    wanted = {
        name: timing[name]
        for name in inspect.signature(query).parameters
        if name in timing
    }
    _output_report(query(spark, args.inputs, **wanted), args.name, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    stored.add_argument(
        "--prefix", default="", help="put before its layers' names in the catalog"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write whole results as Parquet under this folder"
    )
    result.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--month", type=month, default=REPORTING_MONTH, help="written as 2026-01"
    )

    def command(
        run: Callable, *shared: argparse.ArgumentParser, details: str = ""
    ) -> Callable:
        added = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            epilog=details,
            parents=shared,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added.add_argument

    option = command(refresh, stored)
    option("--trips", required=True)
    option("--zones", required=True)
    option("--trips-format", default="parquet")
    option("--zones-format", default="csv")
    option(
        "--split-csv",
        action="store_true",
        help="no cell of the trip files has a line break",
    )

    option = command(update, stored)
    option("--files", required=True, help="Parquet list of the deliveries")
    option(
        "--landing",
        required=True,
        help="folder with the Parquet files under file_id=<id>",
    )
    option(
        "--csv-lines", required=True, help="Parquet table of the CSV deliveries' lines"
    )

    option = command(load, stored)
    option("--files", required=True, help="Parquet list of file_id, path and file_type")

    command(rebuild, stored)
    command(ask, stored, result, dated)
    command(audit, stored, result)

    option = command(sql, stored, result)
    option("query")

    option = command(receive, stored)
    option("into", choices=["bronze", "corrections", "csv", "silver", "mart"])
    option("--files", required=True, help="Parquet list of the deliveries")
    option(
        "--landing", required=True, help="their rows by file_id; for csv, their lines"
    )

    option = command(revise, stored)
    option("--revisions", required=True)

    option = command(stream, stored)
    option("jobs", nargs="+", choices=[*RECORD_STREAMS, *SUMMARY_STREAMS])
    option("--feed", required=True, help="folder where Parquet files arrive")
    option("--files-per-batch", type=int, default=Feed.files_per_batch)
    option("--every", help="keep watching at this interval, such as '1 minute'")

    option = command(compact, stored)
    option("table", choices=ALL_TABLES, metavar="table")

    listing = "\n".join(f"{name:27}{query.__doc__}" for name, query in REPORTS.items())
    option = command(report, result, dated, details=listing)
    option("name", choices=REPORTS, metavar="name", help="one of those listed below")
    option(
        "--inputs",
        required=True,
        help="folder with raw_taxi_trips.parquet and the rest",
    )
    return parser


def month(text: str) -> tuple[date, date]:
    """The first date of a month written as 2026-01, and the first date after it."""
    first = date.fromisoformat(f"{text}-01")
    return first, (first + timedelta(days=31)).replace(day=1)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a job refused its input."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, ValueError, EmptySource) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _open(spark: SparkSession, args: Namespace) -> Warehouse:
    return open_warehouse(spark, args.warehouse, args.prefix)


def _output_report(result: DataFrame, name: str, args: Namespace) -> None:
    if args.output:
        result.write.parquet(f"{args.output}/{name}")
    else:
        print(name)
        result.show(args.show, truncate=False)
