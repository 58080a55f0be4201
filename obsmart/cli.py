"""Command-line interface with one subcommand per job. Exits with status 1 on a failed check or invalid input."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from obsmart.jobs import (
    catalog_views,
    catch_up,
    dimensions,
    download,
    load,
    rebuild,
    refresh,
    reporting,
    setup,
    validation,
)
from obsmart.operators import freshness, requests
from obsmart.plans.index import PLANS
from obsmart.schemas import (
    DIM_SERIES,
    PAYLOADS,
    REQUESTS,
    STAGED,
    WATCHLIST,
    MissingColumnsError,
    Table,
)
from obsmart.session import build_session
from obsmart.sources import uploads
from obsmart.sources.snapshots import ConcurrentWriteError, find_unreferenced_folders
from obsmart.sources.tables import (
    open_folder,
    standalone_table_path,
    read_delivery,
    read_table,
    stream_table,
)
from obsmart.streaming import feed, loads, monitors, views
from obsmart.warehouse import open_warehouse, read_facts

logger = logging.getLogger("obsmart")

Command = Callable[[SparkSession, Namespace], None]
STREAMS = (
    "payloads",
    "landing",
    "staged",
    "changes",
    "freshness",
    "new-values",
    "failures",
    "deadlines",
)
PLAN_OPTIONS = ("as_of", "series_id", "first_month", "cutoffs")
INPUT_ERRORS = (
    MissingColumnsError,
    load.UnknownSeriesError,
    FileNotFoundError,
    AnalysisException,
)


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the star schema if it does not exist."""
    warehouse = setup.initialise(spark, args.warehouse, args.stored)
    if args.database:
        reporting.publish_persistent_views(warehouse, args.database)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a warehouse from a folder's stored tables and all its deliveries, recording lineage for every fact."""
    rebuild.rebuild(spark, args.input, args.warehouse)


def _catalogue(spark: SparkSession, args: Namespace) -> None:
    """Apply catalogue entries from CSV files."""
    dimensions.update_catalogue(
        open_warehouse(spark, args.warehouse), uploads.read_entries(spark, args.entries)
    )


def _download(spark: SparkSession, args: Namespace) -> None:
    """Download the watched series from the publisher and write the responses to the input folder."""
    publisher = download.Publisher(
        args.endpoint, args.attempts, args.pause, args.connections
    )
    if args.outstanding:
        download.record_outstanding(spark, args.outstanding, args.input)
    elif not args.resume:
        download.record_requests(_planned_requests(spark, args), args.input)
    failed_count = download.download(
        read_table(spark, args.input, REQUESTS), publisher, args.input
    )
    logger.info("%d requests have no usable answer", failed_count)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply the catalogue entries and payloads in an input folder, and optionally validate the result."""
    refreshed = refresh.run_refresh(
        spark, args.input, args.warehouse, args.look_up, args.bare_records
    ).warehouse
    if args.validate:
        watchlist = _watchlist(spark, args)
        validation.require_ok(
            validation.validate_published(
                refreshed, watchlist, args.as_of, args.max_age_days
            )
        )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process a payload backlog month by month, resuming where the previous run stopped."""
    entries, payloads = refresh.read_input(spark, args.input, args.bare_records)
    catch_up.catch_up(open_warehouse(spark, args.warehouse), entries, payloads)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Upsert each staged batch atomically."""
    warehouse = open_warehouse(spark, args.warehouse)
    staged = read_delivery(spark, args.input, STAGED)
    if args.register_unknown:
        warehouse = dimensions.register_unknown_series(warehouse, staged)
    logger.info("%d rows upserted", load.load_staged(warehouse, staged).counts.given)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Atomically upsert one batch (code, date, value, release date) from CSV or Parquet files."""
    counts = load.load_batch_file(
        open_warehouse(spark, args.warehouse), args.batch, args.batch_ts
    ).counts
    logger.info("%d rows upserted", counts.given)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay rejected batches whose codes are now in the catalogue, without overwriting later writes."""
    load.replay_rejected(
        open_warehouse(spark, args.warehouse), read_delivery(spark, args.input, STAGED)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert historical data from uploaded CSV files, quarantining invalid rows."""
    load.load_uploads(
        open_warehouse(spark, args.warehouse),
        args.uploads,
        args.batch_ts,
        args.multi_line,
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Fail unless every watched series has recent data."""
    facts = _watched_facts(spark, args)
    validation.require_ok(
        freshness.validate(
            _watchlist(spark, args), facts, args.as_of, args.max_age_days
        )
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the reporting views and the by-year table for dashboards, and print their Parquet folders."""
    exported = reporting.export(open_warehouse(spark, args.warehouse), args.output)
    if args.database:
        catalog_views.register_export(exported, args.database)
    for name in exported.tables:
        print(name, *exported.folders(name))


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables, backfill the date dimension, and print folders that recent versions no longer reference."""
    warehouse = dimensions.complete_calendar(
        setup.compact(open_warehouse(spark, args.warehouse))
    )
    for folder in find_unreferenced_folders(warehouse, args.keep_versions):
        print(folder)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query over files arriving in the input folder."""

    def read_stream(table: Table) -> DataFrame:
        return stream_table(spark, standalone_table_path(args.input, table), table)

    warehouse = open_warehouse(spark, args.warehouse)
    output = args.output or f"{args.warehouse}/streams/{args.stream}"
    match args.stream:
        case "payloads":
            query = loads.start_payload_ingestion(
                warehouse, read_stream(PAYLOADS), args.every
            )
        case "landing":
            query = loads.start_landing_ingestion(warehouse, args.input, args.every)
        case "staged":
            query = loads.start_staged_ingestion(
                warehouse, read_stream(STAGED), args.every
            )
        case "changes":
            query = views.start_changes_stream(
                read_stream(STAGED), read_facts(warehouse), output, args.every
            )
        case "freshness":
            query = views.start_freshness_stream(
                read_stream(STAGED), read_facts(warehouse), output, args.every
            )
        case "new-values":
            query = feed.start_new_values_stream(
                read_stream(STAGED), warehouse, output, args.every
            )
        case "failures":
            query = monitors.start_failure_monitor(
                read_stream(PAYLOADS), output, args.every
            )
        case _:
            query = monitors.start_deadline_monitor(
                read_stream(REQUESTS), read_stream(PAYLOADS), output, args.every
            )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report or check on a data folder."""
    plan = PLANS[args.name]
    options = {
        name: getattr(args, name)
        for name in PLAN_OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(plan).parameters.keys()
    ):
        raise SystemExit(f"{args.name} does not take {', '.join(unsupported)}")
    result_df = plan(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _watchlist(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.series:
        return spark.createDataFrame(
            [(code,) for code in args.series], "series_id string"
        )
    return read_table(spark, args.input or args.warehouse, WATCHLIST)


def _watched_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_facts(open_folder(spark, args.warehouse), args.series)


def _planned_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    today = datetime.now(UTC).date()
    starts = (
        None
        if args.years is None
        else requests.get_lookback_starts(
            _watched_facts(spark, args), args.years, today
        )
    )
    catalogue = read_table(spark, args.warehouse, DIM_SERIES)
    first_id = download.next_request_id(spark, args.input)
    return requests.plan_requests(
        _watchlist(spark, args),
        catalogue,
        args.date_from,
        args.date_to,
        starts,
        first_id,
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_series_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--series",
        nargs="+",
        metavar="CODE",
        help="the watched series (default: the watchlist)",
    )


def _add_parsing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bare-records",
        action="store_true",
        help="a body that names no columns is all data",
    )


def _add_validation_options(parser: ArgumentParser) -> None:
    _add_series_option(parser)
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    parser.add_argument("--max-age-days", type=int, default=freshness.MAX_AGE_DAYS)


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. The parsed ``run`` attribute holds the subcommand's handler."""
    parser = ArgumentParser(prog="obsmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    command = add_command("init", _init, "warehouse")
    command.add_argument(
        "--stored", metavar="PATH", help="a folder of stored tables to take over"
    )
    command.add_argument(
        "--database", help="keep the reporting views current in this catalog database"
    )

    add_command("rebuild", _rebuild, "warehouse", "input")

    add_command("catalogue", _catalogue, "warehouse", "entries")

    command = add_command("download", _download, "warehouse", "input")
    command.add_argument(
        "--endpoint",
        action="append",
        required=True,
        help="a URL template; repeat for fallbacks",
    )
    command.add_argument(
        "--date-from", type=date.fromisoformat, default=requests.HISTORY_START
    )
    command.add_argument("--date-to", type=date.fromisoformat, help="default: no end")
    command.add_argument(
        "--years",
        type=int,
        help="fetch only so many stored years again, and miss older revisions",
    )
    command.add_argument(
        "--outstanding",
        metavar="PATH",
        help="ask only for what an earlier input folder still lacks",
    )
    command.add_argument(
        "--attempts", type=int, default=download.Publisher.attempts, help="per endpoint"
    )
    command.add_argument(
        "--pause",
        type=float,
        default=download.Publisher.pause_seconds,
        help="in seconds",
    )
    command.add_argument(
        "--connections", type=int, default=download.Publisher.connections
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="only work off the requests already recorded",
    )
    _add_series_option(command)

    command = add_command("refresh", _refresh, "warehouse", "input")
    command.add_argument(
        "--look-up", metavar="CODE", help="log this series' latest value afterwards"
    )
    command.add_argument(
        "--validate",
        action="store_true",
        help="fail unless every watched series is recent",
    )
    _add_validation_options(command)
    _add_parsing_options(command)

    _add_parsing_options(add_command("catch-up", _catch_up, "warehouse", "input"))

    command = add_command("load", _load, "warehouse", "input")
    command.add_argument(
        "--register-unknown",
        action="store_true",
        help="add placeholders for unknown codes first",
    )

    add_command("replay", _replay, "warehouse", "input")

    command = add_command("upsert", _upsert, "warehouse", "batch")
    command.add_argument(
        "--batch-ts", type=_instant, help="the fetch time of all rows (default: now)"
    )

    command = add_command("backfill", _backfill, "warehouse", "uploads")
    command.add_argument(
        "--batch-ts",
        type=_instant,
        help="the fetch time of files that have none (default: now)",
    )
    command.add_argument(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )

    command = add_command("validate", _validate, "warehouse")
    command.add_argument(
        "--input",
        metavar="PATH",
        help="the folder with the watchlist (default: the warehouse)",
    )
    _add_validation_options(command)

    command = add_command("export", _export, "warehouse", "output")
    command.add_argument(
        "--database", help="also point views in this catalog database at the export"
    )

    command = add_command("maintain", _maintain, "warehouse")
    command.add_argument("--keep-versions", type=int, default=10)

    command = add_command("follow", _follow, "warehouse", "input")
    command.add_argument("stream", choices=STREAMS)
    command.add_argument(
        "--output", metavar="PATH", help="where a view or monitor publishes"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes' (default: stop when caught up)",
    )

    command = add_command("query", _query, "data")
    command.add_argument(
        "name", choices=sorted(PLANS), metavar="NAME", help="one of %(choices)s"
    )
    command.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet folder (default: show the first rows)",
    )
    command.add_argument("--as-of", type=date.fromisoformat)
    command.add_argument("--series-id")
    command.add_argument("--first-month", type=date.fromisoformat)
    command.add_argument("--cutoffs", type=date.fromisoformat, nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (validation.ValidationError, ConcurrentWriteError, *INPUT_ERRORS) as error:
        logger.error("%s", error)
        return 1
    return 0
