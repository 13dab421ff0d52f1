"""The command line: one subcommand per job, for ``spark-submit`` or ``python -m tillhouse``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import crawlers, serving
from tillhouse.governance.extracts import publish_extracts
from tillhouse.governance.live import query_as
from tillhouse.lake import Lake
from tillhouse.operators.summarize import sales_by_category, sales_by_region, sales_cube
from tillhouse.plans import curation, maintenance, responses, retention
from tillhouse.plans.compaction import TARGET_FILE_BYTES, compact_table
from tillhouse.plans.dead_letters import replay_dead_letters
from tillhouse.plans.nightly import refresh_lake
from tillhouse.plans.summaries import merge_load, summary_job
from tillhouse.plans.uploads import curate_feeds
from tillhouse.plans.validation import validate_lines
from tillhouse.session import build_session
from tillhouse.sources.curated import CuratedTable, open_table, scan_curated
from tillhouse.sources.records import read_records
from tillhouse.sources.results import save_query_result
from tillhouse.streaming import buffers, monitors, redeliveries, refunds, sales
from tillhouse.streaming.incremental import curate_incremental
from tillhouse.streaming.ingest import INGEST_INTERVAL_SECONDS, ingest_stream

STREAMS = {
    "region-totals": sales.track_region_totals,
    "hourly-sales": sales.track_hourly_sales,
    "latest-sales": sales.track_latest_sales,
    "refunds": refunds.track_refunds,
    "unique-records": redeliveries.drop_redeliveries,
    "failures": monitors.watch_failures,
    "activity": monitors.watch_activity,
}

REPORT_PACKAGES = (
    "operators",
    "plans",
    "streaming",
    "catalog",
    "governance",
    "audits",
    "analytics",
    "models",
)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Normalize pushed records and land them in the raw zone."""
    start = buffers.deliver_buffers if args.small_objects else ingest_stream
    start(
        _read_input_records(spark, args, args.archive), _build_lake(args), args.interval
    ).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current straight from the pushed records."""
    STREAMS[args.stream](
        _read_input_records(spark, args), _build_lake(args), args.interval
    ).awaitTermination()


def watch_keys(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the keys that producers send but the catalog does not know."""
    catalog = spark.read.parquet(args.catalog)
    query = monitors.watch_keys(
        _read_input_records(spark, args), catalog, _build_lake(args), args.interval
    )
    query.awaitTermination()


def answer(spark: SparkSession, args: Namespace) -> int:
    """Answer stored batches of records and print how many records they held."""
    if args.format == "json":
        return responses.process_request_documents(spark, args.requests, args.responses)
    return responses.write_responses(spark.read.parquet(args.requests), args.responses)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check a Parquet table of raw lines against the registered types, quarantining misfits."""
    lines = spark.read.parquet(args.lines)
    catalog = spark.read.parquet(args.catalog)
    validate_lines(lines, catalog, args.valid, args.quarantine)


def replay(spark: SparkSession, args: Namespace) -> int:
    """Land the events that can be recovered from dead letters."""
    return replay_dead_letters(spark, _build_lake(args))


def curate(spark: SparkSession, args: Namespace) -> None:
    """Append a whole raw zone to a curated table."""
    curation.curate_job(spark, args.raw, args.curated, args.rejects, args.per_row)


def curate_new(spark: SparkSession, args: Namespace) -> None:
    """Curate the raw files that earlier runs have not seen."""
    curate_incremental(
        spark, _build_lake(args), max_bytes_per_batch=args.max_bytes_per_batch
    )


def curate_uploads(spark: SparkSession, args: Namespace) -> dict[str, str]:
    """Curate uploaded feeds and print the status of each."""
    return curate_feeds(spark, args.uploads, args.curated)


def curate_export(spark: SparkSession, args: Namespace) -> None:
    """Standardize a flat export and append it to a curated table."""
    export = spark.read.load(args.export, format=args.format, header=True)
    curation.curate_export(export, args.curated)


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Replace a summary of a curated table, by region unless told otherwise."""
    by_column = (
        partial(sales_by_category, column=args.by) if args.by else sales_by_region
    )
    summary_job(
        spark, args.curated, args.summary, sales_cube if args.cube else by_column
    )


def merge_summary(spark: SparkSession, args: Namespace) -> None:
    """Add one nightly load of a curated table to the summary per day and region."""
    day = date.fromisoformat(args.load_date)
    rows = scan_curated(spark, args.curated)
    merge_load(rows.filter(rows["load_date"] == day), args.summary, f"load-{day}")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly refresh: curate new files, summarize, update the catalog."""
    refresh_lake(spark, _build_lake(args))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Curate one arrival day again, replacing its rows."""
    curation.backfill_day(spark, args.raw, args.curated, date.fromisoformat(args.day))


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of raw lines into a curated table by sale id."""
    maintenance.upsert_lines(spark.read.parquet(args.lines), args.curated)


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Collapse the copies that reruns left in a curated table."""
    maintenance.remove_rerun_copies(spark, args.curated)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table's small files into well-sized ones."""
    compact_table(open_table(spark, args.table), args.target_bytes)


def retain(spark: SparkSession, args: Namespace) -> str:
    """Erase the identity fields of old rows and print the folders that are safe to purge."""
    lake = _build_lake(args)
    catalog = spark.read.parquet(args.catalog)
    retention.erase_sensitive_columns(
        CuratedTable(spark, lake.sales), catalog, args.cutoff
    )
    return "\n".join(
        retention.list_superseded_folders(spark, lake, timedelta(args.days))
    )


def archive(spark: SparkSession, args: Namespace) -> int:
    """Move old raw files into a compressed archive and print how many there were."""
    now = args.now or datetime.now(UTC).replace(tzinfo=None)
    return retention.archive_objects(
        spark, args.raw, args.archive, now, timedelta(args.days)
    )


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Register the raw, curated and summary tables in the catalog."""
    crawlers.crawl_lake(spark, _build_lake(args))


def query(spark: SparkSession, args: Namespace) -> str:
    """Run SQL or a saved query and print where its result is stored."""
    if args.crawl:
        crawl(spark, args)
    sql = serving.SAVED_QUERIES[args.saved] if args.saved else args.sql
    if args.governed:
        principal, grants = args.governed
        rows = query_as(spark, principal, sql, spark.read.parquet(grants))
    else:
        rows = serving.query_lake(spark, sql)
    return save_query_result(rows, _build_lake(args), args.saved or args.name)


def extracts(spark: SparkSession, args: Namespace) -> dict[str, str]:
    """Publish the columns that each principal may read and print where they are."""
    rows = scan_curated(spark, args.curated)
    grants = spark.read.parquet(args.grants)
    return publish_extracts(rows, grants, args.principals, args.folder)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder and write its result as Parquet."""
    discover_reports()[args.name](spark, args.data_dir).write.parquet(args.output)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in REPORT_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description="The jobs of a sales lake.")
    commands = parser.add_subparsers(required=True, metavar="command")

    lake = ArgumentParser(add_help=False)
    lake.add_argument("lake", help="the folder that holds the zones")
    for zone in fields(Lake):
        lake.add_argument(
            f"--{zone.name}", help=f"the {zone.name} folder, if it lies elsewhere"
        )

    stream = ArgumentParser(add_help=False, parents=[lake])
    stream.add_argument("drop_folder", help="where producers push files of envelopes")
    stream.add_argument("--format", choices=["parquet", "json"], default="parquet")
    stream.add_argument(
        "--interval", type=float, default=INGEST_INTERVAL_SECONDS, help="seconds"
    )
    stream.add_argument(
        "--once", dest="interval", action="store_const", help="catch up and end"
    )

    def command(
        job: Callable, *paths: str, like: ArgumentParser | None = None
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        about = job.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=[like] if like else []
        )
        added.set_defaults(job=job)
        for path in paths:
            added.add_argument(path)
        return added

    landing = command(ingest, like=stream)
    landing.add_argument(
        "--small-objects",
        action="store_true",
        help="land objects of at most 60 seconds and 1 MB",
    )
    landing.add_argument(
        "--archive", help="where finished files go, if nothing else reads them"
    )
    command(watch, like=stream).add_argument("stream", choices=STREAMS)
    command(watch_keys, "catalog", like=stream)
    command(replay, like=lake)
    answering = command(answer, "requests", "responses")
    answering.add_argument("--format", choices=["json", "parquet"], default="json")
    command(validate, "lines", "catalog", "valid", "quarantine")

    whole_zone = command(curate, "raw", "curated")
    whole_zone.add_argument("--rejects", help="where malformed lines go")
    whole_zone.add_argument(
        "--per-row", action="store_true", help="let each line use its amount"
    )
    command(curate_new, like=lake).add_argument("--max-bytes-per-batch", type=int)
    command(curate_uploads, "uploads", "curated")
    command(curate_export, "export", "curated").add_argument(
        "--format", default="parquet"
    )

    grouping = command(summarize, "curated", "summary").add_mutually_exclusive_group()
    grouping.add_argument("--by", help="the column to total by")
    grouping.add_argument(
        "--cube", action="store_true", help="by region, category and channel"
    )
    command(merge_summary, "curated", "summary", "load_date")
    command(refresh, like=lake)

    command(backfill, "raw", "curated", "day")
    command(upsert, "lines", "curated")
    command(dedupe, "curated")
    command(compact, "table").add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    retaining = command(retain, "catalog", like=lake)
    retaining.add_argument(
        "cutoff", type=date.fromisoformat, help="the first load date to spare"
    )
    retaining.add_argument(
        "--days", type=int, default=0, help="list only folders at least so old"
    )
    archiving = command(archive, "raw", "archive")
    archiving.add_argument("--days", type=int, default=retention.ARCHIVE_AFTER.days)
    archiving.add_argument(
        "--now", type=datetime.fromisoformat, help="the time of the run, in UTC"
    )

    command(crawl, like=lake)
    asking = command(query, like=lake)
    asking.add_argument(
        "--name", default="adhoc", help="the name to store the result of --sql under"
    )
    asking.add_argument(
        "--crawl", action="store_true", help="register the tables first"
    )
    asking.add_argument(
        "--governed",
        nargs=2,
        metavar=("PRINCIPAL", "GRANTS"),
        help="obey a table of grants",
    )
    text = asking.add_mutually_exclusive_group(required=True)
    text.add_argument("--sql")
    text.add_argument("--saved", choices=serving.SAVED_QUERIES)
    command(extracts, "curated", "grants", "folder").add_argument(
        "principals", nargs="+"
    )
    reporting = command(report)
    reporting.add_argument(
        "name", choices=discover_reports(), metavar="name", help="one of %(choices)s"
    )
    reporting.add_argument("data_dir")
    reporting.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    outcome = args.job(spark or build_session(f"tillhouse {args.job.__name__}"), args)
    if outcome is not None:
        print(outcome)


def _build_lake(args: Namespace) -> Lake:
    elsewhere = {zone.name: getattr(args, zone.name) for zone in fields(Lake)}
    return replace(
        Lake.under(args.lake),
        **{zone: path for zone, path in elsewhere.items() if path},
    )


def _read_input_records(
    spark: SparkSession, args: Namespace, archive: str | None = None
) -> DataFrame:
    return read_records(spark, args.drop_folder, True, args.format, archive=archive)
