"""Command-line interface for the jobs: ``python -m forwardbook <command> --help``.

Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``. The exit code is 1 if any tenant failed.
"""

import argparse
import csv
import json
import logging
import os
import sys
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forwardbook.functions.rules import PRIOR_YEARS, RETENTION_DAYS
from forwardbook.operators import reports
from forwardbook.operators.requests import answer_questions
from forwardbook.plans import fact_load, legacy_import, scheduled, snapshots
from forwardbook.schemas import QUESTION_PHRASES, TENANTS
from forwardbook.sources.bucketed import bucket_facts
from forwardbook.sources.extracts import ConnectionConfig
from forwardbook.sources.store import compact_store, find_obsolete_paths
from forwardbook.streaming.feeds import (
    MERGE_FILES,
    merge_separate_feeds,
    merge_stream,
    track_separate_feeds,
    waiting_rows,
)

logger = logging.getLogger("forwardbook")

# A run consists of many small queries. These settings let them share the codegen cache and clean up checkpoints.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

REPORTS = {
    "overall": reports.yoy_overall,
    "passengers": reports.yoy_filtered_pax,
    "by-country": reports.yoy_by_country,
    "top-countries": reports.top_countries,
    "multi-year": reports.yoy_multi_year,
    "shortfall": reports.yoy_shortfall,
    "price-volume": reports.yoy_price_volume,
    "by-tour": reports.yoy_by_tour,
    "by-financial-year": reports.yoy_by_financial_year,
    "by-tag": reports.tag_breakdown,
    "any-tags": reports.yoy_any_tags,
    "by-booking-month": reports.yoy_by_booking_month,
    "trend": reports.yoy_window_trend,
}


def read_connections(path: str) -> dict[str, ConnectionConfig]:
    """Read per-tenant connection configs from a JSON file, expanding ``${NAME}`` environment variables in options."""
    connections = {}
    for tenant_id, settings in json.loads(
        Path(path).read_text(encoding="utf-8")
    ).items():
        options = {
            name: os.path.expandvars(value)
            for name, value in settings.pop("options", {}).items()
        }
        connections[tenant_id] = ConnectionConfig(**settings, options=options)
    return connections


def parse_arguments(argv: list[str] | None) -> argparse.Namespace:
    store, feeds, tenant, day, retention, sources, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument("--store", required=True, help="root folder of the store")
    feeds.add_argument(
        "--data", required=True, help="folder with the feeds and tenants.parquet"
    )
    tenant.add_argument("--tenant", help="process only this tenant")
    day.add_argument(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    retention.add_argument("--retention-days", type=int, default=RETENTION_DAYS)
    retention.add_argument("--prior-years", type=int, default=PRIOR_YEARS)
    sources.add_argument(
        "--connections",
        type=read_connections,
        help="extract from the databases in this JSON file",
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    parser = argparse.ArgumentParser(
        prog="forwardbook", description="Year-on-year analytics of forward bookings"
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=["DEBUG", "INFO", "WARN", "ERROR"]
    )
    parser.set_defaults(output=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "daily",
        parents=[feeds, store, tenant, day, retention, sources],
        help="the daily run",
    )
    commands.add_parser(
        "load", parents=[feeds, store, output], help="load the whole feeds"
    )
    commands.add_parser(
        "load-raw",
        parents=[feeds, store, output],
        help="load an extract of untyped result rows",
    )
    commands.add_parser(
        "reload",
        parents=[feeds, store, tenant, sources],
        help="extract tenants whole and load anew",
    )
    commands.add_parser(
        "reset-state",
        parents=[feeds, store],
        help="load all bookings again for new fingerprints",
    )
    commands.add_parser(
        "audit",
        parents=[store, output],
        help="compare the booking state with the facts",
    )
    commands.add_parser(
        "removable",
        parents=[store, output],
        help="list the folders that no job will read again",
    )
    commands.add_parser(
        "compact",
        parents=[store, tenant, output],
        help="fold the appended tables' files into few",
    )
    commands.add_parser(
        "waiting",
        parents=[store, output],
        help="list the streamed rows that still lack a header",
    )
    commands.add_parser(
        "publish",
        parents=[feeds, store, day, output],
        help="write all tenants' grids to the store",
    )

    command = commands.add_parser(
        "import", parents=[store], help="take over a single-machine pipeline's store"
    )
    command.add_argument("--old-store", required=True)

    command = commands.add_parser(
        "reconcile",
        parents=[feeds, store, tenant, sources],
        help="the weekly safety net",
    )
    command.add_argument(
        "--overlap-days",
        type=int,
        default=0,
        help="how far to reach back beyond the mark",
    )

    command = commands.add_parser(
        "bucket",
        parents=[store, output],
        help="copy the facts for joins without a shuffle",
    )
    command.add_argument(
        "--buckets", type=int, help="default: as many as the facts' size asks for"
    )

    command = commands.add_parser(
        "rebuild-month",
        parents=[feeds, store],
        help="replace one month of country facts",
    )
    command.add_argument("month", help="booking month as yyyy-MM")

    command = commands.add_parser(
        "stream", parents=[store], help="merge the change files that have arrived"
    )
    command.add_argument("--inbox", required=True)
    command.add_argument(
        "--separate",
        action="store_true",
        help="the inbox has folders header, country and tag",
    )
    command.add_argument("--files-per-batch", type=int, default=MERGE_FILES)

    command = commands.add_parser(
        "live", parents=[store, day, output], help="update and show the live position"
    )
    command.add_argument(
        "--inbox", required=True, help="has the folders header and country"
    )
    command.add_argument("--files-per-batch", type=int, default=MERGE_FILES)

    command = commands.add_parser(
        "snapshots",
        parents=[store, day, retention, output],
        help="the snapshot job alone",
    )
    command.add_argument(
        "--keep-later-dates", action="store_true", help="for replaying a past date"
    )

    command = commands.add_parser(
        "backfill",
        parents=[feeds, store, tenant],
        help="build a range of snapshot dates",
    )
    command.add_argument("--first-day", type=date.fromisoformat, required=True)
    command.add_argument("--last-day", type=date.fromisoformat, required=True)
    command.add_argument(
        "--enabled", action="store_true", help="without this, nothing is built"
    )

    command = commands.add_parser(
        "report", parents=[store, day, output], help="a year-on-year report"
    )
    command.add_argument("name", choices=REPORTS)
    for option in ["--tenants", "--tour-types", "--tours", "--countries", "--tags"]:
        command.add_argument(option, nargs="+", default=[])

    command = commands.add_parser(
        "ask", parents=[store, day, output], help="answer a question in plain English"
    )
    command.add_argument("--tenant", required=True)
    command.add_argument(
        "--glossary", help="Parquet table of further phrases: phrase, kind, meanings"
    )
    command.add_argument("question")
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run the selected command and return its result DataFrame, or None if it has no output."""
    match args.command:
        case "daily":
            return scheduled.run_daily(
                spark,
                args.data,
                args.store,
                args.date,
                args.retention_days,
                args.prior_years,
                args.tenant,
                connections=args.connections,
            )
        case "reconcile":
            overlap = timedelta(days=args.overlap_days)
            outcomes = scheduled.reconcile(
                spark,
                args.data,
                args.store,
                args.tenant,
                args.connections,
                overlap=overlap,
            )
            return outcomes.groupBy("tenant_id", "outcome").count()
        case "load":
            return fact_load.initial_fact_load(spark, args.data, args.store)
        case "load-raw":
            return fact_load.raw_feed_load(spark, args.data, args.store)
        case "reload":
            outcomes = scheduled.full_reload(
                spark, args.data, args.store, args.tenant, args.connections
            )
            return outcomes.groupBy("tenant_id", "outcome").count()
        case "import":
            legacy_import.import_store(spark, args.old_store, args.store)
        case "publish":
            tenants_df = spark.read.schema(TENANTS).parquet(
                f"{args.data}/tenants.parquet"
            )
            return reports.publish_grids(
                spark,
                args.store,
                [row.tenant_id for row in tenants_df.collect()],
                args.date,
            )
        case "reset-state":
            return (
                fact_load.reload_bookings(spark, args.data, args.store)
                .groupBy("tenant_id", "outcome")
                .count()
            )
        case "audit":
            return fact_load.audit_store(spark, args.store)
        case "removable":
            return find_obsolete_paths(spark, args.store)
        case "rebuild-month":
            fact_load.rebuild_month(spark, args.data, args.store, args.month)
        case "stream":
            merge_fn = merge_separate_feeds if args.separate else merge_stream
            merge_fn(spark, args.inbox, args.store, args.files_per_batch)
        case "live":
            position_dir = f"{args.store}/live_position"
            position_df = track_separate_feeds(
                spark, args.inbox, position_dir, args.date, args.files_per_batch
            )
            return position_df.orderBy("tenant_id", "rdm")
        case "waiting":
            return waiting_rows(spark, args.store)
        case "bucket":
            return bucket_facts(spark, args.store, args.buckets)
        case "compact":
            return compact_store(spark, args.store, args.tenant and [args.tenant])
        case "snapshots":
            snapshots.run_snapshots(
                spark,
                args.store,
                args.date,
                args.retention_days,
                args.prior_years,
                keep_later_dates=args.keep_later_dates,
            )
            return snapshots.compute_snapshot_totals(spark, args.store).orderBy(
                "tenant_id", "snapshot_date"
            )
        case "backfill":
            tenants_df = spark.read.schema(TENANTS).parquet(
                f"{args.data}/tenants.parquet"
            )
            tenant_ids = [row.tenant_id for row in tenants_df.collect()]
            snapshots.backfill(
                spark,
                args.store,
                tenant_ids,
                args.first_day,
                args.last_day,
                args.enabled,
                args.tenant,
            )
        case "report":
            filters = [
                args.tenants,
                args.tour_types,
                args.tours,
                args.countries,
                args.tags,
            ]
            report_filter = reports.Selection(*map(tuple, filters))
            return REPORTS[args.name](
                spark, args.store, args.date, report_filter, from_store=True
            )
        case "ask":
            question = spark.createDataFrame(
                [
                    {
                        "question_id": 1,
                        "tenant_id": args.tenant,
                        "question": args.question,
                    }
                ]
            )
            glossary = (
                spark.read.schema(QUESTION_PHRASES).parquet(args.glossary)
                if args.glossary
                else None
            )
            answers = answer_questions(question, args.store, args.date, glossary)
            return answers.drop("question_id", "question").orderBy("item")
    return None


def main(argv: list[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"forwardbook {args.command}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(args.spark_log_level)
    # By default, partition discovery launches one task per directory.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    try:
        result = run_command(spark, args)
    except scheduled.TenantsFailed as exc:
        for tenant_id, error in exc.errors.items():
            logger.error("Tenant %s failed: %s", tenant_id, error)
        return 1

    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        # Fetch one partition at a time so that results of any size can be printed in full.
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
    return 0


if __name__ == "__main__":
    sys.exit(main())
