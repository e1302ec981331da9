"""Command-line interface with one subcommand per job. Locations can be any path or URI that Spark can access."""

from __future__ import annotations

import argparse
import logging
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from viewlake.functions.times import DateRange
from viewlake.plans.dashboard.filters import PRESETS
from viewlake.plans.dashboard.refresh import refresh_dashboard
from viewlake.plans.gold.end_to_end import run_end_to_end
from viewlake.plans.gold.publish import register_gold_views, publish_kpis
from viewlake.plans.gold.slot_funnel import refresh_slot_funnel
from viewlake.plans.gold.star import build_star
from viewlake.plans.ingest.publish import KEY_FIELDS, NO_KEY, publish_folders
from viewlake.plans.silver import intake, maintenance, merge, recovery, retention
from viewlake.plans.silver.backfill import build_backfill_report, create_silver
from viewlake.plans.silver.tables import SilverSnapshot, import_history, open_silver
from viewlake.plans.silver.views import register_silver_views
from viewlake.session import build_session
from viewlake.sources.broker import Broker, FolderBroker, KafkaBroker
from viewlake.sources.bronze import Bronze
from viewlake.sources.dataset import RETENTION_TABLE, Dataset
from viewlake.sources.store import Store
from viewlake.streaming import folder_watcher, loader

MAX_DISPLAY_ROWS = 200

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | str | None]


def publish(spark: SparkSession, args: Arguments) -> str:
    """Publish NDJSON event folders to their topics."""
    return f"{publish_folders(spark, args.root, _create_broker(spark, args), args.key, args.rate)} records sent"


def land(spark: SparkSession, args: Arguments) -> str:
    """Stream the event topics into bronze."""
    job = loader.Loader(
        _create_broker(spark, args),
        Bronze(spark, args.bronze),
        args.batch_rows,
        args.empty_first,
    )
    job.start(_get_interval(args)).awaitTermination()
    return str(job.progress)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Stream new event files directly into bronze."""
    folder_watcher.start_folder_watcher(
        args.root, Bronze(spark, args.bronze), _get_interval(args)
    ).awaitTermination()


def import_typed(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the typed silver tables and retention policy from a folder of Parquet tables."""
    tables = Dataset(spark, args.tables)
    silver = Store(spark, args.silver)
    import_history(tables, silver)
    retention.set_policy(silver, tables[RETENTION_TABLE])


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the silver tables and backfill them from all bronze data."""
    return build_backfill_report(
        Bronze(spark, args.bronze), create_silver(spark, args.bronze, args.silver)
    )


def merge_stream(spark: SparkSession, args: Arguments) -> None:
    """Merge new bronze rows into silver."""
    merge.start_merge(
        Bronze(spark, args.bronze), Store(spark, args.silver), _get_interval(args)
    ).awaitTermination()


def refresh_attribution(spark: SparkSession, args: Arguments) -> str:
    """Rerun attribution for engagements with an unknown source."""
    return f"{merge.refresh_attribution(Store(spark, args.silver), args.at)} engagements attributed"


def clean_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete rows that have expired under the retention policy."""
    silver = Store(spark, args.silver)
    retention.clean_up(silver, args.at)
    return retention.build_cleanup_report(SilverSnapshot(silver.snapshot()), args.at)


def release_storage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run retention cleanup, list deletable folders and count the rows still stored per date."""
    return retention.release_storage(spark, args.silver, args.at)


def recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load quarantined late rows without overwriting newer versions."""
    silver = Store(spark, args.silver)
    recovery.recover_late_rows(silver)
    return recovery.build_recovery_report(SilverSnapshot(silver.snapshot()))


def catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest and merge a log folder's messages that are missing from bronze, and report every message's outcome."""
    intake.run_intake(spark, args.log, args.bronze, args.silver)
    return intake.get_message_outcomes(spark, args.log, args.bronze, args.silver)


def cycle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one cycle of merge, attribution refresh and cleanup."""
    silver = Store(spark, args.silver)
    maintenance.run_cycle(Bronze(spark, args.bronze), silver, args.at)
    return maintenance.build_cycle_report(SilverSnapshot(silver.snapshot()), args.at)


def operate(spark: SparkSession, args: Arguments) -> None:
    """Merge continuously, refresh attribution every six hours and clean up daily at 02:00."""
    bronze = Bronze(spark, args.bronze)
    silver = Store(spark, args.silver)
    if args.once:
        maintenance.run_due_tasks(bronze, silver, datetime.now(timezone.utc), args.zone)
    else:
        maintenance.operate(
            bronze, silver, threading.Event(), _get_interval(args), args.zone
        )


def star(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the star schema."""
    return build_star(spark, args.silver, args.gold)


def kpis(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the ten KPI products."""
    return publish_kpis(spark, args.silver, args.gold)


def slot_funnel(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh the slot funnel for dates that changed in silver."""
    refresh_slot_funnel(Store(spark, args.silver), Store(spark, args.gold))


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute and store every dashboard panel."""
    dates = DateRange(*args.dates) if args.dates else args.preset
    return refresh_dashboard(spark, args.silver, args.serving, dates, args.countries)


def end_to_end(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline from event folders through topics, bronze, silver and gold."""
    return run_end_to_end(spark, args.root, args.output).orderBy(
        "day_date", "play_source"
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query over the tables and views of silver, gold or both."""
    if args.silver:
        register_silver_views(open_silver(spark, args.silver), args.at)
    if args.gold:
        register_gold_views(Store(spark, args.gold).snapshot())
    return spark.sql(args.statement)


def unused_folders(spark: SparkSession, args: Arguments) -> str:
    """List the data folders that the latest version of a store no longer references."""
    return "\n".join(Store(spark, args.store).unused_folders())


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        *positionals: str,
        interval: timedelta | None = None,
        with_run_time: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler.__annotations__["return"] == "DataFrame":
            output_help = f"write the whole result to this new Parquet folder instead of showing {MAX_DISPLAY_ROWS} rows"
            subparser.add_argument(
                "--output", dest="result", metavar="FOLDER", help=output_help
            )
        for arg_name in positionals:
            subparser.add_argument(
                arg_name,
                help="kafka://host:port, or a folder" if arg_name == "broker" else None,
            )
        if interval:
            subparser.add_argument(
                "--interval",
                type=float,
                default=interval.total_seconds(),
                metavar="SECONDS",
            )
            subparser.add_argument(
                "--once",
                action="store_true",
                help="work off what has arrived, then stop",
            )
        if with_run_time:
            now = datetime.now(timezone.utc)
            subparser.add_argument(
                "--at",
                type=datetime.fromisoformat,
                default=now,
                help="the run time; now by default",
            )
        return subparser

    publish_parser = add_command("publish", publish, "root", "broker")
    publish_parser.add_argument(
        "--key", choices=[*KEY_FIELDS, NO_KEY], default=KEY_FIELDS[0]
    )
    publish_parser.add_argument(
        "--rate", type=float, help="the most messages per second"
    )
    land_parser = add_command(
        "land", land, "broker", "bronze", interval=loader.FLUSH_INTERVAL
    )
    land_parser.add_argument("--batch-rows", type=int, default=loader.BATCH_ROWS)
    land_parser.add_argument(
        "--empty-first", action="store_true", help="start over with empty tables"
    )
    add_command("watch", watch, "root", "bronze", interval=folder_watcher.POLL_INTERVAL)

    add_command("import", import_typed, "tables", "silver")
    add_command("backfill", backfill, "bronze", "silver")
    add_command(
        "merge", merge_stream, "bronze", "silver", interval=merge.MERGE_INTERVAL
    )
    add_command(
        "refresh-attribution", refresh_attribution, "silver", with_run_time=True
    )
    add_command("clean-up", clean_up, "silver", with_run_time=True)
    add_command("release-storage", release_storage, "silver", with_run_time=True)
    add_command("recover-late-rows", recover, "silver")
    add_command("catch-up", catch_up, "log", "bronze", "silver")
    add_command("cycle", cycle, "bronze", "silver", with_run_time=True)
    operate_parser = add_command(
        "operate", operate, "bronze", "silver", interval=merge.MERGE_INTERVAL
    )
    operate_parser.add_argument(
        "--zone", type=ZoneInfo, default=timezone.utc, help="the schedule's time zone"
    )

    add_command("build-star", star, "silver", "gold")
    add_command("publish-kpis", kpis, "silver", "gold")
    add_command("refresh-funnel", slot_funnel, "silver", "gold")
    dashboard_parser = add_command("refresh-dashboard", dashboard, "silver", "serving")
    dashboard_parser.add_argument("--preset", choices=PRESETS, default="last_30_days")
    dashboard_parser.add_argument(
        "--dates", type=date.fromisoformat, nargs=2, metavar=("START", "END")
    )
    dashboard_parser.add_argument("--countries", nargs="*", default=[])
    add_command("end-to-end", end_to_end, "root", "output")

    sql_parser = add_command("sql", query, "statement", with_run_time=True)
    sql_parser.add_argument("--silver")
    sql_parser.add_argument("--gold")
    add_command("unused-folders", unused_folders, "store")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("viewlake").setLevel(logging.INFO)
    result = args.run(spark or build_session(), args)
    if isinstance(result, DataFrame) and args.result:
        result.write.parquet(args.result)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print(result)


def _create_broker(spark: SparkSession, args: Arguments) -> Broker:
    scheme, _, servers = args.broker.partition("://")
    return (
        KafkaBroker(spark, servers)
        if scheme == "kafka"
        else FolderBroker(spark, args.broker)
    )


def _get_interval(args: Arguments) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.interval)
