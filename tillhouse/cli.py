"""Command-line interface for warehouse batch loads, streaming jobs and queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, like_for_like, scoring, segments, spellings
from tillhouse.plans import fact_repairs
from tillhouse.plans.compaction import compact_table
from tillhouse.plans.dimensions import merge_feed, repair_histories
from tillhouse.plans.etl import (
    STEPS,
    LandingFunction,
    run_incremental_load,
    full_refresh,
    initialise,
    run_step,
)
from tillhouse.plans.landing import land_files, land_folder
from tillhouse.plans.mart import get_current_mart, import_mart, update_mart
from tillhouse.plans.mending import get_repaired_rejects, recoverable_rejects
from tillhouse.plans.merging import merge_duplicate_references
from tillhouse.plans.star import retry_quarantined
from tillhouse.plans.withdrawal import roll_back_loads
from tillhouse.reports import (
    dashboard,
    deliveries,
    estimates,
    integrity,
    stores,
    trends,
)
from tillhouse.schemas import NORMALISED_TABLES, STAR_TABLES, TABLE_SCHEMAS, to_ddl
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import temporary_tables
from tillhouse.sources.warehouse import Warehouse, open_tables
from tillhouse.streaming import charts, loads
from tillhouse.streaming.runner import read_inbox, watch_folder
from tillhouse.views import register_views

Report = Callable[[SparkSession, str], DataFrame]

# Map each stream name to its job and source reader.
STREAMS = {
    "csv": (loads.csv_stream, watch_folder),
    "landing": (loads.landing_stream, partial(read_inbox, table="sales_files")),
    "validation": (loads.validation_stream, partial(read_inbox, table="raw_sales")),
    "warehouse": (loads.warehouse_stream, partial(read_inbox, table="raw_sales")),
    "dimensions": (loads.dimension_stream, partial(read_inbox, table="dim_feed")),
    "weekly-income": (
        charts.weekly_income_stream,
        partial(read_inbox, table="fact_sales"),
    ),
    "hourly-activity": (
        charts.hourly_activity_stream,
        partial(read_inbox, table="raw_sales"),
    ),
}

REPAIRS = {
    "reloaded-facts": fact_repairs.remove_reloaded_facts,
    "edited-facts": fact_repairs.apply_edits,
    "histories": repair_histories,
    "duplicate-references": merge_duplicate_references,
}


def reports() -> dict[str, Report]:
    """Return read-only jobs by name, discovering report and model functions by their `(spark, folder)` parameters."""
    report_modules = (dashboard, deliveries, estimates, integrity, stores, trends)
    registry = {
        job.__name__: job
        for job in (fact_repairs.fact_point_in_time_keys, recoverable_rejects)
    }
    for module in (
        *report_modules,
        forecast,
        like_for_like,
        scoring,
        segments,
        spellings,
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_report_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "folder",
            ]
            if has_report_signature and function.__module__ == module.__name__:
                registry[name] = function
    return registry


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_tables(spark):
        options.run(Warehouse(spark, options.warehouse), options)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop all tables and rebuild every layer from CSV files."""
    full_refresh(
        warehouse,
        _build_landing_step(warehouse.spark, options),
        options.load_date,
        options.resume,
    )


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Incrementally load CSV files and pending rows into the mart; duplicate sales are recorded as errors."""
    with warehouse.transaction():
        if options.csv or options.archive:
            _build_landing_step(warehouse.spark, options)(warehouse)
        if options.retry_quarantined:
            retry_quarantined(warehouse, options.load_date)
        run_incremental_load(
            warehouse,
            options.load_date,
            get_repaired_rejects(warehouse) if options.mend_rejects else None,
        )


def _step(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a single ETL step on its pending input. Only load_csv accepts files."""
    if (options.step == "load_csv") != bool(options.csv or options.archive):
        raise SystemExit(
            "Give --csv or --archive to the step load_csv, and to no other."
        )
    landing_step = (
        _build_landing_step(warehouse.spark, options)
        if options.step == "load_csv"
        else None
    )
    run_step(warehouse, options.step, options.load_date, landing_step)


def _withdraw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Roll back the loads in a date range across all layers and reprocess the rows they had blocked."""
    with warehouse.transaction():
        roll_back_loads(
            warehouse, options.first_day, options.last_day, options.load_date
        )


def _adopt(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Initialise a warehouse from the normalised and star schema tables in a folder of <table>.parquet."""
    if warehouse.commits:
        raise SystemExit(f"{warehouse.root} is a warehouse already.")
    with warehouse.transaction():
        warehouse.adopt(
            open_tables(warehouse.spark, options.folder),
            [*NORMALISED_TABLES, *STAR_TABLES],
        )
        initialise(warehouse)
        update_mart(warehouse)


def _merge_feed(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge a Parquet change feed into the SCD Type 2 dimensions."""
    feed_df = warehouse.spark.read.schema(to_ddl(TABLE_SCHEMAS["dim_feed"])).parquet(
        options.feed
    )
    with warehouse.transaction():
        initialise(warehouse)
        merge_feed(warehouse, feed_df, reopen=options.reopen)


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Deduplicate reloaded facts, apply edits to facts, repair SCD2 histories, or merge duplicate reference rows."""
    with warehouse.transaction():
        REPAIRS[options.what](warehouse)
        update_mart(warehouse)


def _pull_mart(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Overwrite the mart with the wide view of an external database, read over JDBC."""
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    with warehouse.transaction():
        import_mart(
            warehouse,
            Database(options.url, jdbc_options, options.connections),
            options.view,
        )


def _dashboard(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recompute all charts and write them to the dashboard table."""
    warehouse.require_complete()
    dashboard.publish_dashboard(warehouse, get_current_mart(warehouse))


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Process each file arriving in a folder exactly once. The csv job reads CSV; all others read Parquet."""
    job, read_source = STREAMS[options.job]
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job(read_source(warehouse.spark, options.inbox), warehouse).trigger(
        **trigger
    ).start().awaitTermination()


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a report or model. WAREHOUSE may also be a folder of <table>.parquet."""
    _output_result(reports()[options.name](warehouse.spark, warehouse.root), options)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and views. WAREHOUSE may also be a folder of <table>.parquet."""
    register_views(open_tables(warehouse.spark, warehouse.root))
    _output_result(warehouse.spark.sql(options.query), options)


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small files that incremental loads have accumulated in a table."""
    if not warehouse.has(options.table):
        raise SystemExit(f"{warehouse.root} has no table {options.table}.")
    compact_table(warehouse, options.table)


def _unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the data folders that are no longer referenced by any table."""
    for part in warehouse.unused_parts():
        print(part)


def _build_landing_step(
    spark: SparkSession, options: argparse.Namespace
) -> LandingFunction:
    if options.csv:
        return partial(land_folder, path=options.csv, load_date=options.load_date)
    return partial(
        land_files,
        files=spark.read.schema(to_ddl(TABLE_SCHEMAS["sales_files"])).parquet(
            options.archive
        ),
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "warehouse", metavar="WAREHOUSE", help="the warehouse's root folder"
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--resume", action="store_true", help="go on with an interrupted refresh"
    )
    load = add_command("load", _load)
    load.add_argument(
        "--retry-quarantined",
        action="store_true",
        help="also load sales whose keys resolve by now",
    )
    load.add_argument(
        "--mend-rejects",
        action="store_true",
        help="also load the rows of recoverable_rejects",
    )
    step = add_command("step", _step)
    withdraw = add_command("withdraw", _withdraw)
    step.add_argument("step", choices=STEPS)
    for name in ("first_day", "last_day"):
        withdraw.add_argument(name, type=date.fromisoformat)
    for subparser in (refresh, load, step):
        source_group = subparser.add_mutually_exclusive_group(
            required=subparser is refresh
        )
        source_group.add_argument(
            "--csv", help="a CSV file, a folder of them or a glob pattern"
        )
        source_group.add_argument(
            "--archive", help="a Parquet table of file_id, load_date and content"
        )
    for subparser in (refresh, load, step, withdraw):
        subparser.add_argument(
            "--load-date", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )

    add_command("adopt", _adopt).add_argument("folder")

    feed = add_command("merge-feed", _merge_feed)
    feed.add_argument("feed")
    feed.add_argument(
        "--reopen",
        action="store_true",
        help="give a return to earlier values a version of its own",
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every",
        help="keep running, such as '5 minutes'; by default, stop when caught up",
    )

    pull = add_command("pull-mart", _pull_mart)
    pull.add_argument("url", help="the JDBC URL")
    pull.add_argument("--view", default="dwh.fact_sales_w")
    pull.add_argument("--connections", type=int, default=8)
    pull.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file with options such as user and password",
    )

    report = add_command("report", _report)
    sql = add_command("sql", _sql)
    report.add_argument(
        "name", choices=sorted(reports()), metavar="NAME", help="one of: %(choices)s"
    )
    sql.add_argument("query")
    for subparser in (report, sql):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="otherwise print so many rows"
        )

    add_command("dashboard", _dashboard)
    add_command("repair", _repair).add_argument("what", choices=REPAIRS)
    add_command("compact", _compact).add_argument("table")
    add_command("unused", _unused)
    return parser
