"""Load a retail warehouse from CSV feeds, and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import maintenance, setup
from tillstar.jobs.cleansing import clean_all
from tillstar.jobs.delivery_updates import merge_deliveries
from tillstar.jobs.end_to_end import load_from_csv, rebuild_warehouse
from tillstar.jobs.loading import DEFAULT_CALENDAR, load_warehouse
from tillstar.jobs.staging import stage_feeds, staged_feeds
from tillstar.operators.checks import ConstraintViolation
from tillstar.plans.star import StoredStar
from tillstar.queries.index import all_queries
from tillstar.reports import audit, customers, dashboard, deliveries, products, sales
from tillstar.session import build_session
from tillstar.sources.csv_records import BrokenFile
from tillstar.sources.feeds import DELIVERIES
from tillstar.sources.tables import REJECT_LOG, RUN_LOG
from tillstar.sources.warehouse import ConcurrentChange, MissingTable, Warehouse

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

STAR_REPORTS = {
    report.__name__: report
    for report in (
        sales.sales_by_month,
        sales.sales_by_period,
        sales.sales_by_store,
        sales.sales_by_weekday,
        sales.sales_year_over_year,
        sales.store_rolling_sales,
        products.top_products,
        products.price_sensitivity,
        products.pair_affinity,
        products.frequent_bundles,
        customers.top_customers,
        customers.cohort_retention,
        customers.rfm_scores,
        customers.similar_names,
        customers.identity_clusters,
        deliveries.carrier_performance,
        deliveries.deliveries_by_status,
        deliveries.sales_fulfilment,
        deliveries.delivery_lane_times,
        deliveries.open_delivery_backlog,
        deliveries.control_totals,
        dashboard.dashboard_measures,
    )
}

_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "drop": {"help": "a folder of CSV feeds"},
    "extracts": {"help": "a folder of Parquet extracts"},
    "report": {
        "choices": STAR_REPORTS,
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "--reprocess": {
        "action": "store_true",
        "help": "replace the batch's days and all deliveries",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on repeated codes and overlong values",
    },
    "--sales-offset": {
        "type": int,
        "help": "number the sales after this, not after the last",
    },
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "default": DEFAULT_CALENDAR,
        "metavar": ("FIRST", "LAST"),
        "help": "the days that the calendar must cover; by default 2020 to 2030",
    },
    "--since": {"type": date.fromisoformat, "help": "the first sale date to include"},
    "--until": {"type": date.fromisoformat, "help": "the last sale date to include"},
    "--only": {
        "action": "append",
        "nargs": "+",
        "default": [],
        "metavar": ("COLUMN", "VALUE"),
        "help": "include only these values of a sale column, such as category",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "also accept, e.g., dd/MM/yyyy",
    },
    "--exported": {
        "action": "store_true",
        "help": "the files carry their own positions",
    },
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
}
# Expected errors caused by bad input or warehouse state. These are logged without a traceback.
_HANDLED_ERRORS = (
    BrokenFile,
    ConcurrentChange,
    ConstraintViolation,
    FileNotFoundError,
    MissingTable,
)
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success or 1 on a handled error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except _HANDLED_ERRORS as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *arg_names: str) -> None:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, output=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    staging_args = (
        "drop",
        "warehouse",
        "--sales-offset",
        "--date-format",
        "--exported",
    )
    add_command("run", _run, *staging_args, "--strict", "--reprocess", "--calendar")
    add_command("init", _init, "warehouse")
    add_command("stage", _stage, *staging_args)
    add_command("clean", _clean, "warehouse", "--strict")
    add_command("load", _load, "warehouse", "--reprocess", "--calendar")
    add_command("merge", _merge, "warehouse")
    add_command("rebuild", _rebuild, "warehouse", "--calendar")
    add_command("status", _status, "warehouse")
    add_command("verify", _verify, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("report", _report, "report", "warehouse", "--output")
    add_command(
        "dashboard", _dashboard, "warehouse", "--since", "--until", "--only", "--output"
    )
    add_command("query", _query, "query", "extracts", "--output")
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage, cleanse and load a drop of CSV feeds."""
    run = load_from_csv(
        spark,
        args.drop,
        args.warehouse,
        reprocess=args.reprocess,
        strict=args.strict,
        calendar=tuple(args.calendar),
        **_staging_options(args),
    )
    return run.load_metrics()


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create all tables. Staged rows are preserved; every other table starts empty."""
    setup.init_tables(Warehouse(spark, args.warehouse))


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the staging tables from a drop of CSV feeds."""
    warehouse = setup.open_warehouse(spark, args.warehouse)
    counts = stage_feeds(warehouse, args.drop, **_staging_options(args))
    logger.info("Staged rows: %s", counts)


def _staging_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        "sales_offset": args.sales_offset,
        "date_formats": args.date_format,
        "exported": args.exported,
    }


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the clean layer from staging."""
    return clean_all(
        Warehouse(spark, args.warehouse), strict=args.strict
    ).load_metrics()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the clean layer into the star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    calendar = tuple(args.calendar)
    return load_warehouse(
        warehouse, reprocess=args.reprocess, calendar=calendar
    ).load_metrics()


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge staged delivery statuses and dates into the deliveries fact table."""
    warehouse = setup.open_warehouse(spark, args.warehouse)
    return merge_deliveries(
        warehouse, staged_feeds(warehouse)[DELIVERIES]
    ).load_metrics()


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Truncate the star schema and log tables, then reload from the clean layer."""
    warehouse = Warehouse(spark, args.warehouse)
    return rebuild_warehouse(warehouse, tuple(args.calendar)).load_metrics()


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the clean layer's size, the latest runs and the most frequent reject reasons."""
    warehouse = Warehouse(spark, args.warehouse)
    runs_df = warehouse.read(RUN_LOG)
    setup.check_readiness(warehouse).show(truncate=False)
    audit.get_latest_run(runs_df).show(truncate=False)
    return audit.get_top_reject_reasons(warehouse.read(REJECT_LOG), runs_df)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate keys, referential integrity and measures across the star schema."""
    maintenance.verify_star(Warehouse(spark, args.warehouse))
    logger.info("The star breaks no constraint")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files and list folders no longer referenced by any table."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.snapshot().tables():
        if row_count := maintenance.compact(warehouse, table):
            logger.info("Rewrote %d rows of %s", row_count, table)
    for folder in maintenance.find_unused_folders(warehouse):
        print(folder)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on the stored star schema."""
    return STAR_REPORTS[args.report](StoredStar(Warehouse(spark, args.warehouse)))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show dashboard measures from the stored star schema for the selected sales."""
    allowed_values = {column: values for column, *values in args.only}
    filters = dashboard.Filters(args.since, args.until, allowed_values)
    return dashboard.dashboard_measures(
        StoredStar(Warehouse(spark, args.warehouse)), filters
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet extracts."""
    return all_queries()[args.query](spark, args.extracts)
