"""Create, reset and inspect a warehouse."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.constraints import summarize_readiness
from tillstar.sources import tables
from tillstar.sources.scratch import materialize_with_metrics
from tillstar.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# Layers preserved on reset. The others contain keys or run IDs that a reset invalidates.
_INPUT_LAYERS = ("staging", "clean")


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at ``location``, creating any missing tables."""
    warehouse = Warehouse(spark, location)
    if not set(tables.ALL_TABLES) <= set(warehouse.snapshot().tables()):
        with warehouse.change() as draft:
            draft.create_if_absent(*tables.ALL_TABLES)
    return warehouse


def init_tables(warehouse: Warehouse) -> None:
    """Initialize all tables. Staging data is preserved; all other tables are recreated empty."""
    with warehouse.change() as draft:
        draft.create_if_absent(*tables.STAGING_TABLES.values())
        all_tables = (*draft.tables(), *tables.ALL_TABLES)
        draft.create(*(table for table in all_tables if table.layer != "staging"))


def reset_warehouse(warehouse: Warehouse) -> None:
    """Truncate all tables outside the staging and clean layers and reset their key sequences."""
    with warehouse.change() as draft:
        draft.create(
            *(table for table in draft.tables() if table.layer not in _INPUT_LAYERS)
        )


def import_logs(
    warehouse: Warehouse, runs_df: DataFrame, rejects_df: DataFrame | None = None
) -> None:
    """Replace the logs with those of a previous loader. New IDs continue after the imported ones."""
    with warehouse.change() as draft:
        draft.replace(tables.RUN_LOG, runs_df)
        if rejects_df is not None:
            draft.replace(tables.REJECT_LOG, rejects_df)


def check_readiness(warehouse: Warehouse) -> DataFrame:
    """Return a pre-load readiness report for the date dimension and clean tables."""
    snapshot = warehouse.snapshot()
    input_tables = (tables.DIM_DATE, *tables.CLEAN_TABLES)
    return report_readiness({table: snapshot.read(table) for table in input_tables})


def report_readiness(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count and date range. Empty tables log a warning but don't raise."""
    empty_tables = F.expr("collect_set(if(is_empty, table_name, NULL))")
    report_df, metrics = materialize_with_metrics(
        summarize_readiness(table_dfs), empty=empty_tables
    )
    for name in sorted(metrics["empty"]):
        logger.warning("Table %s is empty", name)
    return report_df
