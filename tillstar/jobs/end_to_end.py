"""End-to-end jobs: load from CSV files, load from tables, and rebuild the warehouse."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.cleansing import audit_feeds, clean_all
from tillstar.jobs.loading import DEFAULT_CALENDAR, load_warehouse
from tillstar.jobs.runs import Run
from tillstar.jobs.setup import check_readiness, open_warehouse, reset_warehouse
from tillstar.jobs.staging import stage_feeds
from tillstar.plans.cleansers import CARRIER, Cleanser
from tillstar.sources.feeds import Feeds
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import DIM_CARRIER
from tillstar.sources.warehouse import Warehouse


def load_from_csv(
    spark: SparkSession,
    drop: str,
    location: str,
    *,
    reprocess: bool = False,
    strict: bool = False,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
    batch_no: int | None = None,
    **staging_options: Any,
) -> Run:
    """Stage, cleanse and load the CSV files in ``drop`` into the warehouse at ``location``.

    Missing tables are created. Each of the three phases is atomic and idempotent and raises on
    failure, so a failed or interrupted load is safe to retry. ``batch_no`` is recorded on the rows
    and on both the cleansing and loading runs. ``staging_options`` are passed to ``stage_feeds``.
    """
    warehouse = open_warehouse(spark, location)
    stage_feeds(warehouse, drop, batch_no=batch_no, **staging_options)
    clean_all(warehouse, strict=strict, batch_no=batch_no)
    return load_warehouse(
        warehouse, reprocess=reprocess, calendar=calendar, batch_no=batch_no
    )


def load_feeds(warehouse: Warehouse, feeds: Feeds, *, reprocess: bool = False) -> Run:
    """Cleanse and load feed DataFrames directly, without writing any intermediate layers.

    The resulting star schema matches a load through the clean layer, where existing carriers keep
    their names. Invalid rows are logged under a cleansing run, and rows rejected by a fact load are
    logged under the returned loading run.
    """

    def clean_feed(cleanser: Cleanser) -> DataFrame:
        df = cleanser.clean(feeds[cleanser.feed])
        if cleanser is not CARRIER:
            return df
        existing_df = (
            warehouse.read(DIM_CARRIER)
            .select(*df.columns)
            .dropna(subset=[cleanser.code])
        )
        return existing_df.unionByName(df.join(existing_df, cleanser.code, "left_anti"))

    audit_feeds(warehouse, feeds)
    return load_warehouse(warehouse, clean_feed, reprocess=reprocess)


def rebuild_warehouse(
    warehouse: Warehouse, calendar: tuple[date, date] = DEFAULT_CALENDAR
) -> Run:
    """Truncate the star schema and log tables, reset their keys, and reload from the clean layer.

    Logs a warning for empty input tables. The returned run contains the row counts for each table.
    """
    reset_warehouse(warehouse)
    with scratch_scope():
        check_readiness(warehouse)
    return load_warehouse(warehouse, calendar=calendar)
