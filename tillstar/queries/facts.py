"""Queries that load the two fact tables and the tables derived from sales, then read them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import month_label
from tillstar.functions.money import net_amount
from tillstar.jobs import loading
from tillstar.jobs.delivery_updates import merge_deliveries
from tillstar.jobs.quarantine import QUARANTINE, load_sales_with_quarantine
from tillstar.jobs.runs import record_run
from tillstar.jobs.summaries import MONTHLY_PRODUCT_SALES, merge_monthly_sales
from tillstar.operators.calendar import date_spine
from tillstar.operators.grouping import collect_batch_numbers, last_per_key
from tillstar.operators.joins import lookup
from tillstar.plans import facts
from tillstar.plans.cleansers import PARCEL_DEFAULTS, clean_deliveries, clean_sales
from tillstar.plans.dimensions import DIMENSIONS, SALE_DIMENSIONS, Dimension
from tillstar.plans.star import FeedStar, StoredStar
from tillstar.queries.trial import create_temp_warehouse
from tillstar.sources.feeds import DELIVERIES, FEED_ORDER, SALES, Feeds
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import LOADING_PROCESS, REJECT_LOG, RUN_LOG
from tillstar.sources.warehouse import Warehouse

SALE_FIELDS = ("date_key", *SALES.required, "quantity", "unit_price", "vat_amount")
DELIVERY_FIELDS = (
    "delivery_code",
    "delivery_id",
    "source_seq",
    "ship_date_key",
    "delivery_date_key",
    "carrier_no",
    "warehouse_no",
    "status_no",
    "customer_code",
    "store_code",
)


def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load of the sales fact and return it with its dimensions' business keys."""
    warehouse = create_temp_warehouse(spark)
    _load_sales(warehouse, Feeds.from_extracts(spark, folder))
    return StoredStar(warehouse).sales("source_seq", "sale_id", *SALE_FIELDS)


def append_new_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base sales, then run an incremental load that skips already loaded sales."""
    return _run_two_sales_loads(spark, folder, reprocess=False)


def reprocess_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base sales, then run an incremental load that overwrites every date it contains."""
    return _run_two_sales_loads(spark, folder, reprocess=True)


def sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return the orphaned clean sales, each with its first missing dimension."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    with record_run(warehouse, LOADING_PROCESS) as run:
        loading.load_dimensions(
            run, loading.make_clean_rows_provider(feeds), SALE_DIMENSIONS
        )
        orphans = facts.find_orphans(clean_sales(feeds[SALES]), run.draft)
        run.log_rejects(facts.sales_rejects(orphans))
    reject_log = warehouse.read(REJECT_LOG)
    return reject_log.selectExpr(
        "row_id AS source_seq", "source_table", "record_text", "reason"
    )


def retry_orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales quarantined for a missing dimension and the batch that loaded them, if any."""
    warehouse = create_temp_warehouse(spark)
    load_sales_with_quarantine(warehouse, Feeds.from_extracts(spark, folder))
    return warehouse.read(QUARANTINE).select(
        "source_seq",
        "batch_no",
        "first_missing",
        "loaded_batch",
        net_amount().alias("net"),
    )


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery fact after an initial and an incremental load."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    sales_run_id = _load_sales(warehouse, feeds, DIMENSIONS)
    for input_feeds in (feeds.base(), feeds.later()):
        _load_deliveries(warehouse, clean_deliveries(input_feeds[DELIVERIES]))
    output_cols = [*DELIVERY_FIELDS, "item_count", "delivery_cost", "estimated_date"]
    fact_df = StoredStar(warehouse).deliveries(*output_cols, "run_id")
    return fact_df.selectExpr(*output_cols, f"int(run_id - {sales_run_id}) AS load_no")


def reprocess_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery fact after reloading it from the latest report for each delivery."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    reports = clean_deliveries(feeds[DELIVERIES]).drop(
        "estimated_date", *PARCEL_DEFAULTS
    )
    _load_sales(warehouse, feeds, DIMENSIONS)
    _load_deliveries(warehouse, reports)
    before = StoredStar(warehouse).deliveries("delivery_code", "status_no")
    latest_reports = last_per_key(reports, ["delivery_code"], FEED_ORDER)
    _load_deliveries(warehouse, latest_reports, reprocess=True)
    after = StoredStar(warehouse).deliveries(*DELIVERY_FIELDS)
    return after.join(
        before.toDF("delivery_code", "previous_status_no"), "delivery_code", "left"
    )


def merge_delivery_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge deliveries batch by batch; return each row with its insert and update batch numbers."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    _load_sales(warehouse, feeds, DIMENSIONS)
    for batch_no in collect_batch_numbers(feeds[DELIVERIES]):
        merge_deliveries(warehouse, feeds.batch(batch_no)[DELIVERIES], batch_no)
    output_cols = [*DELIVERY_FIELDS[:5], "status_no"]
    run_to_batch_cols = {"run_id": "inserted_batch", "updated_run_id": "updated_batch"}
    fact_df = StoredStar(warehouse).deliveries(*output_cols, *run_to_batch_cols)
    for run_col, batch_col in run_to_batch_cols.items():
        runs = warehouse.read(RUN_LOG).selectExpr(
            f"run_id AS {run_col}", f"batch_no AS {batch_col}"
        )
        fact_df = lookup(fact_df, runs, run_col)
    return fact_df.select(*output_cols, *run_to_batch_cols.values())


def delivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return the clean delivery rows that lack a matching sale or a valid date."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    sales = FeedStar(feeds).sales("source_seq")
    joined = facts.link_deliveries(
        clean_deliveries(feeds[DELIVERIES]), sales, date_spine(spark)
    )
    rejects = materialize(facts.delivery_rejects(joined))
    with record_run(warehouse, LOADING_PROCESS) as run:
        run.log_rejects(rejects)
    return rejects.selectExpr(
        "row_id AS row_no", "source_table", "record_text", "reason", "still_loadable"
    )


def refresh_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each sales batch into the monthly product summary in order and return the result."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark, MONTHLY_PRODUCT_SALES)
    for batch_no in collect_batch_numbers(feeds[SALES]):
        merge_monthly_sales(
            warehouse, clean_sales(feeds.batch(batch_no)[SALES]), batch_no
        )
    summary = warehouse.read(MONTHLY_PRODUCT_SALES)
    return summary.select(month_label("month_key").alias("sale_month"), "*").drop(
        "month_key"
    )


def _load_sales(
    warehouse: Warehouse,
    feeds: Feeds,
    dimensions: Sequence[Dimension] = SALE_DIMENSIONS,
    reprocess: bool = False,
) -> int:
    with record_run(warehouse, LOADING_PROCESS) as run:
        loading.load_dimensions(
            run, loading.make_clean_rows_provider(feeds), dimensions
        )
        loading.load_sales(run, clean_sales(feeds[SALES]), reprocess=reprocess)
    return run.run_id


def _load_deliveries(
    warehouse: Warehouse, reports: DataFrame, reprocess: bool = False
) -> None:
    with record_run(warehouse, LOADING_PROCESS) as run:
        loading.load_deliveries(run, reports, reprocess=reprocess)


def _run_two_sales_loads(
    spark: SparkSession, folder: str, reprocess: bool
) -> DataFrame:
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    _load_sales(warehouse, feeds.base())
    _load_sales(warehouse, feeds.later(), reprocess=reprocess)
    output_cols = ["source_seq", "sale_id", *SALE_FIELDS]
    fact_df = StoredStar(warehouse).sales(*output_cols, "run_id")
    return fact_df.selectExpr(*output_cols, "int(run_id) AS load_no")
