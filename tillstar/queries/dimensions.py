"""Queries for the calendar and for each dimension after an initial and an incremental load.

Each upsert query returns every member's surrogate key, its key after the first load (``first_id``)
and the ``action`` taken by the second load: inserted, updated, unchanged or untouched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.loading import (
    make_clean_rows_provider,
    extend_calendar,
    upsert_dimension,
)
from tillstar.jobs.runs import record_run
from tillstar.jobs.summaries import ADDRESS_HISTORY, PRICE_HISTORY, extend_history
from tillstar.operators.calendar import calendar_coverage
from tillstar.operators.joins import UNKNOWN_MEMBER
from tillstar.plans import dimensions
from tillstar.plans.cleansers import clean_customers, clean_products, clean_sales
from tillstar.plans.dimensions import Dimension, upsert_action
from tillstar.queries.trial import create_temp_warehouse
from tillstar.reports.customers import find_attribute_changes
from tillstar.sources.feeds import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    Feeds,
    is_base_batch,
    read_extract,
)
from tillstar.sources.tables import DIM_DATE, LOADING_PROCESS


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension and extend it to cover valid sales; ``added`` flags extra dates."""
    warehouse = create_temp_warehouse(spark)
    sales = clean_sales(read_extract(spark, folder, SALES))
    coverage = calendar_coverage(sales, "sale_date").first()
    with warehouse.change() as txn:
        extend_calendar(txn)
        default_dates = txn.read(DIM_DATE).select(
            "date_key", F.lit(False).alias("added")
        )
        if coverage.row_count:
            extend_calendar(txn, coverage.first_date, coverage.last_date)
    return (
        warehouse.read(DIM_DATE)
        .join(default_dates, "date_key", "left")
        .fillna({"added": True})
    )


def upsert_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the status dimension. A member counts as updated only if an attribute changed."""
    return _run_two_dimension_loads(spark, folder, dimensions.STATUS)


def upsert_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the warehouse dimension and return the attributes sourced from its feed."""
    attribute_cols = ["warehouse_name", "location_text", "city", "province"]
    return _run_two_dimension_loads(spark, folder, dimensions.WAREHOUSE, attribute_cols)


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer dimension, overwriting attributes in place (SCD Type 1)."""
    return _run_two_dimension_loads(spark, folder, dimensions.CUSTOMER)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the product dimension, keeping only the latest prices."""
    return _run_two_dimension_loads(spark, folder, dimensions.PRODUCT)


def upsert_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the store dimension, overwriting attributes in place (SCD Type 1)."""
    return _run_two_dimension_loads(spark, folder, dimensions.STORE)


def upsert_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the carrier dimension. Each load re-derives its carriers, so names may change."""
    return _run_two_dimension_loads(spark, folder, dimensions.CARRIER)


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the base customer attribute values that an incremental load would overwrite."""
    customers = clean_customers(read_extract(spark, folder, CUSTOMERS))
    return find_attribute_changes(
        customers.where(is_base_batch()), customers.where(~is_base_batch())
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each product's price history, which the SCD Type 1 upsert does not retain."""
    warehouse = create_temp_warehouse(spark)
    extend_history(
        warehouse, PRICE_HISTORY, clean_products(read_extract(spark, folder, PRODUCTS))
    )
    return warehouse.read(PRICE_HISTORY)


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each customer's address history, which shows where past deliveries were sent."""
    warehouse = create_temp_warehouse(spark)
    customers = clean_customers(read_extract(spark, folder, CUSTOMERS))
    extend_history(warehouse, ADDRESS_HISTORY, customers)
    return warehouse.read(ADDRESS_HISTORY)


def _run_two_dimension_loads(
    spark: SparkSession,
    folder: str,
    dimension: Dimension,
    attribute_cols: Sequence[str] = (),
) -> DataFrame:
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    business_key = dimension.code
    surrogate_key = dimension.key
    snapshots = []
    for input_feeds in (feeds.base(), feeds.later()):
        with record_run(warehouse, LOADING_PROCESS) as run:
            upsert_dimension(
                run,
                dimension,
                make_clean_rows_provider(input_feeds)(dimension.cleanser),
            )
        snapshots.append(
            warehouse.read(dimension.table).where(
                F.col(surrogate_key) != UNKNOWN_MEMBER
            )
        )
    initial_df, final_df = snapshots
    joined = final_df.join(
        initial_df.selectExpr(business_key, f"{surrogate_key} AS first_id"),
        business_key,
        "left",
    )
    action = upsert_action(run.run_id).alias("action")
    return joined.select(
        business_key,
        surrogate_key,
        "first_id",
        *(attribute_cols or dimension.attributes),
        action,
    )
