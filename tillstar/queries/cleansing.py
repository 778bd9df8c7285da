"""Queries that run each cleanser in isolation and return the clean table it writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.cleansing import clean_feeds
from tillstar.jobs.runs import record_run
from tillstar.operators.checks import check_unique
from tillstar.operators.cleansing import REJECT_COLUMNS
from tillstar.operators.grouping import union_all
from tillstar.operators.joins import lookup
from tillstar.plans import cleansers
from tillstar.plans.cleansers import Cleanser
from tillstar.queries.trial import create_temp_warehouse
from tillstar.sources.feeds import Feeds
from tillstar.sources.tables import CLEANSING_PROCESS, REJECT_LOG


def clean_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct statuses per batch, with type, lifecycle order and terminal-state flag."""
    return _members_with_key_conflicts(spark, folder, cleansers.STATUS)


def clean_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct warehouses per batch, with the location split into city and province."""
    return _members_with_key_conflicts(spark, folder, cleansers.WAREHOUSE)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct, normalized customers per batch, with blanks converted to null."""
    return _members_with_key_conflicts(spark, folder, cleansers.CUSTOMER)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct products per batch, defaulting unparseable and negative prices to zero."""
    return _members_with_key_conflicts(spark, folder, cleansers.PRODUCT)


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct, normalized stores per batch, with blanks converted to null."""
    return _members_with_key_conflicts(spark, folder, cleansers.STORE)


def derive_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Derive carriers from the delivery reports, taking each name from its earliest batch."""
    carriers = _load_clean_table(spark, folder, cleansers.CARRIER)
    return carriers.drop("row_no").withColumnRenamed("batch_no", "first_batch")


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid base and additional sales, with typed columns and VAT."""
    return _load_clean_table(spark, folder, cleansers.SALE)


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid delivery reports, with typed columns, estimated date and default cost."""
    return _load_clean_table(spark, folder, cleansers.DELIVERY).drop(
        "weight_kg", "volume_m3", "distance_km"
    )


def staging_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log the invalid rows of every feed and return the reject log."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    with record_run(warehouse, CLEANSING_PROCESS) as run:
        run.log_rejects(
            union_all(c.rejects(feeds[c.feed]) for c in cleansers.FEED_CLEANSERS)
        )
    return warehouse.read(REJECT_LOG).select(*REJECT_COLUMNS)


def _load_clean_table(
    spark: SparkSession, folder: str, cleanser: Cleanser
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    clean_feeds(warehouse, Feeds.from_extracts(spark, folder), [cleanser])
    return warehouse.read(cleanser.table).drop("run_id", "processed_at")


def _members_with_key_conflicts(
    spark: SparkSession, folder: str, cleanser: Cleanser
) -> DataFrame:
    """Return clean rows, with ``key_conflict`` flagging duplicate business keys within a batch."""
    clean_df = _load_clean_table(spark, folder, cleanser)
    key_cols = ["batch_no", cleanser.code]
    data_cols = clean_df.drop("row_no", "batch_no").columns
    flagged = lookup(clean_df, check_unique(clean_df, key_cols), key_cols)
    return flagged.select(
        "batch_no", *data_cols, F.isnotnull("row_count").alias("key_conflict")
    )
