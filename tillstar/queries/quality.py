"""Data quality checks and profiles to run on the raw feeds before a load."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.cleansing import cleanse, deduplicate_dimensions
from tillstar.jobs.setup import report_readiness
from tillstar.operators.calendar import date_spine
from tillstar.operators.grouping import collect_batch_numbers
from tillstar.plans.cleansers import FEED_CLEANSERS, clean_deliveries
from tillstar.plans.constraints import key_violations, rule_violations
from tillstar.plans.star import FeedStar
from tillstar.reports import quality, reprocessing
from tillstar.sources.archive import read_reject_history, read_run_history
from tillstar.sources.feeds import (
    DELIVERIES,
    FEEDS,
    PRODUCTS,
    SALES,
    Feeds,
    read_extract,
)
from tillstar.sources.tables import DIM_DATE


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find business keys shared by multiple distinct rows within a batch."""
    return key_violations(cleanse(Feeds.from_extracts(spark, folder), FEED_CLEANSERS))


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cleansed values that violate column width or not-null constraints."""
    return rule_violations(cleanse(Feeds.from_extracts(spark, folder), FEED_CLEANSERS))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all thirteen foreign keys on the incoming rows and the reject log."""
    runs = read_run_history(spark, folder)
    rejects = read_reject_history(spark, folder)
    return quality.foreign_key_report(Feeds.from_extracts(spark, folder), runs, rejects)


def check_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts and date ranges for the calendar and the latest batch's clean tables."""
    feeds = Feeds.from_extracts(spark, folder)
    latest_batch_no = max(
        collect_batch_numbers(*(feeds[feed] for feed in FEEDS)), default=None
    )
    clean_dfs = deduplicate_dimensions(cleanse(feeds.batch(latest_batch_no)))
    dfs_by_table = {cleanser.table: df for cleanser, df in clean_dfs.items()}
    return report_readiness({DIM_DATE: date_spine(spark), **dfs_by_table})


def coerce_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values of the three date fields by parsed date, also accepting day-first dates."""
    return quality.profile_date_parsing(Feeds.from_extracts(spark, folder))


def feed_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, resent rows and sequence gaps per feed and batch to detect incomplete extracts."""
    return quality.summarize_feed_volumes(Feeds.from_extracts(spark, folder))


def repaired_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the blank, unparseable and negative product prices that cleansing defaults to zero."""
    return quality.find_defaulted_prices(read_extract(spark, folder, PRODUCTS))


def profile_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw sales field per batch to detect declining data quality."""
    return quality.profile_sales(read_extract(spark, folder, SALES))


def reconcile_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged sales per batch: invalid, orphaned, loaded and suspected duplicates."""
    return quality.reconcile_sales(Feeds.from_extracts(spark, folder))


def unknown_sale_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched dimension codes in sales, with the line count and net amount each blocks."""
    return quality.find_unknown_sale_codes(Feeds.from_extracts(spark, folder))


def unknown_delivery_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes in delivery reports that match no carrier, warehouse or status."""
    return quality.find_unknown_delivery_codes(Feeds.from_extracts(spark, folder))


def delivery_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find deliveries that would match the wrong sale if joined on the sale's surrogate key."""
    return quality.delivery_link_audit(Feeds.from_extracts(spark, folder))


def preview_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Compare base and incremental sales for the dates that reprocessing would overwrite."""
    feeds = Feeds.from_extracts(spark, folder)
    reprocess_feeds = feeds.with_rows(SALES, feeds.later()[SALES])
    return reprocessing.preview_sales_reprocessing(
        FeedStar(feeds.base()), FeedStar(reprocess_feeds)
    )


def stale_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored deliveries that reprocessing the latest reports would update or delete."""
    star = FeedStar.from_extracts(spark, folder)
    return reprocessing.find_stale_deliveries(
        star, clean_deliveries(star.feeds[DELIVERIES])
    )
