"""Business reports computed directly from the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.summaries import MONTHLY_BUYERS, merge_monthly_buyers
from tillstar.plans.cleansers import clean_products, clean_sales
from tillstar.plans.star import FeedStar
from tillstar.queries.trial import create_temp_warehouse
from tillstar.reports import (
    customers,
    dashboard,
    deliveries,
    estimates,
    products,
    sales,
)
from tillstar.sources.feeds import PRODUCTS, SALES, read_extract


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lines, units, net, VAT and gross by month and product category."""
    return sales.sales_by_month(FeedStar.from_extracts(spark, folder))


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by month, quarter, semester and year, with a grand total."""
    return sales.sales_by_period(FeedStar.from_extracts(spark, folder))


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and distinct customers by store, store type and province."""
    return sales.sales_by_store(FeedStar.from_extracts(spark, folder))


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day of week, distinguishing working days from weekends."""
    return sales.sales_by_weekday(FeedStar.from_extracts(spark, folder))


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's monthly net sales year over year, with year-to-date totals."""
    return sales.sales_year_over_year(FeedStar.from_extracts(spark, folder))


def store_rolling_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's gap-filled daily sales with rolling 7-day and 28-day totals."""
    return sales.store_rolling_sales(FeedStar.from_extracts(spark, folder))


def dashboard_measures(
    spark: SparkSession, folder: str, filters: dashboard.Filters | None = None
) -> DataFrame:
    """Compute sales, margin and delivery measures per dashboard slicer, applying ``filters``."""
    return dashboard.dashboard_measures(FeedStar.from_extracts(spark, folder), filters)


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery count, mean transit days and on-time rate per carrier and ship month."""
    return deliveries.carrier_performance(FeedStar.from_extracts(spark, folder))


def deliveries_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of deliveries per warehouse and status."""
    return deliveries.deliveries_by_status(FeedStar.from_extracts(spark, folder))


def sales_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize picked-up, shipped and returned sales by category and store type."""
    return deliveries.sales_fulfilment(FeedStar.from_extracts(spark, folder))


def delivery_lane_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dispatch and transit times from each warehouse to each customer province."""
    return deliveries.delivery_lane_times(FeedStar.from_extracts(spark, folder))


def open_delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily snapshot of open and overdue deliveries per warehouse."""
    return deliveries.open_delivery_backlog(FeedStar.from_extracts(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by net sales."""
    return customers.top_customers(FeedStar.from_extracts(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(FeedStar.from_extracts(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(FeedStar.from_extracts(spark, folder))


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers in the same province whose names are within an edit distance of two."""
    return customers.similar_names(FeedStar.from_extracts(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities by clustering customer codes transitively linked by phone or email."""
    return customers.identity_clusters(FeedStar.from_extracts(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's ten best-selling products, with their margin at current cost."""
    return products.top_products(FeedStar.from_extracts(spark, folder))


def margin_at_time_of_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Compute margin per month and brand at current cost and at cost as of each sale's arrival."""
    star = FeedStar.from_extracts(spark, folder)
    return products.compute_point_in_time_margin(
        star, clean_products(star.feeds[PRODUCTS])
    )


def price_sensitivity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of quantity sold to product price, per category."""
    return products.price_sensitivity(FeedStar.from_extracts(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift."""
    return products.pair_affinity(FeedStar.from_extracts(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four products that appear in at least five baskets."""
    return products.frequent_bundles(FeedStar.from_extracts(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sold product an ABC class by cumulative share of net sales."""
    return products.abc_classes(_valid_sales(spark, folder))


def sale_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid sales whose price is an outlier relative to the product's median."""
    return products.price_outliers(_valid_sales(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored monthly sketches."""
    warehouse = create_temp_warehouse(spark)
    merge_monthly_buyers(warehouse, _valid_sales(spark, folder))
    return estimates.estimate_distinct_buyers(warehouse.read(MONTHLY_BUYERS))


def approx_sale_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale values per store."""
    return estimates.estimate_sale_value_quantiles(_valid_sales(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: products, customers and stores in roughly 1% or more of all sales."""
    return estimates.find_heavy_hitters(_valid_sales(spark, folder))


def _valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sales(read_extract(spark, folder, SALES))
