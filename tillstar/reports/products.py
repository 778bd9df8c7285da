"""Product reports: sales rankings, pricing, margins and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label
from tillstar.functions.money import MONEY_TOTAL, sales_total_aggs, total
from tillstar.operators.grouping import union_all
from tillstar.operators.itemsets import frequent_sets
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import (
    MEDIAN,
    exact_quantiles,
    running_totals,
    top_rows_per_key,
)
from tillstar.plans.star import Star
from tillstar.sources.scratch import materialize, stored_result

# A product gets the first class whose threshold exceeds the cumulative percentage of net sales
# from higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def top_products(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per category by net sales, with margin at current cost."""
    attributes = ["category", "product_description", "brand", "cost_price"]
    product_totals = star.sales_per(["product_code", *attributes], *sales_total_aggs())
    return top_rows_per_key(
        product_totals, ["category"], [F.desc("net"), "product_code"], k
    ).select(
        "category",
        "rank_no",
        "product_code",
        F.col("product_description").alias("description"),
        "brand",
        "units",
        "net",
        F.expr("net - units * cost_price").cast(MONEY_TOTAL).alias("margin"),
    )


@stored_result
def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products in cleaned sales by net amount and assign ABC classes by cumulative share."""
    products = materialize(sales.groupBy("product_code").agg(total("net").alias("net")))
    measures = {"rank_no": F.lit(1), "cumulative_net": F.col("net")}
    ranked = running_totals(products, [F.desc("net"), "product_code"], measures)
    total_net = products.agg(total("net")).scalar()
    preceding_net = F.col("cumulative_net") - F.col("net")
    classes = (
        F.when(preceding_net * 100 < total_net * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.withColumn(
        "abc_class", F.coalesce(*classes, F.lit(DEFAULT_ABC_CLASS))
    )


def compute_point_in_time_margin(star: Star, products: DataFrame) -> DataFrame:
    """Compute margin by month and brand, at the cost as of each sale's batch and at current cost.

    ``products`` contains the cleaned product rows from all batches. A sale that arrived before its
    product falls back to the earliest known cost.
    """
    keys = ["product_code", "brand", "cost_price", "month_key", "batch_no"]
    sales_totals = star.sales_per(keys, *sales_total_aggs())
    costs = products.groupBy("product_code", "batch_no").agg(
        F.min_by("cost_price", "row_no").alias("opening_cost"),
        F.max_by("cost_price", "row_no").alias("closing_cost"),
    )
    # As-of join over unioned sales and costs. Each product partition has a row per month and batch.
    running_window = Window.partitionBy("product_code").orderBy("batch_no")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_cost = F.coalesce(
        F.last("closing_cost", ignorenulls=True).over(running_window),
        F.first("opening_cost", ignorenulls=True).over(unbounded_window),
    )
    return (
        union_all([sales_totals, costs])
        .withColumn("cost_then", as_of_cost)
        .where("lines IS NOT NULL")
        .groupBy(month_label("month_key").alias("sale_month"), "brand")
        .agg(
            total("net").alias("net"),
            total("net - units * cost_then").alias("margin_then"),
            total("net - units * cost_price").alias("margin_now"),
            F.expr("sum(if(cost_then = cost_price, 0, lines)) AS repriced_lines"),
        )
    )


@stored_result
def price_outliers(sales: DataFrame, factor: int = 3, min_sales: int = 5) -> DataFrame:
    """Find cleaned sales priced over ``factor`` times above or below the product's exact median."""
    prices = materialize(sales.select("source_seq", "product_code", "unit_price"))
    medians = exact_quantiles(
        prices, ["product_code"], "unit_price", {"median_price": MEDIAN}
    )
    medians = materialize(medians.where(F.col("rows") >= min_sales))
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(prices, medians, "product_code", "inner")
        .select(
            "source_seq", "product_code", price, median, direction.alias("direction")
        )
        .where("direction IS NOT NULL")
    )


def price_sensitivity(star: Star) -> DataFrame:
    """Estimate elasticity per category as the within-product slope of log quantity on log price."""
    # ln(0) is null, which excludes zero-priced items from every aggregate.
    product_stats = star.sales_per(
        ["product_code", "category"],
        F.expr("count(ln(unit_price)) AS lines"),
        F.expr("regr_sxy(ln(quantity), ln(unit_price)) AS xy"),
        F.expr("regr_sxx(ln(quantity), ln(unit_price)) AS xx"),
        F.expr("min(nullif(unit_price, 0)) < max(unit_price) AS repriced"),
    )
    return (
        product_stats.where("lines > 0")
        .groupBy("category")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("count(*) AS products"),
            F.expr(
                "try_divide(sum(if(repriced, xy, 0)), sum(if(repriced, xx, 0))) AS elasticity"
            ),
        )
    )


def pair_affinity(star: Star, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    pairs = frequent_sets(_get_basket_items(star), min_baskets, max_size=2)
    return pairs.selectExpr(
        "members[0].code AS product_a",
        "members[1].code AS product_b",
        "baskets",
        "baskets / members[0].baskets AS confidence",
        "baskets / members[0].baskets / (members[1].baskets / all_baskets) AS lift",
    )


def frequent_bundles(star: Star, min_baskets: int = 5, max_size: int = 4) -> DataFrame:
    """Find itemsets of up to ``max_size`` products occurring in ``min_baskets`` or more baskets."""
    itemsets = frequent_sets(_get_basket_items(star), min_baskets, max_size)
    return itemsets.selectExpr(
        "members.code AS product_codes", "size(members) AS set_size", "baskets"
    )


def _get_basket_items(star: Star) -> DataFrame:
    """Return basket items, where a basket is keyed by customer, store and sale date."""
    lines = star.sales("customer_code", "store_code", "sale_date", "product_code")
    return lines.withColumnRenamed("product_code", "code")
