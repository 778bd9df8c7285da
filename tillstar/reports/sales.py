"""Sales reports by period and store. Net is quantity times price, and gross is net plus VAT."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, month_key_to_year
from tillstar.functions.money import (
    lines_and_net_aggs,
    sales_rollup_aggs,
    sales_total_aggs,
    total,
)
from tillstar.operators.series import fill_missing_days, explode_levels
from tillstar.plans.star import Star
from tillstar.sources.scratch import materialize_with_metrics


def sales_by_month(star: Star) -> DataFrame:
    """Aggregate lines, units, net, VAT and gross by month and current product category."""
    totals = star.sales_per(["month_key", "category"], *sales_total_aggs())
    return totals.select(
        month_label("month_key").alias("sale_month"),
        "category",
        *_measures_with_gross(),
    )


def sales_by_period(star: Star) -> DataFrame:
    """Roll up sales totals by month, quarter, semester and year, with a grand total."""
    monthly = star.sales_per(["month_key"], *sales_total_aggs())
    year = month_key_to_year("month_key").cast("string")
    month = F.col("month_key") % 100
    periods = {
        "year": year,
        "semester": F.concat(year, F.lit("-S"), F.ceil(month / 6)),
        "quarter": F.concat(year, F.lit("-Q"), F.ceil(month / 3)),
        "month": month_label("month_key"),
    }
    levels_finest_first = [*reversed(periods)]
    level = F.lit([*levels_finest_first, "total"])[F.bit_count(F.grouping_id())]
    return (
        monthly.withColumns(periods)
        .rollup(*periods)
        .agg(level.alias("period_level"), *sales_rollup_aggs())
        .select(
            "period_level",
            F.coalesce(*levels_finest_first, F.lit("all")).alias("period_label"),
            *_measures_with_gross(),
        )
    )


def sales_by_store(star: Star) -> DataFrame:
    """Return sales totals and exact distinct customer counts by store, store type and province."""
    levels = {
        "store": "store_code",
        "store_type": "store_type",
        "province": "store_province",
    }
    per_customer = star.sales_per(
        [*levels.values(), "customer_code"], *sales_total_aggs()
    )
    # There is now one row per customer and store. Repartitioning by customer lets each task count
    # its distinct customers locally at all three levels.
    return (
        per_customer.repartition("customer_code")
        .select("*", explode_levels(levels, "group_level", "group_name"))
        .groupBy("group_level", "group_name")
        .agg(*sales_rollup_aggs(), F.count_distinct("customer_code").alias("customers"))
        .drop("vat")
    )


def sales_by_weekday(star: Star) -> DataFrame:
    """Aggregate sales by ISO weekday, with the average net over days that had sales."""
    daily = star.sales_per(["sale_date"], *lines_and_net_aggs())
    weekday = F.weekday("sale_date")
    return (
        daily.groupBy(
            (weekday + 1).alias("iso_weekday"),
            F.date_format("sale_date", "EEEE").alias("day_name"),
            (weekday < 5).alias("is_working_day"),
        )
        .agg(
            F.sum("lines").alias("lines"),
            total("net").alias("net"),
            F.count("*").alias("trading_days"),
        )
        .withColumn("net_per_day", F.col("net").cast("double") / F.col("trading_days"))
    )


def sales_year_over_year(star: Star) -> DataFrame:
    """Return each category's net and year-over-year growth for every month of the sales history."""
    totals = star.sales_per(["category", "month_key"], total("net").alias("net"))
    monthly, bounds = materialize_with_metrics(
        totals, first=F.min("month_key"), last=F.max("month_key")
    )
    candidate_keys = F.sequence(F.lit(bounds["first"] or 0), F.lit(bounds["last"] or 0))
    month_keys = F.filter(candidate_keys, lambda key: (key % 100).between(1, 12))
    month_spine = (
        monthly.select("category")
        .distinct()
        .withColumn("month_key", F.explode(month_keys))
    )
    series = month_spine.join(monthly, ["category", "month_key"], "left")
    series = series.withColumn("net", F.zeroifnull("net"))

    # Each window partition has only one row per month.
    category_window = Window.partitionBy("category").orderBy("month_key")
    ytd_window = Window.partitionBy("category", month_key_to_year("month_key")).orderBy(
        "month_key"
    )
    return series.select(
        "category",
        month_label("month_key").alias("sale_month"),
        "net",
        F.sum("net").over(ytd_window).alias("net_ytd"),
        F.lag("net", 12).over(category_window).alias("prior_net"),
    ).withColumn("growth", F.expr("try_divide(double(net), double(prior_net)) - 1"))


def store_rolling_sales(
    star: Star, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return each store's gap-filled daily sales, with net totals over trailing windows."""
    daily = star.sales_per(["store_code", "sale_date"], *lines_and_net_aggs())
    series = fill_missing_days(daily, ["store_code"], "sale_date")
    # Each window partition has only one row per calendar day.
    store_window = Window.partitionBy("store_code").orderBy("sale_date")
    # Subtract two running totals, because a sliding frame would recompute its sum for every day.
    cumulative = series.withColumn("so_far", F.sum("net").over(store_window))
    rolling_totals = {
        f"net_{days}d": cumulative.so_far - F.lag("so_far", days, 0).over(store_window)
        for days in window_days
    }
    return cumulative.withColumns(rolling_totals).drop("so_far")


def _measures_with_gross() -> list[Column | str]:
    return [
        "lines",
        "units",
        "net",
        "vat",
        (F.col("net") + F.col("vat")).alias("gross"),
    ]
