"""Delivery performance reports.

A sale may have several deliveries. To avoid double counting, sales amounts are never summed
directly over that one-to-many join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_key, month_label, working_days_between
from tillstar.functions.money import lines_and_net_aggs, sales_total_aggs, total
from tillstar.operators.cleansing import RETURN_KEYWORDS, contains_any_keyword
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import quantile_from_cumulative_counts
from tillstar.operators.series import fill_missing_days
from tillstar.plans.dimensions import CARRIER, STATUS, WAREHOUSE
from tillstar.plans.star import Star, StoredStar
from tillstar.sources.scratch import materialize_with_metrics, stored_result


def delivery_performance_aggs() -> list[Column]:
    """Return aggregate expressions for delivery performance.

    Transit time and on-time share exclude rows without a delivery date.
    """
    is_on_time = F.col("delivery_date") <= F.col("estimated_date")
    return [
        F.count("*").alias("deliveries"),
        F.count("delivery_date").alias("dated"),
        F.avg(F.datediff("delivery_date", "ship_date")).alias("mean_transit_days"),
        F.avg(is_on_time.cast("int")).alias("on_time_share"),
    ]


def flag_returned_deliveries(star: Star, *columns: str) -> DataFrame:
    """Select the given delivery columns and add a ``returned`` flag derived from the status."""
    is_returned = contains_any_keyword("status_description", RETURN_KEYWORDS).alias(
        "returned"
    )
    statuses = star.members(STATUS, "status_description").select(
        "status_no", is_returned
    )
    flagged = lookup(star.deliveries("status_no", *columns), statuses, "status_no")
    return flagged.selectExpr(*columns, "returned IS TRUE AS returned")


def carrier_performance(star: Star) -> DataFrame:
    """Compute delivery count, mean transit days and on-time share per carrier and ship month."""
    deliveries = star.deliveries(
        "carrier_no", "ship_date", "delivery_date", "estimated_date"
    )
    by_carrier_month = deliveries.groupBy(
        "carrier_no", month_key("ship_date").alias("month_key")
    )
    metrics = by_carrier_month.agg(*delivery_performance_aggs())
    return lookup(metrics, star.members(CARRIER, "carrier_name"), "carrier_no").select(
        "carrier_no",
        month_label("month_key").alias("ship_month"),
        "carrier_name",
        *metrics.columns[2:],
    )


def deliveries_by_status(star: Star) -> DataFrame:
    """Count deliveries by warehouse and status, with each status's share of the warehouse total."""
    keys = ["warehouse_no", "status_no"]
    counts = star.deliveries(*keys).groupBy(*keys).agg(F.count("*").alias("deliveries"))
    # Each window partition has one row per status.
    share = F.col("deliveries") / F.sum("deliveries").over(
        Window.partitionBy("warehouse_no")
    )
    return (
        counts.withColumn("share", share)
        .join(star.members(WAREHOUSE, "warehouse_name"), "warehouse_no", "left")
        .join(
            star.members(STATUS, "status_description", "sequence_no"),
            "status_no",
            "left",
        )
        .select(
            *keys,
            "warehouse_name",
            "status_description",
            "sequence_no",
            "deliveries",
            "share",
        )
    )


@stored_result
def sales_fulfilment(star: Star) -> DataFrame:
    """Aggregate total, shipped and returned sales by category and store type.

    A sale counts as returned if any of its parcels was returned.
    """
    keys = ["category", "store_type"]
    star = star.keep_sales(*keys, "net")
    sales_totals = star.sales(*keys, "net").groupBy(*keys).agg(*lines_and_net_aggs())
    delivery_totals = (
        flag_returned_deliveries(star, *keys, "source_seq", "net")
        .groupBy(*keys, "source_seq", "net")
        .agg(F.count("*").alias("parcels"), F.bool_or("returned").alias("returned"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("shipped_lines"),
            total("net").alias("shipped_net"),
            F.count_if("returned").alias("returned_lines"),
            total("if(returned, net, 0)").alias("returned_net"),
            F.sum("parcels").alias("deliveries"),
        )
    )
    return _join_sales_and_deliveries(sales_totals, delivery_totals, keys)


def control_totals(star: StoredStar, *keys: str) -> DataFrame:
    """Compute sales and delivery totals by sale month and ``keys`` for load reconciliation."""
    group_keys = ["month_key", *keys]
    customer_count = F.count_distinct("customer_id").alias("customers")
    sales_totals = star.sales_per(group_keys, *sales_total_aggs(), customer_count)
    grouped_deliveries = star.deliveries(*group_keys, "delivery_date").groupBy(
        *group_keys
    )
    delivery_totals = grouped_deliveries.agg(
        F.count("*").alias("deliveries"), F.count("delivery_date").alias("delivered")
    )
    joined = _join_sales_and_deliveries(sales_totals, delivery_totals, group_keys)
    return joined.select(
        month_label("month_key").alias("sale_month"), *joined.columns[1:]
    )


def delivery_lane_times(star: Star) -> DataFrame:
    """Compute mean dispatch days and exact transit quantiles by warehouse and customer province."""
    lane_keys = ["warehouse_no", "province"]
    delivered = star.deliveries(
        "warehouse_no", "customer_province", "sale_date", "ship_date", "delivery_date"
    ).where("delivery_date IS NOT NULL")
    histogram = delivered.groupBy(
        "warehouse_no",
        F.col("customer_province").alias("province"),
        working_days_between("ship_date", "delivery_date").alias("days"),
    ).agg(
        F.count("*").alias("parcels"),
        F.sum(F.datediff("ship_date", "sale_date")).alias("wait"),
    )

    # Each window partition has one row per working-day count, so the date range bounds its size.
    lane_window = Window.partitionBy(*lane_keys)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("parcels").over(lane_window.orderBy("days")),
            "deliveries": F.sum("parcels").over(lane_window),
        }
    )
    return cumulative_counts.groupBy(*lane_keys, "deliveries").agg(
        (F.sum("wait") / F.col("deliveries")).alias("mean_dispatch_days"),
        quantile_from_cumulative_counts(
            "days", "up_to", "deliveries", Fraction(1, 2)
        ).alias("median_working_days"),
        quantile_from_cumulative_counts(
            "days", "up_to", "deliveries", Fraction(9, 10)
        ).alias("p90_working_days"),
    )


def open_delivery_backlog(star: Star) -> DataFrame:
    """Build a daily snapshot of each warehouse's shipped, delivered, open and overdue parcels.

    To avoid exploding a parcel into one row per open day, each parcel emits at most four events.
    These are aggregated into daily deltas and then into running totals.
    """
    parcels = star.deliveries(
        "warehouse_no", "ship_date", "delivery_date", "estimated_date"
    )
    overdue_from = F.greatest("ship_date", F.date_add("estimated_date", 1))
    becomes_overdue = F.isnull("delivery_date") | (
        F.col("delivery_date") > overdue_from
    )
    events = {
        "shipped": F.col("ship_date"),
        "delivered": F.col("delivery_date"),
        "fell_due": F.when(becomes_overdue, overdue_from),
        "delivered_late": F.when(becomes_overdue, F.col("delivery_date")),
    }
    daily_deltas = (
        parcels.select(
            "warehouse_no",
            F.posexplode(F.array(*events.values())).alias("event", "snapshot_date"),
        )
        .where("snapshot_date IS NOT NULL")
        .groupBy("warehouse_no", "snapshot_date")
        .agg(
            *(
                F.count_if(F.col("event") == i).alias(name)
                for i, name in enumerate(events)
            )
        )
    )
    daily_deltas, metrics = materialize_with_metrics(
        daily_deltas,
        last_day=F.max(F.when(F.col("shipped") > 0, F.col("snapshot_date"))),
    )
    in_range = daily_deltas.where(F.col("snapshot_date") <= metrics["last_day"])
    series = fill_missing_days(
        in_range, ["warehouse_no"], "snapshot_date", metrics["last_day"]
    )
    running_window = Window.partitionBy("warehouse_no").orderBy("snapshot_date")
    return series.select(
        "warehouse_no",
        "snapshot_date",
        "shipped",
        "delivered",
        F.sum(F.col("shipped") - F.col("delivered"))
        .over(running_window)
        .alias("open_parcels"),
        F.sum(F.col("fell_due") - F.col("delivered_late"))
        .over(running_window)
        .alias("overdue"),
    )


def _join_sales_and_deliveries(
    sales_totals: DataFrame, delivery_totals: DataFrame, keys: list[str]
) -> DataFrame:
    zero_filled = (
        F.zeroifnull(column).alias(column)
        for column in delivery_totals.columns[len(keys) :]
    )
    return sales_totals.join(delivery_totals, keys, "left").select(
        *sales_totals.columns, *zero_filled
    )
