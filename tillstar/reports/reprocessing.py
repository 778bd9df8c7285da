"""Dry-run reports for reviewing the impact of reprocessing before running it.

Reprocessing overwrites all deliveries and entire days of sales: a single late-arriving sale in the
batch deletes every other sale stored for that date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import lines_and_net_aggs, total
from tillstar.functions.parsing import parse_int
from tillstar.operators.calendar import in_calendar
from tillstar.operators.grouping import last_per_key
from tillstar.operators.joins import lookup, lookup_or_unknown
from tillstar.plans.dimensions import STATUS
from tillstar.plans.star import FeedStar, Star
from tillstar.sources.feeds import FEED_ORDER


def preview_sales_reprocessing(stored: Star, batch: FeedStar) -> DataFrame:
    """Compare stored and incoming sales totals for each stored date the batch would overwrite."""
    stored_totals = stored.sales_per(["sale_date"], *lines_and_net_aggs())
    incoming_totals = batch.valid_sales().groupBy("sale_date")
    incoming_totals = incoming_totals.agg(
        F.count_if("in_star").alias("incoming_lines"),
        total("if(in_star, net, 0)").alias("incoming_net"),
    )
    return stored_totals.join(incoming_totals, "sale_date").selectExpr(
        "sale_date",
        "lines AS stored_lines",
        "net AS stored_net",
        "incoming_lines",
        "incoming_net",
        "incoming_net - net AS net_change",
    )


def find_stale_deliveries(stored: Star, reports: DataFrame) -> DataFrame:
    """Return the stored deliveries that reprocessing their latest clean report would change.

    The ``change`` is ``removed`` if there is no such report, its ship date is outside the calendar,
    or it references no stored sale. It is ``updated`` if the status or delivery date differs.
    """
    updates = reports.select(
        "delivery_code",
        *FEED_ORDER,
        F.when(in_calendar("ship_date"), F.col("sale_ref")).alias("source_seq"),
        parse_int("status_code").alias("cited"),
        F.when(in_calendar("delivery_date"), F.col("delivery_date")).alias(
            "latest_delivery_date"
        ),
    )
    statuses = stored.members(STATUS).selectExpr(
        "status_no AS cited", "status_no latest_status_no"
    )
    sales = stored.sales("source_seq").selectExpr("source_seq", "true AS loads")
    latest = lookup(
        last_per_key(updates, ["delivery_code"], FEED_ORDER), sales, "source_seq"
    )
    latest = lookup_or_unknown(latest, statuses, "cited", "latest_status_no")
    has_changed = (
        "status_no != latest_status_no OR NOT delivery_date <=> latest_delivery_date"
    )
    return (
        stored.deliveries("delivery_code", "status_no", "delivery_date")
        .join(latest, "delivery_code", "left")
        .where(f"loads IS NULL OR {has_changed}")
        .selectExpr(
            "delivery_code",
            "if(loads, 'updated', 'removed') AS change",
            "status_no",
            "latest_status_no",
            "delivery_date",
            "latest_delivery_date",
            "batch_no AS latest_batch",
        )
    )
