"""Data quality reports on the raw feeds and the expected outcome of loading them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import lines_and_net_aggs, total
from tillstar.functions.parsing import (
    parse_date,
    parse_formatted_date,
    parse_int,
    parse_money,
)
from tillstar.functions.text import all_non_blank, upper_trimmed
from tillstar.operators.calendar import in_calendar
from tillstar.operators.checks import Reference, check_references
from tillstar.operators.cleansing import Rule, require_fields, split_rejects
from tillstar.operators.grouping import union_all, union_feeds
from tillstar.operators.joins import lookup, new_rows
from tillstar.operators.ordering import assign_keys
from tillstar.operators.series import explode_levels
from tillstar.plans.cleansers import PRICES, SALE_PARSERS, clean_deliveries
from tillstar.plans.dimensions import DELIVERY_DIMENSIONS, SALE_DIMENSIONS
from tillstar.plans.star import FeedStar
from tillstar.sources.feeds import DELIVERIES, FEED_ORDER, FEEDS, PRODUCTS, SALES, Feeds
from tillstar.sources.scratch import materialize, stored_result

DAY_FIRST_FORMATS = {"day_first": "dd/MM/yyyy"}


def summarize_feed_volumes(feeds: Feeds) -> DataFrame:
    """Count rows, resent rows and sequence gaps per feed and batch.

    ``skipped_positions`` counts positions missing within the batch's own range. ``gap_before``
    counts those missing between all earlier batches (or the sequence start at 1) and this batch,
    for example after a truncated file.
    """
    # Each window partition has only one row per batch.
    batch_window = Window.partitionBy("feed_name").orderBy("batch_no")
    previous_max = F.max("last_position").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.greatest(F.col("first_position") - F.zeroifnull(previous_max) - 1, F.lit(0))
    positions_by_feed = {
        feed.extract: feeds[feed].selectExpr("batch_no", f"{feed.position} AS position")
        for feed in FEEDS
    }
    return (
        union_feeds(positions_by_feed, "feed_name")
        .groupBy("feed_name", "batch_no")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(*) - count(DISTINCT position) AS resent_rows"),
            F.expr("min(position) AS first_position"),
            F.expr("max(position) AS last_position"),
        )
        .selectExpr(
            "*",
            "last_position - first_position + 1 - row_count + resent_rows AS skipped_positions",
        )
        .withColumn("gap_before", gap)
    )


def find_defaulted_prices(raw_products: DataFrame) -> DataFrame:
    """Return the product prices that cleansing silently defaults to zero, with their ``defect``."""
    products = require_fields(raw_products, PRODUCTS.required)
    normalized = products.withColumn("product_code", upper_trimmed("product_code"))
    prices = normalized.unpivot(
        [*FEED_ORDER, "product_code"], list(PRICES), "column_name", "raw_value"
    )
    amount = parse_money("raw_value")
    rules = [
        Rule(all_non_blank("raw_value"), "blank"),
        Rule(amount.isNotNull(), "unreadable"),
        Rule(amount >= 0, "negative"),
    ]
    return split_rejects(prices, rules).rejects.withColumnRenamed("reason", "defect")


def profile_sales(raw_sales: DataFrame) -> DataFrame:
    """Profile raw sales per batch and field: nulls, blanks, padding, parse errors, cardinality."""
    # Aggregate first so that each distinct value is checked only once.
    values = raw_sales.unpivot("batch_no", SALES.fields, "column_name", "value")
    values = values.groupBy("batch_no", "column_name", "value").count()
    is_non_blank = all_non_blank("value")
    is_unparseable = F.coalesce(
        *(
            F.when(F.col("column_name") == column, parse("value").isNull())
            for column, parse in SALE_PARSERS.items()
        )
    )
    conditions = {
        "null_rows": F.isnull("value"),
        "blank_rows": F.isnotnull("value") & ~is_non_blank,
        "padded_rows": is_non_blank & (F.trim("value") != F.col("value")),
        "unreadable_rows": is_non_blank & is_unparseable,
    }
    return values.groupBy("batch_no", "column_name").agg(
        F.sum("count").alias("row_count"),
        *(
            F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def profile_date_parsing(
    feeds: Feeds, fallback_formats: Mapping[str, str] = DAY_FIRST_FORMATS
) -> DataFrame:
    """Count each date field's values by parsed date and parse outcome.

    The ``outcome`` is ``blank``, ``iso``, a key of ``fallback_formats``, or ``unreadable``.
    """
    values = union_all(
        feeds[feed].unpivot([], list(feed.dates), "field_name", "value")
        for feed in FEEDS
        if feed.dates
    )
    parsed_by_format = {"iso": parse_date("value")} | {
        name: parse_formatted_date("value", pattern)
        for name, pattern in fallback_formats.items()
    }
    outcome = F.coalesce(
        *(
            F.when(date_col.isNotNull(), name)
            for name, date_col in parsed_by_format.items()
        ),
        F.when(all_non_blank("value"), "unreadable").otherwise("blank"),
    )
    parsed_date = F.coalesce(*parsed_by_format.values())
    return (
        values.groupBy("field_name", "value")
        .count()
        .groupBy(
            "field_name", outcome.alias("outcome"), parsed_date.alias("parsed_date")
        )
        .agg(F.sum("count").alias("row_count"))
    )


def reconcile_sales(feeds: Feeds) -> DataFrame:
    """Reconcile each batch's staged sales and net amounts by load outcome, and count duplicates."""
    dedup_keys = ["sale_date", *SALES.required, "quantity", "unit_price"]
    sales = FeedStar(feeds).valid_sales().selectExpr("*", "batch_no AS batch")
    # A single pass computes the batch totals and one row per distinct sale with its earliest batch.
    # Any loaded row other than a first occurrence is a duplicate.
    grouped = sales.groupingSets(
        [["in_star", "batch"], ["in_star", *dedup_keys]],
        "in_star",
        "batch",
        *dedup_keys,
    ).agg(F.min("batch_no").alias("batch_no"), *lines_and_net_aggs())
    is_loaded = "in_star AND batch IS NOT NULL"
    is_orphaned = "NOT in_star AND batch IS NOT NULL"
    is_first_occurrence = "in_star AND batch IS NULL"
    batch_metrics = grouped.groupBy("batch_no").agg(
        F.expr(f"sum(if({is_orphaned}, lines, 0)) AS orphaned"),
        F.expr(f"sum(if({is_loaded}, lines, 0)) AS loaded"),
        F.expr(f"count_if({is_first_occurrence}) AS novel"),
        total(f"if({is_orphaned}, net, 0)").alias("orphaned_net"),
        total(f"if({is_loaded}, net, 0)").alias("loaded_net"),
        total(f"if({is_first_occurrence}, quantity * unit_price, 0)").alias(
            "novel_net"
        ),
    )
    staged_counts = feeds[SALES].groupBy("batch_no").agg(F.count("*").alias("staged"))
    return (
        staged_counts.join(batch_metrics, "batch_no", "left")
        .fillna(0)
        .selectExpr(
            "batch_no",
            "staged",
            "staged - orphaned - loaded AS invalid",
            "orphaned",
            "loaded",
            "loaded - novel AS repeated",
            "orphaned_net",
            "loaded_net",
            "loaded_net - novel_net AS repeated_net",
        )
    )


def find_unknown_sale_codes(feeds: Feeds) -> DataFrame:
    """Return the product, customer and store codes that valid sales reference but no feed supplies.

    ``lines`` and ``net`` total the sales that reference a code. ``releasable_lines`` and
    ``releasable_net`` total those with no other failed lookup, which would load once it arrives.
    """
    orphans = FeedStar(feeds).valid_sales().where("NOT in_star")
    match_count = " + ".join(
        f"int(has_{dimension.name})" for dimension in SALE_DIMENSIONS
    )
    missing_codes = {
        d.name: F.expr(f"if(has_{d.name}, NULL, {d.code})") for d in SALE_DIMENSIONS
    }
    return (
        orphans.selectExpr(
            "*",
            f"has_date AND {match_count} = {len(SALE_DIMENSIONS) - 1} AS releasable",
        )
        .select("*", explode_levels(missing_codes, "key_kind", "code"))
        .where("code IS NOT NULL")
        .groupBy("key_kind", "code")
        .agg(
            *lines_and_net_aggs(),
            F.count_if("releasable").alias("releasable_lines"),
            total("if(releasable, net, 0)").alias("releasable_net"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )


def find_unknown_delivery_codes(feeds: Feeds) -> DataFrame:
    """Return valid reports' carrier, warehouse and status codes that map to the unknown member."""
    star = FeedStar(feeds)
    code_columns = {
        dimension.name: code for dimension, code in DELIVERY_DIMENSIONS.items()
    }
    codes = (
        clean_deliveries(feeds[DELIVERIES])
        .select("batch_no", explode_levels(code_columns, "key_kind", "code"))
        .groupBy("key_kind", "code")
        .agg(
            F.count("*").alias("reports"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )
    members = {d.name: star.members(d).toDF("number") for d in DELIVERY_DIMENSIONS}
    parsed_codes = codes.withColumn("number", parse_int("code"))
    unknown_codes = new_rows(
        parsed_codes, union_feeds(members, "key_kind"), ["key_kind", "number"]
    )
    return unknown_codes.select(*codes.columns)


@stored_result
def foreign_key_report(feeds: Feeds, runs: DataFrame, rejects: DataFrame) -> DataFrame:
    """Check the star schema's twelve foreign keys on valid feed rows, and the reject log's one."""
    star = FeedStar(feeds)
    # Only unmatched codes are needed downstream, so materialize the rest as empty strings.
    code_exprs = (
        f"if(has_{d.name}, '', {d.code}) AS {d.code}" for d in SALE_DIMENSIONS
    )
    flags = ["in_star", "has_date", *(f"has_{d.name}" for d in SALE_DIMENSIONS)]
    sales = materialize(
        star.valid_sales().selectExpr("source_seq", "sale_date", *code_exprs, *flags)
    )
    sale_references = {
        "sale_date": Reference("sale_date", "has_date"),
        "sale_product": Reference("product_code", "has_product"),
        "sale_customer": Reference("customer_code", "has_customer"),
        "sale_store": Reference("store_code", "has_store"),
    }

    deliveries = clean_deliveries(feeds[DELIVERIES]).withColumns(
        {f"has_{date_col}": in_calendar(date_col) for date_col in DELIVERIES.dates}
    )
    deliveries = lookup(
        deliveries, sales.withColumnRenamed("source_seq", "sale_ref"), "sale_ref"
    )
    for dimension, code in DELIVERY_DIMENSIONS.items():
        members = star.members(dimension).selectExpr(
            "*", f"true AS has_{dimension.name}"
        )
        with_join_key = deliveries.withColumn(dimension.number, parse_int(code))
        deliveries = lookup(with_join_key, members, dimension.number)
    delivery_references = {
        "delivery_sale": Reference("sale_ref", "in_star"),
        "ship_date": Reference("ship_date", "has_ship_date"),
        "delivery_date": Reference("delivery_date", "has_delivery_date"),
        "delivery_carrier": Reference("carrier_code", "has_carrier"),
        "delivery_warehouse": Reference("nullif(warehouse_code, '')", "has_warehouse"),
        "delivery_status": Reference("status_code", "has_status"),
        "delivery_customer": Reference("customer_code", "has_customer"),
        "delivery_store": Reference("store_code", "has_store"),
    }

    rejects_with_run = lookup(
        rejects, runs.selectExpr("run_id", "true AS has_run"), "run_id"
    )
    return union_all(
        [
            check_references(sales, sale_references),
            check_references(deliveries, delivery_references),
            check_references(
                rejects_with_run, {"reject_run": Reference("run_id", "has_run")}
            ),
        ]
    )


@stored_result
def delivery_link_audit(feeds: Feeds) -> DataFrame:
    """Return delivery rows that match a different sale by surrogate key than by source position."""
    # Materialize first: a sort scans its input twice, once for sampling.
    sales = materialize(FeedStar(feeds).sales("source_seq", "customer_code"))
    sales = assign_keys(sales, "sale_id", order_by=["source_seq"])
    deliveries = clean_deliveries(feeds[DELIVERIES]).where("sale_ref IS NOT NULL")
    for prefix, join_key in {"intended": "source_seq", "keyed": "sale_id"}.items():
        sales_lookup = sales.selectExpr(
            f"{join_key} AS sale_ref",
            f"source_seq AS {prefix}_seq",
            f"customer_code AS {prefix}_customer",
        )
        deliveries = lookup(deliveries, sales_lookup, "sale_ref")
    same_customer = "intended_customer = keyed_customer AS same_customer"
    return (
        deliveries.where("intended_seq IS DISTINCT FROM keyed_seq")
        .selectExpr(
            "row_no", "delivery_code", "intended_seq", "keyed_seq", same_customer
        )
        .distinct()
    )
