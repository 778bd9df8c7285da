"""Tests for incrementally maintained summary tables."""

from tests.support import make_feeds, product, collect_sorted_rows, sale
from tillstar.jobs import summaries
from tillstar.plans.cleansers import clean_products, clean_sales
from tillstar.reports.estimates import estimate_distinct_buyers
from tillstar.sources.feeds import PRODUCTS, SALES


def make_clean_sales(spark, *sales):
    return clean_sales(make_feeds(spark, sales=sales)[SALES])


def test_monthly_sales_merge_is_idempotent_and_rewrites_only_affected_months(
    spark, warehouse
):
    table = summaries.MONTHLY_PRODUCT_SALES
    late_df = make_clean_sales(spark, sale("2020-01-31"))
    summaries.merge_monthly_sales(
        warehouse, make_clean_sales(spark, sale(), sale("2020-02-01")), 1
    )
    february_folders = warehouse.snapshot().folders(table, [202002])
    assert [summaries.merge_monthly_sales(warehouse, late_df, 2) for _ in range(2)] == [
        True,
        False,
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read(table), "month_key", "lines", "net", "last_batch"
    )
    assert stored_rows == [(202001, 2, 20, 2), (202002, 1, 10, 1)]
    assert warehouse.snapshot().folders(table, [202002]) == february_folders


def test_buyers_are_deduplicated_across_months_and_batches(spark, warehouse):
    first_batch = [sale(), sale(customer_code="2")]
    for sales in (first_batch, [*first_batch, sale("2021-01-01", batch_no=2)]):
        summaries.merge_monthly_buyers(warehouse, make_clean_sales(spark, *sales))
    report = estimate_distinct_buyers(warehouse.read(summaries.MONTHLY_BUYERS))
    assert collect_sorted_rows(report.where("period_level != 'month'")) == [
        ("total", "all", 3, 2),
        ("year", "2020", 2, 2),
        ("year", "2021", 1, 1),
    ]


def test_scd2_history_is_extended_without_earlier_batches(spark, warehouse):
    for batch_no, cost in enumerate(["4", "4,00", "5", "4"], start=1):
        feeds = make_feeds(
            spark, products=[product("1", cost_price=cost, batch_no=batch_no)]
        )
        products = clean_products(feeds[PRODUCTS])
        summaries.extend_history(warehouse, summaries.PRICE_HISTORY, products)
    history = warehouse.read(summaries.PRICE_HISTORY)
    versions = collect_sorted_rows(
        history, "version_no", "cost_price", "from_batch", "to_batch"
    )
    assert versions == [(1, 4, 1, 3), (2, 5, 3, 4), (3, 4, 4, None)]
