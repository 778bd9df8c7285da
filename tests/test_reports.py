"""Tests for reports on small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from tests.support import (
    customer,
    delivery,
    make_df,
    make_feeds,
    members,
    product,
    collect_sorted_rows,
    sale,
)
from tillstar.jobs.loading import make_clean_rows_provider, load_warehouse
from tillstar.jobs.summaries import ADDRESS_HISTORY, extend_history
from tillstar.plans.cleansers import (
    clean_customers,
    clean_deliveries,
    clean_products,
    clean_sales,
)
from tillstar.plans.star import FeedStar, StoredStar
from tillstar.reports import audit, customers, deliveries, estimates, products, quality
from tillstar.reports.dashboard import Filters, dashboard_measures
from tillstar.reports.reprocessing import (
    preview_sales_reprocessing,
    find_stale_deliveries,
)
from tillstar.sources.feeds import CUSTOMERS, DELIVERIES, PRODUCTS, SALES


def make_star(spark, **rows):
    return FeedStar(make_feeds(spark, **members() | rows))


def make_customer_sale(customer_code, sale_date, price="10"):
    return sale(sale_date, price=price, customer_code=customer_code)


def test_rfm_scores_depend_on_count_of_lower_ranked_customers(spark):
    sales = [
        make_customer_sale("A", "2020-01-01"),
        make_customer_sale("A", "2020-01-11"),
        make_customer_sale("B", "2020-01-11", "50"),
    ]
    star = make_star(
        spark,
        customers=map(customer, "ABC"),
        sales=[*sales, make_customer_sale("C", "2020-01-04")],
    )
    assert collect_sorted_rows(customers.rfm_scores(star)) == [
        ("A", 0, 2, 20, 2, 4, 2),
        ("B", 0, 1, 50, 2, 1, 4),
        ("C", 7, 1, 10, 1, 1, 1),
    ]


def test_cohort_is_month_of_first_purchase(spark):
    purchases = [
        ("A", "2020-12-01"),
        ("B", "2020-12-31"),
        ("A", "2021-02-01"),
        ("C", "2021-02-09"),
    ]
    star = make_star(
        spark,
        customers=map(customer, "ABC"),
        sales=[make_customer_sale(*purchase) for purchase in purchases],
    )
    assert collect_sorted_rows(customers.cohort_retention(star)) == [
        ("2020-12", 0, 2, 2, 1.0, 20),
        ("2020-12", 2, 1, 2, 0.5, 10),
        ("2021-02", 0, 1, 1, 1.0, 10),
    ]


def test_abc_class_uses_cumulative_share_of_preceding_products(spark):
    prices = {"P": "70", "Q": "10", "R": "10", "S": "5", "T": "5"}
    feeds = make_feeds(
        spark, sales=[sale(product_code=code, price=prices[code]) for code in prices]
    )
    classes = products.abc_classes(clean_sales(feeds[SALES]))
    assert collect_sorted_rows(classes, "product_code", "abc_class") == list(
        zip("PQRST", "AABBC")
    )


def test_point_in_time_margin_uses_cost_as_of_sale_batch(spark):
    product_versions = [
        product("1", cost_price="4"),
        product("1", cost_price="7", batch_no=2),
    ]
    star = make_star(
        spark, products=product_versions, sales=[sale(quantity="2"), sale(batch_no=3)]
    )
    margins = products.compute_point_in_time_margin(
        star, clean_products(star.feeds[PRODUCTS])
    )
    assert collect_sorted_rows(margins) == [("2020-01", "LUX", 30, 15, 9, 1)]


def test_backlog_counts_open_and_overdue_parcels_daily(spark):
    date_ranges = [
        ("2020-01-05", "2020-01-08"),
        ("2020-01-05", "2020-01-06"),
        ("2020-01-08", None),
    ]
    parcels = [delivery(code, 1, *dates) for code, dates in zip("ABC", date_ranges)]
    backlog = deliveries.open_delivery_backlog(
        make_star(spark, sales=[sale()], deliveries=parcels)
    )
    daily_counts = collect_sorted_rows(
        backlog, "day(snapshot_date)", "open_parcels", "overdue"
    )
    assert daily_counts == [(5, 2, 0), (6, 1, 0), (7, 1, 1), (8, 1, 1)]


def test_dashboard_counts_distinct_customers_per_slice(spark):
    sales = [
        make_customer_sale("A", "2020-01-01"),
        make_customer_sale("A", "2020-02-01"),
        make_customer_sale("B", "2020-02-02", "20"),
    ]
    parcels = [
        delivery("X", 1),
        delivery("Y", 1, delivered="2020-01-08"),
        delivery("Z", 4),
    ]
    rows = {
        "sales": [*sales, make_customer_sale("B", "2020-03-01")],
        "deliveries": parcels,
    }
    star = make_star(spark, customers=map(customer, "AB"), **rows)
    measures = dashboard_measures(star, Filters(last_day=date(2020, 2, 29)), slicers=[])
    columns = [
        "slice",
        "customers",
        "margin",
        "deliveries",
        "mean_transit_days",
        "on_time_share",
    ]
    assert collect_sorted_rows(measures, *columns) == [
        ("2020", 2, 28, 2, 4.0, 0.5),
        ("2020-01", 1, 6, 2, 4.0, 0.5),
        ("2020-02", 2, 22, 0, None, None),
        ("all", 2, 28, 2, 4.0, 0.5),
    ]


def test_quantiles_of_large_amounts_preserve_decimal_precision(spark):
    amounts = [f"2000000000000000.0{cents}" for cents in range(6)]
    sales = clean_sales(
        make_feeds(spark, sales=[sale(price=amount) for amount in amounts])[SALES]
    )
    expected = [Decimal(amounts[index]) for index in (2, 5, 5)]
    assert collect_sorted_rows(estimates.estimate_sale_value_quantiles(sales)) == [
        ("1", 6, *expected)
    ]


def test_truncated_batch_is_reported_as_gap_before_next_batch(spark):
    positions = [(1, 1), (1, 3), (1, 3), (2, 4), (3, 505), (3, 506)]
    rows = [
        customer("A", batch_no=batch_no, row_no=row_no)
        for batch_no, row_no in positions
    ]
    volumes = quality.summarize_feed_volumes(make_feeds(spark, customers=rows))
    actual = collect_sorted_rows(
        volumes, "batch_no", "resent_rows", "skipped_positions", "gap_before"
    )
    assert actual == [(1, 1, 1, 0), (2, 0, 0, 0), (3, 0, 0, 500)]


def test_stale_deliveries_match_actual_reprocessing_changes(spark, warehouse):
    def read_stored_deliveries():
        return set(
            collect_sorted_rows(
                StoredStar(warehouse).deliveries("delivery_code", "delivery_date")
            )
        )

    initial_star = make_star(spark, sales=[sale()], deliveries=map(delivery, "ABCDE"))
    load_warehouse(warehouse, make_clean_rows_provider(initial_star.feeds))
    updates = [
        delivery("A"),
        delivery("B", delivered=None),
        delivery("C", 99, delivered=None),
    ]
    latest_feeds = make_feeds(
        spark, deliveries=[*updates, delivery("D", 1, "2019-01-01")]
    )
    stale_df = find_stale_deliveries(
        StoredStar(warehouse), clean_deliveries(latest_feeds[DELIVERIES])
    )
    predicted = dict(collect_sorted_rows(stale_df, "delivery_code", "change"))
    before = read_stored_deliveries()
    assert predicted == {"B": "updated", "C": "removed", "D": "removed", "E": "removed"}

    load_warehouse(warehouse, make_clean_rows_provider(latest_feeds), reprocess=True)
    after = read_stored_deliveries()
    changed_codes = {code for code, _ in before - after}
    assert predicted == {
        code: "updated" if code in dict(after) else "removed" for code in changed_codes
    }


def test_reprocessing_preview_shows_late_sale_overwriting_entire_day(spark):
    existing_star = make_star(
        spark, sales=[sale(), sale(price="5"), sale("2020-01-02")]
    )
    batch_star = make_star(
        spark, sales=[sale(price="1"), sale(product_code="99"), sale("2020-01-03")]
    )
    assert collect_sorted_rows(
        preview_sales_reprocessing(existing_star, batch_star)
    ) == [(date(2020, 1, 1), 2, 15, 1, 1, -14)]


def test_reject_counts_include_clean_runs_and_summary_uses_latest_run(spark):
    runs = make_df(spark, "run_id long", [(1,), (2,), (3,)])
    reject_rows = [
        (1, "a", "x"),
        (3, "a", "x"),
        (3, "a", "x"),
        (3, "a", "y"),
        (9, "b", "z"),
    ]
    rejects = make_df(
        spark, "run_id long, source_table string, reason string", reject_rows
    )
    assert collect_sorted_rows(audit.count_rejects(rejects, runs)) == [
        (1, 1),
        (2, 0),
        (3, 3),
    ]
    assert collect_sorted_rows(audit.count_rejects(rejects, runs, run_id=2)) == [(2, 0)]
    assert collect_sorted_rows(audit.summarize_rejects(rejects, runs)) == [
        ("a", "x", 2),
        ("a", "y", 1),
    ]


def test_unknown_codes_are_reported_with_affected_totals(spark):
    sales = [
        sale(),
        sale(product_code="x"),
        sale(product_code="X", price="5", store_code="9"),
    ]
    delivery_rows = [
        delivery("A", warehouse_code="01"),
        delivery("B", status_code="4", batch_no=2),
    ]
    feeds = make_star(spark, sales=sales, deliveries=delivery_rows).feeds
    assert collect_sorted_rows(quality.find_unknown_sale_codes(feeds)) == [
        ("product", "X", 2, 15, 1, 10, 1, 1),
        ("store", "9", 1, 5, 0, 0, 1, 1),
    ]
    assert collect_sorted_rows(quality.find_unknown_delivery_codes(feeds)) == [
        ("status", "4", 1, 2, 2)
    ]


def test_defaulted_prices_report_defect_type(spark):
    rows = [
        product("a", cost_price="-1", list_price="2,5"),
        product("b", cost_price="1e3"),
    ]
    defaulted_df = quality.find_defaulted_prices(
        make_feeds(spark, products=rows)[PRODUCTS]
    )
    assert collect_sorted_rows(
        defaulted_df, "product_code", "column_name", "defect"
    ) == [
        ("A", "cost_price", "negative"),
        ("B", "cost_price", "unreadable"),
        ("B", "list_price", "blank"),
    ]


def test_address_history_adds_version_only_on_address_change(spark, warehouse):
    rows = [customer("A"), customer("A", batch_no=2, phone="555")]
    feeds = make_feeds(
        spark, customers=[*rows, customer("A", batch_no=3, address="Calle 1")]
    )
    extend_history(warehouse, ADDRESS_HISTORY, clean_customers(feeds[CUSTOMERS]))
    versions = collect_sorted_rows(
        warehouse.read(ADDRESS_HISTORY), "version_no", "address", "from_batch"
    )
    assert versions == [(1, None, 1), (2, "Calle 1", 3)]
