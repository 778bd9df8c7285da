"""Tests that warehouse reports match feed-based results and prune unused partitions and joins."""

from datetime import date

import pytest

from tests.support import Extracts, assert_same_rows, plan_of, collect_sorted_rows
from tillstar.jobs.end_to_end import load_feeds
from tillstar.jobs.setup import open_warehouse
from tillstar.plans.star import StoredStar
from tillstar.queries import expected_sql, with_ctes
from tillstar.reports import customers, deliveries, products, sales
from tillstar.reports.dashboard import Filters, dashboard_measures
from tillstar.sources.feeds import Feeds

REPORTS = {
    "sales_by_month": sales.sales_by_month,
    "sales_by_store": sales.sales_by_store,
    "top_customers": customers.top_customers,
    "top_products_by_category": products.top_products,
    "carrier_performance": deliveries.carrier_performance,
    "deliveries_by_status": deliveries.deliveries_by_status,
    "delivery_lane_times": deliveries.delivery_lane_times,
    "sales_fulfilment": deliveries.sales_fulfilment,
    "dashboard_measures": dashboard_measures,
}


@pytest.fixture(scope="module")
def extracts(data_dir):
    return Extracts(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def star(spark, extracts, tmp_path_factory):
    warehouse = open_warehouse(spark, str(tmp_path_factory.mktemp("star")))
    load_feeds(warehouse, Feeds.from_extracts(spark, extracts.folder))
    return StoredStar(warehouse)


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_report_matches_reference_sql(star, extracts, name):
    assert_same_rows(REPORTS[name](star).toArrow(), extracts.table(expected_sql(name)))


def test_dashboard_filters_apply_to_both_fact_tables(star, extracts):
    filters = Filters(
        date(2021, 3, 15), date(2023, 6, 10), {"category": ["AUDIO", "MUEBLES"]}
    )
    predicate = """sale_date BETWEEN '2021-03-15' AND '2023-06-10'
        AND category IN ('AUDIO', 'MUEBLES')"""
    expected = extracts.table(with_ctes(f"""SELECT count(*) AS lines, sum(net) AS net,
                (SELECT count(*) FROM star_deliveries WHERE {predicate}) AS deliveries
            FROM star_sales WHERE {predicate}"""))
    totals = dashboard_measures(star, filters, slicers=[]).where("slicer = 'total'")
    assert_same_rows(totals.toArrow(), expected)


def test_date_filter_prunes_partitions_and_skips_unused_dimensions(star):
    march_df = Filters(date(2021, 3, 1), date(2021, 3, 31)).apply(
        star.sales("sale_date", "month_key")
    )
    assert {month for _, month in collect_sorted_rows(march_df)} == {202103}
    partition_filters = (
        plan_of(march_df).partition("PartitionFilters: [")[2].partition("]")[0]
    )
    assert ">= 202103" in partition_filters
    assert "Join" not in plan_of(march_df)
