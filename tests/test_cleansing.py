"""Tests for cleansing rules and cleansing runs. All invalid rows are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    customer,
    delivery,
    make_feeds,
    product,
    collect_sorted_rows,
    sale,
    collect_sorted_values,
)
from tillstar.jobs.cleansing import clean_all, clean_feeds
from tillstar.jobs.runs import Run, utc_now
from tillstar.operators.checks import ConstraintViolation
from tillstar.plans import cleansers
from tillstar.sources import tables
from tillstar.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    PRODUCTS,
    STATUSES,
    WAREHOUSES,
    Feeds,
)


def test_statuses_are_classified_by_first_matching_keyword(spark):
    expected = [
        ("Cancelado", "Cancelado", 7, True),
        ("Completado", "Completado", 99, False),
        ("Despachado", "En Proceso", 3, False),
        ("Devuelto", "Cancelado", 6, True),
        ("Empaquetado", "En Proceso", 2, False),
        ("En camino", "En Proceso", 4, False),
        ("En preparación", "En Proceso", 1, False),
        ("En tránsito", "En Proceso", 4, False),
        ("Entregado", "Completado", 5, True),
        ("Envío entregado", "Completado", 3, True),
        ("No entregado", "Completado", 5, True),
        ("Pendiente", "En Proceso", 99, False),
    ]
    raw_rows = [{"status_code": "1", "description": row[0]} for row in expected]
    cleaned_df = cleansers.clean_statuses(
        make_feeds(spark, statuses=raw_rows)[STATUSES]
    )
    assert (
        collect_sorted_rows(
            cleaned_df, "description", "status_type", "sequence_no", "is_final"
        )
        == expected
    )


def test_locations_split_at_the_first_comma(spark):
    expected = [
        (None, None, None),
        (", Salta", "", "Salta"),
        ("A, B, C", "A", "B, C"),
        ("Rosario", None, "Rosario"),
        ("Rosario , Santa Fe", "Rosario", "Santa Fe"),
        ("Salta,", "Salta", ""),
    ]
    base_row = {"warehouse_code": "1", "warehouse_name": "Main"}
    feeds = make_feeds(
        spark, warehouses=[base_row | {"location_text": row[0]} for row in expected]
    )
    cleaned_df = cleansers.clean_warehouses(feeds[WAREHOUSES])
    assert (
        collect_sorted_rows(cleaned_df, "location_text", "city", "province") == expected
    )


def test_invalid_product_price_defaults_to_zero(spark):
    prices = ["12,50", "-150.0", "1.234,56", "abc", None]
    feeds = make_feeds(
        spark, products=[product("1", list_price=price) for price in prices]
    )
    cleaned_df = cleansers.clean_products(feeds[PRODUCTS])
    assert collect_sorted_values(cleaned_df, "list_price") == [
        0,
        0,
        0,
        0,
        Decimal("12.50"),
    ]


def test_customer_cleansing_is_idempotent(spark):
    raw_rows = [
        customer(" c1 ", phone=" ", email=" Ana@Mail.Example ", province="norte ")
    ]
    cleaned_df = cleansers.clean_customers(
        make_feeds(spark, customers=raw_rows)[CUSTOMERS]
    )
    actual = collect_sorted_rows(
        cleaned_df, "customer_code", "phone", "email", "province"
    )
    assert actual == [("C1", None, "ana@mail.example", "NORTE")]
    assert collect_sorted_rows(
        cleansers.clean_customers(cleaned_df)
    ) == collect_sorted_rows(cleaned_df)


def test_deliveries_require_ordered_dates_but_allow_null_delivery_date(spark):
    raw_rows = [
        delivery("ok"),
        delivery("undated", delivered="soon"),
        delivery("reversed", delivered="2019-12-22"),
        delivery("unshipped", shipped="2024-02-31"),
    ]
    cleaned_df = cleansers.clean_deliveries(
        make_feeds(spark, deliveries=raw_rows)[DELIVERIES]
    )
    columns = ["delivery_code", "delivery_date", "estimated_date", "delivery_cost"]
    assert collect_sorted_rows(cleaned_df, *columns) == [
        ("OK", date(2020, 1, 4), date(2020, 1, 7), 150),
        ("UNDATED", None, date(2020, 1, 7), 150),
    ]


@pytest.mark.parametrize(
    "cleanser", cleansers.FEED_CLEANSERS, ids=lambda c: c.table.name
)
def test_every_raw_row_is_either_cleaned_or_rejected(spark, data_dir, cleanser):
    raw_df = Feeds.from_extracts(spark, str(data_dir / "sf0.01"))[cleanser.feed]
    position_col = cleanser.feed.position
    valid_positions = collect_sorted_values(cleanser.clean(raw_df), position_col)
    assert sorted(
        valid_positions + collect_sorted_values(cleanser.rejects(raw_df), "row_id")
    ) == collect_sorted_values(raw_df, position_col)


def test_run_adds_audit_columns_logs_rejects_and_reports_conflicts(
    spark, warehouse, caplog
):
    customers = [
        customer("c1"),
        customer(" C1"),
        customer("c2"),
        customer("c2", locality="Other"),
    ]
    sales = [sale(), sale(), sale(quantity="0"), sale(None, None, batch_no=2)]
    run = clean_all(warehouse, make_feeds(spark, customers=customers, sales=sales))

    customers_df = warehouse.read(tables.CLEAN_CUSTOMERS)
    assert collect_sorted_rows(customers_df, "customer_code", "locality") == [
        ("C1", "Villa Sol"),
        ("C2", "Other"),
    ]
    audit_values = collect_sorted_rows(
        warehouse.read(tables.CLEAN_SALES), "run_id", "processed_at"
    )
    assert audit_values == [(run.run_id, run.started_at)] * 2
    rejects_df = warehouse.read(tables.REJECT_LOG)
    assert collect_sorted_rows(rejects_df, "run_id", "source_table", "record_text") == [
        (run.run_id, "STG_Ventas", "Fecha=2020-01-01 | Producto=1"),
        (run.run_id, "STG_Ventas_Add", "Fecha=NULL | Producto=NULL"),
    ]
    assert len(set(collect_sorted_values(rejects_df, "reject_id"))) == 2
    assert collect_sorted_values(warehouse.read(tables.VIOLATIONS), "code") == ["C2"]
    assert "unique customer_feed.customer_code" in caplog.text
    run_log_rows = collect_sorted_rows(
        warehouse.read(tables.RUN_LOG), "run_state", "rows_inserted", "rows_rejected"
    )
    assert run_log_rows == [(tables.COMPLETED, 4, 2)]


def test_existing_carrier_name_is_not_overwritten(spark, warehouse):
    first_batch = [delivery("", carrier_code="01", carrier_name="zeta"), delivery("b")]
    second_batch = [delivery("c", carrier_name="zz"), delivery("d", carrier_code="2")]
    for batch in (first_batch, [*second_batch, delivery("e", carrier_code="X")]):
        clean_feeds(warehouse, make_feeds(spark, deliveries=batch), [cleansers.CARRIER])
    carriers = collect_sorted_rows(
        warehouse.read(tables.CLEAN_CARRIERS), "carrier_no", "carrier_name", "run_id"
    )
    assert carriers == [(1, "ZETA", 1), (2, "RAPID", 2)]
    assert collect_sorted_values(warehouse.read(tables.REJECT_LOG), "record_text") == [
        "CodProveedor=X"
    ]


def test_failed_strict_run_leaves_clean_tables_unchanged(spark, warehouse):
    clean_feeds(warehouse, make_feeds(spark, sales=[sale()]), [cleansers.SALE])
    before = warehouse.snapshot()
    invalid_feeds = make_feeds(
        spark, deliveries=[delivery("e1"), delivery("E1 ", warehouse_code=None)]
    )
    with pytest.raises(ConstraintViolation):
        clean_all(warehouse, invalid_feeds, strict=True)

    after = warehouse.snapshot()
    assert all(
        after.folders(table) == before.folders(table) for table in tables.CLEAN_TABLES
    )
    violations = collect_sorted_rows(
        after.read(tables.VIOLATIONS), "rule_name", "code", "row_count"
    )
    assert violations == [("not_null", None, 1), ("unique", "E1", 2)]
    (message,) = collect_sorted_values(
        after.read(tables.RUN_LOG).where("run_state = 'ERROR'"), "error_message"
    )
    assert (
        "not_null delivery_feed.warehouse_code, unique delivery_feed.delivery_code"
        in message
    )


def test_run_requires_run_id(warehouse):
    with pytest.raises(ValueError, match="run id"):
        Run(None, utc_now(), warehouse.draft())
