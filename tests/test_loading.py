"""Loading the star schema: dimensions, both fact tables, reprocessing, constraints and recovery."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    customer,
    delivery,
    make_feeds,
    members,
    product,
    collect_sorted_rows,
    sale,
    collect_sorted_values,
)
from tillstar.jobs import loading
from tillstar.jobs.cleansing import clean_all
from tillstar.jobs.end_to_end import load_feeds, rebuild_warehouse
from tillstar.jobs.maintenance import verify_star
from tillstar.jobs.quarantine import QUARANTINE, load_sales_with_quarantine
from tillstar.jobs.runs import StepCounts, record_run
from tillstar.jobs.setup import open_warehouse
from tillstar.operators.checks import ConstraintViolation
from tillstar.plans import dimensions
from tillstar.plans.star import StoredStar
from tillstar.sources import tables
from tillstar.sources.feeds import SALES as SALES_FEED
from tillstar.sources.tables import FACT_DELIVERIES, FACT_SALES, REJECT_LOG, RUN_LOG

SALES = [
    sale("2020-01-01", "1", "2", "623.25"),
    sale("2020-01-01", "2", "1", "-150.0"),
    sale("2020-01-02", "2", "1", "1242,79"),
    sale("2020-01-02", "2", "1", "1242.79"),
    sale("2024-02-31"),
    sale("2020-01-03", "99"),
    sale("2019-12-31", "99"),
    sale("2025-01-05", quantity="0"),
    sale("2025-01-05", price="0.50"),
]
DELIVERIES = [
    delivery("1", 1, warehouse_code="01"),
    delivery("2", 1, "2020-01-03", ""),
    delivery("3", 1, "2020-01-02", "2019-12-22"),
    delivery("5", 2),
    delivery("6", 9, "2025-01-06", "2025-01-08"),
    delivery("7", 3, warehouse_code="77"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    return make_feeds(spark, **members(), sales=SALES, deliveries=DELIVERIES)


@pytest.fixture(scope="module")
def first_load(spark, feeds, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("first_load")
    load_feeds(open_warehouse(spark, str(warehouse_dir)), feeds)
    return warehouse_dir


@pytest.fixture
def loaded(spark, first_load, tmp_path):
    """Return a copy of the warehouse after the first load, safe for a test to modify."""
    return open_warehouse(spark, str(shutil.copytree(first_load, tmp_path / "copy")))


def upsert(warehouse, dimension, rows):
    feeds = make_feeds(warehouse.spark, **{dimension.cleanser.feed.name: rows})
    with record_run(warehouse, tables.LOADING_PROCESS) as run:
        loading.upsert_dimension(
            run, dimension, loading.make_clean_rows_provider(feeds)(dimension.cleanser)
        )
    return run.started_at, {
        row[1]: row for row in warehouse.read(dimension.table).collect()
    }


def test_upsert_overwrites_attributes_and_preserves_keys_and_unmatched_rows(warehouse):
    customers = [customer("A", phone="555"), customer("B")]
    created_at, before = upsert(warehouse, dimensions.CUSTOMER, customers)
    _, after = upsert(
        warehouse, dimensions.CUSTOMER, [customer(" a", phone=" "), customer("C")]
    )
    assert (after["A"].phone, after["A"].created_at) == (None, created_at)
    assert after["A"].customer_id == before["A"].customer_id
    assert (after["B"], after["C"].customer_id) == (before["B"], 3)


def test_status_upsert_updates_only_changed_rows(warehouse):
    def make_statuses(*descriptions):
        return [
            {"status_code": str(n), "description": text}
            for n, text in enumerate(descriptions)
        ]

    first_run_at, _ = upsert(
        warehouse, dimensions.STATUS, make_statuses("Nuevo", "Nuevo")
    )
    second_run_at, stored = upsert(
        warehouse, dimensions.STATUS, make_statuses("Nuevo", "NUEVO")
    )
    assert (stored["0"].updated_at, stored["1"].updated_at) == (
        first_run_at,
        second_run_at,
    )
    assert collect_sorted_values(warehouse.read(tables.DIM_STATUS), "status_id") == [
        -1,
        1,
        2,
    ]


def test_warehouse_upsert_preserves_capacity(warehouse):
    rows = members()["warehouses"]
    table = tables.DIM_WAREHOUSE
    upsert(warehouse, dimensions.WAREHOUSE, rows)
    with warehouse.change() as draft:
        draft.replace(table, draft.read(table).withColumn("capacity_m3", F.lit(900)))
    second_run_at, stored = upsert(warehouse, dimensions.WAREHOUSE, rows)
    assert (stored["1"].capacity_m3, stored["1"].updated_at) == (900, second_run_at)


def test_extend_calendar_inserts_only_missing_dates(loaded):
    with loaded.change() as draft:
        date_range = (date(2019, 12, 30), date(2020, 1, 5))
        assert [loading.extend_calendar(draft, *date_range) for _ in range(2)] == [2, 0]


def test_load_keeps_duplicate_sales_and_logs_orphans(loaded):
    assert collect_sorted_rows(
        loaded.read(FACT_SALES), "source_seq", "string(vat_amount)"
    ) == [
        (1, "261.77"),
        (3, "260.99"),
        (4, "260.99"),
        (9, "0.11"),
    ]
    rejects_df = loaded.read(REJECT_LOG).where("run_id = 2")
    assert collect_sorted_rows(rejects_df, "source_table", "row_id", "reason") == [
        ("INT_Entregas", 2, "Fecha de entrega inválida"),
        ("INT_Entregas", 4, "Venta inexistente"),
        ("INT_Ventas", 6, "Producto [99] no existe en Dim_Producto"),
        ("INT_Ventas", 7, "Fecha [2019-12-31] no existe en Dim_Tiempo"),
    ]
    assert len(set(collect_sorted_values(loaded.read(REJECT_LOG), "reject_id"))) == 8


def test_invalid_rows_are_logged_under_a_cleansing_run(loaded):
    rejects = collect_sorted_rows(
        loaded.read(REJECT_LOG).where("run_id = 1"), "source_table", "row_id"
    )
    assert rejects == [
        ("STG_Entregas", 3),
        ("STG_Ventas", 2),
        ("STG_Ventas", 5),
        ("STG_Ventas", 8),
    ]
    runs = collect_sorted_rows(
        loaded.read(RUN_LOG), "run_id", "process_name", "rows_rejected"
    )
    assert runs == [(1, tables.CLEANSING_PROCESS, 4), (2, tables.LOADING_PROCESS, 4)]


def test_deliveries_join_to_sales_on_source_seq(loaded):
    columns = [
        "delivery_code",
        "source_seq",
        "warehouse_no",
        "delivery_date_key",
        "estimated_date",
    ]
    assert collect_sorted_rows(StoredStar(loaded).deliveries(*columns)) == [
        ("1", 1, 1, 20200104, date(2020, 1, 6)),
        ("2", 1, 1, None, date(2020, 1, 6)),
        ("6", 9, 1, 20250108, date(2025, 1, 10)),
        ("7", 3, -1, 20200104, date(2020, 1, 7)),
    ]
    measures = ["item_count", "weight_kg", "volume_m3", "distance_km", "delivery_cost"]
    assert set(collect_sorted_rows(loaded.read(FACT_DELIVERIES), *measures)) == {
        (1, 0, 0, 0, 0)
    }


def test_deliveries_can_join_to_sales_on_surrogate_key(warehouse, feeds):
    loading.load_warehouse(
        warehouse, loading.make_clean_rows_provider(feeds), link="sale_id"
    )
    linked = collect_sorted_rows(
        warehouse.read(FACT_DELIVERIES), "delivery_code", "source_seq"
    )
    assert linked == [("1", 1), ("2", 1), ("5", 3), ("7", 4)]


def test_reload_inserts_only_new_rows(spark, loaded):
    before = loaded.snapshot()
    corrected_sale = sale("2025-01-05", price="0.55")
    deliveries = [*DELIVERIES, delivery("2", 1), delivery("8", 10, carrier_name="Zeta")]
    feeds = make_feeds(
        spark, **members(), sales=[*SALES, corrected_sale], deliveries=deliveries
    )
    run = load_feeds(loaded, feeds)
    inserted = {
        name: step.inserted for name, step in run.steps.items() if step.inserted
    }
    assert inserted == {"fact_sales": 1, "fact_deliveries": 1}
    for fact in (FACT_SALES, FACT_DELIVERIES):
        assert set(before.folders(fact)) < set(loaded.snapshot().folders(fact))
    assert collect_sorted_values(loaded.read(tables.DIM_CARRIER), "carrier_name") == [
        None,
        "RAPID",
    ]
    count_columns = ["rows_processed", "rows_inserted", "rows_updated", "rows_rejected"]
    assert collect_sorted_rows(
        loaded.read(RUN_LOG).where("run_id = 4"), *count_columns
    ) == [(10, 2, 6, 4)]


def test_reprocessing_replaces_sales_on_batch_dates_and_all_deliveries(spark, loaded):
    unaffected_rows = collect_sorted_rows(
        loaded.read(FACT_SALES).where("date_key != 20200102")
    )
    unaffected_folders = loaded.snapshot().folders(FACT_SALES, [202501])
    batch = [sale("2020-01-02", "99", source_seq=10), sale("2020-01-09", source_seq=11)]
    run = load_feeds(
        loaded, make_feeds(spark, sales=batch, deliveries=DELIVERIES), reprocess=True
    )

    assert run.steps["fact_sales"] == StepCounts(inserted=1, deleted=2, rejected=1)
    *old_rows, new_row = collect_sorted_rows(loaded.read(FACT_SALES))
    assert (old_rows, new_row[:2]) == (unaffected_rows, (5, 20200109))
    assert loaded.snapshot().folders(FACT_SALES, [202501]) == unaffected_folders
    assert collect_sorted_values(loaded.read(FACT_DELIVERIES), "delivery_code") == [
        "1",
        "2",
        "6",
    ]
    verify_star(loaded)


@pytest.mark.parametrize("last_step", ["dimensions", "deliveries"])
def test_interrupted_load_changes_only_run_log(spark, loaded, last_step):
    def interrupt(step):
        if step == last_step:
            raise InterruptedError(step)

    before = loaded.snapshot()
    sales = [sale(product_code="3", source_seq=20)]
    feeds = make_feeds(spark, products=[product("3")], sales=sales)
    with pytest.raises(InterruptedError):
        loading.load_warehouse(
            loaded, loading.make_clean_rows_provider(feeds), on_step=interrupt
        )
    after = loaded.snapshot()
    assert [t for t in tables.ALL_TABLES if after.folders(t) != before.folders(t)] == [
        RUN_LOG
    ]
    assert collect_sorted_values(after.read(RUN_LOG), "run_state") == [
        tables.COMPLETED
    ] * 2 + [tables.FAILED]


def test_task_retries_do_not_affect_keys_or_counts(spark, warehouse):
    @F.udf("boolean", useArrow=False)
    def fail_on_first_attempt(source_seq):
        if source_seq % 100 == 60 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost halfway")
        return True

    seq_df = spark.range(0, 400, numPartitions=4).toDF("source_seq")
    sales_df = seq_df.where(fail_on_first_attempt("source_seq")).withColumns(
        {
            "batch_no": F.lit(1),
            **{field: F.lit(value) for field, value in sale().items()},
        }
        | {"product_code": F.expr("if(source_seq % 4 = 0, '99', '1')")}
    )
    run = load_feeds(
        warehouse, make_feeds(spark, **members()).with_rows(SALES_FEED, sales_df)
    )
    assert run.steps["fact_sales"] == StepCounts(inserted=300, rejected=100)
    assert collect_sorted_values(warehouse.read(FACT_SALES), "sale_id") == list(
        range(1, 301)
    )
    assert (
        len(set(collect_sorted_values(warehouse.read(REJECT_LOG), "reject_id"))) == 100
    )


def test_duplicate_source_seq_fails_load(spark, loaded):
    with pytest.raises(ConstraintViolation, match=r"unique source_seq \(1\)"):
        load_feeds(loaded, make_feeds(spark, sales=[sale(price="77", source_seq=3)]))
    assert loaded.read(FACT_SALES).count() == 4


def test_check_star_reports_all_constraint_violations(loaded):
    draft = loaded.draft()
    invalid_values = {
        "sale_id": F.lit(99),
        "store_id": F.lit(5),
        "item_count": F.lit(0),
    }
    draft.append(
        FACT_DELIVERIES, draft.read(FACT_DELIVERIES).withColumns(invalid_values)
    )
    draft.append(tables.DIM_STORE, draft.read(tables.DIM_STORE))
    with pytest.raises(ConstraintViolation) as exc_info:
        loading.check_star(draft)
    assert str(exc_info.value).partition(": ")[2].split(", ") == [
        "check item_count (4)",
        "reference to sale_id (1)",
        "reference to store_id (1)",
        "unique store_code (1)",
        "unique store_id (1)",
    ]


def test_rebuild_from_clean_layer_resets_keys_and_logs(spark, loaded, caplog):
    clean_all(
        loaded, make_feeds(spark, **members(), sales=[sale(price="3", source_seq=40)])
    )
    rebuild_warehouse(loaded)
    assert collect_sorted_rows(loaded.read(FACT_SALES), "sale_id", "unit_price") == [
        (1, Decimal(3))
    ]
    assert collect_sorted_rows(loaded.read(RUN_LOG), "run_id", "process_name") == [
        (1, tables.LOADING_PROCESS)
    ]
    assert loaded.read(REJECT_LOG).isEmpty() and loaded.read(FACT_DELIVERIES).isEmpty()
    assert collect_sorted_values(loaded.read(tables.DIM_CARRIER), "carrier_id") == [-1]
    assert "Table deliveries is empty" in caplog.text


def test_sale_is_quarantined_until_its_dimension_rows_arrive(spark, warehouse):
    sales = [
        sale(),
        sale(product_code="3"),
        sale(customer_code="9"),
        sale("1999-01-01"),
    ]
    load_sales_with_quarantine(warehouse, make_feeds(spark, **members(), sales=sales))
    assert collect_sorted_values(warehouse.read(FACT_SALES), "source_seq") == [1]
    assert collect_sorted_values(warehouse.read(REJECT_LOG), "row_id") == [4]

    second_batch = make_feeds(
        spark, products=[product("3", batch_no=2)], sales=sales[:3]
    )
    load_sales_with_quarantine(warehouse, second_batch)
    assert collect_sorted_values(warehouse.read(FACT_SALES), "source_seq") == [1, 2]
    quarantined = collect_sorted_rows(
        warehouse.read(QUARANTINE), "source_seq", "first_missing", "loaded_batch"
    )
    assert quarantined == [(2, "product", 2), (3, "customer", None)]
