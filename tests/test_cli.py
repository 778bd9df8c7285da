"""End-to-end CLI tests, from hand-written CSV files to a report. All data is synthetic."""

import pytest

from tests.support import collect_sorted_rows, collect_sorted_values
from tillstar.cli import main
from tillstar.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    PRODUCTS,
    SALES,
    SALES_ADD,
    STORES,
)
from tillstar.sources.tables import (
    CLEANSING_PROCESS,
    FACT_DELIVERIES,
    LOADING_PROCESS,
    REJECT_LOG,
    RUN_LOG,
)
from tillstar.sources.warehouse import Warehouse

RECORDS = {
    CUSTOMERS: ['1,"Paz, Ana",,,"Calle 1\npiso 2",Villa Sol,Norte,'],
    PRODUCTS: ["1,Lamp,Home,Lux,4,10"],
    STORES: ["1,Centro,,Villa Sol,Sur,,Mall"],
    SALES: [
        "2024-01-05,1,Lamp,1,-150.0,1,Ana,1,Centro",
        '2024-01-05,1,Lamp,2,"10,5",1,Ana,1,Centro',
    ],
    SALES_ADD: ["2025-02-01,1,Lamp,1,10,1,Ana,1,Centro"],
    DELIVERIES: ["E1,3,1,Rapid,1,Main,3,Entregado,2025-02-02,2025-02-04"],
}


@pytest.fixture
def drop(tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for feed, records in RECORDS.items():
        lines = [",".join(feed.headers.values()), *records]
        (drop_dir / f"{feed.file_name}.csv").write_bytes("\r\n".join(lines).encode())
    return str(drop_dir)


def test_loading_same_drop_twice_reports_correct_totals(spark, drop, tmp_path, capsys):
    warehouse_path = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")
    assert main(["run", drop, warehouse_path]) == 0
    assert main(["stage", drop, warehouse_path]) == 0
    for command in ("clean", "load", "compact", "verify", "status"):
        assert main([command, warehouse_path]) == 0
    assert "COMPLETADO" in capsys.readouterr().out

    assert (
        main(["report", "control_totals", warehouse_path, "--output", report_path]) == 0
    )
    totals = collect_sorted_rows(
        spark.read.parquet(report_path), "sale_month", "net", "deliveries"
    )
    assert totals == [("2024-01", 21, 0), ("2025-02", 10, 1)]
    warehouse = Warehouse(spark, warehouse_path)
    assert (
        collect_sorted_values(warehouse.read(RUN_LOG), "process_name")
        == [LOADING_PROCESS] * 2 + [CLEANSING_PROCESS] * 2
    )
    assert collect_sorted_rows(warehouse.read(REJECT_LOG), "run_id", "row_id") == [
        (1, 1),
        (3, 1),
    ]


def test_supports_calendar_range_merge_and_dashboard_filters(spark, drop, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")
    assert (
        main(["run", drop, warehouse_path, "--calendar", "2025-01-01", "2025-02-03"])
        == 0
    )
    deliveries_df = Warehouse(spark, warehouse_path).read(FACT_DELIVERIES)
    assert collect_sorted_rows(deliveries_df, "source_seq", "delivery_date_key") == [
        (3, None)
    ]
    assert main(["load", warehouse_path]) == main(["merge", warehouse_path]) == 0

    filter_args = ["--since", "2025-01-01", "--only", "category", "HOME", "GARDEN"]
    assert (
        main(["dashboard", warehouse_path, *filter_args, "--output", report_path]) == 0
    )
    totals_df = spark.read.parquet(report_path).where("slicer = 'total'")
    assert collect_sorted_rows(totals_df, "net", "dated", "mean_transit_days") == [
        (10, 1, 2)
    ]


def test_missing_input_exits_with_status_1(spark, tmp_path, caplog):
    assert main(["run", str(tmp_path / "no_drop"), str(tmp_path / "warehouse")]) == 1
    assert main(["load", str(tmp_path / "no_warehouse")]) == 1
    assert "FileNotFoundError" in caplog.text and "MissingTable" in caplog.text
