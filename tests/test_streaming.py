"""Tests for streaming jobs across restarts and replays. The malformed input file is synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    customer,
    delivery,
    make_feeds,
    members,
    collect_sorted_rows,
    sale,
    scans_of,
    collect_sorted_values,
)
from tillstar.jobs.loading import make_clean_rows_provider, load_dimensions
from tillstar.jobs.runs import record_run
from tillstar.jobs.staging import stage_feeds
from tillstar.plans import dimensions
from tillstar.plans.dimensions import CUSTOMER, SALE_DIMENSIONS
from tillstar.sources.csv_feeds import export_feed
from tillstar.sources.feeds import CUSTOMERS, DELIVERIES, SALES
from tillstar.sources.tables import (
    FACT_SALES,
    LOADING_PROCESS,
    REJECT_LOG,
    STAGING_TABLES,
)
from tillstar.sources.warehouse import ConcurrentChange
from tillstar.streaming import deliveries, sales
from tillstar.streaming.arrivals import Sink, read_feed_stream
from tillstar.streaming.dimensions import keep_dimension


class LandingFolder:
    """Landing directory for a single feed's Parquet files."""

    def __init__(self, spark, base_dir, feed):
        self.spark = spark
        self.folder = str(base_dir / feed.name)
        self.feed = feed
        Path(self.folder).mkdir()

    def receive(self, *rows):
        batch_df = make_feeds(self.spark, **{self.feed.name: rows})[self.feed]
        batch_df.write.mode("append").parquet(self.folder)
        return self.stream()

    def stream(self):
        return read_feed_stream(self.spark, self.folder, self.feed)


@pytest.fixture
def sink(warehouse, tmp_path):
    return Sink(warehouse, str(tmp_path / "progress"))


@pytest.fixture
def sink_with_members(spark, sink):
    with record_run(sink.warehouse, LOADING_PROCESS) as run:
        load_dimensions(
            run,
            make_clean_rows_provider(make_feeds(spark, **members())),
            SALE_DIMENSIONS,
        )
    return sink


def simulate_crash_before_commit(sink, batch_id):
    """Delete a micro-batch's checkpoint commit to simulate a crash right after publishing it."""
    (Path(sink.checkpoint) / "commits" / str(batch_id)).unlink()
    (Path(sink.checkpoint) / "commits" / f".{batch_id}.crc").unlink(missing_ok=True)


def test_raw_sales_files_are_numbered_sequentially_and_validated(
    sink_with_members, tmp_path
):
    def ingest_file(name, *prices, header=",".join(SALES.headers.values())):
        lines = (f"2024-01-01,1,,1,{price},1,,1," for price in prices)
        (landing_dir / name).write_text("\n".join([header, *lines]))
        sales.ingest_sales_files(str(landing_dir), sink_with_members).awaitTermination()

    landing_dir = tmp_path / "in box"
    warehouse = sink_with_members.warehouse
    landing_dir.mkdir()
    ingest_file("monday.csv", "5", "5", "bad")
    simulate_crash_before_commit(sink_with_members, 0)
    ingest_file("tuesday [late].csv", "5", "6")
    with pytest.raises(StreamingQueryException, match="lacks FechaVenta"):
        ingest_file("wednesday.csv", "7", header="Fecha")
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "source_seq", "batch_no"
    ) == [(1, 1), (2, 1), (5, 2)]
    assert collect_sorted_values(warehouse.read(REJECT_LOG), "row_id") == [3]


def test_reingesting_batch_is_idempotent(spark, sink_with_members, tmp_path):
    rows = [sale(), sale(batch_no=2), sale(product_code="99"), sale(quantity="x")]
    for name in ("once", "again"):
        export_feed(
            make_feeds(spark, sales=rows)[SALES], SALES, str(tmp_path / "inbox" / name)
        )
        sales.ingest_sales_files(
            str(tmp_path / "inbox"), sink_with_members
        ).awaitTermination()
    assert collect_sorted_values(
        sink_with_members.warehouse.read(FACT_SALES), "source_seq"
    ) == [1]
    assert collect_sorted_values(
        sink_with_members.warehouse.read(REJECT_LOG), "row_id"
    ) == [3, 4]


def test_late_sale_updates_daily_total_exactly_once(spark, sink, tmp_path):
    source = LandingFolder(spark, tmp_path, SALES)
    table = sales.DAILY_STORE_SALES
    initial_stream = source.receive(sale("2001-01-01"), sale("2025-06-01"))
    sales.keep_daily_store_sales(initial_stream, sink).awaitTermination()
    recent_folders = sink.warehouse.snapshot().folders(table, [202506])
    simulate_crash_before_commit(sink, 0)
    sales.keep_daily_store_sales(
        source.receive(sale("2001-01-01")), sink
    ).awaitTermination()
    totals = collect_sorted_rows(
        sink.warehouse.read(table), "sale_date", "lines", "net"
    )
    assert totals == [(date(2001, 1, 1), 2, 20), (date(2025, 6, 1), 1, 10)]
    assert sink.warehouse.snapshot().folders(table, [202506]) == recent_folders


def test_older_customer_record_does_not_overwrite_newer_record(spark, sink, tmp_path):
    source = LandingFolder(spark, tmp_path, CUSTOMERS)
    newer_rows = [customer("B", batch_no=2), customer(None)]
    for rows in (newer_rows, [customer("B", phone="555", row_no=9), customer("A")]):
        keep_dimension(CUSTOMER, source.receive(*rows), sink).awaitTermination()
    stored_rows = collect_sorted_rows(
        sink.warehouse.read(CUSTOMER.table), "customer_id", "customer_code", "phone"
    )
    assert stored_rows == [(1, "B", None), (2, "A", None)]
    assert collect_sorted_values(sink.warehouse.read(REJECT_LOG), "record_text") == [
        "CodCliente=NULL"
    ]


def test_deliveries_join_sales_regardless_of_arrival_order(spark, sink, tmp_path):
    delivery_source = LandingFolder(spark, tmp_path, DELIVERIES)
    sales_source = LandingFolder(spark, tmp_path, SALES)
    early = delivery("early", 2, row_no=5)
    late = delivery("late", 1, row_no=4)
    batches = [
        ([early, early], [sale()]),
        ([late, early], [sale(), sale()]),
        ([late], []),
    ]
    for new_deliveries, new_sales in batches:
        streams = delivery_source.receive(*new_deliveries), sales_source.receive(
            *new_sales
        )
        deliveries.link_deliveries(*streams, sink).awaitTermination()
    matches = sink.warehouse.read(deliveries.DELIVERY_MATCHES)
    assert collect_sorted_rows(matches, "delivery_code", "source_seq") == [
        ("EARLY", 2),
        ("LATE", 1),
    ]
    assert sink.warehouse.read(deliveries.PENDING_REPORTS).isEmpty()


def test_parcel_state_is_not_duplicated_when_late_event_changes_partition(
    spark, sink, tmp_path
):
    source = LandingFolder(spark, tmp_path, DELIVERIES)
    newer_event = delivery("E", 1, "2020-02-01", None, status_code="x", row_no=7)
    for rows in (
        [newer_event],
        [newer_event, delivery("E", 1, "2020-01-30", "2020-02-03", row_no=2)],
    ):
        deliveries.track_parcels(source.receive(*rows), sink).awaitTermination()
    states = deliveries.flatten_parcel_states(
        sink.warehouse.read(deliveries.PARCEL_STATES)
    )
    assert collect_sorted_rows(states) == [
        ("E", 2, 3, None, 1, date(2020, 1, 30), date(2020, 2, 3))
    ]


def write_sales(path, *prices, modified=1_700_000_000):
    lines = (f"2024-01-01,1,,1,{price},1,,1," for price in prices)
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(SALES.headers.values()), *lines]))
    os.utime(path, (modified, modified))
    return str(path.parent)


@pytest.mark.parametrize("files_per_trigger", [1, 9])
def test_raw_file_ingestion_is_independent_of_files_per_trigger(
    sink_with_members, tmp_path, files_per_trigger
):
    sink = sink_with_members
    warehouse = sink_with_members.warehouse
    stage_feeds(warehouse, write_sales(tmp_path / "before" / "Ventas.csv", "1"))
    write_sales(tmp_path / "inbox" / "z first.csv", "5", "5")
    landing_dir = write_sales(
        tmp_path / "inbox" / "a second.csv", "5", "6", modified=1_700_000_060
    )
    sales.ingest_sales_files(
        landing_dir, sink, files_per_trigger=files_per_trigger
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "source_seq", "batch_no"
    ) == [(2, 2), (3, 2), (5, 3)]
    stage_feeds(warehouse, write_sales(tmp_path / "after" / "Ventas.csv", "1"))
    assert collect_sorted_values(
        warehouse.read(STAGING_TABLES[SALES]), "source_seq"
    ) == [6]


def test_new_sale_scans_only_its_month_partition_and_skips_reject_log(
    spark, sink_with_members, tmp_path
):
    def ingest_batch(name, *rows):
        export_feed(
            make_feeds(spark, sales=rows)[SALES], SALES, f"{landing_dir}/{name}"
        )
        sales.ingest_sales_files(
            landing_dir, sink_with_members, exported=True
        ).awaitTermination()

    landing_dir = str(tmp_path / "inbox")
    ingest_batch("old", sale("2020-01-01"), sale("2020-02-01"), sale("bad"))
    with scans_of(sink_with_members.warehouse) as scans:
        ingest_batch("new", sale("2020-02-02", source_seq=4, batch_no=2))
    assert scans[FACT_SALES.name] == {202002} and REJECT_LOG.name not in scans


def test_customer_upsert_scans_and_rewrites_one_partition(
    spark, sink, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimensions, "MEMBERS_PER_PARTITION", 2)
    source = LandingFolder(spark, tmp_path, CUSTOMERS)
    table = CUSTOMER.table
    initial_stream = source.receive(*(customer(f"C{i}000") for i in range(7)))
    keep_dimension(CUSTOMER, initial_stream, sink).awaitTermination()
    before = sink.warehouse.snapshot()
    with scans_of(sink.warehouse) as scans:
        update_stream = source.receive(customer("C3000", phone="555", batch_no=2))
        keep_dimension(CUSTOMER, update_stream, sink).awaitTermination()
    after = sink.warehouse.snapshot()
    assert (
        len(scans[table.name])
        == len({*after.folders(table)} - {*before.folders(table)})
        == 1
    )
    keys = ["customer_id", "customer_code"]
    assert collect_sorted_rows(after.read(table), *keys) == collect_sorted_rows(
        before.read(table), *keys
    )
    assert collect_sorted_values(
        after.read(table).where("phone = '555'"), "customer_code"
    ) == ["C3000"]


def test_new_sale_scans_one_partition_of_pending_deliveries(spark, sink, tmp_path):
    delivery_source = LandingFolder(spark, tmp_path, DELIVERIES)
    sales_source = LandingFolder(spark, tmp_path, SALES)
    far_seq = 5 * deliveries.POSITIONS_PER_PARTITION
    streams = delivery_source.receive(
        delivery("near", 2), delivery("far", far_seq)
    ), sales_source.receive(sale())
    deliveries.link_deliveries(*streams, sink).awaitTermination()
    untouched_folders = sink.warehouse.snapshot().folders(
        deliveries.PENDING_REPORTS, [0]
    )
    with scans_of(sink.warehouse) as scans:
        streams = delivery_source.stream(), sales_source.receive(
            sale(source_seq=far_seq)
        )
        deliveries.link_deliveries(*streams, sink).awaitTermination()
    assert set().union(*scans.values()) == {5}
    assert (
        sink.warehouse.snapshot().folders(deliveries.PENDING_REPORTS)
        == untouched_folders
    )
    assert collect_sorted_values(
        sink.warehouse.read(deliveries.DELIVERY_MATCHES), "delivery_code"
    ) == ["FAR"]


def test_delivery_event_scans_and_rewrites_one_parcel_state_partition(
    spark, sink, tmp_path
):
    source = LandingFolder(spark, tmp_path, DELIVERIES)
    table = deliveries.PARCEL_STATES
    parcels = (
        delivery(f"E{month}", 1, f"2020-0{month}-01", None) for month in range(1, 5)
    )
    deliveries.track_parcels(source.receive(*parcels), sink).awaitTermination()
    untouched_folders = sink.warehouse.snapshot().folders(
        table, [202001, 202003, 202004]
    )
    with scans_of(sink.warehouse) as scans:
        update_stream = source.receive(
            delivery("E2", 1, "2020-02-01", "2020-03-01", row_no=9)
        )
        deliveries.track_parcels(update_stream, sink).awaitTermination()
    assert scans[table.name] == {202002}
    assert set(untouched_folders) < set(sink.warehouse.snapshot().folders(table))
    assert collect_sorted_values(sink.warehouse.read(table), "reports") == [1, 1, 1, 2]


def test_concurrent_stream_to_same_warehouse_is_rejected(spark, warehouse, tmp_path):
    first_sink, second_sink = (
        Sink(warehouse, str(tmp_path / name), "1 hour") for name in "ab"
    )
    active_query = keep_dimension(
        CUSTOMER, LandingFolder(spark, tmp_path, CUSTOMERS).stream(), first_sink
    )
    try:
        with pytest.raises(ConcurrentChange, match="already writing"):
            deliveries.track_parcels(
                LandingFolder(spark, tmp_path, DELIVERIES).stream(), second_sink
            )
    finally:
        active_query.stop()
