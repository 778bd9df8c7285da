"""Incremental loads: sequence numbers, pruning, calendar ranges and merges, on synthetic files."""

from datetime import date

from pyspark.sql import functions as F

from tests.support import (
    customer,
    delivery,
    make_df,
    make_feeds,
    members,
    plan_of,
    collect_sorted_rows,
    sale,
    scans_of,
    settings,
    collect_sorted_values,
)
from tillstar.jobs.cleansing import clean_all
from tillstar.jobs.delivery_updates import merge_deliveries
from tillstar.jobs.end_to_end import load_from_csv
from tillstar.jobs.loading import make_clean_rows_provider, load_warehouse
from tillstar.jobs.runs import StepCounts
from tillstar.jobs.staging import stage_extracts
from tillstar.plans.star import StoredStar
from tillstar.sources import locator
from tillstar.sources.feeds import DELIVERIES, SALES, SALES_ADD
from tillstar.sources.locator import PartitionIndex
from tillstar.sources.tables import (
    CLEAN_CUSTOMERS,
    FACT_DELIVERIES,
    FACT_SALES,
    VIOLATIONS,
)
from tillstar.sources.warehouse import Table


def load(warehouse, calendar=(date(2020, 1, 1), date(2021, 12, 31)), **rows):
    feeds = make_feeds(warehouse.spark, **members(), **rows)
    return load_warehouse(warehouse, make_clean_rows_provider(feeds), calendar=calendar)


def test_successive_batches_never_reuse_source_seq(spark, warehouse, tmp_path):
    def load_batch(name, prices, delivery_lines=()):
        records = {SALES_ADD: [f"2025-01-05,1,,1,{price},1,,1," for price in prices]}
        records |= {DELIVERIES: delivery_lines} if delivery_lines else {}
        (tmp_path / name).mkdir(exist_ok=True)
        for feed, lines in records.items():
            content = "\n".join([",".join(feed.headers.values()), *lines])
            (tmp_path / name / f"{feed.file_name}.csv").write_text(content)
        return load_from_csv(spark, str(tmp_path / name), warehouse.root)

    stage_extracts(warehouse, make_feeds(spark, **members()))
    sale_refs = {"E1": 2, "E2": 4}
    load_batch(
        "inbox",
        ["10", "bad"],
        [f"{code},{sale_refs[code]},1,R,1,,3,,2025-01-06," for code in sale_refs],
    )
    load_batch("inbox", ["20"])
    load_batch("third", ["30"])
    assert load_batch("third", ["30"]).total("inserted") == 0
    stored = collect_sorted_rows(warehouse.read(FACT_SALES), "source_seq", "unit_price")
    assert stored == [(1, 10), (3, 20), (4, 30)]
    assert collect_sorted_rows(
        warehouse.read(FACT_DELIVERIES), "delivery_code", "source_seq"
    ) == [("E2", 4)]


def test_late_arriving_delivery_scans_only_its_sale_partition(warehouse):
    days = {month * 5000: f"2020-{month:02}-01" for month in range(1, 13)}
    deliveries = [delivery(f"E{seq}", seq, day, day) for seq, day in days.items()]
    load(
        warehouse,
        sales=[sale(days[seq], source_seq=seq) for seq in days],
        deliveries=deliveries,
    )
    new_deliveries = [
        delivery(f"F{sale_ref}", sale_ref, "2021-01-03", None)
        for sale_ref in (10_000, 65_000)
    ]
    with scans_of(warehouse) as scanned_partitions:
        run = load(
            warehouse,
            sales=[sale("2021-01-02", source_seq=65_000)],
            deliveries=new_deliveries,
        )
    assert scanned_partitions[FACT_SALES.name] == {202002, 202101}
    assert scanned_partitions[FACT_DELIVERIES.name] == {202101}
    assert (run.steps[FACT_DELIVERIES.name].inserted, run.processed) == (2, 27)


def test_partition_index_finds_all_keys_after_rewrites_merges_and_unindexed_writes(
    warehouse, monkeypatch
):
    monkeypatch.setattr(locator, "_MAX_WRITES", 1)
    monkeypatch.setattr(locator, "_MAX_KEY_RANGES", 2)
    table = Table(
        "test", "keyed", {"number": "bigint", "part": "int"}, partition="part"
    )
    spark = warehouse.spark
    draft = warehouse.draft()
    index = PartitionIndex(table, "number")
    draft.create(table)
    draft.append(
        table, make_df(spark, table.schema, [(n * 2000 - 1900, n) for n in range(8)])
    )
    index.update(draft)
    draft.replace_partitions(table, [3], make_df(spark, table.schema, [(4100, 8)]))
    index.update(draft)
    draft.append(table, make_df(spark, table.schema, [(77_000, 9)]))
    draft.publish()

    expected_keys = [-1900, 4100, 12_100, 77_000]
    keys_df = make_df(
        spark, "key long", [(key,) for key in [*expected_keys, None, 2**62]]
    )
    with scans_of(warehouse) as scanned_partitions:
        result_df = index.read(warehouse.draft(), keys_df)
    assert collect_sorted_values(result_df, "number") == expected_keys
    assert scanned_partitions["keyed"] == {0, 7, 8, 9}
    assert "GreaterThanOrEqual(number,-1900)" in plan_of(result_df)


def test_skewed_load_succeeds_without_broadcast_and_writes_sorted_files(
    spark, warehouse
):
    def generate_rows(seq_column, template, **column_exprs):
        constants = {field: F.lit(value) for field, value in template.items()}
        df = spark.range(6000, 0, -1, numPartitions=4).toDF(seq_column)
        expressions = {name: F.expr(value) for name, value in column_exprs.items()}
        return df.withColumns(constants | expressions | {"batch_no": F.lit(1)})

    dimension_rows = members() | {
        "customers": [customer(str(code)) for code in range(50)]
    }
    skewed_key_sql = "if({0} % 3 = 0, 1, {0} % {1})"
    customer_sql = f"string({skewed_key_sql.format('source_seq', 50)})"
    sale_ref_sql = skewed_key_sql.format("row_no", 7000)
    deliveries_df = generate_rows(
        "row_no", delivery(""), delivery_code="string(row_no)", sale_ref=sale_ref_sql
    )
    feeds = make_feeds(spark, **dimension_rows).with_rows(DELIVERIES, deliveries_df)
    feeds = feeds.with_rows(
        SALES, generate_rows("source_seq", sale(), customer_code=customer_sql)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with settings(spark, skew_join_conf):
        assert (
            load_warehouse(warehouse, make_clean_rows_provider(feeds)).processed
            == 12_000
        )
    assert warehouse.read(FACT_DELIVERIES).where("source_seq = 1").count() == 2001
    for path in warehouse.read(FACT_SALES).inputFiles():
        source_seqs = [row.source_seq for row in spark.read.parquet(path).collect()]
        assert source_seqs == sorted(source_seqs)


def test_extending_calendar_loads_rejected_rows_and_preserves_existing_rows(warehouse):
    cross_year_delivery = delivery("A", 1, "2020-12-31", "2021-01-02")
    rows = {
        "sales": [sale("2020-12-30"), sale("2021-01-01"), sale("2021-01-01")],
        "deliveries": [cross_year_delivery, delivery("B", 1, "2021-01-01", None)],
    }
    load(warehouse, (date(2020, 1, 1), date(2020, 12, 31)), **rows)
    before = {
        fact: collect_sorted_rows(warehouse.read(fact))
        for fact in (FACT_SALES, FACT_DELIVERIES)
    }
    run = load(warehouse, **rows)
    inserted = {
        name: step.inserted for name, step in run.steps.items() if step.inserted
    }
    assert inserted == {"dim_date": 365, "fact_sales": 2, "fact_deliveries": 1}
    assert all(
        collect_sorted_rows(warehouse.read(fact))[:1] == stored
        for fact, stored in before.items()
    )


def test_merge_updates_only_status_and_date_and_is_idempotent(spark, warehouse):
    deliveries = [delivery("A"), delivery("B"), delivery("C", 1, "2020-03-01", None)]
    first_run = load(warehouse, sales=[sale(), sale()], deliveries=deliveries)
    before = warehouse.snapshot()
    updates = [
        delivery("A", 1, delivered="2020-01-09"),
        delivery("A", 2, "2020-02-01", None, status_code="77"),
        delivery("A", 99),
        delivery("B"),
        delivery("D", 2),
        delivery("E", 1, "never"),
    ]
    batch_df = make_feeds(spark, deliveries=updates)[DELIVERIES]
    run = merge_deliveries(warehouse, batch_df)
    assert run.steps[FACT_DELIVERIES.name] == StepCounts(
        inserted=1, updated=1, rejected=2
    )

    columns = [
        "delivery_code",
        "source_seq",
        "status_no",
        "delivery_date_key",
        "updated_at",
    ]
    assert collect_sorted_rows(StoredStar(warehouse).deliveries(*columns)) == [
        ("A", 1, -1, None, run.started_at),
        ("B", 1, 3, 20200104, first_run.started_at),
        ("C", 1, 3, None, first_run.started_at),
        ("D", 2, 3, 20200104, run.started_at),
    ]
    after = warehouse.snapshot()
    immutable_columns = ["delivery_code", "delivery_id", "loaded_at"]
    old_rows, new_rows = (
        collect_sorted_rows(snapshot.read(FACT_DELIVERIES), *immutable_columns)
        for snapshot in (before, after)
    )
    assert new_rows[:3] == old_rows
    assert after.folders(FACT_DELIVERIES, [202003]) == before.folders(
        FACT_DELIVERIES, [202003]
    )
    assert merge_deliveries(warehouse, batch_df).steps[
        FACT_DELIVERIES.name
    ] == StepCounts(rejected=2)
    assert {*warehouse.snapshot().folders(FACT_DELIVERIES)} == {
        *after.folders(FACT_DELIVERIES)
    }


def test_cleansing_records_violations_and_keeps_rows_by_default(spark, warehouse):
    rows = {
        "customers": [customer("A", phone="5" * 51)],
        "deliveries": [delivery("E", warehouse_code=None)],
    }
    clean_all(warehouse, make_feeds(spark, **rows))
    violations = collect_sorted_rows(
        warehouse.read(VIOLATIONS), "rule_name", "column_name", "row_count"
    )
    assert violations == [("not_null", "warehouse_code", 1), ("width", "phone", 1)]
    assert warehouse.read(CLEAN_CUSTOMERS).count() == 1
