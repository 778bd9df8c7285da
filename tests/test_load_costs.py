"""Shuffle and write costs of a load."""

import re
from contextvars import ContextVar
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    customer,
    delivery,
    make_feeds,
    members,
    plan_of,
    collect_sorted_rows,
    sale,
    settings,
)
from tillstar.jobs import cleansing, delivery_updates, loading
from tillstar.jobs.runs import Run, record_run, utc_now
from tillstar.jobs.setup import open_warehouse
from tillstar.jobs.staging import export_feeds, stage_feeds, staged_feeds
from tillstar.operators import bitmaps, checks, joins, layout
from tillstar.plans import constraints, facts
from tillstar.plans.cleansers import DELIVERY, SALE
from tillstar.sources import warehouse as storage
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import (
    DIM_CUSTOMER,
    FACT_DELIVERIES,
    FACT_SALES,
    REJECT_LOG,
)
from tillstar.sources.warehouse import Table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DAYS = ["2020-01-01", "2020-02-01"] * 3
SALES = [sale(day) for day in DAYS]
DELIVERY_ROWS = [delivery(f"E{n}", n, day, day) for n, day in enumerate(DAYS, start=1)]


def record_calls(monkeypatch, owner, name):
    """Spy on a function and return a list that collects the positional arguments of each call.

    Calls from queries running concurrently with the tests do not belong to the test and are ignored.
    """
    calls = []
    original = getattr(owner, name)
    in_test_context = ContextVar("is_own", default=False)
    in_test_context.set(True)

    def spy(*args, **kwargs):
        if in_test_context.get():
            calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, spy)
    return calls


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    warehouse = open_warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    feeds = make_feeds(spark, **members(), sales=SALES, deliveries=DELIVERY_ROWS)
    loading.load_warehouse(warehouse, loading.make_clean_rows_provider(feeds))
    return warehouse


@pytest.fixture
def run(filled):
    """Return a second run on the populated warehouse. Its draft is never published."""
    return Run(2, utc_now(), filled.draft())


def test_reloading_existing_rows_limits_shuffle_count_and_columns(
    spark, run, monkeypatch
):
    monkeypatch.setattr(loading, "_MAX_BROADCAST_ROWS", 2)
    assign_keys_calls = record_calls(monkeypatch, loading, "assign_keys")
    feeds = make_feeds(
        spark,
        sales=[*SALES, sale(price="7")],
        deliveries=[*DELIVERY_ROWS, delivery("F")],
    )
    with settings(spark, NO_BROADCAST_CONF):
        loading.load_sales(run, SALE.clean(feeds[SALE.feed]))
        loading.load_deliveries(run, DELIVERY.clean(feeds[DELIVERY.feed]))
        sales_plan, deliveries_plan = (plan_of(args[0]) for args in assign_keys_calls)
    assert [step.inserted for step in run.steps.values()] == [1, 1]
    assert len(re.findall(r"hashpartitioning\(.*quantity", sales_plan)) == 2
    assert "LeftSemi" not in deliveries_plan
    with settings(spark, NO_BROADCAST_CONF):
        lookup_plan = plan_of(
            facts.resolve_keys(SALE.clean(feeds[SALE.feed]), run.draft)
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*quantity.*)", lookup_plan
    )
    assert len(shuffle_inputs) == 3 and not re.search(
        "date_key|store_id", "".join(shuffle_inputs)
    )


def test_sequential_keys_and_codes_compress_to_under_one_byte_per_row(spark, warehouse):
    table = Table("test", "coded", {"id": "bigint", "code": "string"})
    df = spark.range(0, 100_000, numPartitions=1).selectExpr("id", "'E' || id AS code")
    with record_run(warehouse, "test") as run:
        run.draft.create(table)
        run.draft.append(table, df)
        for stored_df in (run.draft.read(table), materialize(df)):
            (path,) = stored_df.inputFiles()
            assert Path(path.removeprefix("file://")).stat().st_size < 100_000
            assert df.exceptAll(stored_df).isEmpty()


def test_gzip_export_preserves_commas_quotes_and_line_breaks(
    spark, warehouse, tmp_path
):
    name = 'Ñandú, "doble"\nde pie'
    export_dir = tmp_path / "drop"
    feeds = make_feeds(
        spark, **members(), sales=[sale(product_name=name)], deliveries=DELIVERY_ROWS
    )
    export_feeds(feeds, str(export_dir), gzip=True)
    assert {path.suffix for path in export_dir.glob("*/part-*")} == {".gz"}
    stage_feeds(warehouse, str(export_dir), exported=True)
    assert staged_feeds(warehouse)[SALE.feed].first().product_name == name


def test_reprocessing_evaluates_input_once(spark, run):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    deliveries_df = DELIVERY.clean(
        make_feeds(spark, deliveries=DELIVERY_ROWS[:4])[DELIVERY.feed]
    )
    loading.load_deliveries(
        run, deliveries_df.mapInArrow(count_rows, deliveries_df.schema), reprocess=True
    )
    assert row_counter.value == run.draft.read(FACT_DELIVERIES).count() == 4


@pytest.mark.parametrize("few", [True, False])
def test_upsert_shuffles_existing_deliveries_only_for_large_batches(
    spark, run, monkeypatch, few
):
    if not few:
        monkeypatch.setattr(delivery_updates, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(loading, "_MAX_BROADCAST_ROWS", 0)
    raw_df = make_feeds(spark, deliveries=[delivery("E3", 3, delivered="2020-01-09")])[
        DELIVERY.feed
    ]
    linked = loading.link_to_stored_sales(run.draft, DELIVERY.clean(raw_df))
    write_calls = record_calls(monkeypatch, storage, "measuring")
    with settings(spark, NO_BROADCAST_CONF):
        assert delivery_updates._upsert_deliveries(run, linked) == {
            "inserted": 0,
            "updated": 1,
        }
        assert ("hashpartitioning" in plan_of(write_calls[0][0])) != few
    stored = collect_sorted_rows(
        run.draft.read(FACT_DELIVERIES), "delivery_code", "delivery_date_key % 1000"
    )
    assert [day for _, day in stored] == [101, 201, 109, 201, 101, 201]


def test_incremental_batch_joins_only_referenced_sales(spark, run, monkeypatch):
    link_calls = record_calls(monkeypatch, facts, "link_deliveries")
    deliveries = [
        delivery(f"F{sale_ref}", sale_ref) for sale_ref in (1, 6, 66, -62, None)
    ]
    raw_df = make_feeds(spark, deliveries=deliveries)[DELIVERY.feed]
    loading.load_deliveries(run, DELIVERY.clean(raw_df))
    assert collect_sorted_rows(link_calls[0][1], "source_seq") == [(1,), (6,)]
    assert (run.total("inserted"), run.total("rejected")) == (2, 3)


def test_new_fact_and_dimension_rows_are_written_without_rebalance(
    spark, warehouse, monkeypatch
):
    write_calls = record_calls(monkeypatch, storage, "measuring")
    feeds = make_feeds(spark, **members(), sales=SALES, deliveries=DELIVERY_ROWS)
    loading.load_warehouse(warehouse, loading.make_clean_rows_provider(feeds))
    plans = [plan_of(df) for df, metrics in write_calls if "_partitions" in metrics]
    assert len(plans) == 4 and "REBALANCE" not in "".join(plans)
    for fact in (FACT_SALES, FACT_DELIVERIES):
        assert collect_sorted_rows(warehouse.read(fact), fact.key) == [
            (key,) for key in range(1, 7)
        ]
        assert len(warehouse.read(fact).inputFiles()) == 2


@pytest.mark.parametrize("rows_per_task, tasks", [(1000, 2), (40, 3)])
def test_month_group_partitioning_limits_tasks_per_month(
    spark, monkeypatch, rows_per_task, tasks
):
    monkeypatch.setattr(layout, "_ROWS_PER_TASK", rows_per_task)
    df = spark.range(0, 960, numPartitions=6).selectExpr("id", "id % 24 AS month")
    grouped_df = layout.with_month_group(df, F.col("month"), F.expr("id > 0"))
    stored_df, _ = materialize_with_metrics(grouped_df, layout.MONTH_GROUP)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        partitioned_df = layout.partition_by_month_group(
            stored_df, layout.group_sizes(stored_df)
        )
        assignments = collect_sorted_rows(
            partitioned_df, "id", "month", "spark_partition_id()"
        )
    assert [row[0] for row in assignments] == list(range(1, 960))
    assert len({task for _, _, task in assignments}) == 8 * tasks
    assert len({(month, task) for _, month, task in assignments}) == 24 * tasks


@pytest.mark.parametrize("few", [True, False])
def test_upsert_shuffles_unchanged_rows_only_for_large_dimensions(
    spark, run, monkeypatch, few
):
    def upsert(*customers):
        get_clean_rows = loading.make_clean_rows_provider(
            make_feeds(spark, customers=customers)
        )
        loading.upsert_dimension(
            run, facts.CUSTOMER, get_clean_rows(facts.CUSTOMER.cleanser)
        )

    if not few:
        monkeypatch.setattr(loading, "MAX_BROADCAST_BYTES", 0)
    upsert(customer("2"))
    write_calls = record_calls(monkeypatch, storage, "measuring")
    with settings(spark, NO_BROADCAST_CONF):
        upsert(customer("2", customer_name="Eva Sol"), customer("3"))
        assert ("SortMergeJoin" in plan_of(write_calls[0][0])) != few
    stored = collect_sorted_rows(
        run.draft.read(DIM_CUSTOMER), "customer_id", "customer_code", "customer_name"
    )
    assert stored == [(1, "1", "Ana Paz"), (2, "2", "Eva Sol"), (3, "3", "Ana Paz")]


def test_sale_facts_preserve_nonstandard_vat(spark, run):
    sales_df = SALE.clean(make_feeds(spark, sales=SALES[:3])[SALE.feed])
    custom_vat_df = sales_df.withColumn(
        "vat_amount", F.expr("decode(source_seq, 1, vat_amount, 2, 1.05)")
    )
    actual = collect_sorted_rows(
        facts.sale_facts(custom_vat_df, run.draft), "source_seq", "string(vat_amount)"
    )
    assert actual == [(1, "2.10"), (2, "1.05"), (3, None)]


def test_only_foreign_keys_outside_contiguous_range_are_shuffled(spark):
    dense_df = spark.sql("SELECT explode(concat(array(-1), sequence(1, 200))) AS dense")
    gapped_df = spark.sql("SELECT explode(array(1, 1, 3)) AS gapped")
    contiguous_ranges = checks.find_contiguous_key_ranges(
        {"dense": dense_df, "gapped": gapped_df}
    )
    assert contiguous_ranges == {"dense": (1, 200)}
    child_df = spark.range(-1, 202).selectExpr("id", "if(id = 2, id, NULL) AS other")
    tables = [
        checks.KeyColumns(dense_df, ["dense"]),
        checks.KeyColumns(gapped_df, ["gapped"]),
        checks.KeyColumns(child_df, [], {"id": "dense", "other": "gapped"}),
    ]
    assert collect_sorted_rows(checks.check_keys(tables, contiguous_ranges)) == [
        ("dense", 0, 2),
        ("gapped", 1, 1),
    ]
    assert (
        checks._key_values(tables[2], ["dense", "gapped"], contiguous_ranges).count()
        == 4
    )


@pytest.mark.parametrize("blocks", [1, 2**20])
def test_duplicate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(bitmaps, "_FILTER_BLOCKS", blocks)
    duplicates = [
        "E1",
        "E21",
        "E21",
        "E33",
        "E33",
        "E33",
        None,
        None,
        "",
        "",
        "Ñ€",
        "Ñ€",
    ]
    codes = [(code,) for code in [*duplicates, *(f"E{n}" for n in range(500))]]
    df = spark.createDataFrame(codes, "code string")
    duplicate_filter = bitmaps.build_duplicate_filter(df, "code")
    rows = bitmaps.flag_possible_duplicates(
        df, duplicate_filter, "code", "passes"
    ).collect()
    flagged_codes = {row.code for row in rows if row.passes}
    assert len(rows) == len(codes) and duplicate_filter.count() <= blocks
    assert flagged_codes >= set(duplicates) and (
        blocks == 1 or len(flagged_codes) <= 24
    )


@pytest.mark.parametrize("reprocess", [False, True])
def test_large_star_deduplication_shuffles_only_duplicate_delivery_codes(
    spark, filled, monkeypatch, reprocess
):
    deliveries = [
        delivery("A", 99),
        delivery("A", 2),
        delivery("A", 3),
        delivery("E1", 4),
    ]
    deliveries += [
        delivery("F1", 5),
        delivery("G1", 6, delivered=None),
        delivery("H1", 99),
    ]
    clean_df = DELIVERY.clean(make_feeds(spark, deliveries=deliveries)[DELIVERY.feed])
    now, key = utc_now(), FACT_DELIVERIES.key

    def load():
        run = Run(2, now, filled.draft())
        loading.load_deliveries(run, clean_df, reprocess=reprocess)
        stored_df, rejects_df = map(run.draft.read, (FACT_DELIVERIES, REJECT_LOG))
        contents = collect_sorted_rows(stored_df.drop(key)), collect_sorted_rows(
            rejects_df.drop(REJECT_LOG.key)
        )
        return run.steps, collect_sorted_rows(stored_df, key), contents

    expected = load()
    monkeypatch.setattr(loading, "_LARGE_STAR_SALES", 0)
    dedup_calls = record_calls(monkeypatch, facts, "first_reports")
    assert load() == expected
    duplicate_codes = collect_sorted_rows(
        dedup_calls[0][0].where(facts.is_loadable()), "delivery_code"
    )
    assert duplicate_codes == [("A",), ("A",)] + [("E1",)] * (not reprocess)


def test_large_lookups_use_hash_join_when_they_fit_in_memory(spark, run, monkeypatch):
    monkeypatch.setattr(joins, "_MIN_HASHED_MEMBERS", 0)
    feeds = make_feeds(spark, sales=SALES, deliveries=DELIVERY_ROWS)
    materialize_calls = record_calls(monkeypatch, loading, "materialize")
    loading.load_deliveries(run, DELIVERY.clean(feeds[DELIVERY.feed]), reprocess=True)
    resolved_df = facts.resolve_keys(SALE.clean(feeds[SALE.feed]), run.draft)
    for plan in map(plan_of, (resolved_df, materialize_calls[0][0])):
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert resolved_df.where(facts.is_resolved()).count() == run.total("inserted") == 6
    oversized_df = joins.hint_hash_join_if_fits(spark.range(3), 10**10)
    assert "SortMergeJoin" in plan_of(joins.lookup(spark.range(3), oversized_df, "id"))


def test_only_low_cardinality_strings_are_dictionary_encoded(spark, warehouse):
    table = Table("test", "labelled", {"amount": "bigint", "label": "string"})
    df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "id % 3 AS amount", "'a' AS label"
    )
    with record_run(warehouse, "test") as run:
        run.draft.create(table)
        run.draft.append(table, df)
        for stored_df in (run.draft.read(table), materialize(df)):
            (path,) = stored_df.inputFiles()
            row_group = pq.read_metadata(path.removeprefix("file://")).row_group(0)
            assert [row_group.column(n).has_dictionary_page for n in (0, 1)] == [
                False,
                True,
            ]


def test_deleting_days_does_not_rebalance_remaining_sales(spark, run, monkeypatch):
    batch_df = SALE.clean(
        make_feeds(spark, sales=[sale("2020-01-05"), SALES[1]])[SALE.feed]
    )
    write_calls = record_calls(monkeypatch, storage, "measuring")
    loading.load_sales(run, batch_df, reprocess=True)
    assert "REBALANCE" not in plan_of(write_calls[0][0])
    stored = collect_sorted_rows(run.draft.read(FACT_SALES), "date_key % 1000")
    assert stored == [(101,), (101,), (101,), (105,), (201,)]


def test_audit_cleans_and_compares_only_candidate_violations(
    spark, warehouse, monkeypatch
):
    # Synthetic 17-character code; each character expands to three when uppercased.
    expanding_code = "\u0390" * 17
    feeds = make_feeds(
        spark,
        customers=[
            customer("1"),
            customer("2"),
            customer("2", phone="5"),
            customer("3"),
        ],
        sales=[*SALES, sale(store_code=expanding_code), sale(store_code="x" * 50)],
        deliveries=[*DELIVERY_ROWS, delivery("F", warehouse_code=None)],
    )
    rule_check_calls = record_calls(monkeypatch, cleansing, "rule_violations")
    unique_check_calls = record_calls(monkeypatch, constraints, "check_unique")
    cleansing.audit_feeds(warehouse, feeds)
    assert [
        rule_check_calls[0][0][cleanser].count() for cleanser in (SALE, DELIVERY)
    ] == [2, 1]
    assert collect_sorted_rows(unique_check_calls[0][0], "code") == [("2",), ("2",)]
    assert collect_sorted_rows(
        warehouse.read(cleansing.VIOLATIONS), "column_name", "row_count"
    ) == [
        ("customer_code", 2),
        ("store_code", 1),
        ("warehouse_code", 1),
    ]
