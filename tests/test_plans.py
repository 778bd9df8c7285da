"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    make_feeds,
    members,
    plan_of,
    collect_sorted_rows,
    sale,
    settings,
)
from tillstar.operators import itemsets, similarity
from tillstar.operators.joins import lookup, new_rows, sliced_join
from tillstar.operators.ordering import top_rows_per_key
from tillstar.plans.star import FeedStar
from tillstar.queries import audit, quality, reports
from tillstar.sources.scratch import scratch_scope

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# AQE skew join thresholds, scaled down to the size of the test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_by_month,
        reports.sales_by_store,
        reports.customer_cohort_retention,
        reports.margin_at_time_of_sale,
        reports.deliveries_by_status,
        reports.dashboard_measures,
        reports.approx_sale_value_quantiles,
        quality.reconcile_sales,
        audit.recurring_rejects,
    ],
)
def test_report_plans_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, data_dir, query
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(query(spark, str(data_dir / "sf0.001")))
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_sales_feed_is_scanned_once_and_each_value_parsed_once(spark, data_dir):
    plan = plan_of(reports.sales_by_month(spark, str(data_dir / "sf0.001")))
    (schema,) = re.findall(r"ReadSchema: (.*sale_date.*)", plan)
    assert "_name" not in schema and "source_seq" not in schema
    assert plan.count("RLIKE(") == 3


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_skew_join_optimization_applies_between_aggregations(spark, how):
    skewed_df = spark.range(0, 90_000, numPartitions=8)
    skewed_df = skewed_df.selectExpr(
        "if(id % 3 = 0, 1, id) AS k", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id div 4 AS k")
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        if how == "anti":
            joined_df = new_rows(skewed_df, lookup_df, ["k"])
        else:
            joined_df = lookup(skewed_df, lookup_df.groupBy("k").count(), "k", how)
        totals = joined_df.groupBy("k").agg(*map(F.max, joined_df.columns))
        totals.collect()
        assert "skew=true" in plan_of(totals)


def test_top_rows_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS k", "id")
    assert "row_number(), 3, Partial" in plan_of(top_rows_per_key(df, ["k"], ["id"], 3))


def test_heavy_keys_shuffles_only_a_count_to_single_partition(spark, data_dir):
    plan = plan_of(reports.approx_heavy_keys(spark, str(data_dir / "sf0.001")))
    (shuffle_input,) = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan
    )
    assert re.fullmatch(r"count#\d+L", shuffle_input)


def test_dashboard_does_not_materialize_or_expand_sales(spark, data_dir):
    with scratch_scope() as scratch_tables:
        plan = plan_of(reports.dashboard_measures(spark, str(data_dir / "sf0.001")))
    assert not scratch_tables and "Expand" not in plan


def test_dashboard_does_not_shuffle_by_slicer_combination(spark, data_dir):
    plan = plan_of(reports.dashboard_measures(spark, str(data_dir / "sf0.001")))
    assert not re.search(r"hashpartitioning\(.*brand.*store_type", plan)


def test_dimension_attributes_are_joined_after_key_only_joins(spark):
    with settings(spark, NO_BROADCAST_CONF):
        star = FeedStar(make_feeds(spark, **members(), sales=[sale()]))
        plan = plan_of(star.sales("quantity", "brand", "store_type"))
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*quantity.*)", plan)
    assert [
        len(re.findall("brand|store_type", columns)) for columns in shuffle_inputs
    ] == [0, 0, 1]


def test_itemset_mining_deduplicates_baskets_and_prunes_unpaired_items(
    spark, monkeypatch
):
    slice_sizes = []
    original_pair_up = itemsets._pair_up

    def spy_pair_up(slices, members):
        slice_sizes.append(sorted(len(row.items) for row in slices.collect()))
        return original_pair_up(slices, members)

    monkeypatch.setattr(itemsets, "_pair_up", spy_pair_up)
    baskets = [[1, 2, 3]] * 500 + [[1, 4]] * 5 + [[4, 5]] * 2 + [[5]] * 3
    basket_items = [
        (basket_id, code) for basket_id, basket in enumerate(baskets) for code in basket
    ]
    itemsets_df = itemsets.frequent_sets(
        make_df(spark, "basket int, code int", basket_items), 5, 3
    )
    assert collect_sorted_rows(itemsets_df, "size(members)", "baskets") == [
        (2, 5),
        *[(2, 500)] * 3,
        (3, 500),
    ]
    assert slice_sizes == [[2, 2, 3], [3], [2]]


def test_large_bucket_of_short_names_is_joined_across_tasks(spark, monkeypatch):
    max_task_shares = []

    def spy_sliced_join(left, right, on, size):
        joined_df = sliced_join(left, right, on, size)
        if "bucket" in on:
            task_counts = (
                joined_df.withColumn("task", F.spark_partition_id())
                .groupBy(*on, "task")
                .count()
            )
            shares = task_counts.groupBy(*on).agg(
                F.expr("max(count) / sum(count) AS share")
            )
            max_task_shares.extend(row.share for row in shares.collect())
        return joined_df

    monkeypatch.setattr(similarity, "sliced_join", spy_sliced_join)
    names = make_df(
        spark, "k int, g int, t string", [(n, 0, chr(0x4E00 + n)) for n in range(800)]
    )
    assert similarity.similar_pairs(names, "k", "g", "t", 1).count() == 800 * 799 // 2
    assert max_task_shares and max(max_task_shares) < 0.8


def test_medium_bucket_is_filtered_without_further_splitting(spark, monkeypatch):
    divide_calls = []
    original_divide = similarity._divide

    def spy_divide(rows, patterns):
        divide_calls.append(patterns)
        return original_divide(rows, patterns)

    monkeypatch.setattr(similarity, "_divide", spy_divide)
    name_expr = "'supermercados unidos ' || conv(id * 37, 10, 16) AS t"
    names = spark.range(400).selectExpr("id AS k", "0 AS g", name_expr)
    pairs_df = similarity.similar_pairs(names, "k", "g", "t", 2)
    expected_df = names.join(names.toDF("l", "g", "u"), "g").where(
        "k < l AND levenshtein(t, u) <= 2"
    )
    assert collect_sorted_rows(pairs_df) == collect_sorted_rows(
        expected_df, "k", "l", "g", "levenshtein(t, u)"
    )
    assert len(divide_calls) == 2
