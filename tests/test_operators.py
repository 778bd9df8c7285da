"""Tests for the generic operators, checked against plain Python reference results."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_rows, settings, collect_sorted_values
from tillstar.operators import calendar, checks, grouping, joins, ordering, series
from tillstar.operators.components import connected_components
from tillstar.operators.itemsets import frequent_sets
from tillstar.operators.similarity import similar_pairs


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_assigned_keys_are_contiguous_across_uneven_partitions(spark):
    df = spark.range(0, 1000, numPartitions=9).where("id < 150 OR id > 600")
    keyed_df = ordering.assign_keys(df, "key", 2**40, where=F.expr("id % 3 > 0"))
    keys = collect_sorted_values(keyed_df.where("id % 3 > 0"), "key")
    assert keys == list(range(2**40 + 1, 2**40 + 1 + len(keys)))
    assert set(collect_sorted_values(keyed_df.where("id % 3 = 0"), "key")) == {None}


def test_assigned_keys_follow_sort_order(many_blocks):
    df = many_blocks.range(0, 500, numPartitions=5)
    keyed_df = ordering.assign_keys(df, "key", order_by=[F.desc("id")])
    assert collect_sorted_rows(keyed_df) == [
        (row_id, 500 - row_id) for row_id in range(500)
    ]


def test_running_totals_accumulate_across_partitions(many_blocks):
    groups = {None: range(200), "a": range(3), "b": range(400)}
    data = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(many_blocks, "name string, value int", data).repartition(4)
    totals = ordering.running_totals(df, ["value"], {"sum": F.col("value")}, ["name"])
    assert collect_sorted_rows(totals) == [
        (name, *pair)
        for name, values in groups.items()
        for pair in zip(values, accumulate(values))
    ]


def test_global_running_totals_preserve_decimal_precision(many_blocks):
    df = many_blocks.range(300).selectExpr(
        "id", "CAST(id / 100 AS decimal(38,2)) AS amount"
    )
    totals = ordering.running_totals(df, ["id"], {"sum": F.col("amount")})
    assert dict(totals.dtypes)["sum"] == "decimal(38,2)"
    assert collect_sorted_values(totals, "sum") == [
        Decimal(cents) / 100 for cents in accumulate(range(300))
    ]


@pytest.mark.parametrize("k", [3, 1000])
def test_top_rows_are_ranked_from_one(many_blocks, k):
    df = many_blocks.range(0, 200, numPartitions=5)
    top_df = ordering.top_rows(df, [F.desc("id")], k)
    assert collect_sorted_rows(top_df, "rank_no", "id") == [
        (n, 200 - n) for n in range(1, min(k, 200) + 1)
    ]


def test_quantiles_are_exact(many_blocks):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(300) for _ in range(size)] for size in (1, 2, 10, 900)
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    quantiles = {"median": ordering.MEDIAN, "p90": Fraction(9, 10)}
    result_df = ordering.exact_quantiles(
        make_df(many_blocks, "k int, v int", data), ["k"], "v", quantiles
    )
    assert collect_sorted_rows(result_df) == [
        (size, size, *(sorted(values)[ceil(size * q) - 1] for q in quantiles.values()))
        for size, values in groups.items()
    ]


def test_deduplication_preserves_nulls_in_selected_row(spark):
    data = [("a", 1, "x"), ("a", 2, None), (None, 1, "y")]
    df = make_df(spark, "k string, n int, v string", data)
    assert collect_sorted_rows(grouping.last_per_key(df, ["k"], ["n"])) == [
        (None, 1, "y"),
        ("a", 2, None),
    ]
    assert collect_sorted_rows(grouping.first_per_key(df, ["k"], ["n"])) == [
        (None, 1, "y"),
        ("a", 1, "x"),
    ]


def test_counts_include_empty_tables(spark):
    counts = grouping.table_counts({"none": spark.range(0), "some": spark.range(3)})
    assert collect_sorted_rows(counts) == [("none", 0), ("some", 3)]


def test_new_rows_preserves_batch_duplicates_without_fan_out(spark):
    batch_df = make_df(spark, "k int", [(1,), (2,), (2,), (None,)])
    existing_df = make_df(spark, "k int", [(1,), (1,), (None,)])
    assert collect_sorted_values(joins.new_rows(batch_df, existing_df, ["k"]), "k") == [
        None,
        2,
        2,
    ]


def test_changed_rows_uses_null_safe_comparison(spark):
    old_df = make_df(
        spark, "k int, v string", [(1, None), (2, None), (3, "a"), (4, "a")]
    )
    new_df = make_df(
        spark, "k int, v string", [(1, None), (2, "a"), (3, "A"), (5, "a")]
    )
    assert collect_sorted_values(
        joins.changed_rows(old_df, new_df, "k", ["v"]), "k"
    ) == [2, 3]


def test_sliced_join_does_not_drop_or_duplicate_rows(spark):
    left = spark.range(700).selectExpr("1 AS k", "700 AS size", "id AS a")
    right = spark.range(3).selectExpr("1 AS k", "700 AS size", "id AS b")
    pairs = collect_sorted_rows(joins.sliced_join(left, right, ["k"], "size"), "a", "b")
    assert pairs == [(a, b) for a in range(700) for b in range(3)]


def test_check_keys_counts_duplicates_and_orphaned_foreign_keys(spark):
    parent_df = make_df(
        spark, "id bigint", [(n,) for n in (-1, 0, 63, 64, 64, 64, 2**40)]
    )
    foreign_keys = [-1, -65, 63, 63, 127, 127, 2**40, 2**40 + 1, None]
    child_df = make_df(spark, "own int, parent bigint", list(enumerate(foreign_keys)))
    tables = [
        checks.KeyColumns(parent_df, ["id"]),
        checks.KeyColumns(child_df, ["own"], {"parent": "id"}),
    ]
    assert collect_sorted_rows(checks.check_keys(tables)) == [
        ("id", 2, 3),
        ("own", 0, 0),
    ]


def test_check_rows_reports_multiple_violations_per_row(spark):
    df = make_df(
        spark,
        "id int, a string, n int",
        [(1, "ñ😀", 1), (2, "abc", None), (3, None, 0)],
    )
    rules = [
        checks.max_width("a", 2),
        checks.not_null("a"),
        checks.satisfies("n", "n > 0"),
    ]
    assert collect_sorted_rows(checks.check_rows(df, rules, ["id"])) == [
        (2, "a", "width", 3),
        (2, "n", "check", None),
        (3, "a", "not_null", None),
        (3, "n", "check", None),
    ]


def test_calendar_has_iso_and_legacy_weeks(spark):
    days = {row.calendar_date: row for row in calendar.build_calendar(spark).collect()}
    assert (len(days), sum(row.is_weekend for row in days.values())) == (4018, 1148)
    for day, row in days.items():
        assert (row.iso_year, row.iso_week, row.iso_weekday) == tuple(day.isocalendar())
        assert row.date_key == int(f"{day:%Y%m%d}")
    legacy_weeks = {(2020, 1, 1): (1, 2), (2021, 1, 3): (1, 6), (2021, 1, 4): (2, 7)}
    for day, expected in (legacy_weeks | {(2024, 12, 30): (53, 7)}).items():
        assert (
            days[date(*day)].legacy_week,
            days[date(*day)].legacy_weekday,
        ) == expected


def test_missing_days_are_filled_with_zeros(spark):
    data = [(1, date(2024, 2, 28), 5), (1, date(2024, 3, 1), 7)]
    daily_df = make_df(spark, "k int, d date, n int", data)
    filled_df = series.fill_missing_days(daily_df, ["k"], "d", until=date(2024, 3, 2))
    assert [(day.day, n) for _, day, n in collect_sorted_rows(filled_df)] == [
        (28, 5),
        (29, 0),
        (1, 7),
        (2, 0),
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), n) for n in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 64), (1, 2), (2, 1000), (2, 2), (3, 1000)]
)
def test_similar_pairs_match_brute_force(spark, max_edits, crowd):
    rng = random.Random(max_edits)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *"abñ😀"]) + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "",
        "ab",
        "abñab",
        "bababababa",
        "supermercados unidos",
        "x" * 90 + "ab",
    ]
    data = [(key, key % 2, add_typos(rng.choice(base_texts))) for key in range(220)]
    expected = [
        (a, b, group_a, distance)
        for (a, group_a, text_a), (b, group_b, text_b) in combinations(data, 2)
        if group_a == group_b and abs(len(text_a) - len(text_b)) <= max_edits
        if (distance := edit_distance(text_a, text_b)) <= max_edits
    ]
    df = make_df(spark, "k int, g int, t string", data)
    assert (
        collect_sorted_rows(similar_pairs(df, "k", "g", "t", max_edits, crowd))
        == expected
    )


@pytest.mark.parametrize(("min_baskets", "slice_items"), [(4, 256), (4, 3), (1, 5)])
def test_frequent_itemsets_match_brute_force(spark, min_baskets, slice_items):
    rng = random.Random(3)
    baskets = [rng.choices("abcdefghijklm", k=rng.randint(1, 8)) for _ in range(60)]
    baskets += [list("abcdefghijklmnop"), list("abcdefghijklmq")]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in combinations(sorted(set(basket)), size)
    )
    data = [
        (basket_id, code) for basket_id, basket in enumerate(baskets) for code in basket
    ]
    basket_items_df = make_df(spark, "basket int, code string", data)
    result_df = frequent_sets(basket_items_df, min_baskets, 4, slice_items)

    actual = defaultdict(list)
    for row in result_df.collect():
        actual[tuple(item.code for item in row.members)].append(row.baskets)
        assert all(item.baskets == support_counts[(item.code,)] for item in row.members)
        assert row.all_baskets == len(baskets)
    assert actual == {
        s: [n] for s, n in support_counts.items() if len(s) > 1 and n >= min_baskets
    }
