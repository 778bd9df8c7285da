"""Exact level-wise frequent itemset mining.

These optimizations keep the cost close to the output size instead of a power of the basket size:

* Only frequent itemsets are extended, and only by items that are frequent with the same prefix.
* Baskets with identical frequent items are expanded once and weighted by their count.
* Items are ranked by ascending support, so popular items come last and stay out of prefixes.
* Large baskets are split into slices, so no single row or task holds an entire one.
* The largest baskets (fewer than ``min_baskets`` of them) are *excluded* from expansion. Every
  frequent itemset must also occur in another basket. Each item carries a bitmask with one bit per
  excluded basket, so an itemset's support in those baskets is computed from its items' bitmasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.grouping import union_all
from tillstar.operators.joins import lookup, spread
from tillstar.operators.ordering import assign_keys
from tillstar.session import observe_metrics
from tillstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

SLICE_ITEMS = 256
_MAX_LARGE_BASKETS = 16


@stored_result
def frequent_sets(
    df: DataFrame, min_baskets: int, max_size: int, slice_size: int = SLICE_ITEMS
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    In ``df``, ``code`` identifies the item and the other columns identify the basket. The result
    has ``members``, an array of (``code``, ``baskets``) structs sorted by code; ``baskets``, the
    itemset's support count; and ``all_baskets``, the total basket count. ``slice_size`` does not
    affect the result.
    """
    basket_keys = [column for column in df.columns if column != "code"]
    max_excluded = min(min_baskets - 1, _MAX_LARGE_BASKETS)
    df, basket_count = _mark_large_baskets(
        materialize(df.distinct()), basket_keys, slice_size
    )
    items = _encode_frequent_items(df, min_baskets, max_excluded)

    included = df.where(f"size_rank IS NULL OR size_rank > {max_excluded}")
    slices = _collect_item_slices(
        lookup(included, items, "code", "inner"), [*basket_keys, "size_rank"], "item"
    )
    slices = slices.selectExpr(
        "-size_rank basket_id", "slices", "slice", "items", "1L AS weight"
    )

    levels = []
    item_cols = [f"item{i}" for i in range(max_size)]
    for size in range(2, max_size + 1):
        members = item_cols[:size]
        slices = _merge_identical_baskets(slices, members[:-2])
        support_expr = f"sum(weight) + bit_count({' & '.join(members)} & {2**max_excluded - 1}) AS baskets"
        candidates = (
            _pair_up(slices, members).groupBy(*members).agg(F.expr(support_expr))
        )
        level, metrics = materialize_with_metrics(
            candidates.where(f"baskets >= {min_baskets}")
        )
        levels.append(level)
        # Apriori property: a frequent (k + 1)-itemset requires k + 1 frequent k-itemsets.
        if size == max_size or metrics["rows"] <= size:
            break
        occurrences = _pair_up(_prune_items(slices, level, members), members)
        frequent = lookup(occurrences, level, members, "left_semi")
        slices = _collect_item_slices(
            frequent, ["basket_id", "weight", *members[:-1]], members[-1]
        )
    decoded = _decode_itemsets(union_all(levels), items, members)
    return decoded.withColumn("all_baskets", F.lit(basket_count))


def _mark_large_baskets(
    df: DataFrame, basket_keys: list[str], slice_size: int
) -> tuple[DataFrame, int]:
    """Add each basket's slice count, ``slices``, and a ``size_rank`` for multi-slice baskets.

    Also return the total basket count.
    """
    sizes, observation = observe_metrics(df.groupBy(*basket_keys).count(), {})
    large_baskets, metrics = materialize_with_metrics(
        sizes.where(f"count > {slice_size}")
    )
    if metrics["rows"]:
        ranked = assign_keys(
            large_baskets, "size_rank", order_by=[F.desc("count"), *basket_keys]
        )
        size_exprs = ["size_rank", f"coalesce(ceil(count / {slice_size}), 1) AS slices"]
        marked = lookup(df, ranked, basket_keys).selectExpr(*df.columns, *size_exprs)
    else:
        marked = df.selectExpr("*", "bigint(NULL) AS size_rank", "1L AS slices")
    return marked, observation.get["rows"]


def _encode_frequent_items(
    df: DataFrame, min_baskets: int, max_excluded: int
) -> DataFrame:
    """Return each frequent ``code``, its ``support`` and an ``item`` ID packing rank and bitmask."""
    bit_expr = f"if(size_rank <= {max_excluded}, shiftleft(1, int(size_rank) - 1), 0)"
    supports = df.groupBy("code").agg(
        F.expr("count(*) AS support"), F.expr(f"bit_or({bit_expr}) AS bits")
    )
    frequent = supports.where(f"support >= {min_baskets}")
    ranked = assign_keys(frequent, "rank", order_by=["support", "code"])
    item_expr = f"shiftleft(rank, {max_excluded}) | bits AS item"
    return materialize(ranked.selectExpr("code", "support", item_expr))


def _collect_item_slices(
    rows: DataFrame, group_keys: list[str], item_col: str
) -> DataFrame:
    """Collect each group's ``items`` per ``slice``, dropping unsliced groups too small to pair."""
    grouped = rows.groupBy(
        *group_keys, "slices", F.pmod(F.xxhash64(item_col), "slices").alias("slice")
    )
    return grouped.agg(F.collect_list(item_col).alias("items")).where(
        "slices > 1 OR size(items) > 1"
    )


def _merge_identical_baskets(slices: DataFrame, prefix: list[str]) -> DataFrame:
    """Deduplicate single-slice baskets, summing their ``weight``, and materialize the result.

    Slices of a large basket keep its negative ID. Every other row gets a new unique ID.
    """
    large_basket_id = F.expr("if(slices > 1, basket_id, NULL) AS basket_id")
    grouped = slices.groupBy(
        large_basket_id, *prefix, "slices", "slice", F.expr("sort_array(items) items")
    )
    merged = grouped.agg(F.sum("weight").alias("weight"))
    basket_id = F.coalesce("basket_id", F.monotonically_increasing_id())
    return materialize(merged.withColumn("basket_id", basket_id))


def _prune_items(
    slices: DataFrame, itemsets: DataFrame, members: list[str]
) -> DataFrame:
    """Keep only the items that occur in at least two frequent itemsets with the same prefix."""
    *prefix, first, second = members
    suffix_items = itemsets.selectExpr(
        *prefix, f"explode(array({first}, {second})) AS item"
    )
    extendable = suffix_items.groupBy(*prefix, "item").count().where("count > 1")
    items = slices.withColumn("item", F.explode("items")).drop("items")
    pruned = lookup(items, extendable, [*prefix, "item"], "left_semi")
    return materialize(
        _collect_item_slices(pruned, ["basket_id", "weight", *prefix], "item")
    )


def _pair_up(slices: DataFrame, members: list[str]) -> DataFrame:
    """Generate candidates by pairing a basket's frequent itemsets that differ only in the last item."""
    *prefix, first, second = members
    group_keys = ["basket_id", "slices", "weight", *prefix]
    unsliced = slices.where("slices = 1").selectExpr(
        *group_keys, "items", "items AS others"
    )
    # Give each pair of slices in a basket its own join key.
    left = slices.where("slices > 1").selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS partner"
    )
    right = left.selectExpr(
        *group_keys, "slice AS partner", "partner AS slice", "items AS others"
    )
    join_keys = [*group_keys, "slice", "partner"]
    slice_pairs = (
        spread(left, *join_keys)
        .join(right.hint("merge"), join_keys)
        .select(*unsliced.columns)
    )
    return (
        unsliced.union(slice_pairs)
        .selectExpr(*group_keys, f"explode(items) AS {first}", "others")
        .selectExpr(*group_keys, first, f"explode(others) AS {second}")
        .where(f"{first} < {second}")
    )


def _decode_itemsets(
    itemsets: DataFrame, items: DataFrame, item_cols: list[str]
) -> DataFrame:
    for column in item_cols:
        item_lookup = items.selectExpr(
            f"item AS {column}", f"(code, support AS baskets) AS {column}_is"
        )
        itemsets = lookup(itemsets, item_lookup, column)
    members = F.array_compact(F.array(*(f"{column}_is" for column in item_cols)))
    return itemsets.select(F.sort_array(members).alias("members"), "baskets")
