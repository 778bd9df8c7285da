"""Sequential keys, running totals, ranks and exact quantiles without a global window.

Rows are materialized once with their *block* (partition) ID and their position within the block,
which keeps positions stable across task retries. Each block is then processed independently and
adds an offset for the preceding blocks, taken from a table with at most one row per block.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.operators.joins import lookup
from tillstar.sources.scratch import materialize_with_metrics

MEDIAN = Fraction(1, 2)

# monotonically_increasing_id() gives each partition this many consecutive values.
_BLOCK_SPAN = 2**33


def assign_keys(
    df: DataFrame,
    key_col: str,
    offset: int = 0,
    *,
    where: Column | None = None,
    order_by: Sequence[Column | str] = (),
    stored_by: str | None = None,
) -> DataFrame:
    """Add ``key_col`` with consecutive surrogate keys starting at ``offset + 1``.

    With ``where``, only matching rows get a key and the rest get null. With ``order_by``, keys
    follow that order; otherwise the order is arbitrary and no shuffle is needed. The result is
    materialized, so reusing it doesn't recompute ``df``, and filters on the ``stored_by`` column
    benefit from partition pruning.
    """
    blocks, is_single_block = _assign_blocks(df, order_by, where, stored_by)
    key_expr = F.expr(f"_place % {_BLOCK_SPAN} + {offset + 1}")
    if not is_single_block:
        blocks = _add_block_offsets(blocks, [], {key_col: F.expr("nvl2(_place, 1, 0)")})
        key_expr += _block_offset(key_col)
    return blocks.withColumn(key_col, key_expr).selectExpr(*df.columns, key_col)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``."""
    blocks, is_single_block = _assign_blocks(df, [*partition_by, *order_by])
    window = (
        Window.partitionBy("_block", *partition_by)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: F.sum(value).over(window) for name, value in totals.items()}
    if not is_single_block:
        blocks = _add_block_offsets(blocks, partition_by, totals)
        sums = {
            name: local_sum + _block_offset(name) for name, local_sum in sums.items()
        }
    return blocks.withColumns(sums).selectExpr(*df.columns, *sums)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's row count, ``rows``, and exact discrete quantiles of ``value_col``."""
    counts = df.groupBy(*keys, value_col).count()
    cumulative = running_totals(counts, [value_col], {"up_to": F.col("count")}, keys)
    sizes = cumulative.groupBy(*keys).agg(F.sum("count").alias("rows"))
    quantile_exprs = [
        quantile_from_cumulative_counts(value_col, "up_to", "rows", quantile).alias(
            name
        )
        for name, quantile in quantiles.items()
    ]
    return (
        lookup(cumulative, sizes, keys, "inner")
        .groupBy(*keys, "rows")
        .agg(*quantile_exprs)
    )


def quantile_from_cumulative_counts(
    value_col: str, cumulative_col: str, total_col: str, quantile: Fraction
) -> Column:
    """Return a group's smallest value whose cumulative count reaches ``quantile`` of the total."""
    condition = f"{cumulative_col} * {quantile.denominator} >= {total_col} * {quantile.numerator}"
    return F.expr(f"min({value_col}) FILTER (WHERE {condition})")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank_no``. Each task emits at most ``k`` rows."""
    # The window comes after the limit, so it holds at most k rows.
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("rank_no", rank)


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank_no``.

    For ``k`` below 1000, Spark limits every key to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(f"rank_no <= {k}")


def _assign_blocks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    where: Column | None = None,
    stored_by: str | None = None,
) -> tuple[DataFrame, bool]:
    """Materialize the rows with a row ID, ``_place``, and a block ID, ``_block``.

    Also return whether all row IDs fall in the first block.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    row_id = F.monotonically_increasing_id()
    indexed = ordered.withColumn(
        "_place", row_id if where is None else F.when(where, row_id)
    )
    materialized, metrics = materialize_with_metrics(
        indexed, stored_by, last_place=F.max("_place")
    )
    blocks = materialized.selectExpr("*", f"_place div {_BLOCK_SPAN} AS _block")
    return blocks, (metrics["last_place"] or 0) < _BLOCK_SPAN


def _add_block_offsets(
    blocks: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add ``_carry_<name>`` for each total: its sum over the row's group in all earlier blocks."""
    sums = [F.sum(value).alias(f"_carry_{name}") for name, value in totals.items()]
    if keys:
        # The keys are wrapped in a struct so that null keys match in the join.
        blocks = blocks.withColumn("_group", F.struct(*keys))
        join_keys = ["_block", "_group"]
        offsets = _block_offsets_per_group(blocks.groupBy(*join_keys).agg(*sums))
    else:
        join_keys = ["_block"]
        offsets = _global_block_offsets(blocks.groupBy(*join_keys).agg(*sums))
    # Rows are sorted, so only one group can span each block boundary and the broadcast has at most
    # one row per block.
    return blocks.join(F.broadcast(offsets), join_keys, "left")


def _block_offsets_per_group(sums: DataFrame) -> DataFrame:
    window = Window.partitionBy("_group").orderBy("_block")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {name: F.sum(name).over(preceding) for name in sums.columns[2:]}
    with_offsets = sums.withColumns(
        offsets | {"_earlier_blocks": F.count("_block").over(preceding)}
    )
    return with_offsets.where("_earlier_blocks > 0").drop("_earlier_blocks")


def _global_block_offsets(sums: DataFrame) -> DataFrame:
    """Collect one row per block and compute prefix sums on the driver, like ``zipWithIndex``."""
    blocks = sums.fillna(0, sums.columns[1:]).toArrow().sort_by("_block").to_pydict()
    for name in sums.columns[1:]:
        blocks[name] = list(accumulate(blocks[name][:-1], initial=0))
    return sums.sparkSession.createDataFrame(
        pa.table(blocks, to_arrow_schema(sums.schema))
    )


def _block_offset(name: str) -> Column:
    return F.expr(f"coalesce(_carry_{name}, 0)")
