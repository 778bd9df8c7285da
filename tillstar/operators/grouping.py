"""Unions, row counts and deduplication by key.

Deduplication uses aggregates instead of window functions. Partial aggregation runs before the
shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_feeds(
    feeds: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Union the feeds, keeping duplicates and recording each feed's name in ``source_col``."""
    return union_all(
        df.withColumn(source_col, F.lit(name)) for name, df in feeds.items()
    )


def distinct_rows(df: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its maximum. Nulls compare equal."""
    return max_per_key(
        df, [column for column in df.columns if column != order_col], order_col
    )


def max_per_key(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return the maximum of each column per key."""
    return df.groupBy(*keys).agg(*(F.max(column).alias(column) for column in columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. The remaining columns break ties."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. The remaining columns break ties."""
    return _one_per_key(df, keys, order_by, F.max)


def table_counts(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the ``table_name`` and row count of every table, including empty ones."""
    spark = next(iter(tables.values())).sparkSession
    names = ", ".join(f"'{name}'" for name in tables)
    zeros = spark.sql(f"SELECT explode(array({names})) AS table_name, 0 AS rows")
    ones = (
        tables[name].selectExpr(f"'{name}' AS table_name", "1 AS rows")
        for name in tables
    )
    return (
        union_all([zeros, *ones])
        .groupBy("table_name")
        .agg(F.sum("rows").alias(count_col))
    )


def collect_batch_numbers(*dfs: DataFrame) -> list[int]:
    """Collect the inputs' distinct batch numbers in ascending order, for sequential processing."""
    batches = union_all(df.select("batch_no") for df in dfs).distinct()
    return sorted(row.batch_no for row in batches.collect())


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_picked")
    )
    return aggregated.selectExpr(*keys, "_picked.*")
