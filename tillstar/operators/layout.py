"""Cluster rows by month for writing, without a shuffle.

New facts are already materialized once before the write, to assign their keys. Partitioning that
copy into a few month groups lets each task read many rows from a single group, and so write a few
large files regardless of the input order.
"""

from collections import Counter
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.grouping import union_all

MONTH_GROUP = "month_group"

_MONTH_GROUPS = 8
# Each task sorts its rows by month before writing. This many rows fit in memory.
_ROWS_PER_TASK = 750_000


def with_month_group(rows: DataFrame, month: Column, where: Column) -> DataFrame:
    """Add the ``MONTH_GROUP`` partition column, which is null for rows that won't be written."""
    return rows.withColumn(MONTH_GROUP, F.when(where, F.pmod(month, _MONTH_GROUPS)))


def group_sizes(stored: DataFrame) -> Counter[int]:
    """Count the rows in each month group."""
    counts = stored.where(F.isnotnull(MONTH_GROUP)).groupBy(MONTH_GROUP).count()
    return Counter(dict(counts.collect()))


def partition_by_month_group(stored: DataFrame, row_counts: Counter[int]) -> DataFrame:
    """Partition the rows so that each task reads a bounded part of one month group.

    A small batch is coalesced into a single partition, producing one file per month.
    """
    if row_counts.total() * _MONTH_GROUPS <= _ROWS_PER_TASK:
        return stored.where(F.isnotnull(MONTH_GROUP)).drop(MONTH_GROUP).coalesce(1)
    # Use at least two partitions, as Spark runs a union of single-partition inputs as one task.
    groups = [
        stored.where(f"{MONTH_GROUP} = {group}").coalesce(
            max(ceil(count / _ROWS_PER_TASK), 2)
        )
        for group, count in row_counts.most_common()
    ]
    return union_all(groups).drop(MONTH_GROUP)
