"""Skew-tolerant joins.

Inputs that grow with the data are never forced into a broadcast. Spark broadcasts a side that it
finds to be small, and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import fits_hash_join

UNKNOWN_MEMBER = -1
# Smaller lookup tables get no join hint, so Spark can still broadcast them.
_MIN_HASHED_MEMBERS = 2**19
_ROWS_PER_SLICE = 256


def lookup(
    rows: DataFrame, members: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``members``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffle on
    each side and nothing downstream relies on its partitioning. An aggregate on the same key just
    before or after the join would share that shuffle and silently disable skew handling, so the
    join keys are wrapped in a no-op expression in both places.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # greatest(key, key) leaves the value unchanged but hides its partitioning from the planner.
    opaque_keys = {key: F.expr(f"greatest({key}, {key})") for key in keys}
    return rows.join(members.withColumns(opaque_keys), keys, how).withColumns(
        opaque_keys
    )


def hint_hash_join_if_fits(members: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle hash join for a large, narrow lookup table with unique keys, to avoid sorts.

    Falls back to a sort-merge join if the table is too large to hash.
    """
    if max_rows <= _MIN_HASHED_MEMBERS:
        return members
    fits_in_memory = fits_hash_join(members.sparkSession, max_rows)
    return members.hint("shuffle_hash" if fits_in_memory else "merge")


def lookup_or_unknown(
    rows: DataFrame, members: DataFrame, on: str, key: str
) -> DataFrame:
    """Left join ``rows`` to ``members``, defaulting ``key`` to the unknown member if unmatched."""
    return lookup(rows, members, on).withColumn(
        key, F.expr(f"coalesce({key}, {UNKNOWN_MEMBER})")
    )


def new_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``batch`` rows whose keys are not in ``existing``. Keys need not be unique."""
    return lookup(batch, existing.selectExpr(*keys).distinct(), keys, "left_anti")


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``stored`` rows whose unique ``key`` also appears in ``batch``.

    Prefiltering a large table this way avoids shuffling it when the batch is small.
    """
    return stored.join(batch.select(key).distinct(), key, "left_semi")


def changed_rows(
    old: DataFrame, new: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return ``key`` and the ``old`` and ``new`` attribute structs of matched rows that changed."""
    before = old.select(key, F.struct(*attributes).alias("old"))
    after = new.select(key, F.struct(*attributes).alias("new"))
    return before.join(after, key).where(any_differs(attributes, "old.", "new."))


def any_differs(
    columns: Sequence[str], left_prefix: str, right_prefix: str = ""
) -> Column:
    """True if any column differs between the two sides, using null-safe comparison."""
    conditions = (
        f"{left_prefix}{name} IS DISTINCT FROM {right_prefix}{name}" for name in columns
    )
    return F.expr(" OR ".join(conditions))


def sliced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Perform a salted inner join for keys that have many rows on both sides.

    Such keys produce far more output than input, which AQE cannot detect. Both sides must have the
    key's left row count in the column ``size``. Left rows are salted into slices of a few hundred
    and right rows are replicated to every slice, distributing each key across many tasks.
    """
    num_slices = F.expr(f"ceil({size} / {_ROWS_PER_SLICE})")
    salted = left.withColumn("_slice", F.pmod(F.xxhash64(*left.columns), num_slices))
    replicated = right.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    ).drop(size)
    keys = [*on, "_slice"]
    return spread(salted, *keys).join(replicated, keys).drop("_slice")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that AQE doesn't coalesce a small input before a fan-out."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
