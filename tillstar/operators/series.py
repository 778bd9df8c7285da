"""Gap filling for daily time series, SCD Type 2 history, and expansion by grouping level."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.grouping import last_per_key


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], date_col: str, until: date | None = None
) -> DataFrame:
    """Zero-fill missing days from each key's first date through its last, or through ``until``.

    ``daily`` has at most one row per key and day, so window size is bounded by the number of days.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap_end = F.coalesce(F.date_sub(next_date, 1), F.lit(until), F.col(date_col))
    exploded = daily.withColumn("_gap_end", gap_end).withColumn(
        "_day", F.explode(F.sequence(date_col, "_gap_end"))
    )
    measures = (
        F.when(F.col("_day") == F.col(date_col), F.col(column))
        .otherwise(0)
        .alias(column)
        for column in daily.columns
        if column not in (*keys, date_col)
    )
    return exploded.select(*keys, F.col("_day").alias(date_col), *measures)


def build_scd2_history(
    cleaned: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one version per change to a key's attributes, valid ``from_batch`` until ``to_batch``.

    Only a key's last row in each batch is used. Reverting to earlier values creates a new version.
    """
    tracked = cleaned.select(natural_key, "batch_no", "row_no", *attributes)
    latest_per_batch = last_per_key(tracked, [natural_key, "batch_no"], ["row_no"])
    # Each window partition has at most one row per batch.
    window = Window.partitionBy(natural_key).orderBy("batch_no")
    values = F.struct(*attributes)
    compared = latest_per_batch.withColumn(
        "same", values.eqNullSafe(F.lag(values).over(window))
    )
    return compared.where("NOT same").select(
        natural_key,
        F.row_number().over(window).alias("version_no"),
        *attributes,
        F.col("batch_no").alias("from_batch"),
        F.lead("batch_no").over(window).alias("to_batch"),
    )


def explode_levels(
    levels: Mapping[str, Column | str], level_col: str, label_col: str
) -> Column:
    """Return a generator column that unpivots each row into one (name, label) row per level."""
    stack_args = (arg for name, value in levels.items() for arg in (F.lit(name), value))
    return F.stack(F.lit(len(levels)), *stack_args).alias(level_col, label_col)
