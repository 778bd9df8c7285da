"""The date dimension and date key lookups."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key, month_key, month_label

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)

_DAYS_PER_TASK = 100_000


def in_calendar(date_column: str) -> Column:
    """Check whether a date falls within the date dimension's default range."""
    return F.expr(f"{date_column} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'")


def date_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Generate one row of ``calendar_date`` and ``date_key`` per day in the inclusive range."""
    num_days = max((end - start).days + 1, 0)
    offsets = spark.range(num_days, numPartitions=num_days // _DAYS_PER_TASK + 1)
    dates = offsets.selectExpr(f"date_add(DATE '{start}', int(id)) AS calendar_date")
    return dates.withColumn("date_key", date_key("calendar_date"))


def build_calendar(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension for a date range.

    Includes both the ISO 8601 week columns and those used by older reports: ``legacy_week`` is 1 on
    1 January and increments every Monday; ``legacy_weekday`` runs from 1 (Tuesday) to 7 (Monday).
    """
    dates = date_spine(spark, start, end).withColumnRenamed("calendar_date", "d")
    return dates.withColumn("year_month", month_label(month_key("d"))).selectExpr(
        "date_key",
        "d AS calendar_date",
        "year(d) AS year_no",
        "month(d) AS month_no",
        "day(d) AS day_no",
        "date_format(d, 'MMMM') AS month_name",
        "monthname(d) AS month_short",
        "year_month",
        "extract(YEAROFWEEK FROM d) AS iso_year",
        "weekofyear(d) AS iso_week",
        "weekday(d) + 1 AS iso_weekday",
        "int(ceil((dayofyear(d) + weekday(trunc(d, 'year'))) / 7)) AS legacy_week",
        "(weekday(d) + 6) % 7 + 1 AS legacy_weekday",
        "date_format(d, 'EEEE') AS day_name",
        "weekday(d) >= 5 AS is_weekend",
        "weekday(d) < 5 AS is_working_day",
        "quarter(d) AS quarter_no",
        "concat('Q', quarter(d)) AS quarter_name",
        "int(ceil(month(d) / 6)) AS semester_no",
        "false AS is_holiday",
    )


def missing_days(calendar: DataFrame, start: date, end: date) -> DataFrame:
    """Return the date dimension rows in the range that are missing from ``calendar``."""
    expected = build_calendar(calendar.sparkSession, start, end)
    return expected.join(calendar.select("date_key"), "date_key", "left_anti")


def calendar_coverage(df: DataFrame, date_column: str = "calendar_date") -> DataFrame:
    """Return a single row with ``row_count``, ``first_date`` and ``last_date``."""
    return df.selectExpr(
        "count(*) AS row_count",
        f"min({date_column}) AS first_date",
        f"max({date_column}) AS last_date",
    )


def lookup_date_roles(
    df: DataFrame, calendar: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Add the mapped key column for each date column in ``roles``; null outside the calendar."""
    for date_column, key_column in roles.items():
        # Safe to broadcast at one row per day: 4,018 by default, under 4 million up to year 9999.
        date_keys = F.broadcast(
            calendar.selectExpr(
                f"calendar_date AS {date_column}", f"date_key AS {key_column}"
            )
        )
        df = df.join(date_keys, date_column, "left")
    return df
