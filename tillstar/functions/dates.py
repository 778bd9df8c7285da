"""Date key, month key and working day expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_key(date_col: str) -> Column:
    """Convert a date to an integer ``yyyyMM`` key. Format with ``month_label`` after grouping."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def date_key_to_date(key: str) -> Column:
    """Convert a date key to a date."""
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def date_key_to_month_key(key: str) -> Column:
    """Convert a date key to a month key."""
    return F.expr(f"int({key} div 100)")


def month_key_to_year(key: str) -> Column:
    """Extract the year from a month key."""
    return F.expr(f"int({key} div 100)")


def months_between_keys(start_key: str, end_key: str) -> Column:
    """Count the calendar months from ``start_key`` to ``end_key``, both month keys."""
    years = month_key_to_year(end_key) - month_key_to_year(start_key)
    return years * 12 + F.expr(f"{end_key} % 100 - {start_key} % 100")


def month_label(key: Column | str) -> Column:
    """Format a month key as ``yyyy-MM``."""
    digits = F.lpad(key, 6, "0")
    return F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2))


def working_days_between(start: str, end: str) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (exclusive) to ``end`` (inclusive)."""
    return (_cumulative_working_days(end) - _cumulative_working_days(start)).cast("int")


def second_boundaries_between(start: str, end: str) -> Column:
    """Count the second boundaries crossed between two ``timestamp_ntz`` values."""
    return (
        (_truncate_to_second(end) - _truncate_to_second(start))
        .cast("interval second")
        .cast("bigint")
    )


def _cumulative_working_days(date_col: str) -> Column:
    # 1970-01-01 was a Thursday, so a three-day offset aligns the weeks to Monday.
    return F.expr(
        f"floor((unix_date({date_col}) + 3) / 7) * 5 + least(weekday({date_col}) + 1, 5)"
    )


def _truncate_to_second(ts_col: str) -> Column:
    # Avoid date_trunc: it uses the session time zone, so DST transitions would affect the result.
    return F.expr(
        f"{ts_col} - make_dt_interval(0, 0, 0, date_part('second', {ts_col}) % 1)"
    )
