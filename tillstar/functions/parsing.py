"""Strict parsers for typed feed fields. Invalid input returns null instead of raising an error.

Spark's built-in casts are too permissive for the feeds (``2024`` as a date, ``1e3`` as money, tabs
as padding), so each parser validates the format first. Leading and trailing spaces are allowed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.money import MONEY

_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE_PATTERN = rf"^ *+(?!0000)\d\d\d\d-\d\d-\d\d(?:\z|(?:{_TIME_PATTERN})? *+\z)"
_INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
_MONEY_PATTERN = r"^ *+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++) *+\z"


def parse_date(text: Column | str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time, or else try ``fallback_formats`` in order."""
    iso_date = _when_matches(text, _DATE_PATTERN, F.try_to_date(text))
    if not fallback_formats:
        return iso_date
    return F.coalesce(
        iso_date, *(parse_formatted_date(text, fmt) for fmt in fallback_formats)
    )


def parse_formatted_date(text: Column | str, fmt: str) -> Column:
    """Parse a valid date in the years 1 to 9999 that matches ``fmt`` exactly."""
    trimmed = F.trim(text)
    parsed = F.try_to_date(trimmed, fmt)
    return F.when(
        F.year(parsed).between(1, 9999) & (F.date_format(parsed, fmt) == trimmed),
        parsed,
    )


def parse_int(text: Column | str, sql_type: str = "int") -> Column:
    """Parse an integer that fits ``sql_type``. Accepts ``003`` and ``+2``, but not ``2.0``."""
    return _when_matches(text, _INTEGER_PATTERN, F.trim(text).try_cast(sql_type))


def parse_money(text: Column | str) -> Column:
    """Parse an amount rounded to cents. A comma is a decimal point, never a thousands separator."""
    return _when_matches(
        text, _MONEY_PATTERN, F.replace(text, F.lit(","), F.lit(".")).try_cast(MONEY)
    )


def _when_matches(text: Column | str, pattern: str, value: Column) -> Column:
    return F.when(F.rlike(text, F.lit(pattern)), value)
