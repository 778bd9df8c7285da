"""Text normalization. Trimming only removes spaces; tabs and non-breaking spaces are preserved."""

import json
from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_non_blank(*columns: str) -> Column:
    """Check that all columns are non-null and non-empty after trimming. Never returns null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND trim({name}) != ''" for name in columns)
    )


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase text to normalize codes and categories for storage and comparison."""
    return F.upper(F.trim(text))


def optional(text: Column | str) -> Column:
    """Trim text, returning null if it is blank."""
    return F.nullif(F.trim(text), F.lit(""))


def optional_lower(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if it is blank."""
    return F.lower(optional(text))


def render_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with the row's value, rendering nulls as ``NULL``."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.coalesce(F.col(column).cast("string"), F.lit("NULL")))
    return F.concat(*parts)


def lookup_list(key: str, mapping: Mapping[str, Iterable[str]]) -> Column:
    """Look up the row's ``key`` in ``mapping``, returning a string array or null if not found."""
    mapping_json = F.lit(
        json.dumps({name: list(values) for name, values in mapping.items()})
    )
    return F.try_element_at(
        F.from_json(mapping_json, "map<string, array<string>>"), key
    )


def natural_sort_key(text: Column | str) -> Column:
    """Build a sort key that orders digit sequences numerically: ``part_2`` before ``part_10``.

    A hyphen is treated as a minus sign only after ``=``, as in a partition directory name.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"(?<==)-\d+|\d+|\D"), 0)
    return F.transform(tokens, lambda token: F.struct(token.try_cast("bigint"), token))
