"""Reusable cleansing transformations. All are projections and filters, so none causes a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import MONEY, VAT_RATE, net_amount, vat_amount
from tillstar.functions.parsing import parse_date, parse_money
from tillstar.functions.text import all_non_blank

ESTIMATE_DAYS = 5
REJECT_COLUMNS = ("source_table", "row_id", "record_text", "reason")

# Status categories and their keywords, matched against the lowercased description. The first match
# takes precedence, and % is the LIKE wildcard.
STATUS_TYPES = {
    "Completado": ("entregad", "completad"),
    "Cancelado": ("cancelad", "devuelt"),
}
OTHER_STATUS_TYPE = "En Proceso"
STATUS_SEQUENCE = {
    1: ("preparaci",),
    2: ("empaqu",),
    3: ("despach", "env"),
    4: ("tr%nsito", "camino"),
    5: ("entregad",),
    6: ("devuelt",),
    7: ("cancelad",),
}
OTHER_SEQUENCE = 99
FINAL_KEYWORDS = ("entregad", "cancelad", "devuelt")
RETURN_KEYWORDS = ("devuelt",)

ColumnRule = Callable[[str], Column]


class Rule(NamedTuple):
    """A validation condition and the reject reason logged when it is false or null."""

    holds: Column
    reason: Column | str


class ValidationSplit(NamedTuple):
    """The accepted and rejected rows of a validation."""

    accepted: DataFrame
    rejects: DataFrame


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is blank."""
    # fillna marks the columns as non-nullable, so a downstream join on a key derived from them
    # doesn't evaluate the key a second time for a null check.
    return df.where(all_non_blank(*columns)).fillna("", list(columns))


def normalize_text(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Apply each column's normalization rule, such as ``upper_trimmed`` or ``optional``."""
    return df.withColumns({column: rule(column) for column, rule in rules.items()})


def cast_columns(df: DataFrame, parsers: Mapping[str, ColumnRule]) -> DataFrame:
    """Replace string columns with their parsed values, keeping the originals as ``raw_<column>``.

    The optimizer inlines a projected expression into every downstream filter that references it.
    Emitting the values from a single-row generator stops those filters from repeating the parse.
    """
    parsed = F.struct(
        *(parse(f"raw_{name}").alias(name) for name, parse in parsers.items())
    )
    renamed = df.withColumnsRenamed({name: f"raw_{name}" for name in parsers})
    return renamed.select("*", F.inline(F.array(parsed)))


def coerce_dates(
    df: DataFrame, columns: Sequence[str], other_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the columns as dates in ISO format or ``other_formats``. Invalid values become null."""
    return df.withColumns(
        {column: parse_date(column, other_formats) for column in columns}
    )


def repair_prices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the columns as money, replacing blank, unparseable or negative prices with zero."""
    zero = F.lit(0).cast(MONEY)
    return df.withColumns(
        {column: F.greatest(parse_money(column), zero) for column in columns}
    )


def is_valid_sale() -> Column:
    """True if a typed sale has a date, positive quantity, non-negative price and net amount."""
    has_valid_fields = F.expr(
        "sale_date IS NOT NULL AND quantity > 0 AND unit_price >= 0"
    )
    return has_valid_fields & F.isnotnull(net_amount())


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep the typed sales that satisfy ``is_valid_sale``."""
    return sales.where(is_valid_sale())


def in_date_order(start_col: str, end_col: str) -> Column:
    """True if the start date is not null and the end date is null or on or after it."""
    return F.expr(
        f"{start_col} IS NOT NULL AND ({end_col} IS NULL OR {end_col} >= {start_col})"
    )


def filter_date_order(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Keep the rows that satisfy ``in_date_order``."""
    return df.where(in_date_order(start_col, end_col))


def contains_any_keyword(text_col: str, keywords: Sequence[str]) -> Column:
    """True if the lowercased text contains any of the keywords."""
    patterns = ", ".join(f"'%{keyword}%'" for keyword in keywords)
    return F.expr(f"lower({text_col}) LIKE ANY ({patterns})")


def classify_status(
    statuses: DataFrame, description_col: str = "description"
) -> DataFrame:
    """Add ``status_type``, the lifecycle position ``sequence_no`` and ``is_final``."""

    def classify(categories: Mapping[Any, Sequence[str]], default: Any) -> Column:
        matches = (
            F.when(contains_any_keyword(description_col, keywords), label)
            for label, keywords in categories.items()
        )
        return F.coalesce(*matches, F.lit(default))

    return statuses.withColumns(
        {
            "status_type": classify(STATUS_TYPES, OTHER_STATUS_TYPE),
            "sequence_no": classify(STATUS_SEQUENCE, OTHER_SEQUENCE),
            "is_final": contains_any_keyword(description_col, FINAL_KEYWORDS),
        }
    )


def split_location(df: DataFrame, location_col: str = "location_text") -> DataFrame:
    """Add ``city`` and ``province`` from "city, province". Text without a comma is a province."""
    parts = F.split(location_col, ",", 2)
    return df.withColumns(
        {
            "city": F.trim(F.try_element_at(parts, F.lit(-2))),
            "province": F.trim(F.try_element_at(parts, F.lit(-1))),
        }
    )


def add_vat(sales: DataFrame, rate: Decimal = VAT_RATE) -> DataFrame:
    """Add the ``net`` and ``vat_amount`` columns."""
    net = net_amount()
    return sales.withColumns({"net": net, "vat_amount": vat_amount(net, rate)})


def add_estimated_date(
    df: DataFrame, start_col: str, days: int = ESTIMATE_DAYS
) -> DataFrame:
    """Add ``estimated_date``, the expected delivery date ``days`` days after ``start_col``."""
    return df.withColumn("estimated_date", F.date_add(start_col, days))


def add_defaults(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({column: F.lit(value) for column, value in values.items()})


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first rule a row fails, or null if it passes all rules."""
    return F.coalesce(
        *(F.when(~condition.eqNullSafe(True), reason) for condition, reason in rules)
    )


def split_rejects(df: DataFrame, rules: Sequence[Rule]) -> ValidationSplit:
    """Split all rows into disjoint accepted and rejected sets. Rejects get a ``reason`` column."""
    reason = first_failure_reason(rules)
    return ValidationSplit(
        accepted=df.where(reason.isNull()),
        rejects=df.withColumn("reason", reason).where(F.isnotnull("reason")),
    )
