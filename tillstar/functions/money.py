"""Exact money arithmetic. Amounts are decimals throughout and round half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
VAT_RATE = Decimal("0.21")


def net_amount() -> Column:
    """Multiply quantity by unit price, returning null if the result overflows ``MONEY``."""
    return F.expr(f"try_cast(quantity * unit_price AS {MONEY})")


def vat_amount(net: Column, rate: Decimal = VAT_RATE) -> Column:
    """Calculate the VAT on a net amount, rounded to cents."""
    return (net * F.lit(rate)).cast(MONEY)


def total(amount: str) -> Column:
    """Sum a column or SQL expression over a group, returning zero if it has no non-null values."""
    return F.expr(f"coalesce(sum(CAST({amount} AS {MONEY_TOTAL})), 0)")


def lines_and_net_aggs() -> list[Column]:
    """Return the ``lines`` and ``net`` aggregates over sale lines."""
    return [F.expr("count(*) AS lines"), total("net").alias("net")]


def sales_total_aggs() -> list[Column]:
    """Return the ``lines``, ``units``, ``net`` and ``vat`` aggregates over sale lines."""
    return [
        F.expr("count(*) AS lines"),
        F.expr("sum(quantity) AS units"),
        total("net").alias("net"),
        total("vat_amount").alias("vat"),
    ]


def sales_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up rows pre-aggregated with ``sales_total_aggs``."""
    return [
        F.expr(f"sum({name}) AS {name}") for name in ("lines", "units", "net", "vat")
    ]
