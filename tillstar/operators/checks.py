"""Constraint checks. Parquet enforces no constraints, so loads run these before publishing."""

from collections.abc import Mapping, Sequence
from itertools import starmap
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.grouping import union_all, union_feeds

_BIT_MASK_SQL = "shiftleft(1L, int(value & 63))"


class ConstraintViolation(ValueError):
    """Rows violate a unique key, foreign key or row-level rule, so nothing was published."""


class RowRule(NamedTuple):
    """A row-level rule on one column: a SQL violation predicate and a measure of its severity."""

    column_name: str
    rule_name: str
    is_broken: str
    measure: str = "NULL"


class Reference(NamedTuple):
    """SQL expressions for a foreign key ``value`` and whether its parent row was ``found``."""

    value: str
    found: str


class KeyColumns(NamedTuple):
    """A table's integer primary keys (``defines``) and foreign keys (``cites``, column to key)."""

    rows: DataFrame
    defines: Sequence[str]
    cites: Mapping[str, str] = MappingProxyType({})


def raise_on_violations(violations: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if ``violations`` (one row per failed constraint) has rows."""
    if failures := sorted(violations.select("constraint_name", "violations").collect()):
        details = ", ".join(f"{name} ({count})" for name, count in failures)
        raise ConstraintViolation(f"Broken constraints: {details}")


def not_null(column: str) -> RowRule:
    """Build a rule requiring a column to be non-null."""
    return RowRule(column, "not_null", f"{column} IS NULL")


def max_width(column: str, width: int) -> RowRule:
    """Build a rule limiting a string column to ``width`` code points."""
    return RowRule(column, "width", f"length({column}) > {width}", f"length({column})")


def satisfies(column: str, condition: str) -> RowRule:
    """Build a rule requiring a SQL condition to be true."""
    return RowRule(column, "check", f"({condition}) IS NOT TRUE")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS row_count")).where("row_count > 1")


def check_rows(
    df: DataFrame, rules: Sequence[RowRule], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per violation: ``keep``, ``column_name``, ``rule_name`` and ``measure``."""
    stack_args = ", ".join(
        f"'{rule.column_name}', '{rule.rule_name}', int({rule.measure}), {rule.is_broken}"
        for rule in rules
    )
    stack_sql = f"stack({len(rules)}, {stack_args}) AS (column_name, rule_name, measure, is_broken)"
    invalid_rows = df.where(" OR ".join(rule.is_broken for rule in rules))
    return (
        invalid_rows.selectExpr(*keep, stack_sql).where("is_broken").drop("is_broken")
    )


def check_references(df: DataFrame, references: Mapping[str, Reference]) -> DataFrame:
    """Summarize the referential integrity of all of a table's lookups in one pass.

    Returns one row per ``constraint_name`` with the number of non-null references ``checked``, the
    ``violations`` among them, and the number of distinct ``missing_values``.
    """
    # Null out matched keys so that partial aggregation collapses valid rows before the shuffle.
    lookup_results = df.selectExpr(
        *(
            f"{value} IS NOT NULL AS has_{name}"
            for name, (value, _) in references.items()
        ),
        *(
            f"if({found}, NULL, {value}) AS {name}"
            for name, (value, found) in references.items()
        ),
    )
    result_counts = lookup_results.groupBy(*lookup_results.columns).count()
    # Add a zero-count row so that every constraint is reported even if the table is empty.
    result_counts = union_all(
        [result_counts, df.sparkSession.sql("SELECT 0L AS count")]
    )
    stack_args = ", ".join(
        f"'{name}', has_{name}, string({name})" for name in references
    )
    return (
        result_counts.selectExpr(
            "count",
            f"stack({len(references)}, {stack_args}) AS (constraint_name, cited, missing)",
        )
        .groupBy("constraint_name")
        .agg(
            F.expr("sum(if(cited, count, 0)) AS checked"),
            F.expr("sum(nvl2(missing, count, 0)) AS violations"),
            F.expr("count(DISTINCT missing) AS missing_values"),
        )
    )


def find_contiguous_key_ranges(
    tables: Mapping[str, DataFrame],
) -> dict[str, tuple[int, int]]:
    """Return the min and max positive value of each key whose positive values have no gaps."""
    values = union_feeds(
        {k: df.selectExpr(f"{k} AS value") for k, df in tables.items()}, "key"
    )
    block_stats = (
        values.where("value > 0")
        .groupBy("key", F.shiftright("value", 6))
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr(f"bit_count(bit_or({_BIT_MASK_SQL})) AS held"),
        )
    )
    ranges = block_stats.groupBy("key").agg(
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
        F.expr("sum(held) AS held"),
    )
    contiguous_ranges = ranges.where("held = high - low + 1").collect()
    return {row.key: (row.low, row.high) for row in contiguous_ranges}


def check_keys(
    tables: Sequence[KeyColumns],
    contiguous_ranges: Mapping[str, tuple[int, int]] = MappingProxyType({}),
) -> DataFrame:
    """Validate the integer primary and foreign keys of several tables, scanning each once.

    Returns one row per ``key`` with counts of duplicate primary keys (``repeated``) and orphaned
    foreign key values (``missing``). Each task pre-aggregates values into bitmaps of 64 consecutive
    integers, so dense keys keep the shuffle small and hot keys cause no skew. Foreign keys within
    a range from ``find_contiguous_key_ranges`` cannot be orphaned and are not shuffled at all.
    """
    keys = sorted(
        {key for table in tables for key in (*table.defines, *table.cites.values())}
    )
    bitmaps = (
        union_all(_key_values(table, keys, contiguous_ranges) for table in tables)
        .groupBy("key_no", "block")
        .agg(
            F.expr("count_if(defines) AS definitions"),
            F.expr("bit_or(if(defines, bit, 0)) AS defined"),
            F.expr("bit_or(if(defines, 0, bit)) AS cited"),
        )
    )
    return bitmaps.groupBy(F.get(F.lit(keys), "key_no").alias("key")).agg(
        F.expr("sum(definitions - bit_count(defined)) AS repeated"),
        F.expr("sum(bit_count(cited & ~defined)) AS missing"),
    )


def _key_values(
    table: KeyColumns, keys: list[str], contiguous_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    def null_if_in_range(column: str, key: str) -> str:
        low, high = contiguous_ranges.get(key, (1, 0))
        return f"if({column} >= {low} AND {column} <= {high}, NULL, {column})"

    values = ", ".join(
        [*table.defines, *starmap(null_if_in_range, table.cites.items())]
    )
    key_indices = ", ".join(
        str(keys.index(key)) for key in (*table.defines, *table.cites.values())
    )
    exploded = table.rows.selectExpr(f"posexplode(array({values})) AS (place, value)")
    return exploded.where("value IS NOT NULL").selectExpr(
        f"array({key_indices})[place] AS key_no",
        f"place < {len(table.defines)} AS defines",
        "shiftright(bigint(value), 6) AS block",
        f"{_BIT_MASK_SQL} AS bit",
    )
