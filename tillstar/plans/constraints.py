"""Constraint checks for the clean layer and the star schema, as plans that return violations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.bitmaps import flag_possible_duplicates, build_duplicate_filter
from tillstar.operators.calendar import calendar_coverage
from tillstar.operators.checks import (
    KeyColumns,
    check_keys,
    check_rows,
    check_unique,
    find_contiguous_key_ranges,
    max_width,
    not_null,
    satisfies,
)
from tillstar.operators.grouping import table_counts, union_all, union_feeds
from tillstar.plans import cleansers
from tillstar.plans.cleansers import Cleanser
from tillstar.plans.dimensions import DIMENSIONS
from tillstar.sources.tables import CLEAN_DELIVERIES, CLEAN_SALES, DIM_DATE
from tillstar.sources.warehouse import Snapshot, Table

# Maximum length of each text column, in code points, as stored by downstream systems.
MAX_WIDTHS = {
    "status_code": 20,
    "postal_code": 20,
    "warehouse_code": 50,
    "customer_code": 50,
    "store_code": 50,
    "delivery_code": 50,
    "carrier_code": 50,
    "phone": 50,
    "store_type": 50,
    "product_code": 100,
    "category": 100,
    "brand": 100,
    "locality": 100,
    "province": 100,
    "description": 255,
    "warehouse_name": 255,
    "location_text": 255,
    "customer_name": 255,
    "email": 255,
    "address": 255,
}
MAX_WIDTH_OVERRIDES = {cleansers.STATUS: {"description": 100}}
# Columns that cleansing may leave null but that the clean layer requires.
NOT_NULL = {
    cleansers.WAREHOUSE: ("location_text",),
    cleansers.DELIVERY: ("warehouse_code",),
}
# Cleansers for high-cardinality dimensions with wide rows.
_PARTITIONED_DIMENSION_CLEANSERS = tuple(
    dimension.cleanser for dimension in DIMENSIONS if dimension.table.partition
)

# Fact table foreign keys, mapping each column to the key it references.
SALE_REFERENCES = {
    key: key for key in ("date_key", "product_id", "customer_id", "store_id")
}
DELIVERY_REFERENCES = {
    "ship_date_key": "date_key",
    "delivery_date_key": "date_key",
    **{key: key for key in ("sale_id", "customer_id", "store_id")},
    **{key: key for key in ("carrier_id", "warehouse_id", "status_id")},
}
SALE_RULES = (
    satisfies("quantity", "quantity > 0"),
    satisfies("unit_price", "unit_price >= 0"),
)
DELIVERY_RULES = (
    satisfies("item_count", "item_count > 0"),
    satisfies("delivery_cost", "delivery_cost >= 0"),
    satisfies(
        "delivery_date_key", "coalesce(delivery_date_key >= ship_date_key, true)"
    ),
)

COVERAGE_DATES = {
    DIM_DATE: "calendar_date",
    CLEAN_SALES: "sale_date",
    CLEAN_DELIVERIES: "ship_date",
}


def key_violations(cleaned: Mapping[Cleanser, DataFrame]) -> DataFrame:
    """Return ``feed_name``, ``batch_no`` and ``code`` for natural keys duplicated within a batch.

    Identical dimension rows count once because they are merged. Deliveries are never merged.
    """
    codes = []
    for cleanser, rows in cleaned.items():
        if cleanser in _PARTITIONED_DIMENSION_CLEANSERS:
            rows = _filter_possible_duplicates(
                rows, f"concat_ws(' ', batch_no, {cleanser.code})"
            )
        if cleanser.code:
            merged = (
                rows
                if cleanser is cleansers.DELIVERY
                else rows.drop("row_no").distinct()
            )
            feed_name_expr = f"'{cleanser.feed.extract}' AS feed_name"
            codes.append(
                merged.selectExpr(
                    feed_name_expr, "batch_no", f"{cleanser.code} AS code"
                )
            )
    return check_unique(union_all(codes), ["feed_name", "batch_no", "code"])


def rule_violations(cleaned: Mapping[Cleanser, DataFrame]) -> DataFrame:
    """Count max-width and not-null violations in cleaned rows per feed, batch, column and rule."""
    violations_by_feed = {}
    for cleanser, rows in cleaned.items():
        rules = [
            max_width(field, width)
            for field, width in _get_max_widths(cleanser).items()
        ]
        rules += map(not_null, NOT_NULL.get(cleanser, ()))
        violations_by_feed[cleanser.feed.extract] = check_rows(
            rows, rules, keep=["batch_no"]
        )
    return (
        union_feeds(violations_by_feed, "feed_name")
        .groupBy("feed_name", "batch_no", "column_name", "rule_name")
        .agg(F.expr("count(*) AS violations"), F.expr("max(measure) AS longest"))
    )


def find_violation_candidates(cleanser: Cleanser, raw: DataFrame) -> DataFrame:
    """Return the raw rows that could have ``rule_violations`` once cleaned.

    Only these rows need cleaning for that check. Case conversion is the only step that lengthens a
    string, and it expands two bytes to at most three code points.
    """
    predicates = [
        f"octet_length({f}) > {width * 2 // 3}"
        for f, width in _get_max_widths(cleanser).items()
    ]
    predicates += [f"{field} IS NULL" for field in NOT_NULL.get(cleanser, ())]
    return raw.where(" OR ".join(predicates))


def summarize_readiness(rows_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's ``row_count``, date range where applicable, and ``is_empty`` flag."""
    date_coverage = {
        table.name: calendar_coverage(rows, COVERAGE_DATES[table])
        for table, rows in rows_by_table.items()
        if table in COVERAGE_DATES
    }
    undated_tables = {
        table.name: rows
        for table, rows in rows_by_table.items()
        if table not in COVERAGE_DATES
    }
    report = union_all(
        [table_counts(undated_tables), union_feeds(date_coverage, "table_name")]
    )
    return report.selectExpr("*", "row_count = 0 AS is_empty")


def star_violations(
    star: Snapshot, sales: DataFrame, deliveries: DataFrame, reference_sales: DataFrame
) -> DataFrame:
    """Return ``constraint_name`` and ``violations`` for each failed key or check constraint.

    Dimensions are checked in full. For facts, only the given ``sales`` and ``deliveries`` are
    checked, against ``reference_sales``, which must include all stored sales at their source
    positions. When a load passes only its own rows, the cost scales with the batch rather than the
    full history.
    """
    violations = [
        _key_violations(star, sales, deliveries, reference_sales),
        _duplicate_code_violations(star, deliveries),
        _measure_violations(sales, deliveries),
    ]
    return union_all(violations).where("violations > 0")


def _get_max_widths(cleanser: Cleanser) -> dict[str, int]:
    widths = MAX_WIDTHS | MAX_WIDTH_OVERRIDES.get(cleanser, {})
    stored_fields = [
        field for field in cleanser.feed.fields if field in cleanser.table.columns
    ]
    return {field: widths[field] for field in stored_fields if field in widths}


def _filter_possible_duplicates(rows: DataFrame, code: str) -> DataFrame:
    flagged = flag_possible_duplicates(
        rows, build_duplicate_filter(rows, code), code, "_suspect"
    )
    return flagged.where("_suspect").drop("_suspect")


def _key_violations(
    star: Snapshot, sales: DataFrame, deliveries: DataFrame, reference_sales: DataFrame
) -> DataFrame:
    members = {dimension.key: star.read(dimension.table) for dimension in DIMENSIONS}
    key_specs = [
        KeyColumns(star.read(DIM_DATE), ["date_key"]),
        *(KeyColumns(rows, [key]) for key, rows in members.items()),
        KeyColumns(reference_sales, ["sale_id", "source_seq"]),
        KeyColumns(sales, [], SALE_REFERENCES),
        KeyColumns(deliveries, ["delivery_id"], DELIVERY_REFERENCES),
    ]
    return check_keys(key_specs, find_contiguous_key_ranges(members)).selectExpr(
        "stack(2, 'unique ' || key, repeated, 'reference to ' || key, missing)"
        " AS (constraint_name, violations)"
    )


def _duplicate_code_violations(star: Snapshot, deliveries: DataFrame) -> DataFrame:
    tables = {dimension.code: star.read(dimension.table) for dimension in DIMENSIONS}
    codes = union_all(
        rows.selectExpr(
            f"'unique {code}' AS constraint_name", f"string({code}) AS code"
        )
        for code, rows in (tables | {"delivery_code": deliveries}).items()
    )
    duplicates = check_unique(codes, ["constraint_name", "code"])
    return duplicates.groupBy("constraint_name").agg(F.expr("count(*) AS violations"))


def _measure_violations(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    violations = check_rows(sales, SALE_RULES).union(
        check_rows(deliveries, DELIVERY_RULES)
    )
    constraint_name = F.expr("rule_name || ' ' || column_name AS constraint_name")
    return violations.groupBy(constraint_name).agg(F.expr("count(*) AS violations"))
