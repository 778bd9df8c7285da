"""Cleansing plans for each feed.

Every feed has two plans over its raw rows: ``clean_*`` returns the valid rows, normalized and
typed, and ``invalid_*`` returns the rest in the reject log schema. Together they cover every raw
row, including duplicates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_date, parse_int, parse_money
from tillstar.functions.text import (
    all_non_blank,
    optional,
    optional_lower,
    render_template,
    upper_trimmed,
)
from tillstar.operators.cleansing import (
    ColumnRule,
    Rule,
    add_defaults,
    add_estimated_date,
    add_vat,
    cast_columns,
    classify_status,
    filter_date_order,
    filter_valid_sales,
    in_date_order,
    is_valid_sale,
    normalize_text,
    repair_prices,
    require_fields,
    split_location,
    split_rejects,
)
from tillstar.operators.grouping import max_per_key
from tillstar.sources import tables
from tillstar.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    PRODUCTS,
    SALES,
    SALES_ADD,
    STATUSES,
    STORES,
    WAREHOUSES,
    Feed,
    is_base_batch,
)
from tillstar.sources.warehouse import Table

# Reject reasons and source labels, worded as warehouse operators expect them in the reject log.
INVALID_DATA = "Datos inválidos o campos críticos nulos"
BLANK_FIELDS = "Campos críticos nulos o vacíos"
BLANK_STATUS_CODE = "CodEstado nulo o vacío"
BLANK_STATUS_DESCRIPTION = "Descripcion_Estado nulo o vacío"
CARRIER_SOURCE = "STG_Entregas_Proveedor"

# Per-feed templates for rendering a raw row in the reject log.
RECORD_TEMPLATES = {
    STATUSES: "CodEstado: {status_code}, Descripcion: {description}",
    WAREHOUSES: "CodAlmacen: {warehouse_code}, Nombre: {warehouse_name}",
    CUSTOMERS: "CodCliente={customer_code}",
    PRODUCTS: "CodigoProducto={product_code}",
    STORES: "CodigoTienda={store_code}",
    SALES: "Fecha={raw_sale_date} | Producto={product_code}",
    DELIVERIES: "CodEntrega={delivery_code}",
}
CARRIER_RECORD_TEMPLATE = "CodProveedor={carrier_code}"

# Default values for attributes and measures that no feed supplies.
WAREHOUSE_DEFAULTS = {"warehouse_type": "Principal", "active": True}
CARRIER_DEFAULTS = {"service_type": "Estándar", "active": True}
PARCEL_DEFAULTS = {
    "item_count": 1,
    "weight_kg": 0,
    "volume_m3": 0,
    "distance_km": 0,
    "delivery_cost": Decimal("150.00"),
}

# Text normalization rules by column, shared by all feeds. Other text columns are only trimmed.
TEXT_RULES: Mapping[str, ColumnRule] = {
    "status_code": upper_trimmed,
    "warehouse_code": upper_trimmed,
    "customer_code": upper_trimmed,
    "product_code": upper_trimmed,
    "store_code": upper_trimmed,
    "delivery_code": upper_trimmed,
    "carrier_code": upper_trimmed,
    "category": upper_trimmed,
    "brand": upper_trimmed,
    "province": upper_trimmed,
    "store_type": upper_trimmed,
    "phone": optional,
    "address": optional,
    "postal_code": optional,
    "email": optional_lower,
}
PRICES = ("cost_price", "list_price")
SALE_PARSERS = {
    "sale_date": parse_date,
    "quantity": parse_int,
    "unit_price": parse_money,
}
DELIVERY_PARSERS = {"ship_date": parse_date, "delivery_date": parse_date}


def clean_statuses(raw: DataFrame) -> DataFrame:
    """Return valid statuses, classified by type, lifecycle order and whether they are final."""
    return classify_status(_normalize_feed(raw, STATUSES, STATUSES.fields))


def clean_warehouses(raw: DataFrame) -> DataFrame:
    """Return valid warehouses, with the location split into city and province."""
    with_location = split_location(_normalize_feed(raw, WAREHOUSES, WAREHOUSES.fields))
    return add_defaults(
        with_location, {"postal_code": F.expr("string(NULL)"), **WAREHOUSE_DEFAULTS}
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return valid customers, with blank contact details set to null."""
    return _normalize_feed(raw, CUSTOMERS, CUSTOMERS.fields)


def clean_products(raw: DataFrame) -> DataFrame:
    """Return valid products, setting invalid prices to zero instead of rejecting the row."""
    return repair_prices(
        _normalize_feed(raw, PRODUCTS, PRODUCTS.required, PRICES), PRICES
    )


def clean_stores(raw: DataFrame) -> DataFrame:
    """Return valid stores, with blank addresses and postal codes set to null."""
    return _normalize_feed(raw, STORES, STORES.fields)


def clean_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid sales with ``net``, ``vat_amount`` and the raw columns listed in ``keep``.

    Duplicate sales are retained.
    """
    normalized = _normalize_feed(raw, SALES, SALES.required, [*SALE_PARSERS, *keep])
    valid = filter_valid_sales(cast_columns(normalized, SALE_PARSERS))
    return add_vat(valid).selectExpr(*tables.SALE_SCHEMA, "net", *keep)


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Return valid deliveries. An unparseable delivery date or sale reference becomes null."""
    if dict(raw.dtypes)["sale_ref"] == "string":
        raw = raw.withColumn("sale_ref", parse_int("sale_ref", "bigint"))
    code_columns = [*DELIVERIES.required, "warehouse_code"]
    normalized = _normalize_feed(
        raw, DELIVERIES, code_columns, ["sale_ref", *DELIVERY_PARSERS]
    )
    valid = filter_date_order(
        cast_columns(normalized, DELIVERY_PARSERS), "ship_date", "delivery_date"
    )
    with_estimated_date = add_estimated_date(valid, "ship_date")
    return add_defaults(with_estimated_date, PARCEL_DEFAULTS).selectExpr(
        *tables.DELIVERY_SCHEMA
    )


def derive_carriers(
    raw_deliveries: DataFrame, first_batch_wins: bool = False
) -> DataFrame:
    """Return one row per integer carrier code that has a name in any delivery row, valid or not.

    Each carrier gets its lexicographically greatest name. With ``first_batch_wins``, only the first
    batch containing the carrier is considered, as if batches were loaded one at a time.
    ``batch_no`` is always that first batch.
    """
    # Carriers have low cardinality, so deduplicate the deliveries before parsing any strings.
    deduplicated = max_per_key(
        raw_deliveries, ["carrier_code", "carrier_name", "batch_no"], "row_no"
    )
    parsed = cast_columns(
        deduplicated, {"carrier_code": parse_int, "carrier_name": upper_trimmed}
    )
    precedence = (
        "(-bigint(batch_no), carrier_name)" if first_batch_wins else "carrier_name"
    )
    carriers = (
        parsed.where("carrier_code IS NOT NULL AND carrier_name IS NOT NULL")
        .groupBy(F.expr("carrier_code AS carrier_no"))
        .agg(
            F.expr(f"max_by(carrier_name, {precedence}) AS carrier_name"),
            F.expr("min(batch_no) AS batch_no"),
            F.expr("min_by(row_no, (batch_no, row_no)) AS row_no"),
        )
    )
    return add_defaults(carriers, CARRIER_DEFAULTS)


def invalid_statuses(raw: DataFrame) -> DataFrame:
    """Return rejects for statuses missing a code or description."""
    return _build_rejects(
        raw,
        STATUSES,
        Rule(all_non_blank("status_code"), BLANK_STATUS_CODE),
        Rule(all_non_blank("description"), BLANK_STATUS_DESCRIPTION),
    )


def invalid_warehouses(raw: DataFrame) -> DataFrame:
    """Return rejects for warehouses missing a code or name."""
    return _build_rejects(
        raw, WAREHOUSES, _required_fields_rule(WAREHOUSES, BLANK_FIELDS)
    )


def invalid_customers(raw: DataFrame) -> DataFrame:
    """Return rejects for customers missing a code, name, locality or province."""
    return _build_rejects(raw, CUSTOMERS, _required_fields_rule(CUSTOMERS))


def invalid_products(raw: DataFrame) -> DataFrame:
    """Return rejects for products missing a code, description, category or brand."""
    return _build_rejects(raw, PRODUCTS, _required_fields_rule(PRODUCTS))


def invalid_stores(raw: DataFrame) -> DataFrame:
    """Return rejects for stores missing a code, description, locality, province or type."""
    return _build_rejects(raw, STORES, _required_fields_rule(STORES))


def invalid_sales(raw: DataFrame) -> DataFrame:
    """Return rejects for sales with a blank code or an invalid date, quantity or price.

    Staged rows record which of the two sales feeds they came from in ``source_table``. For other
    rows, the source is inferred from the batch.
    """
    if "source_table" in raw.columns:
        source = F.col("source_table")
    else:
        source = F.when(is_base_batch(), SALES.source_table).otherwise(
            SALES_ADD.source_table
        )
    rules = [_required_fields_rule(SALES), Rule(is_valid_sale(), INVALID_DATA)]
    return _build_rejects(cast_columns(raw, SALE_PARSERS), SALES, *rules, source=source)


def invalid_deliveries(raw: DataFrame) -> DataFrame:
    """Return rejects for deliveries with a blank code, no ship date or dates out of order."""
    date_order_rule = Rule(in_date_order("ship_date", "delivery_date"), INVALID_DATA)
    parsed = cast_columns(raw, DELIVERY_PARSERS)
    return _build_rejects(
        parsed, DELIVERIES, _required_fields_rule(DELIVERIES), date_order_rule
    )


def invalid_carriers(raw_deliveries: DataFrame) -> DataFrame:
    """Return rejects for delivery rows missing an integer carrier code or a carrier name."""
    has_carrier = F.isnotnull("carrier_name") & F.isnotnull(parse_int("carrier_code"))
    rule = Rule(has_carrier, INVALID_DATA)
    source = F.lit(CARRIER_SOURCE)
    return _build_rejects(
        raw_deliveries, DELIVERIES, rule, source=source, record=CARRIER_RECORD_TEMPLATE
    )


@dataclass(frozen=True, eq=False)
class Cleanser:
    """A feed, its target clean table and its cleansing plans.

    ``code`` is the natural key column, which should be unique within a batch.
    """

    feed: Feed
    table: Table
    code: str | None
    clean: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame]


STATUS = Cleanser(
    STATUSES, tables.CLEAN_STATUSES, "status_code", clean_statuses, invalid_statuses
)
WAREHOUSE = Cleanser(
    WAREHOUSES,
    tables.CLEAN_WAREHOUSES,
    "warehouse_code",
    clean_warehouses,
    invalid_warehouses,
)
CUSTOMER = Cleanser(
    CUSTOMERS,
    tables.CLEAN_CUSTOMERS,
    "customer_code",
    clean_customers,
    invalid_customers,
)
PRODUCT = Cleanser(
    PRODUCTS, tables.CLEAN_PRODUCTS, "product_code", clean_products, invalid_products
)
STORE = Cleanser(
    STORES, tables.CLEAN_STORES, "store_code", clean_stores, invalid_stores
)
CARRIER = Cleanser(
    DELIVERIES, tables.CLEAN_CARRIERS, "carrier_no", derive_carriers, invalid_carriers
)
SALE = Cleanser(SALES, tables.CLEAN_SALES, None, clean_sales, invalid_sales)
DELIVERY = Cleanser(
    DELIVERIES,
    tables.CLEAN_DELIVERIES,
    "delivery_code",
    clean_deliveries,
    invalid_deliveries,
)

MEMBER_CLEANSERS = (STATUS, WAREHOUSE, CUSTOMER, PRODUCT, STORE)
FEED_CLEANSERS = (*MEMBER_CLEANSERS, SALE, DELIVERY)
CLEANSERS = (*MEMBER_CLEANSERS, CARRIER, SALE, DELIVERY)


def _normalize_feed(
    raw: DataFrame,
    feed: Feed,
    text_columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    valid = require_fields(raw, feed.required)
    selected = valid.selectExpr(
        feed.position, "batch_no", *text_columns, *passthrough_columns
    )
    return normalize_text(
        selected, {column: TEXT_RULES.get(column, F.trim) for column in text_columns}
    )


def _required_fields_rule(feed: Feed, reason: str = INVALID_DATA) -> Rule:
    return Rule(all_non_blank(*feed.required), reason)


def _build_rejects(
    rows: DataFrame,
    feed: Feed,
    *rules: Rule,
    source: Column | None = None,
    record: str = "",
) -> DataFrame:
    return split_rejects(rows, rules).rejects.select(
        (F.lit(feed.source_table) if source is None else source).alias("source_table"),
        F.expr(f"{feed.position} AS row_id"),
        render_template(record or RECORD_TEMPLATES[feed]).alias("record_text"),
        "reason",
    )
