"""Build fact rows from clean sales and deliveries, and reject records for failed lookups."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key_to_date, date_key_to_month_key
from tillstar.functions.money import MONEY, net_amount, vat_amount
from tillstar.functions.parsing import parse_int
from tillstar.functions.text import render_template
from tillstar.operators.calendar import lookup_date_roles
from tillstar.operators.cleansing import add_defaults, add_estimated_date
from tillstar.operators.grouping import first_per_key
from tillstar.operators.joins import hint_hash_join_if_fits, lookup, lookup_or_unknown
from tillstar.plans.cleansers import INVALID_DATA, PARCEL_DEFAULTS
from tillstar.plans.dimensions import (
    CUSTOMER,
    DELIVERY_DIMENSIONS,
    PRODUCT,
    SALE_DIMENSIONS,
    STORE,
    Dimension,
    members_by_number,
)
from tillstar.sources.feeds import FEED_ORDER
from tillstar.sources.tables import DIM_DATE
from tillstar.sources.warehouse import Snapshot

# Source labels and reject reasons, worded as warehouse operators expect them in the reject log.
# Reasons are listed in priority order and keyed by the column whose lookup failed.
SALES_SOURCE = "INT_Ventas"
SALE_RECORD_TEMPLATE = "Fecha={sale_date}, Producto={product_code}, Cliente={customer_code}, Tienda={store_code}"
SALE_REJECT_REASONS = {
    "date_key": "Fecha [{sale_date}] no existe en Dim_Tiempo",
    "product_id": "Producto [{product_code}] no existe en Dim_Producto",
    "customer_id": "Cliente [{customer_code}] no existe en Dim_Cliente",
    "store_id": "Tienda [{store_code}] no existe en Dim_Tienda",
}
DELIVERIES_SOURCE = "INT_Entregas"
DELIVERY_RECORD_TEMPLATE = "CodEntrega={delivery_code}"
DELIVERY_REJECT_REASONS = {
    "source_seq": "Venta inexistente",
    "delivery_date_key": "Fecha de entrega inválida",
    "ship_date_key": INVALID_DATA,
}

# Sales have no identifier of their own. Rows that match on these columns are considered identical.
SALE_NATURAL_KEY = (
    "date_key",
    "product_id",
    "customer_id",
    "store_id",
    "quantity",
    "unit_price",
)
# Columns that a load reads from clean deliveries.
DELIVERY_REPORT_COLUMNS = (
    *FEED_ORDER,
    "delivery_code",
    "sale_ref",
    "ship_date",
    "delivery_date",
    *DELIVERY_DIMENSIONS.values(),
)
# Columns that a delivery inherits from its sale.
INHERITED_SALE_COLUMNS = (
    "sale_id",
    "source_seq",
    "date_key AS sale_date_key",
    "customer_id",
    "store_id",
)
# The fact table records a delivery cost of zero, regardless of the clean layer's default.
FACT_PARCEL_DEFAULTS = {**PARCEL_DEFAULTS, "delivery_cost": 0, "notes": None}

SaleJoinKey = Literal["source_seq", "sale_id"]


def resolve_keys(sales: DataFrame, star: Snapshot) -> DataFrame:
    """Add each sale's date key and three surrogate keys, with nulls for failed lookups."""
    # Join the large dimensions first to keep the small dimensions' keys out of their shuffles.
    for dimension in (PRODUCT, CUSTOMER, STORE):
        key_lookup = star.read(dimension.table).selectExpr(
            dimension.code, dimension.key
        )
        key_lookup = hint_hash_join_if_fits(key_lookup, star.last_key(dimension.table))
        sales = lookup(sales, key_lookup, dimension.code)
    return lookup_date_roles(sales, star.read(DIM_DATE), {"sale_date": "date_key"})


def is_resolved() -> Column:
    """Return a predicate that is true when ``resolve_keys`` found all four keys for a sale."""
    return ~_any_null(SALE_REJECT_REASONS)


def find_orphans(sales: DataFrame, star: Snapshot) -> DataFrame:
    """Return sales with a failed dimension lookup, including the keys that did resolve."""
    return resolve_keys(sales, star).where(_any_null(SALE_REJECT_REASONS))


def sale_facts(sales: DataFrame, star: Snapshot) -> DataFrame:
    """Build a fact row per sale. Only orphans keep their date and codes, for the reject log."""
    is_orphan = _any_null(SALE_REJECT_REASONS)
    natural_keys = ["sale_date", *(dimension.code for dimension in SALE_DIMENSIONS)]
    orphan_columns = {
        column: F.when(is_orphan, F.col(column)) for column in natural_keys
    }
    # Encode VAT as a delta from the expected amount, which adds almost nothing to the shuffle size.
    vat = F.col("vat_amount")
    expected_vat = F.coalesce(vat_amount(net_amount()), F.lit(0))
    with_vat_delta = sales.withColumn("vat_amount", (vat - expected_vat).cast(MONEY))
    resolved = resolve_keys(with_vat_delta.drop("net", "run_id", "processed_at"), star)
    derived_columns = {
        "vat_amount": (vat + expected_vat).cast(MONEY),
        "month_key": date_key_to_month_key("date_key"),
    }
    return resolved.withColumns(orphan_columns | derived_columns)


def sales_rejects(resolved: DataFrame) -> DataFrame:
    """Return one reject per orphan sale, with the first failed lookup as the reason."""
    return _build_rejects(
        resolved, SALES_SOURCE, "source_seq", SALE_RECORD_TEMPLATE, SALE_REJECT_REASONS
    )


def batch_dates(resolved: DataFrame) -> DataFrame:
    """Return the distinct non-null ``date_key`` values of the batch's sales, including orphans."""
    return resolved.select("date_key").where("date_key IS NOT NULL").distinct()


def rows_in_batch_dates(
    fact: DataFrame, dates: DataFrame, inside: bool = True
) -> DataFrame:
    """Return stored sales on the ``batch_dates``, or on all other dates if ``inside`` is false."""
    # Safe to broadcast: there is at most one row per calendar day.
    return fact.join(
        F.broadcast(dates), "date_key", "left_semi" if inside else "left_anti"
    )


def link_deliveries(
    deliveries: DataFrame,
    sales: DataFrame,
    calendar: DataFrame,
    link: SaleJoinKey = "source_seq",
) -> DataFrame:
    """Add date keys and sale columns to each clean delivery, with nulls for failed lookups.

    By default, a delivery references its sale by source position. Use ``link="sale_id"`` for source
    systems that reference the surrogate key. The two diverge from the first rejected sale onwards.
    """
    date_roles = {"ship_date": "ship_date_key", "delivery_date": "delivery_date_key"}
    integer_codes = {
        d.number: parse_int(code) for d, code in DELIVERY_DIMENSIONS.items()
    }
    reports = (
        lookup_date_roles(deliveries, calendar, date_roles)
        .withColumns(integer_codes)
        .selectExpr(
            *FEED_ORDER,
            "delivery_code",
            "sale_ref",
            *date_roles.values(),
            *integer_codes,
        )
    )
    # Rename the sale reference so that it is shuffled only once, as the join key.
    sales_lookup = sales.withColumnRenamed(link, "sale_ref").withColumn(
        "has_sale", F.lit(True)
    )
    matched_sale_ref = F.when(F.col("has_sale"), F.col("sale_ref"))
    linked = lookup(reports, sales_lookup, "sale_ref").withColumn(
        link, matched_sale_ref
    )
    return linked.selectExpr(*reports.columns, *sales.columns).drop("sale_ref")


def is_loadable() -> Column:
    """Return a predicate that is true when a delivery has a matching sale and a ship date key.

    A delivery missing only its delivery date is logged as a reject but still loaded.
    """
    return F.expr("source_seq IS NOT NULL AND ship_date_key IS NOT NULL")


def delivery_rejects(linked: DataFrame) -> DataFrame:
    """Return one reject per delivery row missing a sale or a date key, with ``still_loadable``."""
    loadable = is_loadable().alias("still_loadable")
    return _build_rejects(
        linked,
        DELIVERIES_SOURCE,
        "row_no",
        DELIVERY_RECORD_TEMPLATE,
        DELIVERY_REJECT_REASONS,
        loadable,
    )


def first_reports(linked: DataFrame) -> DataFrame:
    """Deduplicate loadable rows by delivery code, keeping the first in feed order."""
    loadable = linked.where(is_loadable())
    return first_per_key(loadable, ["delivery_code"], FEED_ORDER).drop(*FEED_ORDER)


def lookup_dimension_key(
    reports: DataFrame, dimension: Dimension, star: Snapshot
) -> DataFrame:
    """Look up each linked report's carrier, warehouse or status surrogate key by integer code."""
    key_lookup = members_by_number(dimension, star.read(dimension.table), dimension.key)
    return lookup_or_unknown(reports, key_lookup, dimension.number, dimension.key)


def delivery_facts(reports: DataFrame, star: Snapshot) -> DataFrame:
    """Add dimension keys, estimated date, default measures and month key to linked reports."""
    for dimension in DELIVERY_DIMENSIONS:
        reports = lookup_dimension_key(reports, dimension, star)
    with_dates = reports.withColumns(
        {
            "sale_date": date_key_to_date("sale_date_key"),
            "month_key": date_key_to_month_key("ship_date_key"),
        }
    )
    return add_defaults(
        add_estimated_date(with_dates, "sale_date"), FACT_PARCEL_DEFAULTS
    )


def _any_null(keys: Mapping[str, str]) -> Column:
    return F.expr(" OR ".join(f"{key} IS NULL" for key in keys))


def _build_rejects(
    rows: DataFrame,
    source: str,
    position: str,
    record: str,
    reasons: dict[str, str],
    *extra_columns: Column,
) -> DataFrame:
    reason = F.coalesce(
        *(
            F.when(F.isnull(key), render_template(template))
            for key, template in reasons.items()
        )
    )
    return rows.where(_any_null(reasons)).select(
        F.lit(source).alias("source_table"),
        F.expr(f"{position} AS row_id"),
        render_template(record).alias("record_text"),
        reason.alias("reason"),
        *extra_columns,
    )
