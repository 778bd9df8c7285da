"""Table definitions: eight staging, eight clean, nine star schema and two log tables."""

from tillstar.functions.money import MONEY
from tillstar.sources.feeds import CSV_FEEDS, Feed
from tillstar.sources.warehouse import Table


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


def _int_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "int")


def _bigint_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "bigint")


def _timestamp_columns(*columns: str) -> dict[str, str]:
    """Define audit timestamp columns, whose values are in UTC."""
    return dict.fromkeys(columns, "timestamp_ntz")


def _define_staging_table(feed: Feed) -> Table:
    lineage_columns = {
        "source_file": "string",
        "record_no": "bigint",
    } | _timestamp_columns("loaded_at")
    columns = (
        {feed.position: "bigint", "batch_no": "int"}
        | _string_columns(*feed.fields)
        | lineage_columns
    )
    return Table("staging", feed.name, columns)


STAGING_TABLES = {feed: _define_staging_table(feed) for feed in CSV_FEEDS}

# Columns shared by a clean table and its dimension: the natural key first, then the attributes.
STATUS_SCHEMA = _string_columns("status_code", "description", "status_type") | {
    "sequence_no": "int",
    "is_final": "boolean",
}
WAREHOUSE_SCHEMA = _string_columns(
    "warehouse_code",
    "warehouse_name",
    "location_text",
    "city",
    "province",
    "postal_code",
    "warehouse_type",
) | {"active": "boolean"}
CUSTOMER_SCHEMA = _string_columns(
    "customer_code",
    "customer_name",
    "phone",
    "email",
    "address",
    "locality",
    "province",
    "postal_code",
)
PRODUCT_SCHEMA = _string_columns("product_code", "description", "category", "brand") | {
    "cost_price": MONEY,
    "list_price": MONEY,
}
STORE_SCHEMA = _string_columns(
    "store_code",
    "description",
    "address",
    "locality",
    "province",
    "postal_code",
    "store_type",
)
CARRIER_SCHEMA = (
    {"carrier_no": "int"}
    | _string_columns("carrier_name", "service_type")
    | {"active": "boolean"}
)

_ROW_LINEAGE_COLUMNS = {"row_no": "bigint", "batch_no": "int"}
_SALE_LINEAGE_COLUMNS = {"source_seq": "bigint", "batch_no": "int"}
_SALE_MEASURES = {"quantity": "int", "unit_price": MONEY, "vat_amount": MONEY}
_PARCEL_MEASURES = {
    "estimated_date": "date",
    "item_count": "int",
    "weight_kg": "decimal(10,2)",
    "volume_m3": "decimal(10,3)",
    "distance_km": "decimal(10,2)",
    "delivery_cost": MONEY,
}
SALE_SCHEMA = (
    _SALE_LINEAGE_COLUMNS
    | {"sale_date": "date"}
    | _string_columns("product_code", "customer_code", "store_code")
    | _SALE_MEASURES
)
DELIVERY_SCHEMA = (
    _ROW_LINEAGE_COLUMNS
    | {"delivery_code": "string", "sale_ref": "bigint"}
    | _string_columns("carrier_code", "warehouse_code", "status_code")
    | {"ship_date": "date", "delivery_date": "date"}
    | _PARCEL_MEASURES
)


def _define_clean_table(name: str, columns: dict[str, str]) -> Table:
    return Table(
        "clean",
        name,
        columns | _bigint_columns("run_id") | _timestamp_columns("processed_at"),
    )


CLEAN_STATUSES = _define_clean_table("statuses", STATUS_SCHEMA | _ROW_LINEAGE_COLUMNS)
CLEAN_WAREHOUSES = _define_clean_table(
    "warehouses", WAREHOUSE_SCHEMA | _ROW_LINEAGE_COLUMNS
)
CLEAN_CUSTOMERS = _define_clean_table(
    "customers", CUSTOMER_SCHEMA | _ROW_LINEAGE_COLUMNS
)
CLEAN_PRODUCTS = _define_clean_table("products", PRODUCT_SCHEMA | _ROW_LINEAGE_COLUMNS)
CLEAN_STORES = _define_clean_table("stores", STORE_SCHEMA | _ROW_LINEAGE_COLUMNS)
CLEAN_CARRIERS = _define_clean_table("carriers", CARRIER_SCHEMA | _ROW_LINEAGE_COLUMNS)
CLEAN_SALES = _define_clean_table("sales", SALE_SCHEMA)
CLEAN_DELIVERIES = _define_clean_table("deliveries", DELIVERY_SCHEMA)


def _define_dimension_table(
    name: str, columns: dict[str, str], *, grows: bool = False
) -> Table:
    """Define a dimension table with a surrogate key, lineage columns and audit columns.

    ``run_id`` is the last run that loaded the member, and ``last_action`` is the action it took.
    Set ``grows`` for dimensions that grow with the business, to range-partition them by key.
    """
    surrogate_key = f"{name}_id"
    natural_key = next(iter(columns))
    audit_columns = {"run_id": "bigint", "last_action": "string"} | _timestamp_columns(
        "created_at", "updated_at"
    )
    all_columns = (
        _bigint_columns(surrogate_key) | columns | _ROW_LINEAGE_COLUMNS | audit_columns
    )
    if grows:
        return Table(
            "star",
            f"dim_{name}",
            all_columns | _int_columns("key_range"),
            surrogate_key,
            "key_range",
            natural_key,
        )
    return Table("star", f"dim_{name}", all_columns, surrogate_key)


DIM_DATE = Table(
    "star",
    "dim_date",
    {"date_key": "int", "calendar_date": "date"}
    | _int_columns("year_no", "month_no", "day_no")
    | _string_columns("month_name", "month_short", "year_month")
    | _int_columns(
        "iso_year", "iso_week", "iso_weekday", "legacy_week", "legacy_weekday"
    )
    | {"day_name": "string", "is_weekend": "boolean", "is_working_day": "boolean"}
    | {"quarter_no": "int", "quarter_name": "string", "semester_no": "int"}
    | {"is_holiday": "boolean"},
)
DIM_STATUS = _define_dimension_table("status", STATUS_SCHEMA)
DIM_CUSTOMER = _define_dimension_table("customer", CUSTOMER_SCHEMA, grows=True)
DIM_PRODUCT = _define_dimension_table("product", PRODUCT_SCHEMA, grows=True)
DIM_STORE = _define_dimension_table("store", STORE_SCHEMA)
# No feed populates warehouse capacity or carrier contacts and averages. Loads preserve them.
DIM_WAREHOUSE = _define_dimension_table(
    "warehouse", WAREHOUSE_SCHEMA | {"capacity_m3": "decimal(12,2)"}
)
DIM_CARRIER = _define_dimension_table(
    "carrier",
    CARRIER_SCHEMA
    | _string_columns("phone", "email")
    | {"avg_cost_per_km": "decimal(10,4)", "avg_rating": "decimal(3,2)"}
    | _int_columns("avg_delivery_days"),
)

_FACT_METADATA_COLUMNS = (
    _bigint_columns("run_id")
    | _timestamp_columns("loaded_at")
    | _int_columns("month_key")
)
FACT_SALES = Table(
    "star",
    "fact_sales",
    {"sale_id": "bigint", "date_key": "int"}
    | _bigint_columns("product_id", "customer_id", "store_id")
    | _SALE_MEASURES
    | _SALE_LINEAGE_COLUMNS
    | _FACT_METADATA_COLUMNS,
    key="sale_id",
    partition="month_key",
    order="source_seq",
)
# The sale's source position, date, customer and store are denormalized onto each delivery, so most
# reports avoid joining the two fact tables. Deliveries are partitioned by ship month.
# ``updated_run_id`` is the last run that updated the row, or null if it was never updated.
FACT_DELIVERIES = Table(
    "star",
    "fact_deliveries",
    {"delivery_id": "bigint", "delivery_code": "string"}
    | _bigint_columns("sale_id", "source_seq")
    | _int_columns("sale_date_key", "ship_date_key", "delivery_date_key")
    | _bigint_columns(
        "carrier_id", "warehouse_id", "status_id", "customer_id", "store_id"
    )
    | _PARCEL_MEASURES
    | _string_columns("notes")
    | _FACT_METADATA_COLUMNS
    | _bigint_columns("updated_run_id")
    | _timestamp_columns("updated_at"),
    key="delivery_id",
    partition="month_key",
    order="delivery_code",
)

# Process names and run states use the values that warehouse operators expect in the run log.
CLEANSING_PROCESS = "STG_to_INT_Completo"
LOADING_PROCESS = "INT_to_DW_Completo"
RUNNING = "EN_PROCESO"
COMPLETED = "COMPLETADO"
FAILED = "ERROR"

RUN_LOG = Table(
    "log",
    "run_log",
    {"run_id": "bigint", "process_name": "string"}
    | _timestamp_columns("started_at", "ended_at")
    | _string_columns("run_state")
    | _bigint_columns(
        "rows_processed", "rows_inserted", "rows_updated", "rows_rejected"
    )
    | _string_columns("error_message", "run_user")
    | _int_columns("batch_no"),
    key="run_id",
)
REJECT_LOG = Table(
    "log",
    "reject_log",
    _bigint_columns("reject_id", "run_id")
    | _string_columns("source_table", "record_text", "reason")
    | _timestamp_columns("rejected_at")
    | _bigint_columns("row_id"),
    key="reject_id",
)

CLEAN_TABLES = (
    CLEAN_STATUSES,
    CLEAN_WAREHOUSES,
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    CLEAN_STORES,
    CLEAN_CARRIERS,
    CLEAN_SALES,
    CLEAN_DELIVERIES,
)
STAR_TABLES = (
    DIM_DATE,
    DIM_STATUS,
    DIM_WAREHOUSE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_CARRIER,
    FACT_SALES,
    FACT_DELIVERIES,
)
LOG_TABLES = (RUN_LOG, REJECT_LOG)
ALL_TABLES = (*STAGING_TABLES.values(), *CLEAN_TABLES, *STAR_TABLES, *LOG_TABLES)

# Clean-layer key and rule violations for each batch. Created by the first cleansing run.
VIOLATIONS = Table(
    "quality",
    "violations",
    {"run_id": "bigint", "feed_name": "string", "batch_no": "int"}
    | _string_columns("rule_name", "column_name", "code")
    | _bigint_columns("row_count"),
)
