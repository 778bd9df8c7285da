"""Summary tables that are updated incrementally, without rereading earlier batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_key
from tillstar.functions.money import (
    MONEY,
    MONEY_TOTAL,
    sales_rollup_aggs,
    sales_total_aggs,
)
from tillstar.operators.grouping import union_all
from tillstar.operators.series import build_scd2_history
from tillstar.reports.estimates import build_buyer_sketches
from tillstar.sources.scratch import materialize_with_metrics, scratch_scope
from tillstar.sources.warehouse import Table, Warehouse

SALES_TOTALS = {
    "lines": "bigint",
    "units": "bigint",
    "net": MONEY_TOTAL,
    "vat": MONEY_TOTAL,
}

MONTHLY_PRODUCT_SALES = Table(
    "summary",
    "monthly_product_sales",
    {"product_code": "string", **SALES_TOTALS, "last_batch": "int", "month_key": "int"},
    partition="month_key",
)
MONTHLY_BUYERS = Table(
    "summary",
    "monthly_buyers",
    {"month_key": "int", "lines": "bigint", "buyers": "binary"},
)

# SCD Type 2 tables keep the history that upserts overwrite. The first column is the natural key.
_VERSION_COLUMNS = {"version_no": "int"}
_VALIDITY_COLUMNS = {"from_batch": "int", "to_batch": "int"}
PRICE_HISTORY = Table(
    "summary",
    "price_history",
    {
        "product_code": "string",
        **_VERSION_COLUMNS,
        "cost_price": MONEY,
        "list_price": MONEY,
        **_VALIDITY_COLUMNS,
    },
)
ADDRESS_HISTORY = Table(
    "summary",
    "address_history",
    {"customer_code": "string", **_VERSION_COLUMNS}
    | dict.fromkeys(["address", "locality", "province", "postal_code"], "string")
    | _VALIDITY_COLUMNS,
)


def merge_monthly_sales(
    warehouse: Warehouse, sales_df: DataFrame, batch_no: int
) -> bool:
    """Merge a batch of clean sales into the monthly product summary, rewriting only its months.

    Return False without making changes if the batch was already applied.
    """
    table = MONTHLY_PRODUCT_SALES
    group_keys = ["month_key", "product_code"]
    draft = warehouse.draft()
    draft.create_if_absent(table)
    applied_batches = draft.mark(table, "batches") or []
    if batch_no in applied_batches:
        return False
    with scratch_scope():
        batch_totals_df, metrics = materialize_with_metrics(
            sales_df.withColumn("month_key", month_key("sale_date"))
            .groupBy(*group_keys)
            .agg(*sales_total_aggs(), F.lit(batch_no).alias("last_batch")),
            months=F.collect_set("month_key"),
        )
        merged_df = (
            batch_totals_df.unionByName(draft.read(table, metrics["months"]))
            .groupBy(*group_keys)
            .agg(*sales_rollup_aggs(), F.max("last_batch").alias("last_batch"))
        )
        draft.replace_partitions(table, metrics["months"], merged_df)
    draft.set_mark(table, "batches", [*applied_batches, batch_no])
    draft.publish()
    return True


def merge_monthly_buyers(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Merge clean sales into the monthly buyer HLL sketches, skipping batches already applied."""
    with scratch_scope(), warehouse.change() as draft:
        draft.create_if_absent(MONTHLY_BUYERS)
        applied_batches = draft.mark(MONTHLY_BUYERS, "batches") or []
        new_sketches_df, metrics = materialize_with_metrics(
            build_buyer_sketches(
                sales_df.where(~F.col("batch_no").isin(applied_batches)), "batch_no"
            ),
            batches=F.collect_set("batch_no"),
        )
        merged_df = (
            new_sketches_df.drop("batch_no")
            .unionByName(draft.read(MONTHLY_BUYERS))
            .groupBy("month_key")
            .agg(
                F.sum("lines").alias("lines"), F.hll_union_agg("buyers").alias("buyers")
            )
        )
        draft.replace(MONTHLY_BUYERS, merged_df)
        draft.set_mark(
            MONTHLY_BUYERS, "batches", sorted([*applied_batches, *metrics["batches"]])
        )


def extend_history(
    warehouse: Warehouse, history_table: Table, clean_df: DataFrame
) -> None:
    """Merge clean rows from new batches into ``PRICE_HISTORY`` or ``ADDRESS_HISTORY``.

    Each existing version is treated as its original source row, so earlier batches aren't reread.
    """
    natural_key, *attributes = (
        name
        for name in history_table.columns
        if name not in _VERSION_COLUMNS | _VALIDITY_COLUMNS
    )
    with warehouse.change() as draft:
        draft.create_if_absent(history_table)
        versions_df = draft.read(history_table).withColumnRenamed(
            "from_batch", "batch_no"
        )
        draft.replace(
            history_table,
            build_scd2_history(
                union_all([clean_df, versions_df]), natural_key, attributes
            ),
        )
