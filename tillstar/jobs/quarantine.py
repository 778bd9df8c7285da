"""Quarantine sales with late-arriving products, customers or stores instead of rejecting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key_to_month_key
from tillstar.jobs.loading import (
    CleanRowsProvider,
    append_sales,
    check_star,
    make_clean_rows_provider,
    load_dimensions,
    assign_sale_ids,
)
from tillstar.jobs.runs import Run, record_run
from tillstar.operators.calendar import lookup_date_roles
from tillstar.operators.cleansing import Rule, first_failure_reason
from tillstar.operators.grouping import union_all
from tillstar.operators.joins import lookup
from tillstar.plans.cleansers import SALE
from tillstar.plans.dimensions import (
    CUSTOMER,
    INSERTED,
    PRODUCT,
    SALE_DIMENSIONS,
    STORE,
    Dimension,
    upsert_action,
)
from tillstar.plans.facts import is_resolved, sales_rejects
from tillstar.sources import tables
from tillstar.sources.feeds import SALES, Feeds
from tillstar.sources.warehouse import Draft, Table, Warehouse

# Every sale ever quarantined. Rows with a null ``loaded_batch`` are still pending.
QUARANTINE = Table(
    "quality",
    "quarantine",
    tables.SALE_SCHEMA | {"first_missing": "string", "loaded_batch": "int"},
)

# In order of precedence for ``first_missing``.
_PARENT_DIMENSIONS = (PRODUCT.name, CUSTOMER.name, STORE.name)
_MIN_BATCH_SENTINEL = -(2**31)


def load_sales_with_quarantine(warehouse: Warehouse, feeds: Feeds) -> Run:
    """Load one or more batches of sales and retry the pending quarantined sales.

    Batches are treated as arriving in order, each with its dimensions first. A sale is loaded
    exactly once, with the batch that supplies its last missing dimension member, even if replayed.
    """
    get_clean_rows = make_clean_rows_provider(feeds)
    with record_run(warehouse, tables.LOADING_PROCESS) as run:
        draft = run.draft
        draft.create_if_absent(QUARANTINE)
        load_dimensions(run, get_clean_rows, SALE_DIMENSIONS)

        quarantine_df = draft.read(QUARANTINE)
        pending_df = union_all(
            [quarantine_df.where("loaded_batch IS NULL"), _get_new_sales(draft, feeds)]
        )
        sales_df = assign_sale_ids(
            draft, _resolve_parent_keys(run, pending_df, get_clean_rows)
        )
        # A later batch cannot fix a date outside the calendar, so reject those sales instead.
        rejects_df = sales_rejects(sales_df.where("date_key IS NULL"))
        run.steps[tables.FACT_SALES.name] = append_sales(run, sales_df, rejects_df)

        delayed_df = sales_df.where(
            "first_missing IS NOT NULL AND date_key IS NOT NULL"
        )
        draft.replace(
            QUARANTINE,
            union_all([quarantine_df.where("loaded_batch IS NOT NULL"), delayed_df]),
        )
        check_star(draft)
    return run


def _get_new_sales(draft: Draft, feeds: Feeds) -> DataFrame:
    """Return clean sales whose position isn't loaded or quarantined. Older files aren't read."""
    min_position = feeds[SALES].selectExpr("min(source_seq)").scalar()
    existing_df = union_all(
        draft.read(t).select("source_seq") for t in (QUARANTINE, tables.FACT_SALES)
    )
    recent_df = existing_df.where(F.col("source_seq") >= min_position)
    return (
        SALE.clean(feeds[SALES]).join(recent_df, "source_seq", "left_anti").drop("net")
    )


def _resolve_parent_keys(
    run: Run, sales_df: DataFrame, get_clean_rows: CleanRowsProvider
) -> DataFrame:
    """Add the dimension keys, ``first_missing`` dimension and ``loaded_batch`` to each sale."""
    sales_df = lookup_date_roles(
        sales_df, run.draft.read(tables.DIM_DATE), {"sale_date": "date_key"}
    )
    for dimension in SALE_DIMENSIONS:
        sales_df = lookup(
            sales_df,
            _get_member_first_batches(run, dimension, get_clean_rows),
            dimension.code,
        )
    on_time_rules = [
        Rule(F.expr(f"{parent} <= batch_no"), parent) for parent in _PARENT_DIMENSIONS
    ]
    return sales_df.withColumns(
        {
            "first_missing": F.coalesce(
                "first_missing", first_failure_reason(on_time_rules)
            ),
            "loaded_batch": F.when(
                is_resolved(), F.greatest("batch_no", *_PARENT_DIMENSIONS)
            ),
            "month_key": date_key_to_month_key("date_key"),
        }
    ).drop(*_PARENT_DIMENSIONS)


def _get_member_first_batches(
    run: Run, dimension: Dimension, get_clean_rows: CleanRowsProvider
) -> DataFrame:
    """Return each member's code, surrogate key and arrival batch (aliased to the dimension name)."""
    natural_key = dimension.code
    first_batches_df = (
        get_clean_rows(dimension.cleanser)
        .groupBy(natural_key)
        .agg(F.expr("min(batch_no) AS first_batch"))
    )
    is_new = upsert_action(run.run_id) == INSERTED
    arrival_batch = F.when(is_new, F.col("first_batch")).otherwise(_MIN_BATCH_SENTINEL)
    members_df = run.draft.read(dimension.table).join(
        first_batches_df, natural_key, "left"
    )
    return members_df.select(
        natural_key, dimension.key, arrival_batch.alias(dimension.name)
    )
