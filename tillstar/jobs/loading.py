"""Load the clean layer into the star schema. Steps write to a run's draft and record row counts."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key_to_month_key
from tillstar.jobs.runs import StepCounts, Run, record_run
from tillstar.jobs.staging import advance_high_water_marks
from tillstar.operators.bitmaps import (
    build_bitmaps,
    join_bitmaps,
    flag_possible_duplicates,
    build_duplicate_filter,
)
from tillstar.operators.calendar import FIRST_DAY, LAST_DAY, missing_days
from tillstar.operators.checks import raise_on_violations
from tillstar.operators.grouping import union_all
from tillstar.operators.joins import (
    hint_hash_join_if_fits,
    lookup,
    filter_by_batch_keys,
)
from tillstar.operators.layout import (
    MONTH_GROUP,
    partition_by_month_group,
    group_sizes,
    with_month_group,
)
from tillstar.operators.ordering import assign_keys
from tillstar.plans import dimensions, facts
from tillstar.plans.cleansers import CLEANSERS, DELIVERY, SALE, Cleanser
from tillstar.plans.constraints import star_violations
from tillstar.plans.dimensions import DIMENSIONS, Dimension
from tillstar.session import run_concurrently
from tillstar.sources.feeds import Feeds
from tillstar.sources.locator import PartitionIndex
from tillstar.sources.scratch import (
    MAX_BROADCAST_BYTES,
    materialize,
    materialize_with_metrics,
)
from tillstar.sources.tables import (
    DIM_DATE,
    FACT_DELIVERIES,
    FACT_SALES,
    LOADING_PROCESS,
)
from tillstar.sources.warehouse import Draft, Table, Warehouse

logger = logging.getLogger(__name__)

CleanRowsProvider = Callable[[Cleanser], DataFrame]

DEFAULT_CALENDAR = (FIRST_DAY, LAST_DAY)
SALES_POSITION_LOCATOR = PartitionIndex(FACT_SALES, "source_seq")
DELIVERY_CODE_LOCATOR = PartitionIndex(FACT_DELIVERIES, "delivery_code")

_MAX_BROADCAST_ROWS = 2**19
# Above this many sales, an extra scan of the delivery codes is cheaper than the shuffle it avoids.
_LARGE_STAR_SALES = 2**19
_BITMAP_BYTES = 16
_DATE_KEY_BY_FACT = {FACT_SALES: "date_key", FACT_DELIVERIES: "ship_date_key"}


class AffectedDates(NamedTuple):
    """The ``date_key`` values in a batch of sales and their month partitions."""

    dates: DataFrame
    months: list[int]


def make_clean_rows_provider(feeds: Feeds) -> CleanRowsProvider:
    """Return a provider that cleanses raw feeds on the fly, bypassing the clean tables."""
    return lambda cleanser: cleanser.clean(feeds[cleanser.feed])


def load_warehouse(
    warehouse: Warehouse,
    get_clean_rows: CleanRowsProvider | None = None,
    *,
    reprocess: bool = False,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
    link: facts.SaleJoinKey = "source_seq",
    batch_no: int | None = None,
    on_step: Callable[[str], None] | None = None,
) -> Run:
    """Load the star schema in one run, from ``get_clean_rows`` or by default the clean tables.

    Loads the calendar and dimensions first, then sales, then deliveries. The result is validated
    and published atomically, so a run that fails at any point is safe to retry.

    Missing dates in the inclusive ``calendar`` range are added to the date dimension. Rerunning
    with a wider range loads the rows previously rejected for out-of-range dates.
    With ``reprocess``, the batch replaces the existing sales on its dates and all deliveries.
    ``on_step`` is called after each step and may raise to abort the run.
    """
    notify_step = on_step or partial(logger.info, "Loaded %s")
    with record_run(warehouse, LOADING_PROCESS, batch_no) as run:
        get_clean_rows = get_clean_rows or _make_clean_table_reader(run.draft)
        load_dimensions(run, get_clean_rows, calendar=calendar)
        notify_step("dimensions")
        load_sales(
            run,
            get_clean_rows(SALE),
            reprocess=reprocess,
            in_source_order=link == "sale_id",
        )
        notify_step("sales")
        load_deliveries(run, get_clean_rows(DELIVERY), reprocess=reprocess, link=link)
        notify_step("deliveries")
        indexes = (SALES_POSITION_LOCATOR, DELIVERY_CODE_LOCATOR)
        index_updates = {index: partial(index.update, run.draft) for index in indexes}
        run_concurrently(
            warehouse.spark, {"check": partial(check_star, run.draft), **index_updates}
        )
        run.processed = row_count(run.draft, FACT_SALES) + row_count(
            run.draft, FACT_DELIVERIES
        )
    return run


def extend_calendar(draft: Draft, start: date = FIRST_DAY, end: date = LAST_DAY) -> int:
    """Append the range's missing dates to the date dimension and return the number added."""
    return draft.append(DIM_DATE, missing_days(draft.read(DIM_DATE), start, end))[
        "rows"
    ]


def load_dimensions(
    run: Run,
    get_clean_rows: CleanRowsProvider,
    target_dimensions: Iterable[Dimension] = DIMENSIONS,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> None:
    """Extend the calendar and upsert the dimensions concurrently."""

    def load_dimension(dimension: Dimension) -> None:
        upsert_dimension(run, dimension, get_clean_rows(dimension.cleanser))

    tasks = {
        dimension: partial(load_dimension, dimension) for dimension in target_dimensions
    }
    add_days = partial(extend_calendar, run.draft, *calendar)
    results = run_concurrently(run.draft.spark, {**tasks, "days": add_days})
    run.steps[DIM_DATE.name] = StepCounts(inserted=results["days"])


def upsert_dimension(
    run: Run, dimension: Dimension, clean_df: DataFrame, *, newer_only: bool = False
) -> None:
    """Upsert clean rows into a dimension table. See ``plans.dimensions.upsert`` for the rules.

    Members absent from the batch are unchanged. If the dimension has multiple partitions, only
    those that may contain the batch's natural keys are read, and only those with matched or new
    members are rewritten.
    """
    draft = run.draft
    table = dimension.table
    natural_key = dimension.code
    index = PartitionIndex(table, natural_key)
    affected_partitions = draft.partitions(table)
    is_multi_partition = len(affected_partitions) > 1
    stored = (
        index.read(draft, clean_df.select(natural_key))
        if is_multi_partition
        else draft.read(table)
    )
    upserted_df = dimensions.upsert(
        dimension,
        stored,
        clean_df,
        run_id=run.run_id,
        now=run.now,
        last_key=max(draft.last_key(table), 0),
        newer_only=newer_only,
    )
    if is_multi_partition:
        (affected_partitions,) = upserted_df.agg(F.collect_set(table.partition)).first()
        stored = draft.read(table, affected_partitions)
    if table.partition:
        rows = _merge_members_by_key_range(draft, table, stored, upserted_df)
        write = partial(draft.rewrite_partitions, table, affected_partitions)
    else:
        rows = stored.join(upserted_df, natural_key, "left_anti").unionByName(
            upserted_df
        )
        write = partial(draft.replace, table)
    if dimension.number and draft.is_empty(table):
        rows = rows.unionByName(
            dimensions.unknown_member(draft.spark, dimension, run.now)
        )
    action = dimensions.upsert_action(run.run_id)
    metrics = write(
        rows,
        inserted=F.count_if(action == dimensions.INSERTED),
        updated=F.count_if(action == dimensions.UPDATED),
    )
    index.update(draft)
    run.steps[table.name] = StepCounts(
        inserted=metrics["inserted"], updated=metrics["updated"]
    )


def load_sales(
    run: Run,
    sales: DataFrame,
    *,
    reprocess: bool = False,
    in_source_order: bool = False,
) -> None:
    """Append clean sales whose foreign keys all resolve, and log the rest as rejects.

    Duplicates of existing sales are skipped, but the batch itself is not deduplicated. With
    ``reprocess``, existing sales on the batch's dates are deleted first, so nothing is skipped;
    deliveries must then be reprocessed too. Only the affected month partitions are read.
    """
    draft, deleted_count = run.draft, 0
    rows = facts.sale_facts(sales, draft)
    if not draft.is_empty(FACT_SALES):
        rows, affected = materialize_with_affected_dates(rows)
        if reprocess:
            deleted_count = delete_sales(draft, affected)
        else:
            stored = read_affected_sales(draft, affected).select(
                *facts.SALE_NATURAL_KEY
            )
            stored = _hint_merge_join_if_large(stored, row_count(draft, FACT_SALES))
            rows = lookup(rows, stored, facts.SALE_NATURAL_KEY, "left_anti")
    keyed_df = assign_sale_ids(draft, rows, in_source_order)
    unresolved_df = keyed_df.where(F.isnull(MONTH_GROUP))
    counts = append_sales(run, keyed_df, facts.sales_rejects(unresolved_df))
    run.steps[FACT_SALES.name] = replace(counts, deleted=deleted_count)


def materialize_with_affected_dates(
    resolved_df: DataFrame,
) -> tuple[DataFrame, AffectedDates]:
    """Materialize resolved sales and collect the affected month partitions in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        resolved_df, months=F.collect_set("month_key")
    )
    return materialized_df, AffectedDates(
        facts.batch_dates(materialized_df), metrics["months"]
    )


def read_affected_sales(draft: Draft, affected: AffectedDates) -> DataFrame:
    """Read the existing sales on the affected dates."""
    return facts.rows_in_batch_dates(
        draft.read(FACT_SALES, affected.months), affected.dates
    )


def delete_sales(draft: Draft, affected: AffectedDates) -> int:
    """Delete sales on the affected dates by rewriting their partitions. Return the number deleted."""
    stored = draft.read(FACT_SALES, affected.months)
    total_count = row_count(draft, FACT_SALES)
    retained_df = facts.rows_in_batch_dates(stored, affected.dates, inside=False)
    rewrite = partial(
        draft.rewrite_partitions, FACT_SALES, affected.months, retained_df
    )
    results = run_concurrently(draft.spark, {"before": stored.count, "after": rewrite})
    deleted_count = results["before"] - results["after"]["rows"]
    draft.set_mark(FACT_SALES, "row_count", total_count - deleted_count)
    return deleted_count


def assign_sale_ids(
    draft: Draft, rows: DataFrame, in_source_order: bool = False
) -> DataFrame:
    """Assign the next sale IDs to resolved rows. Keep unresolved rows so lookups run only once."""
    order_by = ["source_seq"] if in_source_order else []
    return _assign_fact_keys(
        rows,
        FACT_SALES,
        draft.last_key(FACT_SALES),
        facts.is_resolved(),
        order_by=order_by,
    )


def append_sales(run: Run, keyed_df: DataFrame, rejects: DataFrame) -> StepCounts:
    """Append the rows given an ID by ``assign_sale_ids`` and log the rejects concurrently."""

    def append() -> int:
        rows = partition_by_month_group(keyed_df, group_sizes(keyed_df))
        return _append_facts(run.draft, FACT_SALES, run.stamp(rows, "loaded_at"))

    tasks = {"inserted": append, "rejected": partial(run.log_rejects, rejects)}
    results = run_concurrently(run.draft.spark, tasks)
    return StepCounts(
        inserted=results["inserted"], rejected=results["rejected"]["rows"]
    )


def load_deliveries(
    run: Run,
    deliveries: DataFrame,
    *,
    reprocess: bool = False,
    link: facts.SaleJoinKey = "source_seq",
) -> None:
    """Append one row per new delivery code, and log rows with no matching sale or date as rejects.

    Existing deliveries are never updated. With ``reprocess``, they are all deleted first.
    Otherwise, reads of both fact tables are pruned to the month partitions that may contain a
    referenced sale or an incoming delivery code.
    """
    draft = run.draft
    deleted_count = row_count(draft, FACT_DELIVERIES) if reprocess else 0
    if reprocess:
        draft.replace(FACT_DELIVERIES, draft.read(FACT_DELIVERIES, partitions=[]))
        draft.set_mark(FACT_DELIVERIES, "row_count", 0)
    if row_count(draft, FACT_SALES) > _LARGE_STAR_SALES:
        linked_df, write_deliveries = _link_with_duplicate_split(
            run, deliveries, link, reprocess
        )
    else:
        linked_df = link_to_stored_sales(
            draft, deliveries, link, whole_history=reprocess
        )
        write_deliveries = partial(_store_first_reports, run, linked_df)

    def log_rejects() -> int:
        return run.log_rejects(facts.delivery_rejects(linked_df))["rows"]

    counts = run_concurrently(
        draft.spark, {"inserted": write_deliveries, "rejected": log_rejects}
    )
    run.steps[FACT_DELIVERIES.name] = StepCounts(**counts, deleted=deleted_count)


def read_stored_deliveries(draft: Draft, reports: DataFrame) -> DataFrame:
    """Read a superset of the existing deliveries whose codes appear in ``reports``.

    Large batches get partition pruning only, as filtering by code would shuffle both sides again.
    """
    if draft.is_empty(FACT_DELIVERIES):
        return draft.read(FACT_DELIVERIES)
    candidates_df = DELIVERY_CODE_LOCATOR.read(draft, reports.select("delivery_code"))
    if reports.count() > _MAX_BROADCAST_ROWS:
        return _hint_merge_join_if_large(
            candidates_df, row_count(draft, FACT_DELIVERIES)
        )
    return filter_by_batch_keys(candidates_df, reports, "delivery_code")


def link_to_stored_sales(
    draft: Draft,
    deliveries: DataFrame,
    link: facts.SaleJoinKey = "source_seq",
    *,
    whole_history: bool = False,
) -> DataFrame:
    """Join clean deliveries to their date keys and stored sales, and materialize the result.

    The sales partition index is updated concurrently so later batches can prune the latest sales.
    ``whole_history`` skips the index lookup, since a full history references every month.
    """
    linked_df = _link(draft, deliveries, link, whole_history)
    return _run_with_locator_refresh(draft, link, partial(materialize, linked_df))


def store_deliveries(run: Run, reports: DataFrame) -> int:
    """Append one delivery per linked report with the next surrogate keys. Return the row count."""
    last_key = run.draft.last_key(FACT_DELIVERIES)
    keyed_df = _assign_fact_keys(reports, FACT_DELIVERIES, last_key, F.lit(True))
    return _append_deliveries(
        run, partition_by_month_group(keyed_df, group_sizes(keyed_df))
    )


def row_count(draft: Draft, fact_table: Table) -> int:
    """Return a fact table's row count as tracked across loads, falling back to a full count."""
    if (tracked_count := draft.mark(fact_table, "row_count")) is not None:
        return tracked_count
    return 0 if draft.is_empty(fact_table) else draft.read(fact_table).count()


def check_star(draft: Draft) -> None:
    """Raise ``ConstraintViolation`` if the draft fails a key, foreign key or measure range check."""
    sales, deliveries = (
        draft.read_written(table) for table in (FACT_SALES, FACT_DELIVERIES)
    )
    positions_df = sales.select("source_seq").union(deliveries.select("source_seq"))
    candidate_sales_df = SALES_POSITION_LOCATOR.read(draft, positions_df)
    raise_on_violations(star_violations(draft, sales, deliveries, candidate_sales_df))


def _merge_members_by_key_range(
    draft: Draft, table: Table, stored: DataFrame, upserted_df: DataFrame
) -> DataFrame:
    """Merge upserted and unchanged members so that each task covers only a few key ranges.

    Existing members are already clustered by key range, as are new ones, whose keys are
    consecutive. Neither is shuffled as long as the dimension's dense keys can be broadcast as
    bitmaps.
    """
    is_new = F.col("last_action") == dimensions.INSERTED
    new_df = upserted_df.where(is_new)
    matched_df = upserted_df.where(~is_new)
    if draft.is_empty(table):
        return new_df
    if draft.last_key(table) // 64 * _BITMAP_BYTES < MAX_BROADCAST_BYTES:
        unchanged_df = join_bitmaps(
            stored, build_bitmaps(matched_df, table.key), table.key, "left_anti"
        )
    else:
        unchanged_df = stored.join(matched_df, table.key, "left_anti").hint(
            "rebalance", table.partition
        )
    return union_all(
        [unchanged_df, new_df, matched_df.hint("rebalance", table.partition)]
    )


def _link(
    draft: Draft, deliveries: DataFrame, link: facts.SaleJoinKey, whole_history: bool
) -> DataFrame:
    index = PartitionIndex(FACT_SALES, link)
    sale_refs_df = deliveries.select("sale_ref")
    sales = draft.read(FACT_SALES) if whole_history else index.read(draft, sale_refs_df)
    if not whole_history and not draft.is_empty(FACT_DELIVERIES):
        sales = _prune_unreferenced_sales(sales, sale_refs_df, link)
    sales = hint_hash_join_if_fits(
        sales.selectExpr(*facts.INHERITED_SALE_COLUMNS), row_count(draft, FACT_SALES)
    )
    return facts.link_deliveries(deliveries, sales, draft.read(DIM_DATE), link)


def _run_with_locator_refresh(
    draft: Draft, link: facts.SaleJoinKey, job: Callable[[], DataFrame]
) -> DataFrame:
    tasks = {
        "job": job,
        "locator": partial(PartitionIndex(FACT_SALES, link).update, draft),
    }
    return run_concurrently(draft.spark, tasks)["job"]


def _store_first_reports(run: Run, linked_df: DataFrame) -> int:
    return store_deliveries(
        run,
        _first_reports_for_new_codes(
            linked_df, read_stored_deliveries(run.draft, linked_df)
        ),
    )


def _first_reports_for_new_codes(
    linked_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    return facts.first_reports(linked_df).join(existing_df, DELIVERY.code, "left_anti")


def _link_with_duplicate_split(
    run: Run, deliveries: DataFrame, link: facts.SaleJoinKey, whole_history: bool
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the linked reports and a callable that writes the first report for each new code.

    A scan of the delivery codes flags possible duplicates, within the batch or against existing
    rows. Only those are shuffled by code for deduplication. The rest are assigned keys in the same
    pass as the join to sales.
    """
    draft, natural_key = run.draft, DELIVERY.code
    existing_df, metrics = draft.read(FACT_DELIVERIES).select(natural_key), {"rows": 0}
    if not draft.is_empty(FACT_DELIVERIES):
        deliveries, metrics = materialize_with_metrics(
            deliveries.select(*facts.DELIVERY_REPORT_COLUMNS)
        )
        codes_df = deliveries.select(natural_key)
        distinct_codes_df = _hint_merge_join_if_large(
            codes_df.distinct(), metrics["rows"]
        )
        candidates_df = DELIVERY_CODE_LOCATOR.read(draft, codes_df).select(natural_key)
        existing_df, metrics = materialize_with_metrics(
            candidates_df.join(distinct_codes_df, natural_key, "left_semi")
        )
    duplicate_filter = build_duplicate_filter(
        deliveries.select(natural_key).union(existing_df), natural_key
    )
    linked_df = _link(draft, deliveries, link, whole_history)
    flagged_df = flag_possible_duplicates(
        linked_df, duplicate_filter, natural_key, "rivalled"
    )
    last_key = draft.last_key(FACT_DELIVERIES)
    is_loadable_unique = facts.is_loadable() & ~F.col("rivalled")
    assign_delivery_keys = partial(
        _assign_fact_keys, flagged_df, FACT_DELIVERIES, last_key, is_loadable_unique
    )
    keyed_df = _run_with_locator_refresh(draft, link, assign_delivery_keys)

    def write_deliveries() -> int:
        sizes = group_sizes(keyed_df)
        unkeyed_df = keyed_df.where(F.isnull(MONTH_GROUP)).drop(
            FACT_DELIVERIES.key, MONTH_GROUP
        )
        deduped_df = _first_reports_for_new_codes(
            unkeyed_df.drop("rivalled"),
            _hint_merge_join_if_large(existing_df, metrics["rows"]),
        )
        deduped_df = _assign_fact_keys(
            deduped_df, FACT_DELIVERIES, last_key + sizes.total(), F.lit(True)
        )
        rows = partition_by_month_group(
            union_all([keyed_df, deduped_df]), sizes + group_sizes(deduped_df)
        )
        return _append_deliveries(run, rows)

    return keyed_df, write_deliveries


def _prune_unreferenced_sales(
    sales: DataFrame, sale_refs_df: DataFrame, link: facts.SaleJoinKey
) -> DataFrame:
    """Filter out sales that match no ``sale_ref``, if this can be done before the shuffle.

    An incremental batch references few sales, spread over many months. The references are
    broadcast as bitmaps of 64 consecutive keys. If these exceed the broadcast limit, the sales are
    returned unfiltered.
    """
    bitmaps_df, metrics = materialize_with_metrics(
        build_bitmaps(sale_refs_df, "sale_ref")
    )
    if metrics["rows"] * _BITMAP_BYTES > MAX_BROADCAST_BYTES:
        return sales
    return join_bitmaps(sales, bitmaps_df, link, "left_semi")


def _hint_merge_join_if_large(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Hint a sort-merge join so a large input isn't broadcast just because it compresses well."""
    return rows.hint("merge") if max_row_count > _MAX_BROADCAST_ROWS else rows


def _assign_fact_keys(
    rows: DataFrame,
    fact_table: Table,
    after: int,
    where: Column,
    order_by: Sequence[str] = (),
) -> DataFrame:
    grouped_df = with_month_group(
        rows, date_key_to_month_key(_DATE_KEY_BY_FACT[fact_table]), where
    )
    return assign_keys(
        grouped_df,
        fact_table.key,
        after,
        where=where,
        order_by=order_by,
        stored_by=MONTH_GROUP,
    )


def _append_deliveries(run: Run, keyed_df: DataFrame) -> int:
    rows = run.stamp(facts.delivery_facts(keyed_df, run.draft), "loaded_at")
    output_df = rows.withColumns({"updated_at": run.now, "updated_run_id": F.lit(None)})
    return _append_facts(run.draft, FACT_DELIVERIES, output_df)


def _append_facts(draft: Draft, fact_table: Table, rows: DataFrame) -> int:
    previous_count = row_count(draft, fact_table)
    metrics = draft.append_in_place(fact_table, rows, last_position=F.max("source_seq"))
    draft.set_mark(fact_table, "row_count", previous_count + metrics["rows"])
    # Sales that bypass staging must advance the high-water mark too, so positions aren't reused.
    advance_high_water_marks(draft, last_position=metrics["last_position"])
    return metrics["rows"]


def _make_clean_table_reader(draft: Draft) -> CleanRowsProvider:
    clean_dfs = {cleanser: draft.read(cleanser.table) for cleanser in CLEANSERS}
    if draft.is_empty(SALE.table) and draft.is_empty(DELIVERY.table):
        logger.warning("There are no clean sales or deliveries; has cleansing run?")
    return lambda cleanser: clean_dfs[cleanser]
