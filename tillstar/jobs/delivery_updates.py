"""Incrementally merge status and delivery date updates into the deliveries fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.jobs.loading import (
    DELIVERY_CODE_LOCATOR,
    link_to_stored_sales,
    store_deliveries,
    read_stored_deliveries,
)
from tillstar.jobs.runs import StepCounts, Run, record_run
from tillstar.operators.grouping import last_per_key, union_all
from tillstar.operators.joins import any_differs
from tillstar.plans import facts
from tillstar.plans.cleansers import DELIVERY
from tillstar.plans.dimensions import STATUS
from tillstar.session import run_concurrently
from tillstar.sources.feeds import FEED_ORDER
from tillstar.sources.scratch import MAX_BROADCAST_BYTES, materialize_with_metrics
from tillstar.sources.tables import FACT_DELIVERIES
from tillstar.sources.warehouse import Warehouse

MERGE_PROCESS = "merge_deliveries"

_TRACKED_COLUMNS = ("status_id", "delivery_date_key")
_TRACKED_BYTES = 12


def merge_deliveries(
    warehouse: Warehouse, raw_df: DataFrame, batch_no: int | None = None
) -> Run:
    """Upsert a batch of raw delivery reports into the fact table in a single run.

    A report is accepted if it is valid, has a ship date within the calendar and references an
    existing sale; all others are logged as rejects. The last accepted report for each delivery code
    is inserted if the code is new. Otherwise it overwrites only the status and delivery date, even
    with the unknown member or null. ``updated_at`` and ``updated_run_id`` change only if one of
    those two values differs. Keys never change, so the merge is idempotent. Only month partitions
    containing changed deliveries are rewritten.
    """
    with record_run(warehouse, MERGE_PROCESS, batch_no) as run:
        linked_df = link_to_stored_sales(run.draft, DELIVERY.clean(raw_df))
        rejects_df = facts.delivery_rejects(linked_df.where(~facts.is_loadable()))
        tasks = {
            "changes": partial(
                _upsert_deliveries, run, linked_df.where(facts.is_loadable())
            ),
            "rejects": partial(
                run.log_rejects, union_all([DELIVERY.rejects(raw_df), rejects_df])
            ),
        }
        results = run_concurrently(warehouse.spark, tasks)
        counts = StepCounts(**results["changes"], rejected=results["rejects"]["rows"])
        run.steps[FACT_DELIVERIES.name] = counts
    return run


def _upsert_deliveries(run: Run, reports: DataFrame) -> dict[str, int]:
    draft = run.draft
    existing_df = read_stored_deliveries(draft, reports).select(
        "delivery_code", F.struct("month_key", *_TRACKED_COLUMNS).alias("old")
    )
    latest_df = last_per_key(reports, ["delivery_code"], FEED_ORDER).drop(*FEED_ORDER)
    is_changed = F.isnotnull("old") & any_differs(_TRACKED_COLUMNS, "old.")
    joined_df, metrics = materialize_with_metrics(
        facts.lookup_dimension_key(latest_df, STATUS, draft).join(
            existing_df, "delivery_code", "left"
        ),
        updated=F.count_if(is_changed),
        months=F.collect_set(F.when(is_changed, F.col("old.month_key"))),
        size=F.sum(
            F.when(is_changed, F.octet_length("delivery_code") + _TRACKED_BYTES)
        ),
    )
    if metrics["updated"]:
        _rewrite_changed_partitions(
            run, joined_df.where(is_changed), metrics["months"], metrics["size"]
        )
    inserted = store_deliveries(
        run, joined_df.where("old IS NULL").drop("old", STATUS.key)
    )
    DELIVERY_CODE_LOCATOR.update(draft)
    return {"inserted": inserted, "updated": metrics["updated"]}


def _rewrite_changed_partitions(
    run: Run, changes: DataFrame, months: list[int], size: int
) -> None:
    """Apply ``changes`` to the given month partitions.

    If ``size`` is within the broadcast threshold, broadcast them to avoid shuffling existing rows.
    """
    updates_df = changes.select(
        "delivery_code", F.struct(*_TRACKED_COLUMNS).alias("new")
    )
    new_values = {column: F.col(f"new.{column}") for column in _TRACKED_COLUMNS}
    new_values |= {"updated_at": run.now, "updated_run_id": F.lit(run.run_id)}
    write_partitions = run.draft.replace_partitions
    if size <= MAX_BROADCAST_BYTES:
        updates_df = F.broadcast(updates_df)
        write_partitions = run.draft.rewrite_partitions
    joined_df = run.draft.read(FACT_DELIVERIES, months).join(
        updates_df, "delivery_code", "left"
    )
    merged_df = joined_df.withColumns(
        {name: F.nvl2("new", value, name) for name, value in new_values.items()}
    )
    write_partitions(FACT_DELIVERIES, months, merged_df)
