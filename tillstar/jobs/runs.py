"""Run and reject logging shared by all cleansing and loading jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleansing import add_defaults
from tillstar.sources.scratch import compact_scratch, scratch_scope
from tillstar.sources.tables import COMPLETED, FAILED, REJECT_LOG, RUN_LOG, RUNNING
from tillstar.sources.warehouse import Draft, Warehouse

logger = logging.getLogger(__name__)

# Each run adds a file to the run log, which is compacted when it reaches this many files.
MAX_RUN_FILES = 32


@dataclass(frozen=True)
class StepCounts:
    """Row counts for one step of a run."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    rejected: int = 0


@dataclass
class Run:
    """A run's ID, its unpublished changes, and the ``StepCounts`` of its ``steps`` by table.

    ``processed`` is logged as ``rows_processed``. It defaults to inserted plus updated rows.
    """

    run_id: int
    started_at: datetime
    draft: Draft
    steps: dict[str, StepCounts] = field(default_factory=dict)
    processed: int | None = None

    def __post_init__(self) -> None:
        if self.run_id is None:
            raise ValueError(
                "Nothing is cleansed or loaded without a run id; use record_run"
            )

    @property
    def now(self) -> Column:
        """The audit timestamp for all of the run's writes, fixed so task retries are deterministic."""
        return timestamp_literal(self.started_at)

    def stamp(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add the ``run_id`` and run timestamp audit columns."""
        return add_defaults(df, {"run_id": self.run_id, timestamp_column: self.now})

    def log_rejects(self, rejects: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append to the reject log. Return the row count as ``rows``, plus any ``metrics``.

        Reject IDs are unique and increase across runs, but have gaps: each task has its own range.
        """
        reject_id = F.monotonically_increasing_id() + (
            self.draft.last_key(REJECT_LOG) + 1
        )
        # Rebalance to avoid writing a small file for the few rejects from each input file.
        keyed_df = rejects.hint("rebalance", "row_id").withColumn(
            REJECT_LOG.key, reject_id
        )
        return self.draft.append(
            REJECT_LOG, self.stamp(keyed_df, "rejected_at"), **metrics
        )

    def total(self, field_name: str) -> int:
        """Sum a ``StepCounts`` field over all steps."""
        return sum(getattr(step, field_name) for step in self.steps.values())

    def load_metrics(self) -> DataFrame:
        """Return the ``StepCounts`` of all steps, with one row per ``table_name``."""
        rows = [
            {"table_name": name, **asdict(step)} for name, step in self.steps.items()
        ]
        return self.draft.spark.createDataFrame(pa.Table.from_pylist(rows))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that doesn't depend on the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


@contextmanager
def record_run(
    warehouse: Warehouse, process: str, batch_no: int | None = None
) -> Iterator[Run]:
    """Yield a new ``Run`` and record its start and outcome in the run log.

    The draft is published together with the completed run record. If the block fails, none of its
    changes are published; the error is recorded and re-raised.
    """
    draft = warehouse.draft()
    if len(draft.folders(RUN_LOG)) >= MAX_RUN_FILES:
        draft.replace(RUN_LOG, draft.read(RUN_LOG).hint("rebalance"))
    run = Run(draft.last_key(RUN_LOG) + 1, utc_now(), draft)
    record = {
        "run_id": run.run_id,
        "process_name": process,
        "batch_no": batch_no,
        "started_at": run.started_at,
        "run_user": warehouse.spark.sparkContext.sparkUser(),
    }
    start_entry = draft.put_record(RUN_LOG, record | {"run_state": RUNNING})
    draft.publish()

    def finalize_run(target_draft: Draft, outcome: dict[str, Any]) -> None:
        target_draft.put_record(
            RUN_LOG, record | outcome | {"ended_at": utc_now()}, replacing=start_entry
        )
        target_draft.publish()

    try:
        with scratch_scope(), compact_scratch():
            yield run
        finalize_run(draft, _build_completion_record(run))
    except BaseException as error:
        message = f"{type(error).__name__}: {error}"
        logger.error("Run %d (%s) failed: %s", run.run_id, process, message)
        finalize_run(warehouse.draft(), {"run_state": FAILED, "error_message": message})
        raise
    logger.info("Run %d (%s) completed: %s", run.run_id, process, run.steps)


def _build_completion_record(run: Run) -> dict[str, Any]:
    inserted = run.total("inserted")
    updated = run.total("updated")
    return {
        "run_state": COMPLETED,
        "rows_processed": (
            inserted + updated if run.processed is None else run.processed
        ),
        "rows_inserted": inserted,
        "rows_updated": updated,
        "rows_rejected": run.total("rejected"),
    }
