"""Cleanse staged data: cast and write valid rows to the clean layer, and log rejected rows."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.jobs.runs import StepCounts, Run, record_run
from tillstar.jobs.staging import staged_feeds
from tillstar.operators.checks import ConstraintViolation
from tillstar.operators.grouping import (
    distinct_rows,
    last_per_key,
    union_all,
    union_feeds,
)
from tillstar.plans.cleansers import (
    CARRIER,
    CLEANSERS,
    FEED_CLEANSERS,
    MEMBER_CLEANSERS,
    Cleanser,
    derive_carriers,
)
from tillstar.plans.constraints import (
    key_violations,
    find_violation_candidates,
    rule_violations,
)
from tillstar.session import run_concurrently
from tillstar.sources.feeds import FEED_ORDER, Feeds
from tillstar.sources.tables import CLEANSING_PROCESS, VIOLATIONS
from tillstar.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

UNIQUE_RULE = "unique"

CleanedTables = Mapping[Cleanser, DataFrame]


def clean_all(
    warehouse: Warehouse,
    feeds: Feeds | None = None,
    *,
    strict: bool = False,
    batch_no: int | None = None,
) -> Run:
    """Refresh the clean layer from staging, or from ``feeds``, in a single run.

    New carriers are appended to the carrier table; the other seven tables are overwritten.
    Dimensions are deduplicated by code, keeping the last row in feed order. Conflicting codes,
    overlong strings and missing values are recorded as violations but do not cause rejects.

    In ``strict`` mode, any of these violations or a duplicate delivery raises
    ``ConstraintViolation``. The violations are still recorded, and no clean table is modified.
    """
    with record_run(warehouse, CLEANSING_PROCESS, batch_no) as run:
        feeds = feeds or staged_feeds(warehouse)
        cleaned = cleanse(feeds)
        run.draft.create_if_absent(VIOLATIONS)
        tasks = {
            "store": partial(store_clean, run, feeds, deduplicate_dimensions(cleaned))
        }
        if strict:
            _enforce_constraints(run, feeds, cleaned)
        else:
            tasks["report"] = partial(_report_violations, run, feeds, cleaned)
        run_concurrently(warehouse.spark, tasks)
    return run


def clean_feeds(
    warehouse: Warehouse,
    feeds: Feeds,
    cleansers: Sequence[Cleanser],
    batch_no: int | None = None,
) -> Run:
    """Refresh selected clean tables in a single run, processing each batch of ``feeds`` separately.

    Dimension tables receive the distinct rows of every batch, leaving conflict resolution to the
    load step. A carrier takes its name from the first batch it appears in.
    """
    with record_run(warehouse, CLEANSING_PROCESS, batch_no) as run:
        cleaned = {
            cleanser: _cleanse_per_batch(cleanser, feeds) for cleanser in cleansers
        }
        store_clean(run, feeds, cleaned)
    return run


def audit_feeds(warehouse: Warehouse, feeds: Feeds) -> Run:
    """Log rejects and record violations like ``clean_all``, without writing any clean tables."""
    with record_run(warehouse, CLEANSING_PROCESS) as run:
        run.draft.create_if_absent(VIOLATIONS)
        tasks = {
            "rejected": partial(_log_invalid, run, feeds, CLEANSERS),
            "report": partial(
                _report_violations, run, feeds, cleanse(feeds, MEMBER_CLEANSERS)
            ),
        }
        rejected = run_concurrently(warehouse.spark, tasks)["rejected"]
        run.steps = {
            c.table.name: StepCounts(rejected=rejected[c.table.name]) for c in CLEANSERS
        }
    return run


def cleanse(feeds: Feeds, cleansers: Sequence[Cleanser] = CLEANSERS) -> CleanedTables:
    """Return the cleaned rows of each feed without deduplicating or writing them."""
    return {cleanser: cleanser.clean(feeds[cleanser.feed]) for cleanser in cleansers}


def deduplicate_dimensions(cleaned: CleanedTables) -> CleanedTables:
    """Keep the last row in feed order for each dimension code. Other tables are unchanged."""
    deduplicated = {
        c: last_per_key(cleaned[c], [c.code], FEED_ORDER) for c in MEMBER_CLEANSERS
    }
    return {**cleaned, **deduplicated}


def store_clean(run: Run, feeds: Feeds, cleaned: CleanedTables) -> None:
    """Write clean tables with the run's audit columns, and log invalid rows from their feeds."""

    def write_table(cleanser: Cleanser) -> int:
        table = cleanser.table
        df = run.stamp(cleaned[cleanser], "processed_at")
        if cleanser is CARRIER:
            new_carriers_df = df.join(run.draft.read(table), cleanser.code, "left_anti")
            return run.draft.append(table, new_carriers_df)["rows"]
        return run.draft.replace(table, df)["rows"]

    log_rejects = partial(_log_invalid, run, feeds, list(cleaned))
    tasks = {cleanser: partial(write_table, cleanser) for cleanser in cleaned}
    results = run_concurrently(run.draft.spark, {"rejected": log_rejects, **tasks})
    for cleanser in cleaned:
        name = cleanser.table.name
        run.steps[name] = StepCounts(
            inserted=results[cleanser], rejected=results["rejected"][name]
        )


def _log_invalid(
    run: Run, feeds: Feeds, cleansers: Sequence[Cleanser]
) -> dict[str, int]:
    """Log invalid rows and return the reject count for each clean table."""
    rejects = {c.table.name: c.rejects(feeds[c.feed]) for c in cleansers}
    count_exprs = {name: F.expr(f"count_if(table_name = '{name}')") for name in rejects}
    return run.log_rejects(union_feeds(rejects, "table_name"), **count_exprs)


def _cleanse_per_batch(cleanser: Cleanser, feeds: Feeds) -> DataFrame:
    if cleanser is CARRIER:
        return derive_carriers(feeds[cleanser.feed], first_batch_wins=True)
    cleaned_df = cleanser.clean(feeds[cleanser.feed])
    return distinct_rows(cleaned_df) if cleanser in MEMBER_CLEANSERS else cleaned_df


def _report_violations(run: Run, feeds: Feeds, cleaned: CleanedTables) -> None:
    dimensions = {cleanser: cleaned[cleanser] for cleanser in MEMBER_CLEANSERS}
    if violated := _store_violations(
        run, [_find_duplicate_codes(dimensions), _find_value_violations(feeds)]
    ):
        logger.warning(
            "The batch breaks %s; see run %d in %s", violated, run.run_id, VIOLATIONS
        )


def _enforce_constraints(run: Run, feeds: Feeds, cleaned: CleanedTables) -> None:
    feed_tables = {cleanser: cleaned[cleanser] for cleanser in FEED_CLEANSERS}
    if violated := _store_violations(
        run, [_find_duplicate_codes(feed_tables), _find_value_violations(feeds)]
    ):
        # Commit now so the violations persist after the run fails. The draft has no other changes.
        run.draft.publish()
        raise ConstraintViolation(f"The batch breaks {violated}")


def _find_value_violations(feeds: Feeds) -> DataFrame:
    candidates = {
        c: c.clean(find_violation_candidates(c, feeds[c.feed])) for c in FEED_CLEANSERS
    }
    violations_df = rule_violations(candidates)
    return violations_df.withColumnRenamed("violations", "row_count")


def _find_duplicate_codes(cleaned: CleanedTables) -> DataFrame:
    map_entries = ", ".join(
        f"'{c.feed.extract}', '{c.code}'" for c in cleaned if c.code
    )
    return key_violations(cleaned).selectExpr(
        "*",
        f"'{UNIQUE_RULE}' AS rule_name",
        f"map({map_entries})[feed_name] AS column_name",
    )


def _store_violations(run: Run, violation_dfs: Sequence[DataFrame]) -> str:
    """Append violations and return the comma-separated constraint names (empty if none)."""
    names_agg = F.expr(
        "collect_set(rule_name || ' ' || feed_name || '.' || column_name)"
    )
    df = union_all(violation_dfs).withColumn("run_id", F.lit(run.run_id))
    return ", ".join(sorted(run.draft.append(VIOLATIONS, df, names=names_agg)["names"]))
