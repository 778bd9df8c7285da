"""Audit reports on the run log and the reject log.

The run log has one row per run, so its window partitions are small. The reject log can be huge and
contains duplicates, so it is always aggregated to one row per reject key and run first. A reject
key (a *problem* in the output columns) consists of source table, record text and reason.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.dates import second_boundaries_between
from tillstar.operators.grouping import last_per_key
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import top_rows
from tillstar.sources.tables import COMPLETED

REJECT_KEY_COLUMNS = ("source_table", "record_text", "reason")


def get_latest_run(runs: DataFrame, process: str | None = None) -> DataFrame:
    """Return the state, row counts and duration of each process's latest run by ``run_id``.

    If ``process`` is given, only that process is included.
    """
    if process is not None:
        runs = runs.where(F.col("process_name") == process)
    summaries = runs.select(
        "process_name",
        "run_id",
        "run_state",
        "rows_processed",
        "rows_rejected",
        second_boundaries_between("started_at", "ended_at").alias("duration_seconds"),
    )
    return last_per_key(summaries, ["process_name"], ["run_id"])


def count_rejects(
    rejects: DataFrame, runs: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Count rejects per run, optionally filtered to ``run_id``. Runs without rejects report 0."""
    if run_id is not None:
        rejects, runs = (
            log_df.where(F.col("run_id") == run_id) for log_df in (rejects, runs)
        )
    counts = runs.select("run_id").join(
        rejects.groupBy("run_id").count(), "run_id", "left"
    )
    return counts.selectExpr("run_id", "coalesce(count, 0) AS rejects")


def summarize_rejects(rejects: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the latest run's rejects by source table and reason."""
    latest_rejects = rejects.where(
        F.col("run_id") == runs.agg(F.max("run_id")).scalar()
    )
    return latest_rejects.groupBy("source_table", "reason").agg(
        F.count("*").alias("rejects")
    )


def get_top_reject_reasons(
    rejects: DataFrame, runs: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` groups from ``summarize_rejects`` by reject count."""
    summary = summarize_rejects(rejects, runs)
    ranked = top_rows(summary, [F.desc("rejects"), "source_table", "reason"], k)
    return ranked.select("rank_no", *summary.columns)


def compare_rejects_by_run(rejects: DataFrame, runs: DataFrame) -> DataFrame:
    """Count rejects, distinct reject keys and first-seen reject keys per run.

    Each row also includes the reject count of the same process's previous run.
    """
    first_run = F.min("run_id").over(Window.partitionBy(*REJECT_KEY_COLUMNS))
    counts = (
        _count_reject_occurrences(rejects)
        .withColumn("is_new", F.col("run_id") == first_run)
        .groupBy("run_id")
        .agg(
            F.sum("rejects").alias("rejects"),
            F.count("*").alias("problems"),
            F.count_if("is_new").alias("new_problems"),
        )
    )
    all_runs = runs.select("run_id", "process_name", "run_state").join(
        counts, "run_id", "left"
    )
    return all_runs.fillna(0).withColumn(
        "previous_rejects", F.lag("rejects").over(_run_order_window())
    )


def find_recurring_rejects(rejects: DataFrame, runs: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive completed runs per process and reject key."""
    completed_runs = runs.where(F.col("run_state") == COMPLETED).select(
        "run_id",
        "process_name",
        F.row_number().over(_run_order_window()).alias("turn"),
        F.lead("run_id").over(_run_order_window()).isNull().alias("is_latest"),
    )
    # Gaps and islands: run sequence number minus occurrence number is constant within a streak.
    occurrence_no = F.row_number().over(
        Window.partitionBy(*REJECT_KEY_COLUMNS, "process_name").orderBy("turn")
    )
    return (
        lookup(_count_reject_occurrences(rejects), completed_runs, "run_id", "inner")
        .withColumn("streak", F.col("turn") - occurrence_no)
        .groupBy(*REJECT_KEY_COLUMNS, "process_name", "streak")
        .agg(
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            F.count("*").alias("runs"),
            F.sum("rejects").alias("rejects"),
            F.bool_or("is_latest").alias("still_open"),
        )
        .where("runs >= 2")
        .drop("process_name", "streak")
    )


def _count_reject_occurrences(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy(*REJECT_KEY_COLUMNS, "run_id").agg(
        F.count("*").alias("rejects")
    )


def _run_order_window() -> WindowSpec:
    return Window.partitionBy("process_name").orderBy("run_id")
