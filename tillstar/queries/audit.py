"""Reports on the archived run log and reject log."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import audit
from tillstar.sources.archive import read_reject_history, read_run_history


def latest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state, row counts and duration of the latest run of each process."""
    return audit.get_latest_run(read_run_history(spark, folder))


def reject_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejects logged by each run, returning 0 for runs with none."""
    return audit.count_rejects(*_read_audit_logs(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the latest run's rejects by source table and reason."""
    return audit.summarize_rejects(*_read_audit_logs(spark, folder))


def top_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run's five most frequent reject reasons."""
    return audit.get_top_reject_reasons(*_read_audit_logs(spark, folder))


def rejects_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reject counts across runs, separating new rejects from previously logged ones."""
    return audit.compare_rejects_by_run(*_read_audit_logs(spark, folder))


def recurring_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Find records rejected in multiple runs and flag those that are still unresolved."""
    return audit.find_recurring_rejects(*_read_audit_logs(spark, folder))


def _read_audit_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_reject_history(spark, folder), read_run_history(spark, folder)
