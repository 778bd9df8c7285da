"""End-to-end pipeline runs, each returning metrics read back from the stored tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label
from tillstar.functions.money import total
from tillstar.jobs.cleansing import UNIQUE_RULE, clean_all, clean_feeds
from tillstar.jobs.end_to_end import load_feeds, load_from_csv, rebuild_warehouse
from tillstar.jobs.loading import make_clean_rows_provider, load_warehouse
from tillstar.jobs.setup import import_logs, init_tables
from tillstar.jobs.staging import export_feeds, stage_extracts, staged_feeds
from tillstar.operators.checks import ConstraintViolation
from tillstar.operators.grouping import (
    collect_batch_numbers,
    table_counts,
    union_all,
    union_feeds,
)
from tillstar.operators.joins import UNKNOWN_MEMBER
from tillstar.plans.cleansers import CLEANSERS, SALE
from tillstar.plans.star import StoredStar
from tillstar.queries.trial import create_temp_warehouse
from tillstar.reports.deliveries import control_totals
from tillstar.sources import tables
from tillstar.sources.archive import read_reject_history, read_run_history
from tillstar.sources.feeds import FEEDS, SALES, Feeds
from tillstar.sources.scratch import new_temp_path, new_scratch_path, scratch_scope
from tillstar.sources.warehouse import MissingTable, Warehouse

logger = logging.getLogger(__name__)


class LoadStopped(RuntimeError):
    """Raised when the caller cancels a load."""


def run_full_load_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV feeds into an empty star schema; return control totals by month and store type."""
    with scratch_scope():
        drop_dir = new_scratch_path(spark, "drop")
        export_feeds(Feeds.from_extracts(spark, folder), drop_dir, gzip=True)
        run = load_from_csv(
            spark, drop_dir, new_temp_path(spark, "warehouse"), exported=True
        )
    return control_totals(StoredStar(run.draft.warehouse), "store_type")


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count each table's rows before and after reinitialization, which keeps only staged rows."""
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))

    def count_rows(count_col: str) -> DataFrame:
        snapshot = warehouse.snapshot()
        return table_counts(
            {name: snapshot.read(name) for name in map(str, snapshot.tables())},
            count_col,
        )

    init_tables(warehouse)
    stage_extracts(warehouse, Feeds.from_extracts(spark, folder))
    import_logs(
        warehouse, read_run_history(spark, folder), read_reject_history(spark, folder)
    )
    counts_before = count_rows("rows_before")
    init_tables(warehouse)
    return counts_before.join(count_rows("rows_after"), "table_name").selectExpr(
        "split_part(table_name, '.', 1) AS layer",
        "split_part(table_name, '.', 2) AS table_name",
        "rows_before",
        "rows_after",
    )


def run_staging_to_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and cleanse base then incremental data; count the staged, rejected and stored rows."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    reports = []
    for load_no, input_feeds in enumerate([feeds.base(), feeds.later()], start=1):
        stage_extracts(warehouse, input_feeds)
        run, staging = clean_all(warehouse), staged_feeds(warehouse)
        staged_counts = table_counts(
            {c.table.name: staging[c.feed] for c in CLEANSERS}, "staged"
        )
        stored_counts = table_counts(
            {t.name: warehouse.read(t) for t in tables.CLEAN_TABLES}, "stored"
        )
        report = staged_counts.join(stored_counts, "table_name").join(
            run.load_metrics(), "table_name"
        )
        reports.append(report.withColumn("load_no", F.lit(load_no)))
    return union_all(reports).select(
        "load_no", "table_name", "staged", "rejected", "stored"
    )


def run_clean_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean layer into an empty star schema; report rows, rejects and amounts per table."""
    warehouse = create_temp_warehouse(spark)
    clean_all(warehouse, Feeds.from_extracts(spark, folder))
    run = load_warehouse(warehouse)
    sales = StoredStar(warehouse).sales("net", "vat_amount")
    sales_totals = sales.agg(
        F.lit(tables.FACT_SALES.name).alias("table_name"),
        total("net").alias("net"),
        total("vat_amount").alias("vat"),
    )
    row_counts = table_counts(
        {table.name: warehouse.read(table) for table in tables.STAR_TABLES}
    )
    reject_counts = run.load_metrics().select("table_name", "rejected")
    return row_counts.join(reject_counts, "table_name").join(
        sales_totals, "table_name", "left"
    )


def run_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial and an incremental load; return each load's metrics per dimension and fact."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    reports = []
    for load_no, input_feeds in enumerate([feeds.base(), feeds.later()], start=1):
        run = load_feeds(warehouse, input_feeds)
        report = run.load_metrics().join(
            table_counts(_get_surrogate_keys(warehouse)), "table_name"
        )
        reports.append(report.withColumn("load_no", F.lit(load_no)))
    return union_all(reports).select(
        "load_no", "table_name", "inserted", "updated", "row_count"
    )


def run_reprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess a base load with later sales; count sales kept, deleted and inserted per month."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    initial_run = load_feeds(warehouse, feeds.base())
    before = StoredStar(warehouse)
    reprocess_run = load_feeds(
        warehouse, feeds.with_rows(SALES, feeds.later()[SALES]), reprocess=True
    )
    after = StoredStar(warehouse)
    combined = union_all(
        [
            before.sales("month_key").withColumn("was_stored", F.lit(True)),
            after.sales("month_key", "run_id", "net"),
            after.deliveries("month_key", "delivery_id"),
        ]
    )
    retained_count = F.count_if(F.col("run_id") == initial_run.run_id)
    monthly_totals = combined.groupBy("month_key").agg(
        retained_count.alias("kept"),
        (F.count("was_stored") - retained_count).alias("deleted"),
        F.count_if(F.col("run_id") == reprocess_run.run_id).alias("inserted"),
        total("net").alias("net"),
        F.count("delivery_id").alias("deliveries"),
    )
    return monthly_totals.select(
        month_label("month_key").alias("sale_month"), "*"
    ).drop("month_key")


def backfill_calendar_range(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2020-2024, then backfill with a 2019-2031 calendar; return monthly totals after each."""
    warehouse = create_temp_warehouse(spark)
    reports = []
    clean_all(warehouse, Feeds.from_extracts(spark, folder))
    for load_no, (start_year, end_year) in enumerate(
        [(2020, 2024), (2019, 2031)], start=1
    ):
        load_warehouse(
            warehouse, calendar=(date(start_year, 1, 1), date(end_year, 12, 31))
        )
        reports.append(
            control_totals(StoredStar(warehouse)).withColumn("load_no", F.lit(load_no))
        )
    return union_all(reports).selectExpr(
        "load_no", "sale_month", "lines", "net", "deliveries", "delivered AS dated"
    )


def reset_and_rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a populated warehouse from base rows only; return table row counts and key ranges."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    load_warehouse(warehouse, make_clean_rows_provider(feeds))
    clean_all(warehouse, feeds.base())
    rebuild_warehouse(warehouse)
    key_stats = {
        name: keys.selectExpr(
            "count(*) AS row_count", "min(id) AS min_id", "max(id) AS max_id"
        )
        for name, keys in _get_surrogate_keys(warehouse).items()
    }
    return union_feeds(key_stats, "table_name").select(
        "table_name", "row_count", "min_id", "max_id"
    )


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a second load after the sales step and restart it; return final monthly totals."""

    def stop_after_sales(step: str) -> None:
        if step == "sales":
            raise LoadStopped("stopped after the sales step")

    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark)
    load_feeds(warehouse, feeds.base())
    clean_all(warehouse, feeds.later())
    try:
        load_warehouse(warehouse, on_step=stop_after_sales)
    except LoadStopped as error:
        logger.warning(
            "The load was %s; starting it again from the stored tables", error
        )
        warehouse = Warehouse(spark, warehouse.root)
        load_warehouse(warehouse)
    totals = control_totals(StoredStar(warehouse))
    return totals.select("sale_month", "lines", "net", "vat", "deliveries")


def abort_batch_on_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse each batch in strict mode; count violations and clean-layer rows after each run."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = create_temp_warehouse(spark, tables.VIOLATIONS)
    clean_snapshots = [spark.sql("SELECT 0 AS batch_no, '' AS table_name LIMIT 0")]
    for batch_no in collect_batch_numbers(*(feeds[feed] for feed in FEEDS)):
        try:
            clean_all(warehouse, feeds.batch(batch_no), strict=True, batch_no=batch_no)
        except ConstraintViolation as error:
            logger.warning("Batch %d was not published. %s", batch_no, error)
        for table in (tables.CLEAN_SALES, tables.CLEAN_DELIVERIES):
            label_exprs = [
                f"int({batch_no}) AS batch_no",
                f"'{table.name}' AS table_name",
            ]
            clean_snapshots.append(warehouse.read(table).selectExpr(*label_exprs))

    counts = union_all([warehouse.read(tables.VIOLATIONS), *clean_snapshots]).groupBy(
        "batch_no"
    )
    counts = counts.agg(
        F.expr(f"count_if(rule_name = '{UNIQUE_RULE}') AS key_violations"),
        F.expr(
            f"sum(if(rule_name != '{UNIQUE_RULE}', row_count, 0)) AS rule_violations"
        ),
        F.expr("count_if(table_name = 'sales') AS clean_sales"),
        F.expr("count_if(table_name = 'deliveries') AS clean_deliveries"),
    )
    runs = warehouse.read(tables.RUN_LOG).join(counts, "batch_no", "left").fillna(0)
    # The window holds one row per run.
    cumulative_window = Window.partitionBy("process_name").orderBy("run_id")
    last_published_batch = F.max(
        F.when(F.col("run_state") == tables.COMPLETED, F.col("batch_no"))
    )
    return runs.select(
        "batch_no",
        "key_violations",
        "rule_violations",
        "run_state",
        last_published_batch.over(cumulative_window).alias("published_batch"),
        "clean_sales",
        "clean_deliveries",
    )


def record_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the archived run log with a run per sales batch and a load that fails on missing input."""
    feeds = Feeds.from_extracts(spark, folder)
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    with warehouse.change() as txn:
        txn.create(*tables.LOG_TABLES, tables.CLEAN_SALES)
    import_logs(warehouse, read_run_history(spark, folder))
    last_archived_run_id = warehouse.snapshot().last_key(tables.RUN_LOG)
    for batch_no in collect_batch_numbers(feeds[SALES]):
        clean_feeds(warehouse, feeds.batch(batch_no), [SALE], batch_no)
    try:
        load_warehouse(warehouse)
    except MissingTable as error:
        logger.warning("The load failed. %s", error)
    runs = warehouse.read(tables.RUN_LOG).where(F.col("run_id") > last_archived_run_id)
    return runs.selectExpr(
        "run_id",
        "process_name",
        "batch_no",
        "run_state",
        "rows_processed",
        "rows_inserted",
        "rows_updated",
        "rows_rejected",
        "error_message IS NOT NULL AS has_error",
    )


def _get_surrogate_keys(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the surrogate keys of each dimension and fact as ``id``, excluding unknown members."""
    snapshot = warehouse.snapshot()
    keyed_tables = (table for table in tables.STAR_TABLES if table.key)
    keys_by_table = {
        table.name: snapshot.read(table).selectExpr(f"{table.key} AS id")
        for table in keyed_tables
    }
    return {
        name: keys.where(f"id != {UNKNOWN_MEMBER}")
        for name, keys in keys_by_table.items()
    }
