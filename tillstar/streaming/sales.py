"""Streaming jobs that load the sales fact table and aggregate daily totals per store."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import month_key
from tillstar.functions.money import sales_total_aggs
from tillstar.jobs.loading import (
    SALES_POSITION_LOCATOR,
    append_sales,
    assign_sale_ids,
    read_affected_sales,
    materialize_with_affected_dates,
)
from tillstar.jobs.runs import Run
from tillstar.jobs.staging import (
    get_last_sale_position,
    get_next_batch_no,
    advance_high_water_marks,
)
from tillstar.jobs.summaries import SALES_TOTALS
from tillstar.operators.grouping import union_all
from tillstar.operators.joins import lookup, new_rows
from tillstar.plans import facts
from tillstar.plans.cleansers import SALE_PARSERS, clean_sales, invalid_sales
from tillstar.sources.csv_feeds import read_exported, read_feed, to_staging
from tillstar.sources.feeds import SALES, SALES_ADD
from tillstar.sources.scratch import materialize_with_metrics
from tillstar.sources.tables import FACT_SALES, REJECT_LOG
from tillstar.sources.warehouse import Draft, Table
from tillstar.streaming.arrivals import Sink, start_stream

DAILY_STORE_SALES = Table(
    "summary",
    "daily_store_sales",
    {"sale_date": "date", "store_code": "string", **SALES_TOTALS, "month_key": "int"},
    partition="month_key",
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SALES_SOURCES = (SALES.source_table, SALES_ADD.source_table, facts.SALES_SOURCE)


def ingest_sales_files(
    input_dir: str, sink: Sink, *, exported: bool = False, files_per_trigger: int = 1000
) -> StreamingQuery:
    """Cleanse new sales CSV files under ``input_dir`` and append them to the sales fact table.

    A file without its own batch number and positions is treated as a separate batch, numbered after
    all sales staged or streamed so far. Files are ordered by modification time, so the result does
    not depend on micro-batch boundaries. Sales that duplicate one from an earlier batch are
    skipped. Positions that are already stored or logged are not stored or logged again. A file
    missing a sales column fails the stream with nothing published; fix the file and restart the
    stream. Set ``exported`` to use a faster reader for files in the format written by
    ``export_feed``.
    """
    read_files = read_exported if exported else partial(read_feed, oldest_first=True)

    def ingest_batch(run: Run, batch_df: DataFrame) -> None:
        paths = [row.path for row in batch_df.collect()]
        _ingest_micro_batch(run, read_files(run.draft.spark, paths, SALES))

    # Use the stream only for file discovery, so that CSV columns can be read by header name.
    new_files = (
        sink.warehouse.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(input_dir, recursiveFileLookup=True, maxFilesPerTrigger=files_per_trigger)
        .select("path")
    )
    return start_stream(new_files, sink, FACT_SALES, ingest_batch)


def keep_daily_store_sales(raw_sales: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update ``DAILY_STORE_SALES`` from a stream of raw sales.

    Streaming state holds one row per store and day. A late sale rewrites only its month partition.
    """
    totals = (
        clean_sales(raw_sales)
        .groupBy("sale_date", "store_code")
        .agg(*sales_total_aggs())
    )
    totals_with_month = totals.withColumn("month_key", month_key("sale_date"))
    return start_stream(
        totals_with_month,
        sink,
        DAILY_STORE_SALES,
        _write_daily_totals,
        output_mode="update",
    )


def _write_daily_totals(run: Run, upserts: DataFrame) -> None:
    months, row_count = upserts.agg(F.collect_set("month_key"), F.count("*")).first()
    existing = run.draft.read(DAILY_STORE_SALES, months)
    unchanged = existing.join(upserts, ["sale_date", "store_code"], "left_anti")
    run.draft.replace_partitions(
        DAILY_STORE_SALES, months, unchanged.unionByName(upserts)
    )
    run.processed = row_count


def _ingest_micro_batch(run: Run, records: DataFrame) -> None:
    draft = run.draft
    high_water_mark = get_last_sale_position(draft)
    raw_sales, metrics = _stage_records(draft, records)
    sales = facts.sale_facts(clean_sales(raw_sales), draft)
    if metrics["first_batch"] != metrics["last_batch"] or not draft.is_empty(
        FACT_SALES
    ):
        sales = _drop_cross_batch_duplicates(draft, sales)

    # Positions increase monotonically, so check the fact table and reject log only on a replay.
    is_replay = metrics["rows"] and metrics["first_position"] <= high_water_mark
    if is_replay:
        existing_sales = SALES_POSITION_LOCATOR.read(
            draft, raw_sales.select("source_seq")
        )
        sales = sales.join(existing_sales, "source_seq", "left_anti")
    sales_with_ids = assign_sale_ids(draft, sales)
    rejects = invalid_sales(raw_sales).unionByName(facts.sales_rejects(sales_with_ids))
    if is_replay:
        in_range = F.col("row_id").between(
            metrics["first_position"], metrics["last_position"]
        )
        existing_rejects = draft.read(REJECT_LOG).where(
            F.col("source_table").isin(*_SALES_SOURCES)
        )
        rejects = new_rows(rejects, existing_rejects.where(in_range), ["row_id"])
    run.steps[FACT_SALES.name] = append_sales(run, sales_with_ids, rejects)
    SALES_POSITION_LOCATOR.update(draft)


def _drop_cross_batch_duplicates(draft: Draft, incoming_sales: DataFrame) -> DataFrame:
    """Drop sales that duplicate one from an earlier batch, either stored or in this micro-batch."""
    natural_key = facts.SALE_NATURAL_KEY
    sales, affected_dates = materialize_with_affected_dates(incoming_sales)
    combined = union_all(
        [sales.where(facts.is_resolved()), read_affected_sales(draft, affected_dates)]
    )
    duplicate_keys = (
        combined.groupBy(*natural_key)
        .agg(
            F.expr("min(batch_no) AS first_batch"),
            F.expr("max(batch_no) AS last_batch"),
        )
        .where("first_batch < last_batch")
    )
    joined = lookup(sales, duplicate_keys, natural_key)
    return joined.where("first_batch IS NULL OR first_batch = batch_no").select(
        *sales.columns
    )


def _stage_records(
    draft: Draft, records: DataFrame
) -> tuple[DataFrame, dict[str, int | None]]:
    """Return the records in staging format, with their min and max batch number and position."""
    batch_no = F.col("files_before") + get_next_batch_no(draft)
    staged = to_staging(records, SALES, batch_no, get_last_sale_position(draft))
    raw_sales, metrics = materialize_with_metrics(
        staged.select("source_seq", "batch_no", *SALES.required, *SALE_PARSERS),
        first_batch=F.min("batch_no"),
        last_batch=F.max("batch_no"),
        first_position=F.min("source_seq"),
        last_position=F.max("source_seq"),
    )
    advance_high_water_marks(
        draft, last_batch=metrics["last_batch"], last_position=metrics["last_position"]
    )
    return raw_sales, metrics
