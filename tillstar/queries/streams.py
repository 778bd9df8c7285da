"""Backfills of the streaming tables from the extracts.

The rows arrive in two batches. The stream stops after the first and resumes from its checkpoint
for the second. Where order doesn't matter, the later rows are ingested first.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.jobs.loading import make_clean_rows_provider, load_dimensions
from tillstar.jobs.runs import record_run
from tillstar.plans.dimensions import CUSTOMER, SALE_DIMENSIONS
from tillstar.plans.star import StoredStar
from tillstar.queries.facts import SALE_FIELDS
from tillstar.queries.trial import create_temp_warehouse
from tillstar.sources.csv_feeds import export_feed
from tillstar.sources.feeds import CUSTOMERS, DELIVERIES, FEED_ORDER, SALES, Feed, Feeds
from tillstar.sources.scratch import new_temp_path, new_scratch_path, scratch_scope
from tillstar.sources.tables import LOADING_PROCESS
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import deliveries, sales
from tillstar.streaming.arrivals import Sink, read_feed_stream
from tillstar.streaming.dimensions import keep_dimension


def stream_sales_ingest(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Stream the base and later sales from CSV files and return the sales fact table."""
    feeds = Feeds.from_extracts(spark, extracts_dir)
    warehouse = create_temp_warehouse(spark)
    with record_run(warehouse, LOADING_PROCESS) as run:
        load_dimensions(run, make_clean_rows_provider(feeds), SALE_DIMENSIONS)
    with scratch_scope():
        input_dir = new_scratch_path(spark, "inbox")
        sink = _create_sink(warehouse)
        for batch_index, batch in enumerate([feeds.base(), feeds.later()]):
            export_feed(batch[SALES], SALES, f"{input_dir}/{batch_index}")
            sales.ingest_sales_files(input_dir, sink, exported=True).awaitTermination()
    return StoredStar(warehouse).sales("source_seq", "batch_no", *SALE_FIELDS)


def stream_daily_store_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Stream sales and return daily totals per store, including arbitrarily late sales."""
    feeds = Feeds.from_extracts(spark, extracts_dir)
    batches_by_feed = {SALES: [feeds.later(), feeds.base()]}
    warehouse = _replay_arrivals(spark, sales.keep_daily_store_sales, batches_by_feed)
    return warehouse.read(sales.DAILY_STORE_SALES).drop("month_key")


def stream_customer_upserts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Return the customer dimension after upserting duplicate and out-of-order records."""
    feeds = Feeds.from_extracts(spark, extracts_dir)
    batches_by_feed = {CUSTOMERS: [feeds.later(), feeds.base()]}
    customers = _replay_arrivals(
        spark, partial(keep_dimension, CUSTOMER), batches_by_feed
    ).read(CUSTOMER.table)
    return customers.select(
        CUSTOMER.code, CUSTOMER.key, *CUSTOMER.attributes, *FEED_ORDER
    )


def stream_link_deliveries(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Join each valid delivery report to its sale, regardless of arrival order."""
    feeds = Feeds.from_extracts(spark, extracts_dir)
    base, later = feeds.base(), feeds.later()
    batches_by_feed = {DELIVERIES: [later, base], SALES: [base, later]}
    warehouse = _replay_arrivals(spark, deliveries.link_deliveries, batches_by_feed)
    return warehouse.read(deliveries.DELIVERY_MATCHES).drop("position_range")


def stream_delivery_tracking(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Stream delivery reports and return the first and latest state of each parcel."""
    feeds = Feeds.from_extracts(spark, extracts_dir)
    batches_by_feed = {DELIVERIES: [feeds.later(), feeds.base()]}
    warehouse = _replay_arrivals(spark, deliveries.track_parcels, batches_by_feed)
    return deliveries.flatten_parcel_states(warehouse.read(deliveries.PARCEL_STATES))


def _replay_arrivals(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    batches_by_feed: Mapping[Feed, Sequence[Feeds]],
) -> Warehouse:
    """Write one batch per feed at a time, restarting the streaming query after each step."""
    sink = _create_sink(create_temp_warehouse(spark))
    with scratch_scope():
        input_dirs = {
            feed: new_scratch_path(spark, "inbox") for feed in batches_by_feed
        }
        for batch_index, batches in enumerate(
            zip(*batches_by_feed.values(), strict=True)
        ):
            for feed, batch in zip(batches_by_feed, batches, strict=True):
                batch[feed].write.parquet(f"{input_dirs[feed]}/{batch_index}")
            streams = [
                read_feed_stream(spark, input_dir, feed)
                for feed, input_dir in input_dirs.items()
            ]
            start(*streams, sink).awaitTermination()
    return sink.warehouse


def _create_sink(warehouse: Warehouse) -> Sink:
    return Sink(warehouse, new_temp_path(warehouse.spark, "progress"))
