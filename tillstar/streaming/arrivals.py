"""Exactly-once streaming writes to a warehouse.

These streams use no watermark, because the warehouse accepts arbitrarily late data.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.jobs.runs import Run, record_run
from tillstar.sources import files
from tillstar.sources.feeds import Feed
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.warehouse import ConcurrentChange, Table, Warehouse


@dataclass(frozen=True)
class Sink:
    """A stream's target warehouse, checkpoint location and trigger interval.

    With an ``interval`` such as ``"5 minutes"``, the stream keeps running. Without one, it
    processes all available data and stops, and the next start resumes from the checkpoint.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None


def read_feed_stream(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's raw rows from Parquet files arriving anywhere under ``source_dir``."""
    return spark.readStream.schema(feed.extract_schema).parquet(
        source_dir, recursiveFileLookup=True
    )


def start_stream(
    stream_df: DataFrame,
    sink: Sink,
    table: Table,
    process_batch: Callable[[Run, DataFrame], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, as a logged run that updates ``table``.

    Writes are idempotent because the batch ID is committed atomically with its rows. If the stream
    fails before checkpointing, Spark replays the micro-batch, which is skipped if already committed.
    A warehouse supports one writer at a time, so starting a second stream into it raises
    ``ConcurrentChange``.
    """
    warehouse = sink.warehouse
    spark = sink.warehouse.spark
    query_name = f"tillstar {warehouse.root}"
    if any(query.name == query_name for query in spark.streams.active):
        raise ConcurrentChange(f"A stream is already writing to {warehouse.root}")

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_small_file(spark, f"{sink.checkpoint}/metadata")
        )["id"]
        with scratch_scope():
            # A stateful stream must evaluate every micro-batch exactly once, and disables AQE in
            # its own session. So materialize the batch and read it back in the warehouse's session.
            materialized_df = materialize(batch_df, spark)
            last_batch_id = warehouse.snapshot().mark(table, query_id)
            if last_batch_id is None or last_batch_id < batch_id:
                with record_run(warehouse, f"stream_{table.name}") as run:
                    process_batch(run, materialized_df)
                    run.draft.set_mark(table, query_id, batch_id)

    if table not in warehouse.snapshot().tables():
        with warehouse.change() as draft:
            draft.create(table)
    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .queryName(query_name)
        .option("checkpointLocation", sink.checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
        .start()
    )
