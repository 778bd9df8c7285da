"""Streaming upserts from a source feed into a dimension table."""

import dataclasses
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.jobs.loading import upsert_dimension
from tillstar.jobs.runs import Run
from tillstar.plans.dimensions import Dimension
from tillstar.session import run_concurrently
from tillstar.streaming.arrivals import Sink, start_stream


def keep_dimension(
    dimension: Dimension, raw_stream: DataFrame, sink: Sink
) -> StreamingQuery:
    """Upsert each micro-batch of raw rows into the dimension table, and log invalid rows.

    The dimension stores each member's source position, so duplicate and out-of-order records are
    safe: an older record never overwrites a newer one. Keys never change.
    """
    cleanser = dimension.cleanser
    table_name = dimension.table.name

    def upsert_batch(run: Run, batch_df: DataFrame) -> None:
        valid = cleanser.clean(batch_df)
        invalid = cleanser.rejects(batch_df)
        write_tasks = {
            "stored": partial(upsert_dimension, run, dimension, valid, newer_only=True),
            "logged": partial(run.log_rejects, invalid),
        }
        rejected_count = run_concurrently(run.draft.spark, write_tasks)["logged"][
            "rows"
        ]
        run.steps[table_name] = dataclasses.replace(
            run.steps[table_name], rejected=rejected_count
        )

    return start_stream(raw_stream, sink, dimension.table, upsert_batch)
