"""Load and read the staging tables, which store each feed as text."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.jobs.runs import timestamp_literal, utc_now
from tillstar.operators.grouping import union_feeds
from tillstar.session import run_concurrently
from tillstar.sources.csv_feeds import (
    export_feed,
    find_feeds,
    read_exported,
    read_feeds,
    to_staging,
)
from tillstar.sources.feeds import BASE_BATCH, CSV_FEEDS, SALES, SALES_ADD, Feed, Feeds
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import STAGING_TABLES
from tillstar.sources.warehouse import Draft, Warehouse

logger = logging.getLogger(__name__)

_SALES_FEEDS = (SALES, SALES_ADD)


def stage_feeds(
    warehouse: Warehouse,
    drop: str,
    *,
    batch_no: int | None = None,
    sales_offset: int | None = None,
    date_formats: Sequence[str] = (),
    exported: bool = False,
) -> dict[str, int]:
    """Overwrite the staging table of each feed in a CSV drop folder. Return row counts by feed.

    Missing feeds keep their staged rows. If any file is malformed, ``BrokenFile`` is raised
    and no table changes. ``batch_no`` defaults to the next batch number.

    Deliveries reference sales by position, so positions are never reused: new sales are numbered
    after all previously staged or streamed sales, base feed first. The exception is a replay of
    identical sales files from the same path, which keeps its original positions. ``sales_offset``
    overrides this; pass 0 for a full sales extract. A drop written by ``export_feeds`` includes its
    own positions and is read faster with ``exported=True``.
    """
    spark = warehouse.spark
    feed_entries = find_feeds(spark, drop)
    for feed in CSV_FEEDS:
        if feed not in feed_entries:
            logger.warning(
                "%s has no %s, which keeps its staged rows", drop, feed.file_name
            )

    with scratch_scope(), warehouse.change() as draft:
        if exported:
            readers = {
                feed: partial(read_exported, spark, feed_entries[feed], feed)
                for feed in feed_entries
            }
            records = run_concurrently(spark, readers)
        else:
            records = read_feeds(spark, feed_entries)
        batch_no = get_next_batch_no(draft) if batch_no is None else batch_no

        def write_feeds(
            feeds: Iterable[Feed], position_offset: int
        ) -> dict[Feed, dict[str, Any]]:
            def write_feed(feed: Feed) -> dict[str, Any]:
                offset = position_offset if feed in _SALES_FEEDS else 0
                rows = to_staging(records[feed], feed, batch_no, offset, date_formats)
                return _replace_staging_table(draft, feed, rows)

            return run_concurrently(
                spark, {feed: partial(write_feed, feed) for feed in feeds}
            )

        offset = get_last_sale_position(draft) if sales_offset is None else sales_offset
        metrics_by_feed = write_feeds(records, offset)
        sales_feeds = [feed for feed in _SALES_FEEDS if feed in records]
        # Detect replayed drops by a digest of their sales, computed on write to avoid another scan.
        digest = ":".join(str(metrics_by_feed[feed]["digest"]) for feed in sales_feeds)
        offsets_by_digest = draft.mark(STAGING_TABLES[SALES], "drop_offsets") or {}
        if sales_feeds and sales_offset is None and digest in offsets_by_digest:
            offset = offsets_by_digest[digest]
            metrics_by_feed |= write_feeds(sales_feeds, offset)
        if sales_feeds and not exported:
            draft.set_mark(
                STAGING_TABLES[SALES],
                "drop_offsets",
                offsets_by_digest | {digest: offset},
            )
        return _record_staged_feeds(draft, metrics_by_feed)


def stage_extracts(warehouse: Warehouse, feeds: Feeds) -> dict[str, int]:
    """Overwrite all staging tables from feeds that are already tables. Return row counts by feed."""
    lineage_columns = {"source_file": F.input_file_name(), "record_no": F.lit(None)}
    with warehouse.change() as draft:
        tasks = {
            feed: partial(
                _replace_staging_table, draft, feed, rows.withColumns(lineage_columns)
            )
            for feed, rows in _as_csv_feeds(feeds).items()
        }
        return _record_staged_feeds(draft, run_concurrently(warehouse.spark, tasks))


def export_feeds(feeds: Feeds, drop: str, *, gzip: bool = False) -> None:
    """Write feeds to a new CSV drop folder, with batch and position as extra fields."""
    tasks = {
        feed: partial(export_feed, rows, feed, f"{drop}/{feed.file_name}", gzip=gzip)
        for feed, rows in _as_csv_feeds(feeds).items()
    }
    run_concurrently(feeds[SALES].sparkSession, tasks)


def staged_feeds(warehouse: Warehouse) -> Feeds:
    """Return the currently staged feeds, with base and additional sales unioned into one."""
    snapshot = warehouse.snapshot()

    def read_feed(feed: Feed) -> DataFrame:
        if feed is not SALES:
            return snapshot.read(STAGING_TABLES[feed])
        return union_feeds(
            {
                f.source_table: snapshot.read(STAGING_TABLES[f])
                for f in (SALES, SALES_ADD)
            }
        )

    return Feeds(read_feed)


def get_last_sale_position(draft: Draft) -> int:
    """Return the highest position of any sale ever staged or streamed, or 0 if there is none."""
    return draft.mark(STAGING_TABLES[SALES], "last_position") or 0


def get_next_batch_no(draft: Draft) -> int:
    """Return the batch number after the highest one ever staged or streamed."""
    last_batch = draft.mark(STAGING_TABLES[SALES], "last_batch")
    return BASE_BATCH if last_batch is None else last_batch + 1


def advance_high_water_marks(draft: Draft, **new_marks: int | None) -> None:
    """Advance ``last_position`` and ``last_batch``. They never decrease, even on reset."""
    for name, value in new_marks.items():
        candidates = (
            mark
            for mark in (value, draft.mark(STAGING_TABLES[SALES], name))
            if mark is not None
        )
        draft.set_mark(STAGING_TABLES[SALES], name, max(candidates, default=None))


def _as_csv_feeds(feeds: Feeds) -> dict[Feed, DataFrame]:
    sales_dfs = {SALES: feeds.base()[SALES], SALES_ADD: feeds.later()[SALES]}
    return {
        feed: sales_dfs[feed] if feed in sales_dfs else feeds[feed]
        for feed in CSV_FEEDS
    }


def _replace_staging_table(draft: Draft, feed: Feed, rows: DataFrame) -> dict[str, Any]:
    metrics = {"last_batch": F.max("batch_no")}
    if feed in _SALES_FEEDS:
        # Exclude dates so a replay is still detected when parsed with different date formats.
        digest_fields = (field for field in feed.fields if field not in feed.dates)
        digest = F.bit_xor(F.xxhash64("source_file", "record_no", *digest_fields))
        metrics |= {"last_position": F.max(feed.position), "digest": digest}
    timestamped_df = rows.withColumn("loaded_at", timestamp_literal(utc_now()))
    return draft.replace(STAGING_TABLES[feed], timestamped_df, **metrics)


def _record_staged_feeds(
    draft: Draft, metrics_by_feed: Mapping[Feed, Mapping[str, Any]]
) -> dict[str, int]:
    """Advance the high-water marks and return row counts by feed."""
    for metrics in metrics_by_feed.values():
        advance_high_water_marks(
            draft,
            last_batch=metrics["last_batch"],
            last_position=metrics.get("last_position"),
        )
    return {
        feed.name: feed_metrics["rows"]
        for feed, feed_metrics in metrics_by_feed.items()
    }
