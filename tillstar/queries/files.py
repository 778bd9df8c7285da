"""Queries that validate, stage and load the archived CSV files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.end_to_end import load_from_csv
from tillstar.jobs.staging import stage_feeds
from tillstar.operators.grouping import union_all
from tillstar.operators.joins import lookup
from tillstar.plans.cleansers import clean_sales
from tillstar.plans.star import StoredStar
from tillstar.queries.trial import create_temp_warehouse
from tillstar.sources.archive import (
    check_headers,
    read_archive,
    restore_files,
    parse_restored_file_key,
)
from tillstar.sources.csv_feeds import read_feeds
from tillstar.sources.csv_records import BrokenFile
from tillstar.sources.feeds import CSV_FEEDS, SALES, SALES_ADD
from tillstar.sources.scratch import new_scratch_path, scratch_scope, stored_result
from tillstar.sources.tables import RUN_LOG, STAGING_TABLES

logger = logging.getLogger(__name__)


def check_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's missing and extra headers and records with too few or too many fields."""
    return check_headers(read_archive(spark, folder))


def stage_csv_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each file drop in order, skipping malformed ones; return the final staged records."""
    warehouse = create_temp_warehouse(spark)
    _replay_drops(
        spark,
        folder,
        lambda drop_no, drop_dir: stage_feeds(warehouse, drop_dir, batch_no=drop_no),
    )
    staged = union_all(
        warehouse.read(STAGING_TABLES[feed]).select(
            "source_file", "record_no", F.array(*feed.fields).alias("field_values")
        )
        for feed in CSV_FEEDS
    )
    with_file_key = staged.withColumns(parse_restored_file_key())
    return with_file_key.select(
        "feed_name", "drop_no", "file_no", "record_no", "field_values"
    )


@stored_result
def union_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union valid sales from each drop's base and additional files, numbered by source position."""
    records = read_archive(spark, folder)
    restore_dir = new_scratch_path(spark, "drops")
    is_sales = F.col("feed_name").isin(SALES.file_name, SALES_ADD.file_name)
    restore_files(records.where(is_sales), restore_dir)
    feed_paths = {SALES: [restore_dir]}
    file_key = parse_restored_file_key()
    raw_sales = read_feeds(
        spark, feed_paths, skip_broken=True, numbered_per=[file_key["drop_no"]]
    )[SALES]
    numbered_sales = raw_sales.withColumns(file_key | {"source_seq": F.col("position")})
    return clean_sales(numbered_sales, keep=["drop_no", "feed_name"]).select(
        "drop_no",
        "source_seq",
        "feed_name",
        "sale_date",
        *SALES.required,
        "quantity",
        "unit_price"
    )


def load_successive_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Load drops into one star schema in order; return each sale with its drop and deliveries."""
    warehouse = create_temp_warehouse(spark)

    def load_drop(drop_no: int, drop_dir: str) -> None:
        load_from_csv(spark, drop_dir, warehouse.root, batch_no=drop_no)

    _replay_drops(spark, folder, load_drop)
    star = StoredStar(warehouse)
    output_cols = ["date_key", *SALES.required, "quantity", "unit_price"]
    drops = warehouse.read(RUN_LOG).selectExpr("run_id", "batch_no AS loaded_drop")
    deliveries_by_sale = star.deliveries("source_seq", "delivery_code").groupBy(
        "source_seq"
    )
    delivery_codes = deliveries_by_sale.agg(
        F.sort_array(F.collect_list("delivery_code")).alias("codes")
    )
    sales = lookup(star.sales("source_seq", "run_id", *output_cols), drops, "run_id")
    return sales.join(delivery_codes, "source_seq", "left").selectExpr(
        "source_seq",
        "loaded_drop",
        *output_cols,
        "coalesce(codes, array()) AS delivery_codes"
    )


def _replay_drops(
    spark: SparkSession, folder: str, process_drop: Callable[[int, str], object]
) -> None:
    """Restore the archived drops and process them in order, logging and skipping malformed ones."""
    with scratch_scope():
        drop_dirs = restore_files(
            read_archive(spark, folder), new_scratch_path(spark, "drops")
        )
        for drop_no, drop_dir in drop_dirs.items():
            try:
                process_drop(drop_no, drop_dir)
            except BrokenFile as error:
                logger.warning("Drop %d was refused: %s", drop_no, error)
