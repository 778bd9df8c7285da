"""Access to archived loader logs and CSV files, the latter stored as one table row per record.

A file consists of the rows that share ``FILE_KEY_COLUMNS``, ordered by ``line_no`` and then
``record_id``. Its first record is the header, and the remaining non-empty records are data records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_text import (
    parse_header,
    is_well_quoted,
    join_fields,
    split_fields,
    split_raw_fields,
)
from tillstar.functions.text import lookup_list
from tillstar.operators.grouping import first_per_key, union_all
from tillstar.operators.joins import lookup
from tillstar.sources import files
from tillstar.sources.feeds import CSV_FEEDS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import REJECT_LOG, RUN_LOG
from tillstar.sources.warehouse import Table

FILE_KEY_COLUMNS = ("drop_no", "feed_name", "file_no")
RECORD_SCHEMA = "record_id bigint, drop_no int, feed_name string, file_no int, line_no int, record_text string"


def read_archive(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the archived CSV records from an extract directory."""
    return spark.read.schema(RECORD_SCHEMA).parquet(
        f"{extract_dir}/csv_records.parquet"
    )


def read_run_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the archived run log from an extract directory."""
    return _read_log(spark, f"{extract_dir}/run_history.parquet", RUN_LOG)


def read_reject_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the archived reject log from an extract directory."""
    return _read_log(spark, f"{extract_dir}/reject_history.parquet", REJECT_LOG)


def check_headers(records: DataFrame) -> DataFrame:
    """Validate each file's header against its feed and count records with the wrong field count."""
    headers = _extract_headers(records)
    field_count_diffs = _get_data_records(records, headers).select(
        *FILE_KEY_COLUMNS,
        (F.size(split_raw_fields("record_text")) - F.size("names")).alias("surplus"),
    )
    count_aggs = {
        "data_records": F.count("*"),
        "short_records": F.count_if(F.col("surplus") < 0),
        "long_records": F.count_if(F.col("surplus") > 0),
    }
    file_stats = field_count_diffs.groupBy(*FILE_KEY_COLUMNS).agg(
        *(agg.alias(name) for name, agg in count_aggs.items())
    )
    feed_headers = lookup_list(
        "feed_name", {feed.file_name: feed.headers.values() for feed in CSV_FEEDS}
    )
    expected = F.coalesce(feed_headers, F.array())
    missing = F.array_except(expected, "names")
    return headers.join(file_stats, list(FILE_KEY_COLUMNS), "left").select(
        *FILE_KEY_COLUMNS,
        missing.alias("missing_headers"),
        F.filter("names", lambda name: ~F.array_contains(expected, name)).alias(
            "extra_headers"
        ),
        (feed_headers.isNotNull() & (F.size(missing) == 0)).alias("accepted"),
        *(F.zeroifnull(name).alias(name) for name in count_aggs),
    )


def restore_files(
    records: DataFrame, output_dir: str, lines_per_part: int = 250_000
) -> dict[int, str]:
    """Write the known feeds' files to a new directory and return drop paths keyed by drop number.

    Large files are written by multiple tasks, as consecutive parts that each start with the header.
    Records with malformed quoting are requoted so that they cannot merge with adjacent records.
    """
    records = records.where(
        F.col("feed_name").isin([feed.file_name for feed in CSV_FEEDS])
    )
    headers = _extract_headers(records)
    part = F.floor(F.col("line_no") / lines_per_part).alias("part")
    requoted = join_fields(split_fields("record_text"))
    safe_text = F.when(is_well_quoted("record_text"), F.col("record_text")).otherwise(
        requoted
    )
    data_lines = _get_data_records(records, headers).select(
        *FILE_KEY_COLUMNS, part, "line_no", "record_id", safe_text.alias("text")
    )
    parts = records.select(*FILE_KEY_COLUMNS, part).distinct()
    header_lines = parts.join(headers, list(FILE_KEY_COLUMNS)).select(
        *FILE_KEY_COLUMNS, "part", join_fields("names").alias("text")
    )
    # Headers have a null line_no after the union, so they sort first.
    lines = union_all([data_lines, header_lines]).repartition(*FILE_KEY_COLUMNS, "part")
    sorted_lines = lines.sortWithinPartitions(
        *FILE_KEY_COLUMNS, "part", "line_no", "record_id"
    )
    sorted_lines.select(*FILE_KEY_COLUMNS, "part", "text").write.partitionBy(
        *FILE_KEY_COLUMNS, "part"
    ).text(output_dir)

    partition_dirs = (
        name
        for name in files.list_names(records.sparkSession, output_dir)
        if "=" in name
    )
    return dict(
        sorted(
            (int(name.partition("=")[2]), f"{output_dir}/{name}")
            for name in partition_dirs
        )
    )


def parse_restored_file_key() -> dict[str, Column]:
    """Parse the ``FILE_KEY_COLUMNS`` from a restored file's ``source_file`` path."""
    partition_values = F.expr(
        "str_to_map(substring_index(source_file, '/', -5), '/', '=')"
    )
    types = dict(zip(FILE_KEY_COLUMNS, ("int", "string", "int")))
    return {
        column: partition_values[column].cast(sql_type)
        for column, sql_type in types.items()
    }


def _read_log(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read an archived log with the table's current schema; columns added since are null."""
    return spark.read.schema(table.schema).parquet(path)


def _extract_headers(records: DataFrame) -> DataFrame:
    first_records = first_per_key(records, FILE_KEY_COLUMNS, ["line_no", "record_id"])
    header_names = parse_header("record_text").alias("names")
    return materialize(
        first_records.select(
            *FILE_KEY_COLUMNS, F.col("record_id").alias("header_id"), header_names
        )
    )


def _get_data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    non_empty = records.where("record_text != ''")
    return lookup(non_empty, headers, FILE_KEY_COLUMNS, "inner").where(
        "record_id != header_id"
    )
