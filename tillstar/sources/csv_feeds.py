"""Read and write feeds as CSV files with headers.

A *drop* is a set of files delivered together: a directory with one entry per feed, named
``Ventas.csv``, ``Ventas`` or ``feed_name=Ventas``. An entry is a file or a directory of files, each
with a header. Files in sibling directories ``part=0``, ``part=1`` and so on form one logical file.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.csv_text import parse_header, unquote, split_raw_fields
from tillstar.functions.parsing import parse_int
from tillstar.functions.text import lookup_list, natural_sort_key
from tillstar.operators.cleansing import cast_columns, coerce_dates
from tillstar.operators.joins import lookup
from tillstar.sources import files
from tillstar.sources.csv_records import BrokenFile, read_records
from tillstar.sources.feeds import CSV_FEEDS, SALES, SALES_ADD, Feed
from tillstar.sources.scratch import materialize_with_metrics

_PART_SUFFIX = r"/part=-?\d+/[^/]+$"
_RECORDS_PER_EXPORTED_FILE = 2_000_000
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def find_feeds(spark: SparkSession, drop_dir: str) -> dict[Feed, list[str]]:
    """Return the paths of each feed found in a drop, ignoring unrecognized entries."""
    if not files.exists(spark, drop_dir):
        raise FileNotFoundError(drop_dir)
    feeds_by_file_name = {feed.file_name: feed for feed in CSV_FEEDS}
    paths_by_feed: dict[Feed, list[str]] = {}
    for name in files.list_names(spark, drop_dir):
        stem = name.removeprefix("feed_name=").removesuffix(".gz").removesuffix(".csv")
        if stem in feeds_by_file_name:
            paths_by_feed.setdefault(feeds_by_file_name[stem], []).append(
                f"{drop_dir}/{name}"
            )
    return paths_by_feed


def read_feeds(
    spark: SparkSession,
    paths_by_feed: Mapping[Feed, Sequence[str]],
    *,
    skip_broken: bool = False,
    numbered_per: Sequence[Column] = (),
    oldest_first: bool = False,
) -> dict[Feed, DataFrame]:
    """Read each feed's data records, selecting its fields by header name as raw strings.

    Files may have extra or reordered columns. Fields missing from a short record are null, as are
    ``batch_no`` and the feed's position column unless the file includes them. ``record_no`` numbers
    the records within each ``source_file``. ``position`` numbers them across all of a feed's files,
    or within each ``numbered_per`` group, and ``files_before`` counts the preceding files with data
    records. Files are ordered by path, or by modification time if ``oldest_first`` is set.
    Additional sales are numbered after base sales.

    All headers are validated eagerly. A missing field raises ``BrokenFile``, unless
    ``skip_broken`` is set, in which case the file is skipped.
    """
    if not paths_by_feed:
        return {}
    records = read_records(
        spark, {feed.name: paths for feed, paths in paths_by_feed.items()}
    )
    headers = _read_headers(records, paths_by_feed)
    if skip_broken:
        headers = headers.where("complaint IS NULL")
    layouts, metrics = materialize_with_metrics(
        _with_offsets(headers, numbered_per, oldest_first),
        sources=F.collect_set("source"),
        broken=F.count("complaint"),
        complaint=F.min("complaint"),
    )
    if metrics["broken"]:
        raise BrokenFile(
            f"{metrics['broken']} broken file(s), first: {metrics['complaint']}"
        )
    for feed, paths in paths_by_feed.items():
        if feed.name not in metrics["sources"] and not skip_broken:
            raise BrokenFile(f"{', '.join(paths)} has no header")

    file_lookup = layouts.drop("source", "modified")
    data_records = lookup(
        records.where("record_no > 0"), file_lookup, "source_file", "inner"
    )
    tokenized = data_records.withColumn("fields", split_raw_fields("text"))
    return {feed: _select_feed_fields(tokenized, feed) for feed in paths_by_feed}


def read_feed(
    spark: SparkSession, paths: Sequence[str], feed: Feed, *, oldest_first: bool = False
) -> DataFrame:
    """Read the data records of a single feed. See ``read_feeds``."""
    return read_feeds(spark, {feed: paths}, oldest_first=oldest_first)[feed]


def to_staging(
    rows: DataFrame,
    feed: Feed,
    batch_no: int | Column,
    offset: int = 0,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert rows from ``read_feeds`` or ``read_exported`` to the staging schema.

    Missing fields and unparseable dates become empty strings; other dates are formatted as
    ``yyyy-MM-dd``. A missing batch defaults to ``batch_no``, and a missing source position to
    ``position`` plus ``offset``.
    """
    with_dates = coerce_dates(rows, feed.dates, date_formats)
    source_position = parse_int(feed.position, "bigint")
    return with_dates.select(
        F.coalesce(source_position, F.col("position") + offset).alias(feed.position),
        F.coalesce(parse_int("batch_no"), F.lit(batch_no)).alias("batch_no"),
        *(F.expr(f"coalesce(string({field}), '') AS {field}") for field in feed.fields),
        "source_file",
        "record_no",
    )


def export_feed(rows: DataFrame, feed: Feed, path: str, *, gzip: bool = False) -> None:
    """Write raw rows to a new directory of CSV files, with position and batch as extra fields."""
    fields = (f"{field} AS {header}" for field, header in feed.headers.items())
    writer = rows.selectExpr(feed.position, *fields, "batch_no").write
    if gzip:
        writer = writer.options(**_FAST_GZIP)
    writer.option("maxRecordsPerFile", _RECORDS_PER_EXPORTED_FILE).csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_exported(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read files in the ``export_feed`` format: moderate size, same header, explicit positions.

    Records need no numbering, so this takes a single pass. ``record_no`` and ``position`` are null.
    If a file's header differs from the first file's, the job that reads it fails.
    """
    records = spark.read.csv(
        [files.escape_glob(path) for path in paths],
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        recursiveFileLookup=True,
    )
    headers = _get_expected_headers(feed)
    if missing := [
        header for header in headers.values() if header not in records.columns
    ]:
        raise BrokenFile(f"{paths[0]} lacks {', '.join(missing)}")
    return records.selectExpr(
        "_metadata.file_path AS source_file",
        "bigint(NULL) AS record_no",
        "bigint(NULL) AS position",
        "0 AS files_before",
        *(f"{header} AS {column}" for column, header in headers.items()),
    )


def _get_expected_headers(feed: Feed) -> dict[str, str]:
    return {**feed.headers, feed.position: feed.position, "batch_no": "batch_no"}


def _read_headers(records: DataFrame, feeds: Collection[Feed]) -> DataFrame:
    """Parse and validate the headers, returning one row per file.

    ``records`` is the data record count, ``places`` holds the 1-based positions of the feed's
    fields, and ``complaint`` is the validation error, if any.
    """
    required = lookup_list(
        "source", {feed.name: feed.headers.values() for feed in feeds}
    )
    expected = lookup_list(
        "source", {feed.name: _get_expected_headers(feed).values() for feed in feeds}
    )
    missing = F.nullif(F.array_join(F.array_except(required, "names"), ", "), F.lit(""))
    field_positions = F.transform(
        expected, lambda name: F.array_position("names", name).cast("int")
    )
    return (
        records.where("record_no = 0")
        .withColumn("names", parse_header("text"))
        .select(
            "source",
            "source_file",
            "modified",
            F.expr("file_records - 1 AS records"),
            field_positions.alias("places"),
            F.concat("source_file", F.lit(" lacks "), missing).alias("complaint"),
        )
    )


def _with_offsets(
    headers: DataFrame, numbered_per: Sequence[Column], oldest_first: bool
) -> DataFrame:
    """Add the record and file offsets of each file.

    ``before`` counts records in preceding files, ``earlier_parts`` counts those in preceding parts
    of the same logical file, and ``files_before`` counts the preceding files with data records.
    """
    feed = F.when(F.col("source") == SALES_ADD.name, SALES.name).otherwise(
        F.col("source")
    )
    sort_keys = [
        "source",
        *(["modified"] if oldest_first else []),
        natural_sort_key("source_file"),
    ]

    def sum_preceding(value: Column, *partition_cols: Column) -> Column:
        # Each window partition has only one row per file.
        window = Window.partitionBy("feed", *numbered_per, *partition_cols).orderBy(
            *sort_keys
        )
        return F.sum(value).over(window) - value

    record_count = F.col("records")
    logical_file = F.regexp_replace("source_file", _PART_SUFFIX, "")
    return headers.withColumn("feed", feed).withColumns(
        {
            "before": sum_preceding(record_count),
            "earlier_parts": sum_preceding(record_count, logical_file),
            "files_before": sum_preceding((record_count > 0).cast("int")),
        }
    )


def _select_feed_fields(records: DataFrame, feed: Feed) -> DataFrame:
    columns = list(_get_expected_headers(feed))
    raw_fields = records.where(f"source = '{feed.name}'").selectExpr(
        "source_file",
        "earlier_parts + record_no AS record_no",
        "before + record_no AS position",
        "int(files_before) AS files_before",
        *(
            f"get(fields, places[{index}] - 1) AS {column}"
            for index, column in enumerate(columns)
        ),
    )
    return cast_columns(raw_fields, dict.fromkeys(columns, unquote)).selectExpr(
        *raw_fields.columns
    )
