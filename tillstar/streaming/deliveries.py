"""Streaming jobs that join delivery reports to sales and aggregate them into parcel states.

State never expires, so it grows with the full history. It is therefore stored in partitioned
warehouse tables instead of the streaming state store. A micro-batch reads and rewrites only the
affected partitions, and a hot key can be split.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import month_key
from tillstar.functions.parsing import parse_int
from tillstar.jobs.runs import StepCounts, Run
from tillstar.operators.grouping import union_all
from tillstar.operators.joins import lookup, filter_by_batch_keys
from tillstar.plans.cleansers import clean_deliveries, clean_sales
from tillstar.session import run_concurrently
from tillstar.sources.locator import PartitionIndex
from tillstar.sources.scratch import materialize, materialize_with_metrics
from tillstar.sources.warehouse import Table
from tillstar.streaming.arrivals import Sink, start_stream

POSITIONS_PER_PARTITION = 2**22
# Position ranges wrap around at this limit, so outlier positions cannot add unbounded partitions.
_POSITION_PARTITIONS = 2**14

_MATCH_SCHEMA = {
    "row_no": "bigint",
    "delivery_code": "string",
    "source_seq": "bigint",
    "sale_date": "date",
    "ship_date": "date",
    "customer_code": "string",
    "store_code": "string",
    "dispatch_days": "int",
    "position_range": "int",
}
_REPORT_COLUMNS = (
    "row_no",
    "delivery_code",
    "source_seq",
    "ship_date",
    "position_range",
)
_SALE_COLUMNS = (
    "source_seq",
    "sale_date",
    "customer_code",
    "store_code",
    "position_range",
)


def _define_position_partitioned_table(
    layer: str, name: str, columns: Iterable[str]
) -> Table:
    schema = {column: _MATCH_SCHEMA[column] for column in columns}
    return Table(layer, name, schema, partition="position_range", order="source_seq")


DELIVERY_MATCHES = _define_position_partitioned_table(
    "summary", "delivery_matches", _MATCH_SCHEMA
)
PENDING_REPORTS = _define_position_partitioned_table(
    "state", "waiting_reports", _REPORT_COLUMNS
)
SEEN_SALES = _define_position_partitioned_table("state", "seen_sales", _SALE_COLUMNS)

# Each value is stored with its source report's position, so states can be merged in any order.
_STATUS_EVENT_TYPE = "struct<batch_no: int, row_no: bigint, status: int>"
PARCEL_STATES = Table(
    "summary",
    "parcel_states",
    {
        "delivery_code": "string",
        "reports": "bigint",
        "first_report": _STATUS_EVENT_TYPE,
        "last_report": _STATUS_EVENT_TYPE,
        "ship_date": "date",
        "last_dated": "struct<batch_no: int, row_no: bigint, delivery_date: date>",
        "month_key": "int",
    },
    partition="month_key",
    order="delivery_code",
)
PARCELS_BY_CODE = PartitionIndex(PARCEL_STATES, "delivery_code")
SEEN_REPORTS = Table(
    "state",
    "seen_reports",
    {
        "row_no": "bigint",
        "batch_no": "int",
        "delivery_code": "string",
        "status": "int",
        "ship_date": "date",
        "delivery_date": "date",
        "position_range": "int",
    },
    partition="position_range",
    order="row_no",
)


def link_deliveries(
    raw_deliveries: DataFrame, raw_sales: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append each valid report to ``DELIVERY_MATCHES`` once both it and its sale have arrived."""
    reports = clean_deliveries(raw_deliveries).withColumnRenamed(
        "sale_ref", "source_seq"
    )
    streams = {_REPORT_COLUMNS: reports, _SALE_COLUMNS: clean_sales(raw_sales)}
    events = union_all(
        _with_position_range(df, "source_seq").select(*columns)
        for columns, df in streams.items()
    )
    return start_stream(
        events.where("source_seq IS NOT NULL"),
        sink,
        DELIVERY_MATCHES,
        _match_deliveries_to_sales,
    )


def track_parcels(raw_deliveries: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update ``PARCEL_STATES`` from delivery reports, ignoring duplicates."""
    reports = clean_deliveries(raw_deliveries).withColumn(
        "status", parse_int("status_code")
    )
    conformed = SEEN_REPORTS.conform(_with_position_range(reports, "row_no"))
    return start_stream(conformed, sink, PARCEL_STATES, _upsert_parcel_states)


def flatten_parcel_states(states: DataFrame) -> DataFrame:
    """Flatten the ``PARCEL_STATES`` structs into top-level columns."""
    return states.selectExpr(
        "delivery_code",
        "reports",
        "first_report.status AS first_status",
        "last_report.status AS last_status",
        "last_report.batch_no AS last_batch",
        "ship_date",
        "last_dated.delivery_date AS delivery_date",
    )


def _match_deliveries_to_sales(run: Run, batch_df: DataFrame) -> None:
    draft = run.draft
    draft.create_if_absent(PENDING_REPORTS, SEEN_SALES)
    partitions = _collect_position_ranges(batch_df)
    new_sales = batch_df.where("row_no IS NULL").select(*_SALE_COLUMNS)
    draft.append(
        SEEN_SALES,
        _deduplicate_new_rows(
            new_sales, draft.read(SEEN_SALES, partitions), "source_seq"
        ),
    )

    pending, existing_matches = (
        draft.read(table, partitions) for table in (PENDING_REPORTS, DELIVERY_MATCHES)
    )
    reports = batch_df.where("row_no IS NOT NULL").select(*_REPORT_COLUMNS)
    candidates = pending.unionByName(
        _deduplicate_new_rows(reports, union_all([pending, existing_matches]), "row_no")
    )
    sales = draft.read(SEEN_SALES, partitions).drop("position_range")
    joined = materialize(lookup(candidates, sales, "source_seq"))

    matches = joined.where("sale_date IS NOT NULL")
    unmatched = joined.where("sale_date IS NULL")
    matches = matches.withColumn("dispatch_days", F.datediff("ship_date", "sale_date"))
    write_tasks = {
        "matches": partial(draft.append, DELIVERY_MATCHES, matches),
        "waiting": partial(
            draft.replace_partitions, PENDING_REPORTS, partitions, unmatched
        ),
    }
    write_metrics = run_concurrently(draft.spark, write_tasks)
    run.steps[DELIVERY_MATCHES.name] = StepCounts(
        inserted=write_metrics["matches"]["rows"]
    )


def _upsert_parcel_states(run: Run, batch_df: DataFrame) -> None:
    draft = run.draft
    draft.create_if_absent(SEEN_REPORTS)
    new_reports = _deduplicate_new_rows(
        batch_df, draft.read(SEEN_REPORTS, _collect_position_ranges(batch_df)), "row_no"
    )
    draft.append(SEEN_REPORTS, new_reports)
    reports = draft.read_written(SEEN_REPORTS)
    candidate_states = PARCELS_BY_CODE.read(draft, reports.select("delivery_code"))
    existing_states = filter_by_batch_keys(candidate_states, reports, "delivery_code")
    upserts, metrics = materialize_with_metrics(
        _merge_states(union_all([_reports_to_states(reports), existing_states])),
        old_months=F.collect_set("stored_month"),
        new_months=F.collect_set("month_key"),
        updated=F.count("stored_month"),
    )

    months = {*metrics["old_months"], *metrics["new_months"]}
    updates = upserts.where("stored_month IS NOT NULL")
    unchanged = draft.read(PARCEL_STATES, months).join(
        updates, "delivery_code", "left_anti"
    )
    draft.replace_partitions(PARCEL_STATES, months, union_all([unchanged, upserts]))
    PARCELS_BY_CODE.update(draft)
    updated_count = metrics["updated"]
    run.steps[PARCEL_STATES.name] = StepCounts(
        inserted=metrics["rows"] - updated_count, updated=updated_count
    )


def _reports_to_states(reports: DataFrame) -> DataFrame:
    """Convert each report to a single-report parcel state."""
    return reports.selectExpr(
        "delivery_code",
        "1 AS reports",
        "(batch_no, row_no, status) AS first_report",
        "(batch_no, row_no, status) AS last_report",
        "ship_date",
        "nvl2(delivery_date, (batch_no, row_no, delivery_date), NULL) AS last_dated",
    )


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per parcel. ``stored_month`` is its existing partition, if any."""
    merged = states.groupBy("delivery_code").agg(
        F.sum("reports").alias("reports"),
        *(F.min(column).alias(column) for column in ("first_report", "ship_date")),
        *(F.max(column).alias(column) for column in ("last_report", "last_dated")),
        F.max("month_key").alias("stored_month"),
    )
    return merged.withColumn("month_key", month_key("ship_date"))


def _with_position_range(df: DataFrame, position_col: str) -> DataFrame:
    partition_expr = (
        f"pmod({position_col} div {POSITIONS_PER_PARTITION}, {_POSITION_PARTITIONS})"
    )
    return df.selectExpr("*", f"int({partition_expr}) AS position_range")


def _collect_position_ranges(batch_df: DataFrame) -> list[int]:
    return batch_df.agg(F.collect_set("position_range")).first()[0]


def _deduplicate_new_rows(
    df: DataFrame, existing: DataFrame, position_col: str
) -> DataFrame:
    """Return the distinct rows whose position is not already in ``existing``."""
    return lookup(
        df, existing.select(position_col), position_col, "left_anti"
    ).distinct()
