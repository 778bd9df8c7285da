"""Read CSV files of any size as sequentially numbered records.

Deliveries reference a sale by its position in the source, so record numbers must be exact. Spark's
CSV source does not expose positions, and in multiline mode it reads each file in a single task.
This module reads files as text using regular input splits instead. Each split is processed
independently, and a lookup table with one row per split provides its record offset.

The lines are materialized once, so splits stay stable across task retries. Only lines that belong
to multiline records are regrouped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.csv_text import ends_inside_quotes
from tillstar.operators.grouping import union_feeds
from tillstar.operators.joins import lookup
from tillstar.sources.files import escape_glob
from tillstar.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_metrics,
)

_SPLIT_KEY_COLUMNS = ("source_file", "split_start")
_RECORD_COLUMNS = ("source", "source_file", "modified", "file_records", "record_no")
_INITIAL_QUOTE_STATES = ("from_outside", "from_inside")
_LINES_PER_CHUNK = 1024


class BrokenFile(ValueError):
    """Raised when a file cannot be parsed in its feed's format."""


def read_records(
    spark: SparkSession, paths_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read all non-empty records from the files under each source's paths.

    The output columns are ``source``, ``source_file``, ``modified`` (the file's modification time),
    ``file_records`` (its record count), ``record_no`` (0 for the header) and ``text`` (without the
    line terminator).
    """
    lines, metrics = materialize_with_metrics(
        _read_lines(spark, paths_by_source),
        spanning=F.expr("collect_set(if(open_from_outside, source, NULL))"),
    )
    splits = materialize(_count_lines_per_split(lines))
    with_offsets = lookup(
        lines.where(_has_text()), splits.where("NOT spans"), _SPLIT_KEY_COLUMNS, "inner"
    )
    records = with_offsets.selectExpr(
        *_RECORD_COLUMNS[:-1], "filled_line + shift AS record_no", "text"
    )
    if metrics["spanning"]:
        candidate_lines = lines.where(F.col("source").isin(metrics["spanning"]))
        multiline_file_lines = lookup(
            candidate_lines, splits.where("spans"), _SPLIT_KEY_COLUMNS, "left_semi"
        )
        records = records.unionByName(_assemble_multiline_records(multiline_file_lines))
    strip_cr_expr = "if(endswith(text, char(13)), left(text, length(text) - 1), text)"
    return records.withColumn("text", F.expr(strip_cr_expr))


def _read_lines(
    spark: SparkSession, paths_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read text lines, with IDs that are consecutive within each split.

    ``line`` increments on every line, and ``filled_line`` only on non-empty lines.
    """
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    scans = {
        source: reader.text([escape_glob(path) for path in paths]).selectExpr(
            "_metadata.file_path AS source_file",
            "_metadata.file_modification_time AS modified",
            "_metadata.file_block_start AS split_start",
            "value AS text",
        )
        for source, paths in paths_by_source.items()
    }
    return union_feeds(scans, "source").withColumns(
        {
            "line": F.monotonically_increasing_id(),
            "filled_line": F.when(_has_text(), F.monotonically_increasing_id()),
            "open_from_outside": ends_inside_quotes("text"),
        }
    )


def _count_lines_per_split(lines: DataFrame) -> DataFrame:
    """Compute each split's offset and whether its file has multiline records (``spans``).

    If it has none, adding ``shift`` to ``filled_line`` gives the record number without a shuffle.
    """
    split_stats = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.expr("min(filled_line) AS first_line"),
        F.expr("count(filled_line) AS records"),
        F.expr("bool_or(open_from_outside) AS spans"),
    )
    return split_stats.select(
        *_SPLIT_KEY_COLUMNS,
        (_split_record_offset() - F.col("first_line")).alias("shift"),
        F.sum("records").over(_file_window()).alias("file_records"),
        F.bool_or("spans").over(_file_window()).alias("spans"),
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records, and number the same files' single-line records in place."""
    chunked = lines.selectExpr("*", f"line div {_LINES_PER_CHUNK} AS chunk")
    annotated = lookup(
        chunked, _summarize_chunks(chunked), [*_SPLIT_KEY_COLUMNS, "chunk"], "inner"
    )
    record_no_expr = (
        "filled_line + shift - size(filter(unfinished, other -> other < filled_line))"
    )
    single_line = annotated.where(F.expr("record_of[line] IS NULL") & _has_text())
    fragments = annotated.selectExpr("*", "record_of[line] AS record_no").where(
        "record_no IS NOT NULL"
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split_start", "line", "text"))
    )
    multiline = fragments.groupBy(*_RECORD_COLUMNS).agg(
        F.array_join(sorted_fragments["text"], "\n").alias("text")
    )
    return single_line.selectExpr(
        *_RECORD_COLUMNS[:-1], f"{record_no_expr} AS record_no", "text"
    ).union(multiline)


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Compute the record numbering metadata for each chunk of a split, without shuffling any text.

    ``record_of`` maps the lines of multiline records to their record number. ``unfinished`` lists
    the non-empty lines that do not end a record, and ``shift`` is the offset from the first
    non-empty line to its record number.

    A split alone does not show whether it starts inside a quoted field, so both initial states are
    evaluated. Composing the splits' transitions from the start of the file gives the actual state.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("line")
    open_from_inside = ends_inside_quotes(F.concat(F.lit('"'), "text")).alias(
        "open_from_inside"
    )
    transitions = lines.select(
        *_SPLIT_KEY_COLUMNS,
        "chunk",
        "line",
        "filled_line",
        "open_from_outside",
        open_from_inside,
    )
    state_columns = {}
    for starts_inside, state in enumerate(_INITIAL_QUOTE_STATES):
        ends_record = F.expr(f"NOT open_{state} AND filled_line IS NOT NULL")
        state_columns[f"ended_{state}"] = F.count_if(ends_record).over(
            _cumulative_window(split_window)
        )
        state_columns[f"continued_{state}"] = F.lag(
            f"open_{state}", 1, bool(starts_inside)
        ).over(split_window)
    line_states = materialize(
        _compose_transitions(transitions, _cumulative_window(split_window)).withColumns(
            state_columns
        )
    )

    is_open = _select_by_quote_state("open")
    record_no = (
        F.col("before") + _select_by_quote_state("ended") - (~is_open).cast("int")
    )
    fragment_entry = F.when(
        is_open | _select_by_quote_state("continued"), F.struct("line", record_no)
    )
    resolved = lookup(
        line_states,
        _resolve_split_start_states(line_states),
        _SPLIT_KEY_COLUMNS,
        "inner",
    )
    chunks = resolved.groupBy(*_SPLIT_KEY_COLUMNS, "chunk", "file_records").agg(
        F.max(record_no - F.col("filled_line")).alias("shift"),
        F.collect_list(F.when(is_open, F.col("filled_line"))).alias("unfinished"),
        F.map_from_entries(F.collect_list(fragment_entry)).alias("record_of"),
    )
    return materialize_for_join(
        chunks, F.octet_length("source_file") + 64 + 24 * F.size("record_of")
    )


def _resolve_split_start_states(line_states: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``starts_inside``) and record offset (``before``)."""
    state_columns = [
        column
        for column in line_states.columns
        if column.startswith(("open_", "ended_"))
    ]
    splits = line_states.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        *(F.expr(f"max_by({column}, line) AS {column}") for column in state_columns)
    )
    file_window = _file_window().orderBy("split_start")
    split_states = (
        _compose_transitions(splits, _cumulative_window(file_window))
        .withColumn(
            "starts_inside", F.lag("open_from_outside", 1, False).over(file_window)
        )
        .withColumn("records", _select_by_quote_state("ended"))
    )
    has_unclosed_quote = (
        F.col("open_from_outside") & F.lead("split_start").over(file_window).isNull()
    )
    start_states, metrics = materialize_with_metrics(
        split_states.select(
            *_SPLIT_KEY_COLUMNS,
            "starts_inside",
            _split_record_offset().alias("before"),
            F.sum("records").over(_file_window()).alias("file_records"),
            F.when(has_unclosed_quote, F.col("source_file")).alias("broken_file"),
        ),
        broken_file=F.min("broken_file"),
    )
    if metrics["broken_file"]:
        raise BrokenFile(
            f"{metrics['broken_file']} has a quoted field that is not closed"
        )
    return start_states


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions over a cumulative window, for both initial states.

    A transition preserves the state, toggles it or resets it to a constant. The resulting state is
    therefore the last reset value, or else the initial state, with all later toggles applied.
    """
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    with_toggle_count = transitions.withColumn(
        "flips", F.count_if(from_outside & ~from_inside).over(window)
    )
    reset_value = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("flips")
    )
    with_last_reset = with_toggle_count.withColumn(
        "last_set", F.last(reset_value, ignorenulls=True).over(window)
    )
    end_states = {
        column: (F.coalesce("last_set", F.lit(initial_state)) + F.col("flips")) % 2 == 1
        for initial_state, column in enumerate(
            ["open_from_outside", "open_from_inside"]
        )
    }
    return with_last_reset.withColumns(end_states).drop("flips", "last_set")


def _select_by_quote_state(prefix: str) -> Column:
    return F.expr(f"if(starts_inside, {prefix}_from_inside, {prefix}_from_outside)")


def _has_text() -> Column:
    return F.expr("text NOT IN ('', char(13))")


def _file_window() -> WindowSpec:
    """Return a window partitioned by file, used only on DataFrames with one row per split."""
    return Window.partitionBy("source_file")


def _split_record_offset() -> Column:
    return F.sum("records").over(_file_window().orderBy("split_start")) - F.col(
        "records"
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
