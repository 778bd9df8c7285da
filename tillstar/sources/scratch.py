"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate size
statistics for broadcast decisions.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import observe_metrics
from tillstar.sources import files

Arguments = ParamSpec("Arguments")

MAX_BROADCAST_BYTES = 16 * 2**20
# Parquet v2 delta-encodes keys and dates, and prefix-compresses string codes.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "PARQUET_2_0",
}
_INTEGER_ENCODED_TYPES = ("int", "bigint", "decimal", "date", "timestamp")

_scoped_folders: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "folders", default=None
)
_use_compact_parquet: ContextVar[bool] = ContextVar("compact", default=False)
_root_lock = threading.Lock()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a ``new_temp_path`` that the enclosing ``scratch_scope``, if any, deletes on exit."""
    path = new_temp_path(spark, label)
    if (tracked_paths := _scoped_folders.get()) is not None:
        tracked_paths[path] = spark
    return path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch and read them back in ``spark`` (by default, their own session)."""
    return _write_table(rows, spark or rows.sparkSession, {})[0]


def materialize_with_metrics(
    rows: DataFrame, stored_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return ``metrics`` and a ``rows`` count from the same pass.

    If given, ``stored_by`` is the column to partition the output by, enabling partition pruning.
    """
    return _write_table(rows, rows.sparkSession, metrics, stored_by)


def materialize_for_join(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize ``rows``, with a broadcast hint if total ``row_bytes`` is within the limit."""
    materialized_df, metric_values = materialize_with_metrics(
        rows, size=F.sum(F.lit(row_bytes))
    )
    return (
        F.broadcast(materialized_df)
        if (metric_values["size"] or 0) <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def stored_result(
    func: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(func)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, func(*args, **kwargs))

    return wrapper


@contextmanager
def scratch_scope() -> Iterator[Collection[str]]:
    """Yield a live view of the scratch paths created in the block, and delete them on exit."""
    tracked_paths: dict[str, SparkSession] = {}
    token = _scoped_folders.set(tracked_paths)
    try:
        yield tracked_paths.keys()
    finally:
        _scoped_folders.reset(token)
        for path, spark in tracked_paths.items():
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def compact_scratch() -> Iterator[None]:
    """Write the block's scratch tables with Parquet encodings suited to keys, codes and dates."""
    token = _use_compact_parquet.set(True)
    try:
        yield
    finally:
        _use_compact_parquet.reset(token)


def compact_parquet_options(
    rows: DataFrame, unique_column: str | None = None
) -> dict[str, str]:
    """Return ``COMPACT_PARQUET`` with per-column dictionary encoding overrides.

    Dictionary encoding is disabled for integer, decimal, date and timestamp columns and for
    ``unique_column``. Delta encoding is about as compact for these, and faster to write.
    """
    delta_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(_INTEGER_ENCODED_TYPES) or name == unique_column
    ]
    return COMPACT_PARQUET | {
        f"parquet.enable.dictionary#{name}": "false" for name in delta_columns
    }


def _write_table(
    rows: DataFrame,
    spark: SparkSession,
    metrics: dict[str, Column],
    stored_by: str | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    path = new_scratch_path(spark, "table")
    observed_df, observation = observe_metrics(rows, metrics)
    writer = observed_df.write.options(
        **(compact_parquet_options(rows) if _use_compact_parquet.get() else {})
    )
    writer.parquet(path, partitionBy=stored_by)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    with _root_lock:
        root = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if root:
            return root.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tillstar-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        return context.getCheckpointDir()
