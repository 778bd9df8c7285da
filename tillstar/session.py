"""Helpers for creating a Spark session, collecting metrics and running jobs concurrently."""

import contextvars
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an external session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The rows of a hot key compress well, so by default their partition looks too small to split.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Row size for a key and a few integers: the minimum in a shuffle and the maximum in a growing
# hash table.
_SHUFFLED_ROW_BYTES = 20
_HASHED_ROW_BYTES = 200
# Fraction of the heap available to hash tables, after Spark's reserved memory.
_HASH_TABLE_HEAP_FRACTION = 0.5
_RESERVED_HEAP_BYTES = 300 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillstar").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def fits_hash_join(spark: SparkSession, row_count: int) -> bool:
    """Return whether a shuffled hash join's build side of ``row_count`` rows fits in memory.

    Assumes narrow rows with unique keys. Unlike a sort, a hash table cannot spill. Each task reads
    one shuffle partition, or several that AQE coalesces up to the advisory size, provided that no
    core is left idle.
    """
    sc, get_conf = spark.sparkContext, spark.conf.get
    total_cores = sc.defaultParallelism
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        heap = get_conf("spark.driver.memory", "1g")
        cores = total_cores
    else:
        heap = get_conf("spark.executor.memory", "1g")
        cores = int(get_conf("spark.executor.cores", str(total_cores)))
    advisory_bytes = _parse_bytes(
        get_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    )
    coalesced_rows = advisory_bytes / _SHUFFLED_ROW_BYTES
    if get_conf("spark.sql.adaptive.coalescePartitions.parallelismFirst") == "true":
        coalesced_rows = min(coalesced_rows, row_count / total_cores)
    rows_per_task = max(
        row_count / int(get_conf("spark.sql.shuffle.partitions")), coalesced_rows
    )
    return (
        rows_per_task * _HASHED_ROW_BYTES * cores
        <= (_parse_bytes(heap) - _RESERVED_HEAP_BYTES) * _HASH_TABLE_HEAP_FRACTION
    )


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports the row count (``rows``) and ``metrics`` after an action."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, F.expr("count(*) AS rows"), *aggregates), observation


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so small tables don't leave the cluster idle.

    Waits for all tasks to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        # Spark tracks the running query in thread-local properties, so each task gets its own copy.
        futures = {
            key: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(task)
            )
            for key, task in tasks.items()
        }
    return {key: future.result() for key, future in futures.items()}


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ("bkmgtp".index(unit))
