"""Uniform random shuffling into exact-size shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008). The number of rows that each
partition sends to each shard is sampled from the distribution induced by a uniform permutation.
Randomly ordering the rows before and after the exchange makes every permutation equally likely.

Rows are processed with DataFrame functions only. The matrix is sampled from partition row counts.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

# Maximum entries in the communication matrix or the bucket offset table, so both can be broadcast.
MAX_CELLS = 2**20

# monotonically_increasing_id() gives each partition this many consecutive values.
_PARTITION_SPAN = 2**33
_LANES_PER_TASK = 32


def shard_rows(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add a random ``shard`` id and a consecutive ``slot`` index within the shard, both 0-based.

    Shard sizes differ by at most one row. Assignment is independent of column values, so nulls,
    long texts and duplicate rows need no special handling and there is no key skew. Empty input
    returns an empty DataFrame. Existing ``shard`` and ``slot`` columns are replaced. The result is
    deterministic for a given seed and input partitions.
    """
    if not 1 <= num_shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}, not {num_shards}")
    payload = df.drop("shard", "slot")
    temp_names = [f"column{i}" for i in range(len(payload.columns))]
    permuted = _permute_within_partitions(
        payload.toDF(*temp_names).coalesce(MAX_CELLS // num_shards), seed
    )
    sharded = _shuffle_within_shards(
        _assign_shards(permuted, num_shards, seed), num_shards, seed
    )
    return sharded.select(*temp_names, "shard", "slot").toDF(
        *payload.columns, "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard_rows`` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def communication_matrix(
    row_sums: np.ndarray, column_sums: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a partition-by-shard count matrix with the given row and column sums.

    The source partitions are repeatedly bisected, and each group's per-shard counts are randomly
    split between its two halves.
    """
    counts = column_sums[None, :]
    for level_sums in _hierarchical_sums(row_sums[None, :]):
        left = _multivariate_hypergeometric(counts, level_sums[0, ::2], rng)
        counts = np.stack([left, counts - left], axis=1).reshape(-1, len(column_sums))
    return counts[: len(row_sums)]


def hypergeometric(
    good: np.ndarray, bad: np.ndarray, draws: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of good items in ``draws`` draws without replacement.

    Supports any population size, whereas NumPy's sampler is limited to a billion items. Each round
    takes a Bernoulli sample of the population. A sample that fits within the remaining draws is
    accepted and removed from the population; a larger one becomes the next round's population.
    """
    successes = np.zeros_like(good)
    while draws.any():
        probability = draws / np.maximum(good + bad, 1)
        good_sampled = rng.binomial(good, probability)
        bad_sampled = rng.binomial(bad, probability)
        accepted = good_sampled + bad_sampled <= draws
        successes = successes + accepted * good_sampled
        draws = draws - accepted * (good_sampled + bad_sampled)
        good = np.where(accepted, good - good_sampled, good_sampled)
        bad = np.where(accepted, bad - bad_sampled, bad_sampled)
    return successes


def _multivariate_hypergeometric(
    populations: np.ndarray, draws: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``draws`` items without replacement from each row of per-category counts."""
    counts = draws[:, None]
    for level_sums in _hierarchical_sums(populations):
        left = hypergeometric(level_sums[:, ::2], level_sums[:, 1::2], counts, rng)
        counts = np.stack([left, counts - left], axis=2).reshape(len(populations), -1)
    return counts[:, : populations.shape[1]]


def _hierarchical_sums(counts: np.ndarray) -> list[np.ndarray]:
    """Sum each row by halves, then quarters, and so on down to individual counts."""
    depth = (counts.shape[1] - 1).bit_length()
    padded = np.pad(counts, ((0, 0), (0, 2**depth - counts.shape[1])))
    return [
        padded.reshape(len(counts), 2**level, -1).sum(2)
        for level in range(1, depth + 1)
    ]


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Add the source partition id (``sender``) and a random ``rank`` within that partition.

    The rows are materialized so that the counts used to sample the matrix stay valid across task
    retries.
    """
    keyed = df.withColumn(
        "draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    )
    permuted = keyed.sortWithinPartitions("draw").drop("draw")
    materialized = materialize(
        permuted.withColumn("place", F.monotonically_increasing_id())
    )
    return materialized.selectExpr(
        "*",
        f"place div {_PARTITION_SPAN} AS sender",
        f"place % {_PARTITION_SPAN} AS rank",
    )


def _assign_shards(df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``shard`` by splitting each permuted partition into ranges sized by the matrix."""
    counts = sorted(df.groupBy("sender").count().collect()) or [(0, 0)]
    partition_ids, partition_sizes = np.array(counts, np.int64).T
    shard_sizes = (partition_sizes.sum() + np.arange(num_shards)[::-1]) // num_shards
    run_ends = communication_matrix(
        partition_sizes, shard_sizes, np.random.default_rng(seed)
    ).cumsum(axis=1)
    runs = [
        dict(sender=p, run_ends=ends)
        for p, ends in zip(partition_ids.tolist(), run_ends.tolist())
    ]
    schema = "array<struct<sender: long, run_ends: array<long>>>"
    literal = F.from_json(F.lit(json.dumps(runs)), schema)
    matrix = df.sparkSession.range(1, numPartitions=1).select(F.inline(literal))
    shard = F.expr("size(filter(run_ends, run_end -> run_end <= rank))")
    return (
        df.join(F.broadcast(matrix), "sender")
        .withColumn("shard", shard)
        .drop("run_ends")
    )


def _shuffle_within_shards(df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``slot``, the row's random position within its shard.

    Each shard is split into random buckets (``lane``) so that even one shard sorts in parallel.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(min(num_partitions * _LANES_PER_TASK, MAX_CELLS) // num_shards, 1)
    sort_key = F.shiftrightunsigned(F.xxhash64("place", "shard", F.lit(seed)), 2)
    bucketed = df.withColumn("draw", sort_key).selectExpr(
        "*", f"draw div {2**62 // num_buckets + 1} AS lane"
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    bucket_keys = ["shard", "lane"]
    offsets = (
        bucketed.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("offset"))
    )
    rank = F.row_number().over(Window.partitionBy(bucket_keys).orderBy("draw", "place"))
    ranked = bucketed.withColumn("in_lane", rank).join(
        F.broadcast(offsets), bucket_keys, "left"
    )
    return ranked.withColumn("slot", F.col("offset") + F.col("in_lane") - 1)
