"""Tests for exact shard sizes, uniform shuffling and a lossless Parquet round trip."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, make_docs_df
from tests.support import plan_of, collect_sorted_rows
from tillstar.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shard_rows,
    write_shards,
)


def test_samples_follow_hypergeometric_distribution():
    num_good, num_bad, num_draws = (np.full(40_000, count) for count in (7, 5, 6))
    counts = np.bincount(
        hypergeometric(num_good, num_bad, num_draws, np.random.default_rng(1)),
        minlength=7,
    )
    expected_pmf = [comb(7, n) * comb(5, 6 - n) / comb(12, 6) for n in range(7)]
    assert counts / 40_000 == pytest.approx(expected_pmf, abs=0.01)


def test_hypergeometric_supports_populations_over_one_billion():
    size = np.full(4000, 2 * 10**12)
    deviations = hypergeometric(size, size, size, np.random.default_rng(1)) - 10**12
    assert abs(deviations.mean()) < 40_000 and deviations.std() == pytest.approx(
        500_000, rel=0.05
    )


@pytest.mark.parametrize("sent", [[12], [0, 12], [5, 0, 3, 4, 0]])
@pytest.mark.parametrize("received", [[12], [4, 4, 4], [1, 0, 11]])
def test_communication_matrix_has_exact_row_and_column_sums(sent, received):
    matrix = communication_matrix(
        np.array(sent), np.array(received), np.random.default_rng(2)
    )
    assert (matrix.sum(1).tolist(), matrix.sum(0).tolist()) == (sent, received)
    assert matrix.min() >= 0


def test_single_row_assignments_are_uniformly_distributed():
    rng = np.random.default_rng(3)
    ones = np.ones(3, np.int64)
    counts = Counter(
        communication_matrix(ones, ones, rng).tobytes() for _ in range(900)
    )
    assert len(counts) == 6 and min(counts.values()) > 110


def test_shards_are_balanced_and_shuffled_with_contiguous_slots(spark):
    sharded_df = shard_rows(spark.range(0, 5003, numPartitions=7), 16)
    assert "Python" not in plan_of(sharded_df) and "SinglePartition" not in plan_of(
        sharded_df
    )
    sharded_pdf = sharded_df.toPandas()
    assert sorted(sharded_pdf.id) == list(range(5003))
    assert sorted(sharded_pdf.groupby("shard").size()) == [312] * 5 + [313] * 11
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in sharded_pdf.groupby("shard")
    )
    assert sharded_pdf.corr().abs().loc["id", ["shard", "slot"]].max() < 0.06
    adjacent_same_shard_rate = sharded_pdf.sort_values("id").shard.diff().eq(0).mean()
    assert adjacent_same_shard_rate == pytest.approx(1 / 16, abs=0.015)


def test_seed_determines_shuffle_order(spark):
    baseline, same_seed, different_seed = (
        collect_sorted_rows(shard_rows(spark.range(60), 4, seed=n)) for n in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, tmp_path):
    docs = make_docs_df(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    sharded_df = shard_rows(docs.selectExpr("*", "'old' AS SHARD"), 32)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        reloaded_df.drop("shard", "slot")
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(reloaded_df, "shard", "slot") == [
        (shard, 0) for shard in range(14)
    ]


def test_handles_empty_input(spark):
    assert shard_rows(make_docs_df(spark, []), 3).isEmpty()
