"""Tests for per-source targets, tilted sampling rates and rounding rates to copy counts."""

import random

import numpy as np
import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tillstar.llm.mixing import (
    cyclic_weights,
    mix_sources,
    plan_copies,
    round_copies,
    tilted_rates,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
SIZES = np.array([200_000, 900, 40, 7, 1])
COUNTS = np.array([1, 30, 500, 80, 3])


@pytest.mark.parametrize("size_tilt", [0, 0.5, 1])
@pytest.mark.parametrize("share", [0, 0.0001, 0.3, 1, 1.7, 2.9999, 3])
def test_rates_meet_target_and_are_exponentially_tilted(share, size_tilt):
    target = share * (SIZES @ COUNTS)
    rates = tilted_rates(SIZES, COUNTS, target, 3, size_tilt)
    assert (SIZES * COUNTS) @ rates == pytest.approx(target) and rates.max() <= 3
    unclipped = (rates > 1e-200) & (rates < 2.999999)
    multipliers = np.log(rates[unclipped]) / SIZES[unclipped] ** size_tilt
    assert np.allclose(multipliers, multipliers[:1], atol=1e-12)


def test_rounding_long_document_does_not_exceed_target():
    sizes = np.array([1000, 10])
    counts = np.array([1, 100])
    assert round_copies(sizes, counts, np.array([0.6, 0.1])).tolist() == [0, 70]
    assert round_copies(sizes, counts, np.array([1.4, 1.9])).tolist() == [2, 130]


def test_weights_cycle_over_sources_in_code_point_order(spark):
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, "", source) for source in ["b", None, "B", "é", "b", "a"]],
    )
    expected = [(None, 2), ("B", 1), ("a", 2), ("b", 3), ("é", 1)]
    assert collect_sorted_rows(cyclic_weights(docs, [1, 2, 3])) == expected


def test_plan_redistributes_excess_budget_and_is_deterministic(spark):
    rng = random.Random(1)
    words_by_source = {"hot": 24_000, "small": 1000, "middle": 3000, None: 2000}
    rows = []
    for source, remaining in words_by_source.items():
        while size := min(rng.randint(1, 60), remaining):
            rows.append((len(rows), "word " * size, source))
            remaining -= size
    docs = add_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("hot", 2), ("small", 6), ("middle", 2), (None, 0.5)]
    )
    plan_df = plan_copies(docs, weights_df).select("doc_id", "source", "mix.*")
    rerun_df = plan_copies(docs.repartition(5), weights_df).select(
        "doc_id", "source", "mix.*"
    )
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(rerun_df)

    plan_pdf = (
        plan_df.fillna("none").selectExpr("*", "size * copies AS taken").toPandas()
    )
    by_source = plan_pdf.groupby("source")
    targets = {"hot": 14_400, "small": 3000, "middle": 9000, "none": 3600}
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, abs=10)
    assert (
        plan_pdf.copies - plan_pdf.rate
    ).abs().max() < 1 and plan_pdf.copies.max() == 3


def test_mixing_handles_duplicate_null_and_blank_rows(spark):
    duplicate_rows = [(1, "the same row", "a")] * 2000
    edge_case_rows = [
        (None, "long " * 6000, "b"),
        (3, None, "b"),
        (4, "", "c"),
        (5, " ", "unweighted"),
    ]
    docs = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, duplicate_rows + edge_case_rows)
    )
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 1), ("b", 3), ("b", 1), ("c", 1), ("absent", 9)]
    )
    mixed_df = mix_sources(docs, weights_df, budget=1.25)
    assert mixed_df.columns == docs.columns
    copies = dict(collect_sorted_rows(mixed_df.groupBy("doc_id").count()))
    assert copies == {1: pytest.approx(1000, abs=100), None: 2, 3: 1, 4: 1}


def test_handles_empty_input(spark):
    docs = make_df(spark, DOCS_SCHEMA, [])
    assert mix_sources(docs, cyclic_weights(docs, [1])).isEmpty()
