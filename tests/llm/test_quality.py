"""Tests for the additive model and the quality filter, using synthetic low-quality texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, generate_text
from tests.support import make_df, plan_of, collect_sorted_values
from tillstar.llm.additive_model import fit_additive_model
from tillstar.llm.frames import sample_labelled_docs
from tillstar.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality_model,
    quality_score,
    extract_text_features,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    words = generate_text(seed, 60 + seed).split()
    return ["## ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 5 + 3 * n) for n in range(90)] + [
        junk(n) for n in range(30)
    ]
    labels = [(n, int(n < 90)) for n in range(120)] + [
        (3, 1),
        (4, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        make_docs_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:2000], labels[:2000], pairs=n) for n in (0, 1)
    )

    def compute_accuracy(fitted_model):
        return np.mean(
            (fitted_model.probabilities(features[2000:]) > 0.5) == labels[2000:]
        )

    assert (1, 3) in pairwise_model.tables
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.93
    )


def test_features_are_computed_per_document():
    _, row = extract_text_features(pa.array(["other words", "Ab ab ab ab.\n\n#1\n#1"]))
    features = dict(zip(FEATURES, row, strict=True))
    assert (features["capital_share"], features["symbol_share"]) == (1 / 19, 2 / 19)
    assert (features["repeated_word_share"], features["top_word_repeat_share"]) == (
        3 / 6,
        2 / 6,
    )
    assert (features["repeated_line_share"], features["unfinished_line_share"]) == (
        1 / 3,
        2 / 3,
    )


def test_filter_generalizes_to_unseen_documents(spark, model):
    junk_with_clean_prefix = (
        generate_text(1, 300) + " " + "## ".join(generate_text(2, 30_000).split())
    )
    clean_texts = [
        generate_text(500, 40),
        generate_text(501, 150),
        generate_text(501, 150),
    ]
    docs = make_docs_df(
        spark, [*clean_texts, *map(junk, (51, 52, 53)), junk_with_clean_prefix]
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and "Exchange" not in plan_of(
        filtered_df
    )
    assert collect_sorted_values(filtered_df, "doc_id") == [0, 1, 2]


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = [
        row[0]
        for row in make_docs_df(spark, EDGE_CASE_TEXTS)
        .select(quality_score(model))
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert drop_low_quality(make_docs_df(spark, []), model).isEmpty()


def test_score_defaults_to_one_half_without_labels(spark):
    docs = make_docs_df(spark, EDGE_CASE_TEXTS)
    untrained_model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert set(
        collect_sorted_values(
            docs.select(quality_score(untrained_model).alias("score")), "score"
        )
    ) == {0.5}


def test_sample_respects_size_limit_with_duplicate_rows(spark):
    docs = spark.range(900).selectExpr("id % 300 AS doc_id", "'text' AS text")
    sample_df = sample_labelled_docs(
        docs, spark.range(5000).selectExpr("id", "id % 2"), 25
    )
    assert (
        len(set(collect_sorted_values(sample_df, "doc_id"))) == sample_df.count() == 25
    )
