"""Tests for the toxicity classifier. All sentences and insults are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_values
from tillstar.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    toxicity_score,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_sentence(seed, *terms):
    words = generate_words(seed, 12)
    for index, term in enumerate(terms):
        words.insert(2 + 4 * index, term)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def biased(spark):
    """Return docs and labels where one identity term is only in toxic texts, a common bias."""
    toxic = [
        generate_sentence(n, "immigrants", f"grumblewort{'sxyz'[n % 4]}")
        for n in range(40)
    ]
    non_toxic = [
        generate_sentence(n, ["people", "women", "men"][n % 3]) for n in range(40, 200)
    ]
    non_toxic += [generate_sentence(n, "grumbling") for n in range(200, 210)]
    labels = [(n, int(n < 40)) for n in range(210)] + [(1, 1), (50, None)]
    return make_docs_df(spark, toxic + non_toxic), make_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_counterfactuals_replace_whole_words_within_matching_sentence():
    substitutions = {b"men": [b"women", b"people"]}
    assert list(
        generate_counterfactuals(b"No mention. Men help men! Fine", substitutions)
    ) == [[b"men help men", b"women help women", b"people help people"]]


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(
    biased, model
):
    texts = pa.array(
        [
            generate_sentence(900, "immigrants"),
            generate_sentence(900, "people"),
            generate_sentence(901, "grumblewortiest"),
        ]
    )
    baseline_scores = fit_toxicity_model(*biased, fairness=0).probabilities(texts)
    mention, neutral, insult = model.probabilities(texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        mention == pytest.approx(neutral, abs=0.01) and mention < 0.1 and insult > 0.5
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    non_toxic_text = generate_text(7, 40_000)
    docs_df = make_docs_df(
        spark, [non_toxic_text, non_toxic_text + " grumblewort" * 20, *EDGE_CASE_TEXTS]
    )
    scores = [row[0] for row in docs_df.select(toxicity_score(model)).collect()]
    assert [score >= 0.5 for score in scores] == [False, True] + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert scores[2] == scores[3] == min(scores) > 0


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 1), (3, 1)], 3 / 4)])
def test_empty_or_single_class_labels_yield_smoothed_prior(spark, labels, score):
    docs_df = make_docs_df(spark, EDGE_CASE_TEXTS)
    score_col = toxicity_score(
        fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    ).alias("score")
    assert collect_sorted_values(docs_df.select(score_col), "score") == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )
    assert make_docs_df(spark, []).select(score_col).isEmpty()
