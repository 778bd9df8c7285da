"""Tests for context-mixing model probabilities, with token counts verified by brute force."""

import random
import string
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    words_of,
)
from tests.support import plan_of, collect_sorted_rows
from tillstar.llm import language_model
from tillstar.llm.context_mixing import ORDERS, byte_grams, initial_parameters
from tillstar.llm.language_model import (
    add_model_scores,
    fit_context_model,
    unigram_scores,
)
from tillstar.llm.words import TokenizedTexts

COMMON_PHRASE = "we go up to it as he is on my ox"
TRAINING_TEXTS = [
    f"{generate_text(n, 200)} {COMMON_PHRASE}" for n in range(150)
] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(make_docs_df(spark, TRAINING_TEXTS))


def log_probability(model, text):
    return model.log_probabilities(
        byte_grams(TokenizedTexts(pa.array([text])))[0]
    ).sum()


def test_byte_grams_normalize_text_and_append_end_marker():
    ngrams, offsets = byte_grams(TokenizedTexts(pa.array([" A\t\tb", None, "c"])))
    decoded = [int(ngram).to_bytes(8).lstrip(b"\0") for ngram in ngrams]
    assert decoded == [
        b"a",
        b"a ",
        b"a b",
        b"a b ",
        b"a b \n",
        b"\n",
        b"c",
        b"c ",
        b"c \n",
    ]
    assert offsets.tolist() == [0, 5, 6, 9]


@pytest.mark.parametrize("context", [b"", b"we go ", b"QXJ##9"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.uint64(int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
    assert np.exp(model.log_probabilities(ngrams)).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_training_improves_likelihood_of_unseen_text(model):
    unseen_text = generate_text(999, 500)
    untrained_model = replace(model, parameters=initial_parameters())
    assert log_probability(model, unseen_text) > log_probability(
        untrained_model, unseen_text
    )
    assert -log_probability(model, unseen_text) / np.log(2) / len(unseen_text) < 2.2


def test_scores_are_sensitive_to_word_order_and_spelling(model):
    reversed_phrase = " ".join(reversed(COMMON_PHRASE.split()))
    assert (
        log_probability(model, COMMON_PHRASE)
        > log_probability(model, reversed_phrase) + 20
    )
    assert log_probability(model, generate_text(999, 50)) > log_probability(
        model, generate_text(999, 50)[::-1]
    )


def test_documents_are_scored_independently_on_full_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 30_000), "Ba  che", "ba che"]
    scored_df = add_model_scores(
        make_docs_df(spark, texts).selectExpr("*", "'old' AS score"), model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "score",
        "bits_per_byte",
    ]
    assert "Exchange" not in plan_of(scored_df)
    _, scores, bits_per_byte = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "bits_per_byte")
    )
    expected = [log_probability(model, text or "") / np.log(10) for text in texts]
    assert scores == pytest.approx(expected, rel=1e-5) and max(scores) < 0
    assert bits_per_byte[-1] == pytest.approx(-scores[-2] / log10(2) / 8)


def test_counts_are_tracked_per_context(spark):
    # Use random letters so that nearly every long context occurs only once.
    text = "".join(random.Random(1).choices(string.ascii_lowercase, k=2000))
    ngrams = byte_grams(TokenizedTexts(pa.array([text])))[0]
    log_odds, _ = fit_context_model(make_docs_df(spark, [text]))._inputs(
        ngrams, left_out=None
    )
    for order, log_odds_by_bit in zip(ORDERS, log_odds):
        for bit, actual in enumerate(log_odds_by_bit):
            prefixes = [
                ngram % 256 ** (order + 1) >> (7 - bit) for ngram in ngrams.tolist()
            ]
            counts = Counter(prefixes)
            zeros, ones = np.array(
                [(counts[prefix & ~1], counts[prefix | 1]) for prefix in prefixes]
            ).T
            tolerance = np.where(np.maximum(zeros, ones) > 32, 0.1, 1e-5)
            assert (
                abs(actual - np.log((ones + 0.4) / (zeros + 0.4))) < tolerance
            ).all()


@pytest.mark.parametrize("max_table_bits", [0, 11])
def test_model_scores_are_independent_of_broadcast_size(spark, model, max_table_bits):
    small_model = fit_context_model(
        make_docs_df(spark, TRAINING_TEXTS), max_table_bits=max_table_bits
    )
    texts = [
        *EDGE_CASE_TEXTS,
        COMMON_PHRASE,
        TRAINING_TEXTS[3],
        generate_text(999, 300),
        generate_text(999, 300),
        COMMON_PHRASE[::-1],
    ]
    scored_df = add_model_scores(
        make_docs_df(spark, texts).selectExpr("*", "'old' AS score"), small_model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "score",
        "bits_per_byte",
    ]
    _, output_texts, scores, bits_per_byte = zip(
        *collect_sorted_rows(scored_df, "doc_id", "text", "score", "bits_per_byte")
    )
    expected = [log_probability(model, text or "") / np.log(10) for text in texts]
    assert scores == pytest.approx(expected, rel=1e-5)
    assert list(output_texts) == texts and scores[-2] == scores[-3]
    assert bits_per_byte[-1] == pytest.approx(
        -scores[-1] / log10(2) / (len(COMMON_PHRASE) + 2)
    )
    assert (
        len(small_model.table.contexts) - len(small_model.short_table.contexts)
        <= 2**max_table_bits
    )
    assert add_model_scores(make_docs_df(spark, []), small_model).isEmpty()


def test_cache_returns_correct_values_on_hash_collisions(model):
    # Build n-grams whose hashes differ from a base value by at most one bit.
    inverse = pow(int(language_model._GRAM_MULTIPLIER) >> 8, -1, 2**56)
    hashes = [base ^ (1 << bit >> 1) for base in (0, 2**56 - 1) for bit in range(57)]
    ngrams = np.array([value * inverse % 2**56 for value in hashes], np.uint64)
    serialized_model = language_model._serialize_model(model)
    first_pass = np.concatenate(
        [
            language_model._cached_log_probabilities(ngram, serialized_model)
            for ngram in ngrams[:, None]
        ]
    )
    assert first_pass == pytest.approx(model.log_probabilities(ngrams), rel=1e-6)
    assert (
        language_model._cached_log_probabilities(ngrams, serialized_model).tolist()
        == first_pass.tolist()
    )


def test_empty_training_set_gives_uniform_byte_probabilities(spark):
    empty_df = make_docs_df(spark, [])
    untrained_model = fit_context_model(empty_df)
    assert log_probability(untrained_model, "ab") == pytest.approx(-4 * np.log(256))
    assert add_model_scores(empty_df, untrained_model).isEmpty()
    assert unigram_scores(empty_df, empty_df).isEmpty()


@pytest.mark.parametrize(("trained_on", "max_common"), [(12, 2**22), (12, 30), (0, 30)])
def test_unigram_scores_are_exact_regardless_of_broadcast_size(
    spark, trained_on, max_common
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n // 2, 90) for n in range(9))]
    counts = Counter(
        token for text in texts[:trained_on] for token in [*words_of(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                pytest.approx(score),
            )
        )
    training_df = make_docs_df(spark, texts[:trained_on])
    scored_df = unigram_scores(
        make_docs_df(spark, texts), training_df, max_common=max_common
    )
    assert collect_sorted_rows(scored_df.drop(*CONFLICTING_COLUMNS)) == expected


def test_arrow_batch_size_is_limited_for_long_texts(spark, monkeypatch):
    def check_batch_size(texts, piece_bytes):
        if texts.nbytes > piece_bytes:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return [slice(None)]

    monkeypatch.setattr(language_model, "pieces", check_batch_size)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    docs = spark.range(0, 100, numPartitions=1).selectExpr(
        "repeat('word ', 20000) || id AS text"
    )
    assert fit_context_model(docs).grams.agg({"count": "sum"}).first()[0] == 10_000_390
    assert spark.conf.get(conf_key) == original_value
