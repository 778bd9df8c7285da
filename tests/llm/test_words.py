"""Tests comparing vectorised tokenization with a pure Python reference."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tillstar.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    TokenizedTexts,
    distinct_per_text,
    pieces,
    shingles,
)

PATTERNS = {
    NON_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb_ \n\x00\x0cÉ9", max_size=40), max_size=6
)
DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)


@pytest.mark.parametrize("word_bytes", PATTERNS, ids=["non-space", "alphanumeric"])
@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_tokens_and_hashes_match_regex_tokenization(word_bytes, texts):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], word_bytes
    )
    expected = [words_of(text, PATTERNS[word_bytes]) for text in texts]
    tokens = [
        tokenized.lower[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert [tokens[start:end] for start, end in pairwise(tokenized.bounds)] == expected
    assert (
        len(set(tokens))
        == len(set(tokenized.hashes()))
        == len(set(zip(tokens, tokenized.hashes())))
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    shingle_hashes, _, bounds = distinct_per_text(
        *shingles(tokenized.hashes(), tokenized.bounds, 3)
    )
    actual = [set(shingle_hashes[start:end]) for start, end in pairwise(bounds)]
    expected = [
        {tuple(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))}
        for tokens in map(words_of, texts)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_chunk_order():
    hashes = TokenizedTexts(pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"])).hashes()
    assert hashes[0] != hashes[1]


def test_batches_cover_each_text_exactly_once():
    texts = pa.array(EDGE_CASE_TEXTS * 5)
    batch_indices = [np.arange(len(texts))[batch] for batch in pieces(texts, 1000)]
    assert len(batch_indices) > 4 and np.concatenate(batch_indices).tolist() == list(
        range(len(texts))
    )
