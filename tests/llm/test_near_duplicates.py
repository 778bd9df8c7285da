"""Tests checking near-duplicate clusters against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, generate_words, words_of
from tests.support import collect_sorted_rows, settings
from tillstar.llm.minhash import MinHash
from tillstar.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tillstar.llm.words import list_array_to_matrix
from tillstar.sources import scratch


def brute_force_clusters(texts, threshold):
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in map(words_of, texts)
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingle_sets[n]), root) for n, root in enumerate(roots)]


def apply_random_edits(words, rng, num_edits):
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return edited_words


def test_jaccard_estimate_corrects_for_hash_collisions():
    minhash = MinHash(shingle_words=1, bands=256, bits=1)
    texts = [
        " ".join(map(str, range(start, start + 900))) for start in (0, 0, 100, 300, 900)
    ]
    sketches = list_array_to_matrix(
        minhash.signatures(pa.array(texts)).field("sketch"), 16
    )
    assert minhash.estimate(sketches[0], sketches[1:]) == pytest.approx(
        [1, 0.8, 0.5, 0], abs=0.09
    )


def test_rejects_too_few_bands_for_threshold():
    with pytest.raises(ValueError, match="too few bands"):
        MinHash(threshold=Fraction(1, 2))


@pytest.mark.parametrize("block_bytes", [2**22, 2**15])
def test_clusters_are_exact_regardless_of_block_size(spark, monkeypatch, block_bytes):
    rng = random.Random(3)
    original = generate_words(1, 150)
    shared_prefix = generate_words(2, 80)
    edit_chain = [generate_words(3, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    groups = [
        [original] * 20,
        [apply_random_edits(original, rng, 1 + n % 6) for n in range(90)],
        [shared_prefix + generate_words(100 + n, 4 + n % 40) for n in range(60)],
        [generate_words(500 + n, 30) for n in range(20)],
        edit_chain,
    ]
    texts = [" ".join(words) for group in groups for words in group]
    rng.shuffle(texts)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", block_bytes - 2**16)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(block_bytes - 2**16)}
    ):
        clusters_df = near_duplicate_classes(
            make_docs_df(spark, texts), block_bytes=block_bytes
        )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        texts, Fraction(4, 5)
    )


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    words_a = generate_words(1, 104)
    words_b = generate_words(2, 104)
    long_doc = generate_words(3, 40_000)
    word_lists = [
        words_a,
        words_a[:89],
        words_b,
        words_b[:88],
        long_doc,
        long_doc[5000:],
        long_doc[:30_000],
    ]
    texts = [
        *map(" ".join, word_lists),
        "a b",
        "A\tB",
        "b a",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    clusters_df = near_duplicate_classes(
        make_docs_df(spark, texts), MinHash(threshold=Fraction(85, 100))
    )
    expected = brute_force_clusters(texts, Fraction(85, 100))
    assert [root for *_, root in expected[:10]] == [0, 0, 2, 3, 4, 4, 6, 7, 7, 9]
    assert collect_sorted_rows(clusters_df) == expected


def test_keeps_one_row_per_cluster(spark):
    texts = ["same", "same", "Same", "same", None, None, "other"]
    docs = make_docs_df(spark, texts, [5, 2, 2, None, 7, 8, 9])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "same"), (2, "same"), (7, None), (8, None), (9, "other")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()
