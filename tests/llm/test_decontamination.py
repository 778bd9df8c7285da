"""Tests comparing winnowing with a brute-force n-gram search on a synthetic benchmark."""

import random

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    generate_text,
    words_of,
)
from tests.support import make_df, collect_sorted_rows, settings
from tillstar.llm import decontamination
from tillstar.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tillstar.sources import scratch

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items):
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_ids - {None}),
    )


def assert_matches_brute_force(spark, texts, items):
    overlap_df = find_benchmark_overlap(
        make_docs_df(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    actual = collect_sorted_rows(
        overlap_df, "doc_id", "n_words", "n_hit", positions_expr, "items"
    )
    assert actual == [
        (n, *brute_force_contamination(text, items)) for n, text in enumerate(texts)
    ]


def test_finds_all_overlaps_with_broadcast_disabled_and_undersized_bitmap(
    spark, monkeypatch
):
    rng = random.Random(5)

    def generate_random_text(num_words):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_"]) for _ in range(num_words)
        )

    items = [
        (n, generate_random_text(size))
        for n, size in enumerate([6, 7, 9, 10, 11, 25, 40])
    ]
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", 64)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_brute_force(
            spark, [generate_random_text(size) for size in range(80)], items
        )


def test_overlap_handles_edge_case_texts_and_items(spark):
    item_words = generate_words(1, 30)
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (20, " ".join(item_words[:12])),
        (3, "日本語"),
    ]
    items += [(None, "one two three"), (4, None), (5, "?!"), (6, "la " * 12)]
    texts = [
        generate_text(2, 50_000) + " " + "-".join(item_words[20:]).upper(),
        " ".join(item_words[:9]),
        " ".join(item_words[9:19]) + " gap " + " ".join(item_words[:11]),
        "one two",
        "three, One two three",
        "la " * 3000,
    ]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, items)


def test_only_contaminated_ids_are_dropped(spark):
    docs = make_docs_df(
        spark, ["the Answer", "clean", "clean", None, "answer"], [1, 2, 2, 3, None]
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, "answer")])
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert_matches_brute_force(spark, ["some words"], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
