"""Detect benchmark contamination in a corpus using winnowing.

Based on Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). A
window's fingerprint is its minimum k-gram hash, so identical windows always have the same
fingerprint and adjacent windows usually do. Corpus fingerprints are joined to benchmark
fingerprints, and each candidate match is expanded into windows that are verified word by word.

The corpus is read once and never shuffled. The benchmark can be any size: only a bounded-size
bitmap of its fingerprints has to be broadcast.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import filter_by_ids, select_id_and_text, quoted_col
from tillstar.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    ngram_hashes,
    map_texts,
    count_remaining_words,
)
from tillstar.operators.joins import lookup
from tillstar.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Maps (window length, fingerprints, word counts of their texts) to a mask of fingerprints to keep.
Selector = Callable[[int, np.ndarray, np.ndarray], np.ndarray]

_GRAM_WORDS = 5
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BITS_PER_WINDOW = 256
_MAX_BITMAP_BITS = 2**27

_PASSAGE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "length": pa.int32(),
        "start": pa.int64(),
        "text": pa.binary(),
    }
)
_WINNOWED_SCHEMA = "n_words long, passages array<struct<fingerprint:long,length:int,start:long,text:binary>>"


@stored_result
def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with ``benchmark``, a table of ids and texts.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. The
    result contains the id, ``n_words``, the word ``spans`` covered by matching windows (zero-based
    ``start``, exclusive ``end``), their total length ``n_hit``, and the sorted ids of the matching
    ``items``.

    Null and empty texts have no words. Each row is evaluated independently on its full text, even
    if its id is null or duplicated; other columns are ignored. An item with a null id still matches
    but is omitted from ``items``. An empty benchmark matches nothing, and an empty corpus returns
    no rows.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    windows, lengths, bitmap = _build_benchmark_index(benchmark, window_words)
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(
        _length: int, fingerprints: np.ndarray, _n_words: np.ndarray
    ) -> np.ndarray:
        bits = fingerprints % np.uint64(64 * len(broadcast_bitmap.value))
        return (broadcast_bitmap.value[bits >> 6] >> (bits & 63) & 1).astype(bool)

    winnowed = _winnow(
        select_id_and_text(docs, id_column, text_column), lengths, probe_bitmap
    )
    indexed_docs = materialize(
        winnowed.withColumn("row", F.monotonically_increasing_id())
    )
    fingerprints = materialize_for_join(windows.select("fingerprint").distinct(), 16)
    passages = indexed_docs.select("row", F.inline("passages"))
    candidates = lookup(passages, fingerprints, "fingerprint", "left_semi")
    ngrams = materialize_for_join(
        windows.select("words").distinct(), F.octet_length("words") + 16
    )
    matches = materialize(
        lookup(_expand_to_windows(candidates, "row"), ngrams, "words", "left_semi")
    )

    item_matches = lookup(
        matches.select("row", "words").distinct(), windows, "words", "inner"
    )
    items = item_matches.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    overlap = indexed_docs.join(_merge_spans(matches).join(items, "row"), "row", "left")
    return overlap.select(
        F.col("doc_id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark window or share an id with such a row.

    All columns are preserved.
    """
    overlap = find_benchmark_overlap(
        docs,
        benchmark,
        window_words=window_words,
        id_column=id_column,
        text_column=text_column,
    )
    contaminated_ids = overlap.where("n_hit > 0").select(quoted_col(id_column))
    return filter_by_ids(docs, id_column, contaminated_ids, listed=False)


def _build_benchmark_index(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[int], np.ndarray]:
    """Return each item's distinct windows, the distinct window lengths and a fingerprint bitmap."""

    def is_item_window(
        length: int, _fingerprints: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_words, window_words) == length

    items = select_id_and_text(benchmark.toDF("item_id", "text"), "item_id", "text")
    winnowed = _winnow(items, range(1, window_words + 1), is_item_window)
    passages = winnowed.select(F.col("doc_id").alias("item_id"), F.inline("passages"))
    distinct_windows = _expand_to_windows(passages, "item_id").drop("start").distinct()
    windows, metrics = materialize_with_metrics(
        distinct_windows, lengths=F.collect_set("length")
    )

    n_bits = min(
        64 << (metrics["rows"] * _BITS_PER_WINDOW // 64).bit_length(), _MAX_BITMAP_BITS
    )
    bits = windows.selectExpr(f"fingerprint & {n_bits - 1} AS bit")
    grouped_bits = bits.groupBy(F.expr("bit div 64 AS place"))
    table = grouped_bits.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.uint64)
    bitmap[table["place"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return windows, sorted(metrics["lengths"] or []), bitmap


def _winnow(texts: DataFrame, lengths: Iterable[int], selector: Selector) -> DataFrame:
    """Return ``n_words`` and the ``passages`` accepted by ``selector`` for each text.

    A passage is a run of consecutive windows with the same fingerprint.
    """

    def winnow(batch: pa.Array) -> pa.Array:
        words = TokenizedTexts(batch, ALPHANUMERIC)
        hashes = words.hashes()
        remaining_words = count_remaining_words(words.bounds)
        passages: list[list[tuple]] = [[] for _ in range(len(batch))]
        for length in lengths:
            fingerprints, run_starts, run_ends = _fingerprint_runs(
                hashes, remaining_words, length
            )
            rows = np.searchsorted(words.bounds, run_starts, "right") - 1
            for run in np.flatnonzero(
                selector(length, fingerprints, words.counts[rows])
            ):
                row = rows[run]
                start = run_starts[run]
                signed_fp = fingerprints.view(np.int64)[run]
                text = words.lower[
                    words.starts[start] : words.ends[run_ends[run] + length - 1]
                ]
                passages[row].append(
                    (signed_fp, length, start - words.bounds[row], text)
                )
        columns = [pa.array(words.counts), pa.array(passages, pa.list_(_PASSAGE))]
        return pa.StructArray.from_arrays(columns, ["n_words", "passages"])

    winnowed = texts.select(
        "doc_id", map_texts(winnow, _WINNOWED_SCHEMA, "text").alias("winnowed")
    )
    return winnowed.select("doc_id", "winnowed.*")


def _fingerprint_runs(
    hashes: np.ndarray, remaining_words: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's fingerprint and the start positions of its first and last windows."""
    gram_words = min(length, _GRAM_WORDS)
    gram_hashes = ngram_hashes(hashes, gram_words)
    min_hashes = gram_hashes.copy()
    for offset in range(1, length - gram_words + 1):
        np.minimum(min_hashes[:-offset], gram_hashes[offset:], out=min_hashes[:-offset])
    continues_run = np.zeros(len(min_hashes) + 1, bool)
    continues_run[1:-1] = (min_hashes[1:] == min_hashes[:-1]) & (
        remaining_words[:-1] > length
    )
    is_full_window = remaining_words >= length
    run_starts = np.flatnonzero(is_full_window & ~continues_run[:-1])
    return (
        min_hashes[run_starts],
        run_starts,
        np.flatnonzero(is_full_window & ~continues_run[1:]),
    )


def _expand_to_windows(passages: DataFrame, id_column: str) -> DataFrame:
    """Explode passages into one row per window, with ``start`` and space-separated ``words``."""
    tokens = F.regexp_extract_all(F.col("text").cast("string"), F.lit(_WORD_PATTERN), 0)
    offsets = F.explode(F.expr("sequence(0, size(tokens) - length)"))
    exploded = passages.withColumn("tokens", tokens).withColumn("shift", offsets)
    words = "array_join(slice(tokens, shift + 1, length), ' ') AS words"
    return exploded.selectExpr(
        id_column, "fingerprint", "length", "start + shift AS start", words
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into spans and count the words covered."""
    window_spec = Window.partitionBy("row").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = matches.withColumn("after_gap", F.col("start") > prev_max_end)
    with_span_id = with_gap_flag.withColumn(
        "span", F.count_if("after_gap").over(window_spec)
    )
    per_span = with_span_id.groupBy("row", "span")
    spans = per_span.agg(F.min("start").alias("start"), F.max(end).alias("end"))
    return spans.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
