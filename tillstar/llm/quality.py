"""Text quality classification using an additive model over document-level statistics.

The features are vocabulary-independent, so one model works for any whitespace-delimited language.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillstar.llm.additive_model import AdditiveModel, fit_additive_model
from tillstar.llm.frames import select_id_and_text, sample_labelled_docs, text_or_empty
from tillstar.llm.words import (
    TokenizedTexts,
    distinct_per_text,
    list_array_to_matrix,
    map_texts,
    reduce_per_text,
    matrix_to_list_array,
    shingles,
    sum_per_text,
)
from tillstar.sources.scratch import scratch_scope

# Byte classes whose proportions are used as features. Any other byte counts as a symbol.
_BYTE_KINDS = {
    "letter_share": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
}
_KIND_OF_BYTE = bytes(
    next(
        (
            kind
            for kind, members in enumerate(_BYTE_KINDS.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
_SHORT_WORD_BYTES = 3

FEATURES = (
    "symbol_share",
    *_BYTE_KINDS,
    "log_words",
    "log_mean_word_length",
    "short_word_share",
    "repeated_word_share",
    "top_word_repeat_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
    "unfinished_line_share",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AdditiveModel:
    """Fit a quality classifier on labelled documents.

    ``labels`` has two columns: a document id and a label (1 for high quality, 0 for low quality).
    At most ``max_training_rows`` labelled documents are used, and only their ``FEATURES`` are
    collected to the driver. Null labels are ignored and duplicate ids count once. With no labels,
    the model scores every text 0.5.
    """
    with scratch_scope():
        texts = select_id_and_text(docs, id_column, text_column)
        sample = sample_labelled_docs(texts, labels, max_training_rows)
        features = map_texts(
            lambda batch: matrix_to_list_array(extract_text_features(batch)),
            "array<double>",
            "text",
        )
        table = sample.select("doc_id", "label", features.alias("features")).toArrow()
    sorted_table = table.sort_by("doc_id")
    feature_matrix = list_array_to_matrix(sorted_table["features"], len(FEATURES))
    return fit_additive_model(feature_matrix, sorted_table["label"].to_numpy())


def quality_score(model: AdditiveModel, text_column: str = "text") -> Column:
    """Return the probability that each text is high quality.

    Texts are not truncated, and nulls are scored as empty strings.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return map_texts(score, "double", text_or_empty(text_column))


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    *,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, preserving all columns and avoiding a shuffle.

    Identical texts get the same score, so duplicate rows are all kept or all dropped. Empty input
    returns an empty DataFrame.
    """
    return docs.where(quality_score(model, text_column) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    return np.column_stack(
        [
            _byte_shares(words),
            *_word_features(words, hashes),
            *_line_features(words, hashes),
        ]
    )


def _byte_shares(words: TokenizedTexts) -> np.ndarray:
    sizes = np.diff(words.byte_bounds)
    num_kinds = len(_BYTE_KINDS) + 1
    flat_indices = np.repeat(np.arange(len(sizes)) * num_kinds, sizes)
    flat_indices += np.frombuffer(words.raw.translate(_KIND_OF_BYTE), np.uint8)
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_kinds).reshape(
        -1, num_kinds
    )
    # Exclude the space and line feed that the tokenizer appends to each text.
    counts[:, _KIND_OF_BYTE[ord(" ")]] -= 2
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _word_features(words: TokenizedTexts, hashes: np.ndarray) -> list[np.ndarray]:
    lengths = words.ends - words.starts
    num_words = np.maximum(words.counts, 1)
    _, term_counts, distinct_bounds = distinct_per_text(hashes, words.bounds)
    return [
        np.log1p(words.counts),
        np.log1p(sum_per_text(lengths, words.bounds) / num_words),
        sum_per_text(lengths <= _SHORT_WORD_BYTES, words.bounds) / num_words,
        sum_per_text(term_counts - 1, distinct_bounds) / num_words,
        reduce_per_text(np.maximum, term_counts - 1, distinct_bounds) / num_words,
        _repeated_share(*shingles(hashes, words.bounds, 3)),
    ]


def _line_features(words: TokenizedTexts, hashes: np.ndarray) -> list[np.ndarray]:
    """Compute line features, skipping blank lines. Lines with the same words are duplicates."""
    data = np.frombuffer(words.raw, np.uint8)
    line_feeds = np.flatnonzero(data == ord("\n"))
    word_bounds = np.union1d([0], np.searchsorted(words.starts, line_feeds))
    line_bounds = np.searchsorted(word_bounds, words.bounds)
    num_lines = np.maximum(np.diff(line_bounds), 1)
    is_unterminated = ~np.isin(
        data[words.ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
    )
    return [
        np.log1p(words.counts / num_lines),
        _repeated_share(sum_per_text(hashes, word_bounds), line_bounds),
        sum_per_text(is_unterminated, line_bounds) / num_lines,
    ]


def _repeated_share(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    distinct_bounds = distinct_per_text(values, bounds)[2]
    return np.diff(bounds - distinct_bounds) / np.maximum(np.diff(bounds), 1)
