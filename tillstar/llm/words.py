"""Vectorized tokenization and word hashing for batches of texts within a task.

Texts are processed as UTF-8 bytes. Only A-Z are lowercased and only ASCII separates words, so the
result is independent of locale and Unicode version. A ragged array is a flat array plus
``offsets``, where the values of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup tables of word bytes: all but ASCII whitespace, or only digits, letters and non-ASCII.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# LOW_BYTE_MASKS[n] keeps the n least significant bytes of a 64-bit value.
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_CHUNK_BYTES = 2**19
_ROW_BYTES = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts tokenized into words.

    ``raw`` concatenates the texts, each followed by a space and a line feed, and ``byte_bounds``
    holds their byte offsets. ``lower`` is ``raw`` lowercased. Word ``i`` spans the bytes
    ``starts[i]:ends[i]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> None:
        empty = pa.scalar(b"", pa.large_binary())
        terminator = pa.scalar(b" \n", pa.large_binary())
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(
            filled, empty, terminator
        ).buffers()
        self.byte_bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.raw = data.to_pybytes()[: self.byte_bounds[-1]]
        self.lower = self.raw.lower()
        self.in_word = np.frombuffer(self.raw.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        word_idx, part_idx, offsets = expand_counts((lengths + 7) >> 3)
        parts = self.read(
            self.starts[word_idx] + 8 * part_idx,
            np.minimum(lengths[word_idx] - 8 * part_idx, 8),
        )
        salted = mix64(parts + part_idx.view(np.uint64) * _GOLDEN_RATIO)
        return mix64(sum_per_text(salted, offsets) + lengths.view(np.uint64))

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes of ``lower`` at each position as a little-endian integer."""
        windows = np.ndarray(
            len(self.lower), "<u8", self.lower + bytes(8), strides=(1,)
        )
        return windows[positions] & LOW_BYTE_MASKS[lengths]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ngrams = np.full(len(hashes), size, np.uint64)
    for offset in range(size):
        ngrams *= _GOLDEN_RATIO
        ngrams += padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each word to the end of its text, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``size``-word shingles. A shorter, non-empty text yields one shingle."""
    counts = np.diff(offsets)
    ngrams = ngram_hashes(hashes, size)
    is_valid = count_remaining_words(offsets) >= size
    for count in range(1, size):
        starts = offsets[:-1][counts == count]
        short_texts = hashes[starts[:, None] + np.arange(count)].ravel()
        ngrams[starts], is_valid[starts] = (
            ngram_hashes(short_texts, count)[::count],
            True,
        )
    return ngrams[is_valid], counts_to_offsets(
        np.maximum(counts - size + 1, counts > 0)
    )


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, their counts, and their offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the row lengths of a ragged array to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand row lengths into each value's row index, its index in that row, and the offsets."""
    offsets = counts_to_offsets(counts)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return row_indices, np.arange(offsets[-1]) - offsets[row_indices], offsets


def reduce_per_text(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each text's values with ``ufunc``. Texts with no values yield 0."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's values."""
    return reduce_per_text(np.add, values, offsets)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def ragged_to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return ragged_to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def pieces(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of whole texts, keeping working arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as a chunked Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(lambda texts: pa.array(TokenizedTexts(texts).counts), "long", text)
