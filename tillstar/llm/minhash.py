"""Compute b-bit MinHash signatures and link near duplicates within a bounded set of texts.

Follows Li and König, "b-Bit Minwise Hashing" (2010). The probability that two sets share a MinHash
value equals their Jaccard similarity. Only a few bits of each value are stored, so the estimator
corrects for random collisions.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from tillstar.llm.words import (
    TokenizedTexts,
    distinct_per_text,
    factorize,
    ngram_hashes,
    list_array_to_matrix,
    mix64,
    reduce_per_text,
    matrix_to_list_array,
    shingles,
    sum_per_text,
)

SIGNATURE_SCHEMA = (
    "n_shingles long, digest array<long>, bands array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using MinHash locality-sensitive hashing (LSH).

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``threshold``. A signature has ``bands * band_rows`` MinHash values and stores ``bits``
    bits of each. A pair must pass two filters, shared bands and estimated similarity, before the
    exact comparison. Each has a false negative rate of about ``miss_rate`` at the threshold, and a
    much lower one for more similar pairs.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 4
    bits: int = 4
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words must be positive"
            )
        if 64 % self.bits or self.minima * self.bits % 64:
            raise ValueError("the kept bits must fill 64-bit words evenly")
        if not self.min_shared_bands():
            raise ValueError(
                "too few bands, or too many rows per band, for this threshold"
            )

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    def min_shared_bands(self) -> int:
        """Return the minimum number of matching bands for a candidate pair."""
        return _binomial_lower_quantile(
            self.bands, float(self.threshold) ** self.band_rows, self.miss_rate
        )

    def min_estimate(self) -> float:
        """Return the minimum estimated similarity required for an exact comparison."""
        match_prob = float(self.threshold + (1 - self.threshold) / 2**self.bits)
        return self._corrected(
            _binomial_lower_quantile(self.minima, match_prob, self.miss_rate)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, and the per-text offsets."""
        words = TokenizedTexts(texts)
        all_shingles = shingles(words.hashes(), words.bounds, self.shingle_words)
        unique_shingles, _, offsets = distinct_per_text(*all_shingles)
        return unique_shingles, offsets

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, 128-bit set digest, band keys and b-bit sketch."""
        hashes, offsets = self.shingle_sets(texts)
        salts = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        odd_hashes = hashes.astype(np.uint32) | 1
        factors = salts.astype(np.uint32) | 1
        raw_minima = [
            reduce_per_text(np.minimum, odd_hashes * factor, offsets)
            for factor in factors
        ]
        minima = mix64(np.column_stack(raw_minima) + salts)
        bands = ngram_hashes(minima.ravel(), self.band_rows)[:: self.band_rows]
        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        sketch = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        digest = np.column_stack(
            [sum_per_text(hashes, offsets), sum_per_text(mix64(hashes), offsets)]
        )
        matrices = (digest, bands.reshape(len(texts), self.bands), sketch)
        list_arrays = [
            matrix_to_list_array(matrix.astype(np.int64)) for matrix in matrices
        ]
        names = ["n_shingles", "digest", "bands", "sketch"]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), *list_arrays], names
        )

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one sketch to others by counting mismatched fields."""
        diff_bits = (sketch ^ other_sketches).view(np.uint64)
        field_diffs = np.bitwise_or.reduce(
            [diff_bits >> shift for shift in range(self.bits)]
        )
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        n_mismatches = np.bitwise_count(field_diffs & low_bit_mask).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.minima - n_mismatches)

    def links(self, cell: pa.Table) -> pa.Table:
        """Link clusters in a table of texts with signatures, a cluster ``label`` and a ``side``.

        Texts on the same side or in the same cluster are not compared. The result maps each merged
        label to the smallest label in its connected component, so a group of duplicates yields at
        most one row per member rather than one per pair.
        """
        labels = cell["label"].to_numpy()
        sides = cell["side"].to_numpy()
        bands = list_array_to_matrix(cell["bands"], self.bands)
        sketches = list_array_to_matrix(cell["sketch"], self.minima * self.bits // 64)
        hashes, offsets = self.shingle_sets(cell["text"].combine_chunks())
        shingle_ids = np.split(factorize(hashes)[1], offsets[1:-1])
        sizes = np.diff(offsets)
        shingle_mask = np.zeros(len(hashes), bool)
        roots = labels.copy()
        min_bands = self.min_shared_bands()
        min_estimate = self.min_estimate()
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        for i in range(len(cell)):
            remaining = slice(i + 1, None)
            is_eligible = (roots[remaining] != roots[i]) & (
                sides[remaining] != sides[i]
            )
            candidates = i + 1 + np.flatnonzero(is_eligible)
            candidates = candidates[
                (bands[candidates] == bands[i]).sum(axis=1) >= min_bands
            ]
            if len(candidates):
                candidates = candidates[
                    self.estimate(sketches[i], sketches[candidates]) >= min_estimate
                ]
            if not len(candidates):
                continue
            shingle_mask[shingle_ids[i]] = True
            n_intersection = np.array(
                [
                    np.count_nonzero(shingle_mask.take(shingle_ids[j]))
                    for j in candidates
                ]
            )
            shingle_mask[shingle_ids[i]] = False
            n_union = sizes[i] + sizes[candidates] - n_intersection
            matched_roots = roots[
                [
                    i,
                    *candidates[
                        n_intersection * threshold.denominator
                        >= n_union * threshold.numerator
                    ],
                ]
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
        is_relabeled = roots != labels
        return pa.table({"label": labels[is_relabeled], "root": roots[is_relabeled]})

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        collision_prob = 0.5**self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)


def _binomial_lower_quantile(trials: int, p: float, tail_prob: float) -> int:
    """Return the largest k with ``P(X < k) <= tail_prob``, where ``X ~ Binomial(trials, p)``."""
    pmf = (comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials))
    return sum(cdf <= tail_prob for cdf in accumulate(pmf))
