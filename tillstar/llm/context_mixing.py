"""A vectorised, byte-level context-mixing model.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each
byte is predicted bit by bit. For each context order, a predictor looks up the counts of 0 and 1 in
a hash table. A mixer sums the predictors' log-odds using weights selected by a gate, and an
adaptive probability map (APM) refines the result.

A *gram* packs a byte and its preceding bytes into one integer, with the predicted byte least
significant. A table slot covers one context and one nibble: entry 0 is unused, and entries 1 to 15
are the nodes of a binary tree, each holding quantised counts of 0 and 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillstar.llm.additive_model import logistic
from tillstar.llm.words import (
    LOW_BYTE_MASKS,
    TokenizedTexts,
    counts_to_offsets,
    sum_per_text,
)

# Context orders: the number of preceding bytes that each predictor uses.
# The alphabet bounds the number of short contexts; the number of long ones grows with the corpus.
SHORT_ORDERS, LONG_ORDERS = (0, 1, 2), (3, 4, 6)
ORDERS = SHORT_ORDERS + LONG_ORDERS

# Bijective 56-bit multiplicative hash: an odd constant, shifted past the unused byte.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7D << 8)
_CONTEXT_BITS = 56
_CONTEXTS_PER_STEP = 2**12

# Counts are quantised to 256 levels: exact up to 32, then in steps of 10%.
_LEVELS = np.concatenate([np.arange(32), 32 * 1.1 ** np.arange(224)]).astype(np.float32)
_PRIOR_COUNT = np.float32(0.4)
# The gate encodes how many predictors have seen the node, and how many have reached this count.
_TRUSTED_COUNT = 12
_GATES = (len(ORDERS) + 1) ** 2
# The APM has one row per partial byte and one knot per integer log-odds within +/- this range.
_MAP_RANGE = 12
_MAP_POINTS = 2 * _MAP_RANGE + 1
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class CountTable:
    """Bit counts, keyed by the sorted hashes in ``contexts``.

    ``numbers`` holds each context's index into ``slots``; contexts with equal counts can share one.
    A ``partial`` table omits some rare long contexts, so a missing one may still have been seen.
    """

    contexts: np.ndarray
    numbers: np.ndarray
    slots: np.ndarray
    partial: bool = False

    def covers(self, grams: np.ndarray) -> np.ndarray:
        """Return a mask of the grams for which the table has complete context counts."""
        if not self.partial:
            return np.ones(len(grams), bool)
        # A gram's longest context is also its rarest, so it is the only one to check.
        return self.find(half_byte_events(grams, ORDERS[-1:])[0, 1] >> 4)[1]

    def find(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a slot for each context and a hit mask. Slots are only valid for hits."""
        if not len(self.contexts):
            return np.zeros((*contexts.shape, 16), np.uint16), np.zeros(
                contexts.shape, bool
            )
        (shift, starts), keys, max_index = (
            self._directory,
            contexts.ravel(),
            len(self.contexts) - 1,
        )
        indices = starts.take(keys >> shift)
        pending = np.flatnonzero(self.contexts.take(indices) < keys)
        while len(pending := pending[indices[pending] < max_index]):
            indices[pending] += 1
            pending = pending[self.contexts.take(indices[pending]) < keys[pending]]
        indices = indices.reshape(contexts.shape)
        slots = self.slots.take(self.numbers.take(indices), axis=0)
        return slots, self.contexts.take(indices) == contexts

    @cached_property
    def _directory(self) -> tuple[int, np.ndarray]:
        """The shift that extracts a hash prefix, and the search start offset for each prefix."""
        shift = _CONTEXT_BITS + 1 - len(self.contexts).bit_length()
        starts = np.searchsorted(
            self.contexts[:-1], np.arange(0, 2**_CONTEXT_BITS, 2**shift)
        )
        return shift, starts.astype(np.int32)


@dataclass(frozen=True)
class ContextModel:
    """A context-mixing model: a hash ``table`` of bit counts, plus mixer and APM ``parameters``."""

    table: CountTable
    parameters: np.ndarray

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each gram's last byte, or NaN if not covered."""
        log_probs = np.full(len(grams), np.nan)
        covered = self.table.covers(grams)
        bits, partial_bytes = _extract_bits(grams[covered])
        inputs, gates = self._inputs(grams[covered], left_out=None)
        refined = self._refine(self._mix(inputs, gates), partial_bytes)[0]
        log_loss = np.log1p(np.exp(np.minimum(np.where(bits, -refined, refined), 80)))
        log_probs[covered] = -log_loss.sum(axis=0, dtype=np.float64)
        return log_probs

    def learn(
        self, grams: np.ndarray, counts: np.ndarray, grad_sq_sum: np.ndarray
    ) -> None:
        """Apply one online update, weighting each gram by its frequency in ``counts``.

        The table already includes these grams, so leave-one-out counts are used; otherwise the
        mixer would overfit to contexts seen only once. ``grad_sq_sum`` accumulates, in place, the
        squared gradients that AdaGrad uses to scale each parameter's step size.
        """
        bits, partial_bytes = _extract_bits(grams)
        inputs, gates = self._inputs(grams, left_out=bits)
        mixed = self._mix(inputs, gates)
        refined, knots, weights = self._refine(mixed, partial_bytes)
        mixer_error, apm_error = (
            (bits - logistic(logits)) * counts for logits in (mixed, refined)
        )
        grads = [
            np.bincount(gates.ravel(), (mixer_error * x).ravel(), _GATES)
            for x in inputs
        ]
        knot_indices = np.concatenate([knots, knots + 1]).ravel()
        knot_errors = np.concatenate(
            [apm_error * (1 - weights), apm_error * weights]
        ).ravel()
        grad = np.concatenate(
            [*grads, np.bincount(knot_indices, knot_errors, 256 * _MAP_POINTS)]
        )
        grad_sq_sum += grad**2
        self.parameters[:] += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum + 1)

    @cached_property
    def _meanings(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds and gate lookup tables by entry value: as stored, minus a 0, and minus a 1."""
        levels = np.stack([np.tile(_LEVELS, 256), np.repeat(_LEVELS, 256)])[:, None, :]
        zeros, ones = np.maximum(levels - np.eye(3, dtype=np.float32)[1:, :, None], 0)
        gate = (zeros + ones >= 1) * (len(ORDERS) + 1) + (
            zeros + ones >= _TRUSTED_COUNT
        )
        return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)), gate.astype(
            np.uint8
        )

    def _inputs(
        self, grams: np.ndarray, left_out: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return predictor log-odds indexed by (order, bit, gram) and gates by (bit, gram)."""
        events = half_byte_events(grams)
        slots, hit_mask = self.table.find(events >> 4)
        nodes = (events[0, :, None] & 15 | 16) >> np.arange(4, 0, -1)[:, None]
        nodes += 16 * np.arange(2 * len(grams)).reshape(2, 1, len(grams))
        packed_counts = slots.reshape(len(ORDERS), 32 * len(grams)).take(nodes, axis=1)
        packed_counts *= hit_mask[:, :, None]
        entries = packed_counts.reshape(len(ORDERS), 8, len(grams)).astype(np.int64)
        if left_out is not None:
            entries += (1 + left_out) << 16
        logits, gate_terms = (
            lookup_table.take(entries) for lookup_table in self._meanings
        )
        return logits, gate_terms.sum(axis=0, dtype=np.uint8).astype(np.int64)

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        weights = self.parameters[: len(ORDERS) * _GATES].reshape(len(ORDERS), _GATES)
        return sum(
            weight.take(gates) * logits for weight, logits in zip(weights, inputs)
        )

    def _refine(
        self, mixed: np.ndarray, partial_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return APM-refined log-odds, lower knot indices and upper knot interpolation weights."""
        corrections = self.parameters[len(ORDERS) * _GATES :]
        position = np.clip(mixed + _MAP_RANGE, 0, _MAP_POINTS - 1.001)
        lower = np.floor(position)
        knots = partial_bytes * _MAP_POINTS + lower.astype(np.int64)
        weights = position - lower
        correction = (
            corrections.take(knots) * (1 - weights)
            + corrections.take(knots + 1) * weights
        )
        return mixed + correction, knots, weights


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights followed by all-zero APM corrections."""
    weights = np.full(len(ORDERS) * _GATES, 1 / len(ORDERS))
    return np.concatenate([weights, np.zeros(256 * _MAP_POINTS)]).astype(np.float32)


def byte_grams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte grams of the texts and their per-text offsets.

    Each text is serialised with a space after every word and a trailing line feed.
    """
    data = np.frombuffer(words.lower, np.uint8).copy()
    keep_mask = words.in_word.copy()
    data[words.ends] = ord(" ")
    keep_mask[words.ends] = keep_mask[words.byte_bounds[1:] - 1] = True
    stream = bytes(7) + data[keep_mask].tobytes()
    grams = (
        np.ndarray(len(stream) - 7, ">u8", stream, strides=(1,))
        & LOW_BYTE_MASKS[max(ORDERS) + 1]
    )
    sizes = sum_per_text(words.ends - words.starts + 1, words.bounds) + 1
    offsets = counts_to_offsets(sizes)
    # Mask out context bytes that belong to the previous text.
    for position in range(max(ORDERS)):
        grams[offsets[:-1][sizes > position] + position] &= LOW_BYTE_MASKS[position + 1]
    return grams, offsets


def half_byte_events(grams: np.ndarray, orders: Sequence[int] = ORDERS) -> np.ndarray:
    """Return events packed as ``context_hash << 4 | nibble``, indexed by (order, nibble, gram)."""
    high, low = (grams >> 4) & 15, grams & 15
    contexts = np.stack(
        [((grams >> 8) & LOW_BYTE_MASKS[order]) << 8 | order << 5 for order in orders]
    )
    hashes = np.stack([contexts | 1, contexts | 16 | high], axis=1) * HASH_MULTIPLIER
    return (hashes >> 4 | np.stack([high, low])).view(np.int64)


def count_contexts(
    grams: np.ndarray, counts: np.ndarray, orders: Sequence[int]
) -> tuple[CountTable, np.ndarray]:
    """Build the count table and per-context totals for ``orders`` from grams and their counts."""
    tables, totals = zip(*(_count_order(grams, counts, order) for order in orders))
    merged = merge_tables(tables)
    return merged, np.concatenate(totals)[merged.numbers]


def _count_order(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> tuple[CountTable, np.ndarray]:
    events = half_byte_events(grams, [order]).ravel()
    sort_order = np.argsort(events)
    events = events[sort_order]
    starts = np.flatnonzero(np.diff(events, prepend=-1))
    events = events[starts]
    counts = np.add.reduceat(counts.take(sort_order, mode="wrap"), starts)
    offsets = np.append(np.flatnonzero(np.diff(events >> 4, prepend=-1)), len(events))
    slots = np.empty((len(offsets) - 1, 16), np.uint16)
    for start in range(0, len(slots), _CONTEXTS_PER_STEP):
        bounds = offsets[start : start + _CONTEXTS_PER_STEP + 1]
        batch = slice(bounds[0], bounds[-1])
        size = len(bounds) - 1
        histogram = np.zeros((16, size), np.int64)
        histogram[events[batch] & 15, np.repeat(np.arange(size), np.diff(bounds))] = (
            counts[batch]
        )
        slots[start : start + size] = _pack_slots(histogram)
    table = CountTable(events[offsets[:-1]] >> 4, np.arange(len(slots)), slots)
    return table, sum_per_text(counts, offsets)


def merge_tables(tables: Sequence[CountTable]) -> CountTable:
    """Merge count tables whose contexts are disjoint."""
    contexts = np.concatenate([table.contexts for table in tables])
    sort_order = np.argsort(contexts, kind="stable")
    offsets = counts_to_offsets([len(table.slots) for table in tables])
    slot_ids = np.concatenate(
        [table.numbers + offset for table, offset in zip(tables, offsets)]
    )
    slots = np.concatenate([table.slots for table in tables])
    partial = any(table.partial for table in tables)
    return CountTable(contexts[sort_order], slot_ids[sort_order], slots, partial)


def _pack_slots(nibble_counts: np.ndarray) -> np.ndarray:
    """Pack counts indexed by (nibble, context) into slots of quantised bit counts."""
    node_counts = np.concatenate([np.zeros_like(nibble_counts), nibble_counts])
    for node in range(15, 1, -1):
        node_counts[node] = node_counts[2 * node] + node_counts[2 * node + 1]
    levels = node_counts.astype(np.uint16)
    is_large = node_counts > 32
    levels[is_large] = np.searchsorted(
        (_LEVELS[1:] + _LEVELS[:-1]) / 2, node_counts[is_large]
    )
    return (levels[::2] | levels[1::2] << 8).T


def _extract_bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return target bits and partial bytes (a 1, then the preceding bits) by (bit, gram)."""
    prefixed = (grams & 255).view(np.int64) | 256
    shifts = np.arange(7, -1, -1)[:, None]
    return (prefixed >> shifts & 1).astype(bool), prefixed >> (shifts + 1)
