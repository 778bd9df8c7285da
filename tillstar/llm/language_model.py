"""Score texts with a context-mixing language model and a unigram baseline.

Both models split text on ASCII whitespace, lowercase A-Z, and append an end-of-text marker. Both
train on the full corpus: tasks pre-aggregate their counts and Spark sums the partial results, so
even a very frequent word or passage costs only one row per task.

Neither model prunes counts. Frequent contexts and words are broadcast, and rare ones are joined.
All long contexts of an n-gram end in the same three bytes, so partitioning on those bytes gives
each task complete counts for its contexts, and the join needs only one row per n-gram.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.context_mixing import (
    LONG_ORDERS,
    HASH_MULTIPLIER,
    SHORT_ORDERS,
    ContextModel,
    CountTable,
    byte_grams,
    count_contexts,
    initial_parameters,
    merge_tables,
)
from tillstar.llm.frames import unique_column_name, quoted_col, text_or_empty
from tillstar.llm.words import (
    TokenizedTexts,
    ragged_to_list_array,
    counts_to_offsets,
    factorize,
    find_sorted,
    mix64,
    map_texts,
    pieces,
    sum_per_text,
)
from tillstar.operators.joins import lookup
from tillstar.sources.scratch import (
    materialize_with_metrics,
    scratch_scope,
    stored_result,
)

_CHUNK_BYTES = 2**22
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = _CHUNK_BYTES * 7 // 8
_KEYS_PER_TASK = 2**21
_GRAMS_PER_STEP = 2**10
_GRAMS_PER_LEARNER = 2**19
# A cache slot pair encodes 22 bits of an n-gram. An entry stores the other 34 and a 30-bit value.
_CACHE_BITS = 23
_FREE = np.uint64(2**64 - 1)
_NO_VALUE = np.uint64(2**30 - 1)
_GRAM_MULTIPLIER = HASH_MULTIPLIER
# End-of-text sentinel in a sequence of word hashes.
_END_TOKEN = 0


@dataclass(frozen=True)
class CorpusModel(ContextModel):
    """A context model plus the data needed to score n-grams that its table doesn't cover.

    ``grams`` holds the ``key`` and ``count`` of each of the ``n_grams`` training n-grams.
    ``short_table`` is the short-context subset of the table.
    """

    short_table: CountTable
    grams: DataFrame
    n_grams: int


def fit_context_model(
    train_docs: DataFrame, *, max_table_bits: int = 21, text_column: str = "text"
) -> CorpusModel:
    """Count the contexts of all training texts, then train the mixer online on all of them.

    The model's broadcast table holds the short contexts and at most ``2 ** max_table_bits``
    frequent long ones. Its size doesn't affect the scores: all counts are stored in a scratch
    table, so the model is valid only until the enclosing ``scratch_scope``, if any, exits.

    Null texts are treated as empty and duplicate rows are counted each time. With no training
    rows, every byte has probability 1/256.
    """

    def extract_grams(texts: pa.Array) -> np.ndarray:
        return byte_grams(TokenizedTexts(texts))[0]

    grams, metrics = _materialize_in_batches(
        _count_keys(train_docs, text_column, extract_grams)
    )
    by_suffix = grams.groupBy(
        F.expr(f"key & {256 ** (max(SHORT_ORDERS) + 1) - 1} AS key")
    )
    suffix_counts = by_suffix.agg(F.sum("count").alias("count")).toArrow()
    short_table, _ = count_contexts(
        *_concat_gram_batches(suffix_counts.to_batches()), SHORT_ORDERS
    )
    with scratch_scope():
        trained = _train_mixer(grams, metrics["rows"], short_table, 2**max_table_bits)
    return CorpusModel(
        trained.table, trained.parameters, short_table, grams, metrics["rows"]
    )


def add_model_scores(
    docs: DataFrame, model: CorpusModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text) and ``bits_per_byte`` columns.

    Each word includes one space and the end-of-text marker counts as one byte, so null and empty
    texts are scored on the marker alone. The model is frozen during scoring, so identical texts
    get identical scores. Existing columns with these names are replaced; others pass through.

    No shuffle is needed if the model's table covers all contexts. Otherwise the rows are shuffled;
    to avoid shuffling the text, drop it between ``partial_model_scores`` and
    ``finalize_model_scores``.
    """
    partial_column = unique_column_name(docs, "scores")
    rows = docs.withColumn(partial_column, partial_model_scores(model, text_column))
    return finalize_model_scores(rows, model, partial_column)


def partial_model_scores(model: CorpusModel, text_column: str = "text") -> Column:
    """Return a struct of byte count, log probability of covered n-grams, and uncovered n-grams."""
    broadcast_model = model.grams.sparkSession.sparkContext.broadcast(
        _serialize_model(model)
    )

    def score_common(texts: pa.Array) -> pa.Array:
        grams, offsets = byte_grams(TokenizedTexts(texts))
        log_probs = _cached_log_probabilities(grams, broadcast_model.value)
        uncovered = np.flatnonzero(np.isnan(log_probs))
        log_probs[uncovered] = 0
        rare = ragged_to_list_array(
            grams[uncovered].view(np.int64), np.searchsorted(uncovered, offsets)
        )
        columns = [
            pa.array(np.diff(offsets)),
            pa.array(sum_per_text(log_probs, offsets)),
            rare,
        ]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "common_logs", "rare"])

    schema = "n_bytes long, common_logs double, rare array<long>"
    return map_texts(score_common, schema, text_or_empty(text_column))


def finalize_model_scores(
    rows: DataFrame, model: CorpusModel, partial_column: str
) -> DataFrame:
    """Replace a ``partial_model_scores`` column with ``score`` and ``bits_per_byte``."""
    partial = quoted_col(partial_column)
    row_id = unique_column_name(rows, "row")
    rare_sum_column = unique_column_name(rows, "rest")
    total = partial["common_logs"]
    if model.table.partial:
        with_ids = rows.withColumn(row_id, F.monotonically_increasing_id())
        rows, metrics = _materialize_in_batches(
            with_ids, rare=F.sum(F.size(partial["rare"]))
        )
        log_probs = _score_rare_grams(
            rows.select(partial["rare"].alias("rare")), metrics["rare"] or 0, model
        )
        rare_grams = rows.select(row_id, F.explode(partial["rare"]).alias("key"))
        # Sum as decimals so that the result doesn't depend on row order.
        sum_expr = F.expr("double(sum(cast(log AS decimal(18, 14))))").alias(
            rare_sum_column
        )
        rare_sums = (
            lookup(rare_grams, log_probs, "key", "inner").groupBy(row_id).agg(sum_expr)
        )
        rows = rows.join(rare_sums, row_id, "left")
        total += F.coalesce(rare_sum_column, F.lit(0.0))
    scores = {
        "score": total / log(10),
        "bits_per_byte": -total / log(2) / partial["n_bytes"],
    }
    return rows.withColumns(scores).drop(partial_column, row_id, rare_sum_column)


@stored_result
def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    *,
    max_common: int = 2**22,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with scores from a unigram model with add-one smoothing.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``
    (a log10 probability). Existing columns with these names are replaced; others pass through.
    A null or empty text has only the end-of-text token. Duplicate rows are counted and scored each
    time, and either input may be empty. Tokens are identified by a 64-bit hash.

    Tokens with a relative frequency of at least ``1 / max_common`` are broadcast, which caps the
    broadcast at ``max_common`` tokens. Rare tokens cannot be hot keys and are joined instead. The
    cutoff doesn't affect the result.
    """
    counts, metrics = _materialize_in_batches(
        _count_keys(train_docs, text_column, lambda texts: _tokenize(texts)[0]),
        tokens=F.sum("count"),
    )
    total = metrics["tokens"] or 0
    is_common = F.col("count") >= total / max_common
    common = counts.where(is_common).toArrow().sort_by("key")
    vocab = (
        common["key"].to_numpy(),
        np.log10(np.append(common["count"].to_numpy(), 0) + 1),
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocab)

    def score_common(texts: pa.Array) -> pa.Array:
        (keys, log_counts), (tokens, offsets) = broadcast_vocab.value, _tokenize(texts)
        unique_tokens, codes = factorize(tokens)
        indices = find_sorted(keys, unique_tokens)[codes]
        rare = ragged_to_list_array(
            tokens[indices < 0], counts_to_offsets(sum_per_text(indices < 0, offsets))
        )
        columns = [
            pa.array(np.diff(offsets)),
            pa.array(sum_per_text(log_counts[indices], offsets)),
            rare,
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "common_logs", "rare"])

    score_columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    schema = "n_tokens long, common_logs double, rare array<long>"
    partial = map_texts(score_common, schema, text_or_empty(text_column))
    with_partial = docs.withColumn(unique_column_name(docs, "partial"), partial).drop(
        text_column, *score_columns
    )
    temp_names = [f"column{i}" for i in range(len(with_partial.columns) - 1)]
    flattened = with_partial.toDF(*temp_names, "partial").select(
        *temp_names, "partial.*"
    )
    rows, _ = _materialize_in_batches(
        flattened.withColumn("row", F.monotonically_increasing_id())
    )

    rare = rows.select("row", F.explode("rare").alias("key"))
    matches_by_row = lookup(rare, counts.where(~is_common), "key", "inner").groupBy(
        "row"
    )
    # Sum as decimals so that the result doesn't depend on row order.
    rare_sums = matches_by_row.agg(
        F.expr("count(*) AS n_rare"),
        F.expr("double(sum(cast(log10(count + 1) AS decimal(16, 14)))) AS rare_logs"),
    )
    scored = rows.join(rare_sums, "row", "left").selectExpr(
        *temp_names,
        "n_tokens",
        "n_tokens - size(rare) + coalesce(n_rare, 0)",
        f"{total}L",
        f"common_logs + coalesce(rare_logs, 0) - n_tokens * log10({total + metrics['rows'] + 1})",
    )
    return scored.toDF(*with_partial.columns[:-1], *score_columns)


def _materialize_in_batches(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run ``materialize_with_metrics`` with Arrow batches capped at a few megabytes.

    The JVM and the Python worker each hold several copies of a batch, all off-heap.
    """
    conf = rows.sparkSession.conf
    previous_limit = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        return materialize_with_metrics(rows, **metrics)
    finally:
        conf.set(_BATCH_SETTING, previous_limit)


def _map_batches(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow``, releasing memory after each task so idle workers don't retain it."""

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return rows.mapInArrow(map_and_release, schema)


def _release_memory() -> None:
    """Release unused Arrow and NumPy memory to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _serialize_model(model: ContextModel) -> dict:
    """Serialize a model for broadcasting."""
    return _serialize_table(model.table) | {"parameters": model.parameters}


def _deserialize_model(payload: dict) -> ContextModel:
    """Deserialize a model and cache it in the broadcast dict, which workers keep across tasks."""
    if "model" not in payload:
        payload["model"] = ContextModel(
            _deserialize_table(payload), payload["parameters"]
        )
        _release_memory()
    return payload["model"]


def _serialize_table(table: CountTable) -> dict:
    """Serialize a table, dictionary-encoding and compressing its repetitive, mostly zero slots."""
    slot_buffer = pa.py_buffer(table.slots.take(table.numbers, axis=0).ravel())
    slots = pa.Array.from_buffers(
        pa.binary(32), len(table.numbers), [None, slot_buffer]
    )
    encoded = slots.dictionary_encode()
    unique_slots = encoded.dictionary.buffers()[1][: 32 * len(encoded.dictionary)]
    return {
        "contexts": table.contexts.tobytes(),
        "numbers": encoded.indices.to_numpy().tobytes(),
        "slots": pa.compress(unique_slots, "zstd", asbytes=True),
        "slot_bytes": len(unique_slots),
        "partial": table.partial,
    }


def _deserialize_table(payload: dict) -> CountTable:
    slots = pa.decompress(payload["slots"], payload["slot_bytes"], "zstd", asbytes=True)
    return CountTable(
        np.frombuffer(payload["contexts"], np.int64),
        np.frombuffer(payload["numbers"], np.int32),
        np.frombuffer(slots, np.uint16).reshape(-1, 16),
        payload["partial"],
    )


def _cached_log_probabilities(grams: np.ndarray, payload: dict) -> np.ndarray:
    """Return the log probability of each n-gram, using a per-worker cache.

    The cache is two-way set-associative. An entry holds a tag that identifies the n-gram within
    its slot pair, followed by the value as a float32 without its sign and lowest bit. On a
    collision, an n-gram uses the alternate slot if it is free, or else overwrites its primary slot.
    """
    if "entries" not in payload:
        payload["entries"] = np.full(2**_CACHE_BITS, _FREE)
    cache = payload["entries"]
    slots, tags = _slots_and_tags(grams)
    encoded = cache.take(slots) ^ tags
    misses = np.flatnonzero(encoded >= _NO_VALUE)
    encoded[misses] = cache.take(slots[misses] ^ 1) ^ tags[misses]
    misses = misses[encoded[misses] >= _NO_VALUE]

    uncached_grams, codes = factorize(grams[misses])
    chunks = np.array_split(uncached_grams, len(uncached_grams) // _GRAMS_PER_STEP + 1)
    log_probs = np.concatenate(
        list(map(_deserialize_model(payload).log_probabilities, chunks))
    )
    values = np.abs(log_probs).astype(np.float32).view(np.uint32) >> 1
    slots, tags = _slots_and_tags(uncached_grams)
    cache[slots ^ ((cache[slots] != _FREE) & (cache[slots ^ 1] == _FREE))] = (
        tags | values
    )
    encoded[misses] = values[codes]
    return np.negative(
        (encoded.astype(np.uint32) << 1).view(np.float32), dtype=np.float64
    )


def _slots_and_tags(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each 56-bit n-gram one-to-one to a cache slot and a tag in the high bits of a uint64."""
    hashed = grams * _GRAM_MULTIPLIER
    return (hashed >> (64 - _CACHE_BITS)).view(np.int64), hashed << (_CACHE_BITS - 1)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token after each text, and the per-text offsets."""
    words = TokenizedTexts(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, counts_to_offsets(words.counts + 1)


def _count_keys(
    docs: DataFrame, text_column: str, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` extracted from the texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[0][span]
            for batch in batches
            for span in pieces(batch[0], _CHUNK_BYTES)
        )
        return _merge_key_counts(
            np.unique(extract_keys(chunk).view(np.int64), return_counts=True)
            for chunk in chunks
        )

    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = _map_batches(texts, count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_key_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts by key, flushing whenever the buffer reaches ``_KEYS_PER_TASK`` keys."""
    keys = counts = empty = np.zeros(0, np.int64)
    for new_keys, new_counts in parts:
        keys = np.concatenate([keys, new_keys])
        counts = np.concatenate([counts, new_counts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        keys = keys[group_starts]
        counts = np.add.reduceat(counts[order], group_starts)
        if len(keys) >= _KEYS_PER_TASK:
            yield pa.record_batch({"key": keys, "count": counts})
            keys = counts = empty
    yield pa.record_batch({"key": keys, "count": counts})


def _repartition_by_context(grams: DataFrame, rows: int) -> DataFrame:
    """Co-locate n-grams that share a long context. ``rows`` is the estimated total row count."""
    context_suffix = F.expr(f"key >> 8 & {256 ** min(LONG_ORDERS) - 1}")
    return grams.repartition(rows // _GRAMS_PER_LEARNER + 1, context_suffix)


def _concat_gram_batches(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate record batches into arrays of n-grams and counts."""
    parts = [
        np.stack([batch["key"].to_numpy(), batch["count"].to_numpy()])
        for batch in batches
    ]
    keys, counts = np.hstack([np.zeros((2, 0), np.int64), *parts])
    return keys.view(np.uint64), counts


def _train_mixer(
    grams: DataFrame, rows: int, short_table: CountTable, max_common: int
) -> ContextModel:
    """Train a mixer online on each partition of the n-grams and average the parameters.

    Each task also returns its most frequent long contexts, up to its share of ``max_common``.
    """
    broadcast_table = grams.sparkSession.sparkContext.broadcast(
        _serialize_table(short_table)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _concat_gram_batches(batches)
        if not len(keys):
            return
        long_table, totals = count_contexts(keys, counts, LONG_ORDERS)
        model = ContextModel(
            merge_tables([_deserialize_table(broadcast_table.value), long_table]),
            initial_parameters(),
        )
        squared_gradients = np.zeros(len(model.parameters))
        shuffled = np.argsort(mix64(keys))
        for start in range(0, len(keys), _GRAMS_PER_STEP):
            minibatch = shuffled[start : start + _GRAMS_PER_STEP]
            model.learn(keys[minibatch], counts[minibatch], squared_gradients)
        # Keep or drop contexts with tied counts together; ``CountTable.covers`` relies on this.
        excess = len(totals) - max_common * len(keys) // rows
        is_common = totals > (np.sort(totals)[excess - 1] if excess > 0 else 0)
        table = CountTable(
            long_table.contexts[is_common],
            long_table.numbers[is_common],
            long_table.slots,
            partial=excess > 0,
        )
        yield pa.RecordBatch.from_pylist(
            [_serialize_model(ContextModel(table, model.parameters))]
        )

    table_schema = "contexts binary, numbers binary, slots binary, slot_bytes long, partial boolean"
    schema = f"{table_schema}, parameters array<float>"
    task_models, metrics = materialize_with_metrics(
        _map_batches(_repartition_by_context(grams, rows), train_partition, schema)
    )
    broadcast_table.destroy()
    vectors = (
        np.array(row[0]) for row in task_models.select("parameters").toLocalIterator()
    )
    parameters = (
        np.float32(sum(vectors) / metrics["rows"]) if rows else initial_parameters()
    )
    tables = map(
        _deserialize_table, task_models.drop("parameters").toArrow().to_pylist()
    )
    return ContextModel(merge_tables([short_table, *tables]), parameters)


def _score_rare_grams(
    gram_lists: DataFrame, listed: int, model: CorpusModel
) -> DataFrame:
    """Return the ``log`` probability of each distinct ``key`` in a column of n-gram arrays.

    ``listed`` is the total number of n-grams in the arrays. They are flagged with a count of 0 and
    partitioned together with the training n-grams.
    """
    short_model = ContextModel(model.short_table, model.parameters)
    broadcast_model = gram_lists.sparkSession.sparkContext.broadcast(
        _serialize_model(short_model)
    )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (batch[0].flatten().to_numpy() for batch in batches)
        return _merge_key_counts(
            np.unique(chunk, return_counts=True) for chunk in chunks
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, counts), base_model = _concat_gram_batches(batches), _deserialize_model(
            broadcast_model.value
        )
        query_keys = factorize(keys[counts == 0])[0]
        if not len(query_keys):
            return
        long_table = count_contexts(keys[counts > 0], counts[counts > 0], LONG_ORDERS)[
            0
        ]
        full_model = ContextModel(
            merge_tables([base_model.table, long_table]), base_model.parameters
        )
        chunks = np.array_split(query_keys, len(query_keys) // _GRAMS_PER_STEP + 1)
        log_probs = np.concatenate(list(map(full_model.log_probabilities, chunks)))
        yield pa.record_batch({"key": query_keys.view(np.int64), "log": log_probs})

    query_grams = _map_batches(
        gram_lists, deduplicate, "key long, count long"
    ).selectExpr("key", "0L AS count")
    partitioned = _repartition_by_context(
        model.grams.unionByName(query_grams), model.n_grams + listed
    )
    return _map_batches(partitioned, score_partition, "key long, log double")
