"""Resample sources to target mixture weights using entropy balancing.

Follows Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all sampling rates that
give each source its target word count, it picks those closest in relative entropy to sampling
every document once. The rates have the form ``exp(multiplier * size)``, capped at the copy limit,
and the Lagrange multipliers minimize a convex dual.

Each document contributes to one constraint, so the dual's Hessian is diagonal and the Newton
iterations for all sources run in parallel. They operate on a histogram of document sizes. A source
of n words has fewer than ``sqrt(2 n) + 1`` distinct sizes, so even the largest is a small task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    estimate_key_bytes,
    unique_column_name,
    quoted_col,
    text_or_empty,
)
from tillstar.llm.words import word_count
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import assign_keys, running_totals
from tillstar.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_metrics,
    stored_result,
)

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-12


def plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    size_tilt: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    plan_column: str = "mix",
) -> DataFrame:
    """Add ``plan_column``: a struct of ``size``, ``source_size``, ``target``, ``rate``, ``copies``.

    ``weights`` has two columns, a source and its weight. ``budget`` times the total word count is
    allocated to the sources by weight. Each is capped at ``max_copies`` times its own word count,
    and the excess is redistributed. Each source meets its target to within about half a document.

    With ``size_tilt=1``, documents are weighted equally in the entropy, so the fewest change: long
    ones are dropped or repeated first. With ``size_tilt=0``, words are weighted equally, and all
    documents in a source get the same sampling rate.

    Null is treated as a regular source. Sources without a positive weight get no copies, and
    multiple weights for a source are summed. A null or blank text has size 0 and is kept once,
    unless its source has no weight. Documents of equal size are sampled by a hash of seed, id and
    text, so reruns are reproducible; rows with the same hash are sampled at random. Empty input
    gives empty output. Other columns pass through, and texts are shuffled only if the plan is too
    large to broadcast.
    """
    if budget < 0 or max_copies < 1 or not 0 <= size_tilt <= 1:
        raise ValueError(
            "budget must be at least 0, max_copies at least 1, and size_tilt 0 to 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(quoted_col(source_column).cast("string").alias("name"))
    size = word_count(text_or_empty(text_column))
    sample_hash = F.xxhash64(
        F.lit(seed), quoted_col(id_column), text_or_empty(text_column)
    )
    sample_keys = docs.select(
        source.alias("source"), size.alias("size"), sample_hash.alias("draw")
    )
    quotas = _compute_quotas(sample_keys, weights, budget, max_copies, size_tilt)

    join_key = unique_column_name(docs, "key")
    quota_column = unique_column_name(docs, "quota")
    keyed_quotas = quotas.select(
        F.struct("source", "size").alias(join_key), F.struct("*").alias(quota_column)
    )
    keyed_docs = docs.withColumn(
        join_key, F.struct(source.alias("source"), size.alias("size"))
    )
    joined = keyed_docs.join(
        materialize_for_join(keyed_quotas, 2 * estimate_key_bytes(join_key) + 64),
        join_key,
        "left",
    )
    plan_fields = [
        F.col(quota_column)[name].alias(name)
        for name in ("size", "source_size", "target", "rate")
    ]
    plan = F.struct(
        *plan_fields,
        _copy_count(F.col(quota_column), sample_hash, seed).alias("copies"),
    )
    return joined.withColumn(plan_column, plan).drop(join_key, quota_column)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat or drop rows according to ``plan_copies`` with ``options``, preserving all columns."""
    plan_column = unique_column_name(docs, "plan")
    copy_column = unique_column_name(docs, "copy")
    planned = plan_copies(docs, weights, plan_column=plan_column, **options)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(plan_column)["copies"]))
    return planned.withColumn(copy_column, repeats).drop(plan_column, copy_column)


def cyclic_weights(
    docs: DataFrame, cycle: list[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(
        quoted_col(source_column).cast("string").alias("source")
    ).distinct()
    numbered = assign_keys(sources, "number", order_by=[F.asc_nulls_last("source")])
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select("source", F.get(F.lit(cycle), cycle_index).alias("weight"))


def tilted_rates(
    sizes: np.ndarray,
    counts: np.ndarray,
    target: float,
    max_copies: int,
    size_tilt: float,
) -> np.ndarray:
    """Solve for a source's sampling rates, given its document ``counts`` for positive ``sizes``.

    The dual's gradient is the sampled word count minus the target. The copy limit can make the
    curvature zero, so the solver falls back to bisection when a Newton step leaves the bracket.
    """
    words = (sizes * counts).astype(float)
    tilts = sizes.astype(float) ** size_tilt
    if not 0 < target < max_copies * words.sum():
        return np.full(len(sizes), float(max_copies if target > 0 else 0))
    max_log_rate = math.log(max_copies)
    low = min(math.log(target / words.sum()), 0) / tilts.min()
    high = max_log_rate / tilts.min()
    multiplier = 0.0
    for _ in range(_MAX_NEWTON_STEPS):
        rates = np.exp(np.minimum(multiplier * tilts, max_log_rate))
        gradient = words @ rates - target
        if abs(gradient) <= _TOLERANCE * target:
            break
        low, high = (low, multiplier) if gradient > 0 else (multiplier, high)
        curvature = (words * rates * tilts)[multiplier * tilts <= max_log_rate].sum()
        newton_estimate = multiplier - gradient / curvature if curvature else math.inf
        multiplier = (
            newton_estimate if low <= newton_estimate <= high else (low + high) / 2
        )
    return np.minimum(rates, max_copies)


def round_copies(
    sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Return the total copies per size, rounding each document's rate up or down.

    ``sizes`` must be in descending order. Rounding error carries over to the smaller sizes. Totals
    are rounded to the nearest integer, unless the smaller sizes could only compensate for rounding
    in the other direction.
    """
    copies = counts * rates.astype(np.int64)
    fractions = rates % 1
    remaining, capacity = float((sizes * counts) @ fractions), int(
        (sizes * counts)[fractions > 0].sum()
    )
    carry = 0.0
    for i in np.flatnonzero(fractions):
        size, count = int(sizes[i]), int(counts[i])
        carry, capacity = carry + size * count * fractions[i], capacity - size * count
        ideal = min(max(carry / size, 0), count)
        candidates = range(
            max(math.floor(ideal) - 1, 0), min(math.ceil(ideal) + 1, count) + 1
        )
        *_, extra = min(
            (
                max(n * size - remaining, remaining - n * size - capacity, 0),
                abs(n - ideal),
                n,
            )
            for n in candidates
        )
        carry, remaining = carry - extra * size, remaining - extra * size
        copies[i] += extra
    return copies


@stored_result
def _compute_quotas(
    sample_keys: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    size_tilt: float,
) -> DataFrame:
    """Compute ``base`` copies and the extra-copy hash cutoff ``last_draw`` per source and size."""

    def balance_source(source_histogram: pa.Table) -> pa.Table:
        table = source_histogram.sort_by([("size", "descending")])
        sizes = table["size"].to_numpy()
        counts = table["documents"].to_numpy()
        target = table["target"][0].as_py()
        has_words = sizes > 0
        rates = np.full(len(sizes), float(table["weight"][0].as_py() > 0))
        copies = counts * rates.astype(np.int64)
        rates[has_words] = tilted_rates(
            sizes[has_words], counts[has_words], target, max_copies, size_tilt
        )
        copies[has_words] = round_copies(
            sizes[has_words], counts[has_words], rates[has_words]
        )
        quota_columns = {
            "rate": rates,
            "base": copies // counts,
            "extra": copies % counts,
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | quota_columns)

    hash_counts = materialize(sample_keys.groupBy("source", "size", "draw").count())
    histogram = hash_counts.groupBy("source", "size").agg(
        F.sum("count").alias("documents")
    )
    with_targets = lookup(
        histogram,
        _compute_source_targets(histogram, weights, budget, max_copies),
        "source",
        "inner",
    )
    schema = f"{with_targets.schema.toDDL()}, rate double, base long, extra long"
    quotas = materialize(
        with_targets.groupBy("source").applyInArrow(balance_source, schema)
    )

    ranked = running_totals(
        hash_counts, ["draw"], {"up_to": F.col("count")}, ["source", "size"]
    )
    extras = materialize_for_join(
        quotas.select("source", "size", "extra"), estimate_key_bytes("source") + 16
    )
    cutoff_rows = lookup(ranked, extras, ["source", "size"], "inner").where(
        "extra > up_to - count AND extra <= up_to"
    )
    cutoffs = cutoff_rows.selectExpr(
        "source",
        "size",
        "draw AS last_draw",
        "1 - (up_to - extra) / count AS last_share",
    )
    return quotas.join(cutoffs, ["source", "size"], "left").drop(
        "documents", "weight", "extra"
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``weight`` and ``target`` word count."""
    weights_by_source = weights.toDF("name", "weight").groupBy(
        F.expr("struct(string(name) AS name) AS source")
    )
    sizes = histogram.groupBy("source").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    weighted = sizes.join(
        weights_by_source.agg(F.expr("sum(double(weight)) AS weight")), "source", "left"
    )
    sources, metrics = materialize_with_metrics(
        weighted.withColumn("weight", F.expr("greatest(weight, 0)")),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    word_budget = budget * (metrics["words"] or 0)
    cap = F.col("source_size") * float(max_copies)
    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    level = 0.0
    next_level = word_budget / (metrics["weight"] or 1)
    while next_level > level:
        level = next_level
        is_capped = F.col("weight") * next_level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (word_budget - capped_words) / uncapped_weight if uncapped_weight else level
        )
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def _copy_count(quota: Column, sample_hash: Column, seed: int) -> Column:
    selected_at_cutoff = (sample_hash == quota["last_draw"]) & (
        F.rand(seed) < quota["last_share"]
    )
    extra_copy = F.when(
        (sample_hash < quota["last_draw"]) | selected_at_cutoff, 1
    ).otherwise(0)
    return (quota["base"] + extra_copy).cast("int")
