"""An exact edit-distance self-join that avoids all-pairs comparison within a group.

Each string is split into segments. Up to ``k`` edits change at most ``k`` segments; the rest appear
unchanged in the edited string, shifted by earlier insertions and deletions. Each string is therefore
indexed under the signatures obtained by omitting any ``k`` segments, and probes the index with the
signatures of possible matches no longer than itself. This extends the partition filter of Li et
al., "Pass-Join" (2011), from one matching segment to all that must match.

Many strings can share a signature, such as the branch names of a retail chain. Candidate pairs in
these large buckets are filtered by n-gram bitmaps of the omitted segments, which needs no shuffle.
Buckets too large even for that are recursively partitioned on the omitted segments.
"""

from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.grouping import union_all
from tillstar.operators.joins import lookup, sliced_join, spread
from tillstar.sources.scratch import (
    MAX_BROADCAST_BYTES,
    materialize,
    materialize_with_metrics,
    stored_result,
)

MAX_BUCKET_SIZE = 64
_KEPT_SEGMENTS = 2
_BUCKET_BYTES = 17
_NGRAM_SIZES = (1, 2)

# The omitted segments, as (segment index, length delta) pairs.
Gaps = tuple[tuple[int, int], ...]


@stored_result
def similar_pairs(
    rows: DataFrame,
    key: str,
    group: str,
    text: str,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs of rows in the same group with an edit distance of at most ``max_edits``.

    The result has ``key_a < key_b``, ``group`` and ``distance``. Buckets larger than
    ``max_bucket_size`` are filtered by n-gram bitmaps, and those larger than its square are
    subdivided. This threshold does not affect the result.
    """
    projected = rows.selectExpr(f"{key} AS key", f"{group} AS grp", f"{text} AS text")
    records, metrics = materialize_with_metrics(projected)
    texts = records.groupBy("grp", "text").agg(F.count("*").alias("holders"))
    matches = texts.where("holders > 1").selectExpr(
        "*", "text AS other", "0 AS distance"
    )
    if max_edits:
        matches = matches.unionByName(
            _find_similar_text_pairs(texts, metrics["rows"], max_edits, max_bucket_size)
        )

    # Strings were deduplicated for comparison, so expand each match back into its key pairs.
    right_records = records.selectExpr("grp", "text AS other", "key AS other_key")
    right_matches = right_records.join(matches, ["grp", "other"])
    left_records = lookup(records, texts, ["grp", "text"], "inner")
    pairs = sliced_join(left_records, right_matches, ["grp", "text"], "holders")
    return pairs.where("distance > 0 OR key < other_key").selectExpr(
        "least(key, other_key) AS key_a",
        "greatest(key, other_key) AS key_b",
        f"grp AS {group}",
        "distance",
    )


def _find_similar_text_pairs(
    texts: DataFrame, count: int, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Return each pair of similar but unequal strings once.

    The result has the columns of ``texts``, the matching string ``other`` and their ``distance``.
    """
    probe_patterns = _gap_patterns(max_edits)
    index_patterns = [
        gaps for gaps in probe_patterns if not any(delta for _, delta in gaps)
    ]
    listed = probes = texts.selectExpr("*", "xxhash64(grp) AS bucket", "text AS rest")
    candidates = []
    while True:
        listed, probes = _divide(listed, index_patterns), _divide(
            probes, probe_patterns
        )
        probes = _prefilter_probes(probes, listed, count)
        # If at most max_edits characters remain, the whole bucket matches and splitting won't help.
        sizes = listed.groupBy(
            "bucket", F.expr(f"length(rest) > {max_edits} AS divisible")
        ).count()
        sizes = sizes.withColumn(
            "divisible", F.expr(f"divisible AND count > {max_bucket_size**2}")
        )
        large_buckets, metrics = materialize_with_metrics(
            sizes.where(f"count > {max_bucket_size}"), divisible=F.count_if("divisible")
        )
        if metrics["rows"] * _BUCKET_BYTES <= MAX_BROADCAST_BYTES:
            large_buckets = F.broadcast(large_buckets)
        buckets_to_split = large_buckets.where("divisible")
        index_entries = listed.selectExpr("bucket", "grp", "text other")
        small_bucket_entries = lookup(
            index_entries, large_buckets, "bucket", "left_anti"
        )
        candidates.append(probes.join(small_bucket_entries, ["bucket", "grp"]))
        if metrics["rows"] > metrics["divisible"]:
            buckets_to_filter = large_buckets.where("NOT divisible").drop("divisible")
            sides = (
                lookup(side, buckets_to_filter, "bucket", "inner")
                for side in (listed, probes)
            )
            candidates.append(_find_candidate_pairs(*sides, max_edits))
        if not metrics["divisible"]:
            break
        listed = materialize(lookup(listed, buckets_to_split, "bucket", "left_semi"))
        probes = materialize(
            lookup(probes, buckets_to_split, "bucket", "left_semi").distinct()
        )
    return (
        union_all(candidates)
        .where("length(text) > length(other) OR text > other")
        .select(*texts.columns, "other")
        .withColumn("distance", F.levenshtein("text", "other", max_edits))
        .where("distance > 0")
        .distinct()
    )


def _prefilter_probes(probes: DataFrame, listed: DataFrame, count: int) -> DataFrame:
    """Drop most probes for empty buckets before the shuffle.

    Broadcasts a single-hash Bloom filter of the indexed buckets, sized for ``count`` strings up to
    the broadcast limit. Hash collisions only cause false positives.
    """
    num_blocks = min(count + 1, MAX_BROADCAST_BYTES // _BUCKET_BYTES)
    block = F.expr(f"pmod(shiftright(bucket, 6), {num_blocks})")
    bit = F.expr("shiftleft(1L, int(bucket & 63))")
    bitmaps = materialize(
        listed.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits"))
    )
    is_set = (block == F.col("block")) & (bit.bitwiseAND(F.col("bits")) != 0)
    return probes.join(F.broadcast(bitmaps), is_set, "left_semi")


def _find_candidate_pairs(
    listed: DataFrame, probes: DataFrame, max_edits: int
) -> DataFrame:
    """Return the pairs in each bucket whose ``rest`` values may be within ``max_edits``.

    One edit removes at most ``n`` of a string's n-grams, so there are no false negatives.
    """
    index_entries = listed.select(
        "bucket",
        "grp",
        "count",
        F.col("text").alias("other"),
        *(_ngram_bitmap(n).alias(f"has{n}") for n in _NGRAM_SIZES),
    )
    probes = probes.withColumns(
        {f"wants{n}": _ngram_bitmap(n) for n in _NGRAM_SIZES}
    ).drop("rest")
    ngram_filters = (
        f"bit_count({left}{n} & ~{right}{n}) <= {n * max_edits}"
        for n in _NGRAM_SIZES
        for left, right in (("has", "wants"), ("wants", "has"))
    )
    return sliced_join(index_entries, probes, ["bucket", "grp"], "count").where(
        " AND ".join(ngram_filters)
    )


def _ngram_bitmap(n: int) -> Column:
    """Hash the n-grams of ``rest``, including shorter trailing ones, into a 64-bit bitmap."""
    bit_expr = f"shiftleft(1L, hash(substr(rest, place, {n})) & 63)"
    bitmap_expr = f"aggregate(sequence(1, length(rest) + 1), 0L, (bits, place) -> bits | {bit_expr})"
    # If this were nullable, the planner would null-check it for every string, not just those in
    # large buckets.
    return F.expr(f"coalesce({bitmap_expr}, 0L)")


def _gap_patterns(max_edits: int) -> list[Gaps]:
    """List the ways ``max_edits`` edits can change a string's segments without shortening it."""
    patterns = []
    for segments in combinations(range(max_edits + _KEPT_SEGMENTS), max_edits):
        for deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits):
            gaps = tuple(zip(segments, deltas, strict=True))
            # Adjacent gaps act as one, so their length delta is assigned to the last of them.
            is_redundant = any(
                delta and a + 1 == b for (a, delta), (b, _) in pairwise(gaps)
            )
            if (
                sum(deltas) >= 0
                and sum(map(abs, deltas)) <= max_edits
                and not is_redundant
            ):
                patterns.append(gaps)
    return patterns


def _divide(rows: DataFrame, patterns: list[Gaps]) -> DataFrame:
    """Generate one signature per row and gap pattern.

    The retained segments of ``rest`` are hashed into ``bucket``, and the omitted segments become
    the new ``rest``.
    """
    gap_indices = range(len(patterns[0]))
    num_segments = len(gap_indices) + _KEPT_SEGMENTS
    pattern_rows = (
        ", ".join(f"{segment}, {delta}" for segment, delta in p) for p in patterns
    )
    pattern_structs = ", ".join(f"struct({row})" for row in pattern_rows)
    aliases = ", ".join(f"gap{i}, grew{i}" for i in gap_indices)
    exploded = (
        spread(rows, "grp", "text")
        .selectExpr("*", "length(rest) AS size")
        .selectExpr("*", f"inline(array({pattern_structs})) AS ({aliases})")
        .selectExpr(
            "*", f"size - {' - '.join(f'grew{i}' for i in gap_indices)} AS original"
        )
    )

    retained = []
    omitted = []
    position = "0"
    shift = "0"
    for i in gap_indices:
        start = f"int(original * gap{i} div {num_segments} + {shift})"
        shift += f" + grew{i}"
        end = f"int(original * (gap{i} + 1) div {num_segments} + {shift})"
        retained += [f"gap{i}", f"substr(rest, {position} + 1, {start} - {position})"]
        omitted.append(f"substr(rest, {start} + 1, {end} - {start})")
        position = end
    bucket_expr = f"xxhash64(bucket, original, {', '.join(retained)}, substr(rest, {position} + 1))"
    rest_expr = f"concat({', '.join(omitted)})"
    return exploded.withColumns(
        {"bucket": F.expr(bucket_expr), "rest": F.expr(rest_expr)}
    ).select(*rows.columns)
