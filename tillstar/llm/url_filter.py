"""URL allowlist and blocklist filtering, using a blocked Bloom filter ahead of an exact join.

The filter follows Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007): a key
sets one bit in each word of a single 512-bit block. Each URL is expanded into the host suffixes and
path prefixes that could match a rule. The filter, whose size is bounded regardless of rule count,
drops nearly all non-matching candidates before any shuffle; a hash join removes false positives.

Uses only built-in DataFrame functions.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    estimate_key_bytes,
    filter_by_ids,
    quoted_col,
    text_or_empty,
)
from tillstar.operators.joins import lookup
from tillstar.sources.scratch import (
    MAX_BROADCAST_BYTES,
    materialize_for_join,
    materialize_with_metrics,
)

_BLOCK_WORDS = 8
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    unlisted: str = "allow",
    bits_per_rule: int = 16,
    max_blocks: int = 2**19,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has three columns: host, path and ``allow`` or ``block``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence;
    ties prefer ``block``, then the lexicographically greatest rule. If no rule matches, ``rule`` is
    null and the verdict defaults to ``unlisted``.

    The host follows the first ``://`` and has A-Z lowercased; query and fragment are ignored. A
    null URL, or one without ``://``, has an empty host and path. Rules without a host or a verdict
    are ignored, and a null rule path matches every path. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output. The Bloom filter has at most
    ``max_blocks`` blocks of 64 bytes; its size never affects the result.
    """
    url = text_or_empty(url_column)
    url_parts = pages.select(
        quoted_col(id_column).alias("id"),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    # Include the id in the key so that a URL shared by many pages does not become a hot key.
    keyed = url_parts.withColumn("page", F.struct("id", "host", "path"))

    normalized_rules, metrics = materialize_with_metrics(
        _normalize_rules(rules),
        depths=F.collect_set("depth"),
        lengths=F.collect_set("length"),
        size=F.sum(estimate_key_bytes("rule") + 16),
    )
    num_blocks = min(
        metrics["rows"] * bits_per_rule // (64 * _BLOCK_WORDS) + 1, max_blocks
    )
    candidates = _generate_candidate_rules(
        keyed, sorted(metrics["depths"] or []), sorted(metrics["lengths"] or [])
    )
    bloom_hits = apply_bloom_filter(
        candidates,
        "rule",
        build_bloom_filter(normalized_rules, "rule", num_blocks),
        num_blocks,
    )
    join_hint = (
        "broadcast" if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )
    matches = lookup(
        bloom_hits,
        normalized_rules.select("rule", "verdict").hint(join_hint),
        "rule",
        "inner",
    )

    priority = F.expr(
        "struct(length(rule) AS size, verdict = 'block' AS blocks, rule, verdict)"
    )
    best_matches = matches.groupBy("page").agg(F.max(priority).alias("winner"))
    classified = keyed.join(
        materialize_for_join(
            best_matches, estimate_key_bytes("page") + estimate_key_bytes("winner")
        ),
        "page",
        "left",
    )
    verdict = F.coalesce("winner.verdict", F.lit(unlisted)).alias("verdict")
    return classified.select(
        F.col("id").alias(id_column), "host", "path", "winner.rule", verdict
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, *, id_column: str = "page_id", **options
) -> DataFrame:
    """Drop every row whose id has a URL blocked by ``classify_urls``, keeping all columns."""
    classified = classify_urls(pages, rules, id_column=id_column, **options)
    blocked_ids = classified.where("verdict = 'block'").select(quoted_col(id_column))
    return filter_by_ids(pages, id_column, blocked_ids, listed=False)


def build_bloom_filter(rows: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the ``key`` column, with one row per non-empty ``block``."""
    one = F.lit(1).cast("long")
    word_aggs = [
        F.bit_or(F.call_function("shiftleft", one, _bit_mask(key, i))).alias(f"word{i}")
        for i in range(_BLOCK_WORDS)
    ]
    return rows.groupBy(_block(key, num_blocks).alias("block")).agg(*word_aggs)


def apply_bloom_filter(
    rows: DataFrame, key: str, bloom: DataFrame, num_blocks: int
) -> DataFrame:
    """Keep the rows whose key may be in the Bloom filter. There are no false negatives."""
    joined = rows.withColumn("block", _block(key, num_blocks)).join(
        F.broadcast(bloom), "block"
    )
    bit_checks = (
        F.getbit(f"word{i}", _bit_mask(key, i)) == 1 for i in range(_BLOCK_WORDS)
    )
    return joined.where(reduce(and_, bit_checks)).select(*rows.columns)


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(num_blocks))


def _bit_mask(key: str, word_index: int) -> Column:
    """Return the key's bit position in a word. Each word uses a separate six bits of one hash."""
    return F.shiftright(F.xxhash64(key), 6 * word_index).bitwiseAND(63).cast("int")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return distinct rules as host + path strings, with host ``depth`` and path ``length``."""
    valid_rules = rules.toDF("host", "path", "verdict").where(
        "host != '' AND verdict IS NOT NULL"
    )
    host = _lower_ascii(F.col("host"))
    path = F.regexp_replace(text_or_empty("path"), "^(?=[^/])", "/")
    return valid_rules.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
    ).distinct()


def _generate_candidate_rules(
    keyed: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Generate each page's candidate rule strings for the given host depths and path lengths."""
    by_depth = keyed.withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
    valid_depths = by_depth.where(F.size(F.split("host", r"\.")) >= F.col("depth"))
    by_length = valid_depths.withColumn(
        "length", F.explode(F.lit(lengths).cast("array<int>"))
    )
    rule_sql = "concat(substring_index(host, '.', -depth), left(path, length)) AS rule"
    return by_length.where("length(path) >= length").selectExpr("page", rule_sql)
