"""Cluster near duplicates with b-bit MinHash, keeping task sizes bounded.

1. Compute a signature for every text and pick one representative per distinct shingle set.
2. Select representatives that share enough LSH buckets with others as candidates. Pack them into
   blocks of a few megabytes, co-locating those that share the most buckets.
3. Link near duplicates within each block. If a family (candidates with the same most frequent
   bucket anchor) spans several blocks, replicate its most central text to all of them. This merges
   even a very large group of duplicates in linear time.
4. For buckets that still span several blocks and clusters, compare the texts outside the main
   cluster with each of the bucket's other blocks, so no candidate pair is missed.

Pairs are never materialized, and each link is verified against the full shingle sets.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    estimate_key_bytes,
    filter_by_ids,
    unique_column_name,
    select_id_and_text,
    quoted_col,
    text_or_empty,
)
from tillstar.llm.minhash import SIGNATURE_SCHEMA, MinHash
from tillstar.llm.words import map_texts
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup, spread
from tillstar.operators.ordering import running_totals
from tillstar.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Fixed overhead added to each text's size, which bounds the number of texts in a block.
_ROW_BYTES = 2**12


@stored_result
def near_duplicate_classes(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_bytes: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its cluster).

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text
    shorter than the shingle length forms one shingle. Null or blank texts and rows with a null id
    are never linked. Rows with duplicate ids are each matched on their own text. Other columns are
    ignored, and empty input gives empty output. ``block_bytes`` controls task size and doesn't
    affect the result.
    """
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "text_hash", F.xxhash64("text")
    )
    signatures = _compute_signatures(texts, minhash)
    representatives = signatures.where("digest IS NOT NULL AND row = representative")
    members = _find_shared_buckets(representatives)
    candidates = _assign_candidate_blocks(
        texts, representatives, members, minhash.min_shared_bands(), block_bytes
    )

    labels = candidates.selectExpr(
        "row", "row AS label", "least_id", "block", "centrality"
    )
    labels = _merge_clusters(labels, _link(_assign_diagonal_cells(candidates), minhash))
    comparisons = _plan_remaining_comparisons(
        members, labels, minhash.min_shared_bands()
    )
    if not comparisons.isEmpty():
        cells = comparisons.join(labels.select("row", "label"), "row").join(
            candidates, "row"
        )
        labels = _merge_clusters(
            labels, _link(cells.withColumn("side", F.col("block")), minhash)
        )

    min_ids = labels.groupBy("label").agg(F.min("least_id").alias("linked_id"))
    labels_with_ids = lookup(labels, min_ids, "label", "inner")
    cluster_ids = labels_with_ids.selectExpr("row AS representative", "linked_id")
    return lookup(signatures, cluster_ids, "representative").select(
        F.col("doc_id").alias(id_column),
        "n_shingles",
        F.coalesce("linked_id", "least_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share a retained id, keep the one whose text sorts last. Rows with a null id
    are always kept.
    """
    clusters = near_duplicate_classes(
        docs, minhash, id_column=id_column, text_column=text_column
    )
    with_ids = clusters.toDF("doc_id", "n_shingles", "component_id").where(
        "doc_id IS NOT NULL"
    )
    id_stats = with_ids.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS kept"), F.expr("count(*) AS copies")
    )
    affected_ids, metrics = materialize_with_metrics(
        id_stats.where("NOT kept OR copies > 1"), repeated=F.bool_or("kept")
    )
    unique_docs = filter_by_ids(
        docs, id_column, affected_ids.select("doc_id"), listed=False
    )
    if not metrics["repeated"]:
        return unique_docs
    duplicate_id_docs = filter_by_ids(
        docs, id_column, affected_ids.where("kept").select("doc_id"), listed=True
    )
    window = Window.partitionBy(quoted_col(id_column)).orderBy(
        text_or_empty(text_column).desc()
    )
    rank_column = unique_column_name(docs, "rank")
    ranked = duplicate_id_docs.withColumn(rank_column, F.row_number().over(window))
    return unique_docs.union(ranked.where(F.col(rank_column) == 1).drop(rank_column))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's signature and its shingle set's ``representative`` and ``least_id``."""
    signatures = texts.select(
        "doc_id",
        "text_hash",
        F.octet_length("text").alias("bytes"),
        map_texts(minhash.signatures, SIGNATURE_SCHEMA, "text").alias("signature"),
    ).select("doc_id", "text_hash", "bytes", "signature.*")
    valid_digest = F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    with_row_ids = signatures.withColumn("row", F.monotonically_increasing_id())
    rows = materialize(with_row_ids.withColumn("digest", valid_digest))
    by_digest = rows.where("digest IS NOT NULL").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("row").alias("representative"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
    )
    duplicate_digests = materialize_for_join(
        digest_stats.where("copies > 1").drop("copies"),
        estimate_key_bytes("least_id") + 48,
    )
    return lookup(rows, duplicate_digests, "digest").withColumns(
        {
            "representative": F.coalesce("representative", "row"),
            "least_id": F.coalesce("least_id", "doc_id"),
        }
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of multi-row LSH buckets, with bucket ``size`` and ``anchor`` (min row)."""
    entries = representatives.select("row", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.expr("count(*) size"), F.expr("min(row) anchor")
    )
    return materialize(
        lookup(
            entries,
            materialize_for_join(buckets.where("size > 1"), 24),
            "bucket",
            "inner",
        )
    )


def _assign_candidate_blocks(
    texts: DataFrame,
    representatives: DataFrame,
    members: DataFrame,
    min_bands: int,
    block_bytes: int,
) -> DataFrame:
    """Return the candidates with their signature, text and assigned ``block``.

    Blocks are filled in order of ``family`` and descending ``centrality``, so a family's outliers
    sort last and span few blocks.
    """
    row_stats = members.groupBy("row").agg(
        F.mode("anchor", deterministic=True).alias("family"),
        F.sum("size").alias("centrality"),
        F.count("*").alias("shared_bands"),
    )
    signatures = representatives.drop("digest", "representative", "n_shingles")
    candidate_stats = materialize_for_join(
        row_stats.where(f"shared_bands >= {min_bands}"), 32
    )
    candidates = materialize(signatures.join(candidate_stats, "row"))
    order = ["family", F.desc("centrality"), "row"]
    keys = candidates.select(
        "row", "doc_id", "text_hash", "family", "centrality", "bytes"
    )
    cumulative_bytes = running_totals(
        keys, order, {"filled": F.col("bytes") + _ROW_BYTES}
    )
    blocks = cumulative_bytes.selectExpr(
        "row", "doc_id", "text_hash", f"filled div {block_bytes} AS block"
    )
    candidate_texts = texts.join(
        materialize_for_join(blocks, estimate_key_bytes("doc_id") + 24),
        ["doc_id", "text_hash"],
    )
    deduplicated = candidate_texts.select("row", "block", "text").dropDuplicates(
        ["row"]
    )
    return materialize(
        deduplicated.join(candidates.drop("doc_id", "text_hash", "bytes"), "row")
    )


def _assign_diagonal_cells(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to its block's cell and replicate family centers across their blocks."""
    families = candidates.groupBy("family").agg(
        F.max_by("row", "centrality").alias("row"),
        F.min("block").alias("first"),
        F.max("block").alias("last"),
    )
    multi_block_families = families.where("first < last")
    replica_blocks = multi_block_families.selectExpr(
        "row", "explode(sequence(first, last)) AS host"
    )
    replicas = candidates.join(replica_blocks, "row").where("host != block")
    assignments = candidates.withColumn("host", F.col("block")).unionByName(replicas)
    return assignments.selectExpr(
        "*", "host AS low", "host AS high", "row AS label", "row AS side"
    )


def _plan_remaining_comparisons(
    members: DataFrame, labels: DataFrame, min_bands: int
) -> DataFrame:
    """Assign each ``row`` that needs a cross-block comparison to its (``low``, ``high``) cells.

    If two texts share a bucket but not a cluster, at least one is outside the cluster of the
    bucket's most central text and is listed in ``strays``. A pair is a candidate only if it shares
    at least ``min_bands`` buckets, which skips texts that merely have a passage in common.
    """
    row_labels = materialize_for_join(
        labels.select("row", "label", "block", "centrality"), 32
    )
    labeled_members = members.select("bucket", "row").join(row_labels, "row")
    buckets = labeled_members.groupBy("bucket").agg(
        F.max_by("label", "centrality").alias("main"),
        F.expr("min(label) < max(label) AND min(block) < max(block) AS is_open"),
    )
    unresolved_buckets = materialize_for_join(
        buckets.where("is_open").drop("is_open"), 16
    )
    unresolved_members = lookup(
        labeled_members, unresolved_buckets, "bucket", "inner"
    ).withColumn("open_bands", F.count("*").over(Window.partitionBy("row")))
    by_block = unresolved_members.where(f"open_bands >= {min_bands}").groupBy(
        "bucket", "block"
    )
    bucket_blocks = materialize(
        by_block.agg(
            F.expr("collect_list(row) AS residents"),
            F.expr("collect_list(row) FILTER (WHERE label != main) AS strays"),
        )
    )
    unmatched = bucket_blocks.where("size(strays) > 0").selectExpr(
        "bucket", "block AS origin", "strays"
    )
    block_pairs = (
        bucket_blocks.drop("strays").join(unmatched, "bucket").where("block != origin")
    )
    cell_key = [
        F.expr("least(block, origin) AS low"),
        F.expr("greatest(block, origin) AS high"),
    ]
    sorted_row_ids = F.expr(
        "sort_array(flatten(collect_list(concat(residents, strays)))) AS calls"
    )
    cell_rows = block_pairs.groupBy(cell_key).agg(sorted_row_ids)
    frequent_rows_sql = f"array_distinct(filter(calls, (call, i) -> call = get(calls, i + {min_bands - 1})))"
    return materialize(
        cell_rows.selectExpr("low", "high", f"explode({frequent_rows_sql}) AS row")
    )


def _link(cells: DataFrame, minhash: MinHash) -> DataFrame:
    """Find links between cluster labels in each cell. A cell holds at most two blocks of texts."""

    def link_cell(cell: pa.Table) -> pa.Table:
        return minhash.links(cell.sort_by([("centrality", "descending")]))

    projected = cells.select(
        "low", "high", "label", "side", "centrality", "bands", "sketch", "text"
    )
    grouped = spread(projected, "low", "high").groupBy("low", "high")
    return grouped.applyInArrow(link_cell, "label long, root long")


def _merge_clusters(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel linked clusters with the root of their connected component."""
    roots = connected_components(links).withColumnRenamed("node", "label")
    merged = lookup(labels, roots, "label").withColumn(
        "label", F.coalesce("root", "label")
    )
    return materialize(merged.drop("root"))
