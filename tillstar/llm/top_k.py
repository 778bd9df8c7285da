"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). Vector
dimensions are split round-robin into slices, so a score is the sum of one partial score per slice.
A tile pairs a block of queries with a block of candidates in one slice, and corresponds to a node
with a local score list in the paper.

1. Each tile emits the top partial scores for each query. The k-th highest full score among these
   candidates is the cutoff, a lower bound on the true k-th highest score.
2. A candidate that reaches the cutoff must score at least ``cutoff / slices`` in some slice. Each
   tile emits all partial scores that do. Candidates whose upper bound is too low are pruned.
3. The tiles compute the missing partial scores for the remaining candidates.

Tile size is bounded, and only the emitted entries are passed downstream.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import expand_counts
from tillstar.operators.joins import lookup, spread
from tillstar.operators.ordering import top_rows_per_key
from tillstar.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Maps a tile's columns to batches of query ids, candidate ids and partial scores.
TileFunction = Callable[
    [dict[str, pa.Array]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]

# Scores and partial scores cannot overflow for vectors below this squared norm.
_MAX_SQUARED_NORM = 2**61
_NO_CUTOFF = -(2**62)
_PROBES_PER_RESULT = 20
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2**14
_TILE_KEYS = ["query_block", "row_block", "slice"]


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or outside int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


@stored_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    slices: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs have two columns: an integer id and an integer array. The output columns are
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending id.
    ``skip_own_id`` excludes the candidate with the same id as the query.

    Shorter vectors are treated as zero-padded. Rows are dropped if the id, the vector or any
    component is null, or if the norm is large enough for scores to overflow. Duplicate ids keep
    the lexicographically greatest vector. The result is empty if either input is empty.
    ``slices`` and ``block_rows`` do not affect the result.
    """
    if min(k, slices, block_rows) < 1:
        raise ValueError("k, slices and block_rows must be positive")
    valid_queries, query_metrics = materialize_with_metrics(_clean_vectors(queries))
    # Identical vectors tie for every query, so only those with the smallest ids can be returned.
    pruned = top_rows_per_key(
        _clean_vectors(candidates), ["vector"], ["id"], k + 1
    ).drop("rank_no")
    valid_candidates, candidate_metrics = materialize_with_metrics(pruned)
    num_blocks = [
        m["rows"] // block_rows + 1 for m in (query_metrics, candidate_metrics)
    ]
    grid = _TileGrid(
        *num_blocks,
        slices,
        materialize(_pack_blocks(valid_candidates, "row", num_blocks[1], slices)),
    )
    pair_filter = F.expr("query_id != vec_id" if skip_own_id else "true")

    local_top_k = grid.run(valid_queries, lambda tile: _local_top_k(tile, k + 1)).where(
        pair_filter
    )
    probes = (
        _top_k_per_query(local_top_k, k * slices * _PROBES_PER_RESULT)
        .select("query_id", "vec_id")
        .distinct()
    )
    kth = _top_k_per_query(grid.resolve(valid_queries, probes), k).where(
        f"rank_no = {k}"
    )
    cutoffs = materialize_for_join(
        kth.selectExpr("query_id id", "score cutoff", "vec_id last_id"), 24
    )

    with_cutoffs = valid_queries.join(cutoffs, "id", "left").fillna(
        {"cutoff": _NO_CUTOFF, "last_id": 0}
    )
    slice_scores = grid.run(
        with_cutoffs, lambda tile: _scores_above_cutoff(tile, slices)
    ).where(pair_filter)
    pair_scores = materialize(_sum_slice_scores(slice_scores))
    complete = pair_scores.where(f"slices = {slices}")
    kth_complete = _top_k_per_query(complete, k).where(f"rank_no = {k}")
    refined_cutoffs = kth_complete.selectExpr("query_id AS id", "score AS raised")
    bounds = cutoffs.join(refined_cutoffs, "id", "left").withColumnRenamed(
        "id", "query_id"
    )
    incomplete = pair_scores.where(f"slices < {slices}")
    with_bounds = lookup(
        incomplete, materialize_for_join(bounds, 32), "query_id", "inner"
    )
    upper_bound = f"score + ({slices} - slices) * (cutoff div {slices} + 1)"
    unresolved = with_bounds.where(f"{upper_bound} >= greatest(cutoff, raised)")

    top_k = _top_k_per_query(
        complete.unionByName(grid.resolve(valid_queries, unresolved)), k
    )
    return top_k.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


@dataclass(frozen=True)
class _TileGrid:
    """Tile layout for a search. ``rows`` holds the candidates, packed by block and slice."""

    query_blocks: int
    row_blocks: int
    slices: int
    rows: DataFrame

    def run(
        self,
        queries: DataFrame,
        tile_fn: TileFunction,
        requests: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``tile_fn`` to every tile, or only to the tiles in ``requests`` if given."""

        def map_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    tile = {
                        name: batch[name][row].values for name in batch.column_names
                    }
                    for columns in tile_fn(tile):
                        yield pa.record_batch(
                            list(columns), ["query_id", "vec_id", "score"]
                        )

        packed = _pack_blocks(queries, "query", self.query_blocks, self.slices)
        query_tiles = packed.withColumn("row_block", _explode_range(self.row_blocks))
        candidate_tiles = self.rows.withColumn(
            "query_block", _explode_range(self.query_blocks)
        )
        tiles = spread(query_tiles, *_TILE_KEYS).join(
            spread(candidate_tiles, *_TILE_KEYS).hint("merge"), _TILE_KEYS
        )
        if requests is not None:
            tiles = tiles.join(requests.hint("merge"), _TILE_KEYS)
        return tiles.drop(*_TILE_KEYS).mapInArrow(
            map_tiles, "query_id long, vec_id long, score long"
        )

    def resolve(self, queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compute exact scores for the given query-candidate pairs, which must be distinct."""
        per_tile = pairs.groupBy(
            _block_id("query_id", self.query_blocks).alias("query_block"),
            _block_id("vec_id", self.row_blocks).alias("row_block"),
        )
        pair_lists = per_tile.agg(
            F.collect_list(F.struct("query_id", "vec_id")).alias("pairs")
        )
        requests = pair_lists.withColumn("slice", _explode_range(self.slices))
        return _sum_slice_scores(self.run(queries, _score_pairs, requests))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    renamed = vectors.toDF("id", "vector")
    typed = renamed.selectExpr(
        "bigint(id) AS id", "cast(vector AS array<long>) AS vector"
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    valid = typed.where(f"id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_NORM}")
    return valid.groupBy("id").agg(F.max("vector").alias("vector"))


def _block_id(id_column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_blocks))


def _explode_range(count: int) -> Column:
    return F.explode(F.expr(f"sequence(0L, {count - 1})"))


def _pack_blocks(
    vectors: DataFrame, side: str, num_blocks: int, slices: int
) -> DataFrame:
    """Pack vectors into one row per block and slice, holding that slice's components in id order."""
    sliced = vectors.withColumn("slice", _explode_range(slices)).withColumn(
        "vector", F.expr(f"filter(vector, (x, place) -> place % {slices} = slice)")
    )
    packed = F.sort_array(F.collect_list(F.struct(*vectors.columns))).alias(side)
    return sliced.groupBy(
        _block_id("id", num_blocks).alias(f"{side}_block"), "slice"
    ).agg(packed)


def _sum_slice_scores(slice_scores: DataFrame) -> DataFrame:
    per_pair = slice_scores.groupBy("query_id", "vec_id")
    return per_pair.agg(F.sum("score").alias("score"), F.count("*").alias("slices"))


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_rows_per_key(scores, ["query_id"], [F.desc("score"), "vec_id"], k)


def _local_top_k(tile: dict[str, pa.Array], k: int) -> Iterator[tuple]:
    query_ids, vec_ids = (
        _field_to_numpy(tile[side], "id") for side in ("query", "row")
    )
    k = min(k, len(vec_ids))
    for query_range, scores in _partial_scores(tile):
        top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
        values = np.take_along_axis(scores, top_idx, axis=1)
        yield query_ids[query_range].repeat(k), vec_ids[top_idx.ravel()], values.ravel()


def _scores_above_cutoff(tile: dict[str, pa.Array], slices: int) -> Iterator[tuple]:
    """Yield the partial scores that meet the per-slice threshold.

    Candidates with a larger id than the one that set the cutoff lose ties, so they must strictly
    exceed it.
    """
    query_ids, vec_ids = (
        _field_to_numpy(tile[side], "id") for side in ("query", "row")
    )
    cutoffs, last_ids = (
        _field_to_numpy(tile["query"], name) for name in ("cutoff", "last_id")
    )
    thresholds = -(-cutoffs // slices)
    strict_thresholds = cutoffs // slices + 1
    for query_range, scores in _partial_scores(tile):
        local_idx, vec_idx = np.nonzero(scores >= thresholds[query_range, None])
        query_idx = local_idx + query_range.start
        values = scores[local_idx, vec_idx]
        mask = (values >= strict_thresholds[query_idx]) | (
            vec_ids[vec_idx] <= last_ids[query_idx]
        )
        yield query_ids[query_idx[mask]], vec_ids[vec_idx[mask]], values[mask]


def _score_pairs(tile: dict[str, pa.Array]) -> Iterator[tuple]:
    queries, candidates = _tile_to_matrices(tile)
    for start in range(0, len(tile["pairs"]), _PAIR_BATCH_SIZE):
        pairs = tile["pairs"].slice(start, _PAIR_BATCH_SIZE)
        query_ids = _field_to_numpy(pairs, "query_id")
        vec_ids = _field_to_numpy(pairs, "vec_id")
        left = queries[np.searchsorted(_field_to_numpy(tile["query"], "id"), query_ids)]
        right = candidates[np.searchsorted(_field_to_numpy(tile["row"], "id"), vec_ids)]
        yield query_ids, vec_ids, np.einsum("ij,ij->i", left, right)


def _partial_scores(tile: dict[str, pa.Array]) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the tile's scores in query batches, using the fastest dtype that keeps them exact."""
    queries, candidates = _tile_to_matrices(tile)
    bound = int(np.abs(queries).sum(axis=1).max()) * int(
        np.abs(candidates).max(initial=0)
    )
    dtype = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    left = queries.astype(dtype)
    right = candidates.astype(dtype).T
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_range = slice(start, start + _QUERY_BATCH_SIZE)
        yield query_range, (left[query_range] @ right).astype(np.int64)


def _tile_to_matrices(tile: dict[str, pa.Array]) -> list[np.ndarray]:
    """Build zero-padded query and candidate matrices, truncated to the narrower side's width."""
    vectors = [tile[side].field("vector") for side in ("query", "row")]
    lengths = [pc.list_value_length(side).to_numpy() for side in vectors]
    width = int(min(side.max() for side in lengths))
    matrices = []
    for side, sizes in zip(vectors, lengths):
        row_idx, col_idx, _ = expand_counts(sizes)
        matrix = np.zeros((len(sizes), width), np.int64)
        in_bounds = col_idx < width
        matrix[row_idx[in_bounds], col_idx[in_bounds]] = side.flatten().to_numpy()[
            in_bounds
        ]
        matrices.append(matrix)
    return matrices


def _field_to_numpy(structs: pa.Array, name: str) -> np.ndarray:
    return structs.field(name).to_numpy()
