"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup
from tillstar.sources.scratch import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own. Each iteration writes a scratch table, so call this from a
    function decorated with ``stored_result``.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(oriented.where("high > low").distinct())
    changed = True
    while changed:
        next_edges = _small_star(_large_star(edges))
        edges, metrics = materialize_with_metrics(next_edges, moved=F.bool_or("moved"))
        changed = metrics["moved"]
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    rewired = lookup(edges, _min_neighbours(edges), "high", "inner").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
