"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink
geometrically, and a node's neighbors are only ever aggregated to their minimum, so the algorithm
scales to both long paths and high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewell.scale.snapshots import checkpoint, snapshot


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to its ``component``, identified by its smallest node.

    ``input_edges`` holds undirected edges in columns ``a`` and ``b``. Self-loops are not allowed.
    """
    edges = _stored(
        input_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, lowest)")
        nodes = snapshot(
            endpoints.groupBy("node").agg(
                F.min("lowest").alias("lowest"), F.count("*").alias("degree")
            ),
            unsettled=F.count_if(
                (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not nodes.totals["unsettled"]:
            return nodes.rows.select("node", F.col("lowest").alias("component"))
        min_neighbors = nodes.lookup.select(F.col("node").alias("low"), "lowest")
        large_star_edges = edges.join(min_neighbors, "low").select(
            "high", F.col("lowest").alias("low")
        )
        edges = _stored(_small_star(checkpoint(large_star_edges)))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = snapshot(edges.groupBy("high").agg(F.min("low").alias("lowest")))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(min_neighbors.lookup, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _stored(edges: DataFrame) -> DataFrame:
    return snapshot(edges.distinct(), bulk=True).for_next_iteration().rows
