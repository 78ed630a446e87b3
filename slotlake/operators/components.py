"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.operators.frames import packed_checkpoint
from slotlake.operators.groups import salted_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given ``high`` to ``low`` edges.

    The result has the same two columns and one row per node, excluding the minimum nodes. Uses
    the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): long chains converge in few iterations, the edge count never grows, and no task
    holds a node's full adjacency list.
    """
    edges = packed_checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = packed_checkpoint(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: no node with a lower neighbour has a second edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_join(edges, min_neighbours, ["low"], "left", spread_by=["high"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, min_neighbours, ["high"], spread_by=["low"])
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()
