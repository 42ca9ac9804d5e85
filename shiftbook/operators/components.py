"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is polylogarithmic in the component size, and the edge count never grows.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.sources.folders import Materialiser, materialise, scratch_folder


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(_min_neighbours(edges, "low"), "low", "left").select(
        F.coalesce("lowest", "low").alias("low"), "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_min_neighbours(edges, "high"), "high")
        .select(F.col("lowest").alias("low"), new_high.alias("high"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, hold: Materialiser = materialise
) -> DataFrame:
    """Label each ``node`` in the ``(low, high)`` edges with its ``component``, the smallest reachable node.

    ``low`` must be less than ``high``. The edges are read several times, so they should be materialised.
    Each iteration's output is deleted once the next is written. The result depends on the last
    iteration's output, which is materialised with ``hold``.
    """
    with ExitStack() as previous_stack:
        iterations = 0
        while not _is_star_forest(edges):
            with ExitStack() as current_stack:
                scratch_dir = current_stack.enter_context(
                    scratch_folder(edges.sparkSession)
                )
                edges = materialise(_small_star(_large_star(edges)), scratch_dir)
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            iterations += 1
        if iterations:
            edges = hold(edges)
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = leaves.select("component").distinct().withColumn("node", F.col("component"))
    return leaves.unionByName(roots)
