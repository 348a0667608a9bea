"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii 2014, "Connected Components in MapReduce and Beyond".
No step increases the edge count, and the number of steps is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sparksift.plans.joins import lookup_join
from sparksift.plans.scratch import materialize

_EDGES_PER_TASK = 250_000


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots, and therefore isolated nodes, have no row of their own in the result.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = materialize(
        pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    while True:
        edges, large_star_changes = _materialize_edges(
            _large_star(edges, num_partitions), num_partitions
        )
        edges, small_star_changes = _materialize_edges(
            _small_star(edges, num_partitions), num_partitions
        )
        if not large_star_changes and not small_star_changes:
            return edges.toDF("node", "root")


def _min_lower_neighbors(edges: DataFrame, num_partitions: int) -> DataFrame:
    return (
        edges.groupBy("high").agg(F.min("low").alias("least")).coalesce(num_partitions)
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    min_neighbors = _min_lower_neighbors(edges, num_partitions).withColumnRenamed(
        "high", "low"
    )
    joined = lookup_join(edges, min_neighbors, ["low"], "left", spread_by="high")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup_join(
        edges, _min_lower_neighbors(edges, num_partitions), ["high"], spread_by="low"
    )
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low", "low <> least AS moved"
    )


def _materialize_edges(
    step_edges: DataFrame, num_partitions: int
) -> tuple[DataFrame, int]:
    """Deduplicate and materialize a step's edges, returning them with the number that changed."""
    observation = Observation()
    edges = (
        step_edges.groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
        .coalesce(num_partitions)
    )
    materialized = materialize(
        edges.observe(observation, F.count_if("moved").alias("moved")).drop("moved")
    )
    return materialized, observation.get["moved"]
