"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from trendlens.operators.joins import join_lookup_table
from trendlens.sources.scratch import materialize


def connected_components(
    edges: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Long paths shrink geometrically
    and the edge count never increases. Each step is materialized, so losing an executor requires
    recomputing at most that step.
    """
    low = least(source_column, target_column).alias("low")
    high = greatest(source_column, target_column).alias("high")
    edges = _materialize_edges(edges.select(high, low))
    while True:
        parents = _materialize_parents(edges)
        # Convergence check: in a star, every node with a smaller neighbour has degree 1.
        if parents.filter(col("degree") > 1).isEmpty():
            break
        edges = _small_star(_large_star(edges, parents))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its parent (smallest neighbour), if it has one."""
    edges_with_parent = join_lookup_table(
        edges, parents.withColumnRenamed("node", "low"), ["low"], spread_by=["high"]
    )
    return edges_with_parent.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    edges_with_parent = join_lookup_table(edges, parents, ["high"], spread_by=["low"])
    return _materialize_edges(
        edges_with_parent.select(child.alias("high"), col("parent").alias("low"))
    )


def _materialize_parents(edges: DataFrame) -> DataFrame:
    """Materialize the smallest neighbour and degree of each node that has a smaller neighbour."""
    return materialize(
        edges.select(explode(array("low", "high")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("parent"), count("*").alias("degree"))
        .filter(col("parent") < col("node"))
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("high") != col("low")).distinct())
