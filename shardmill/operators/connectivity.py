"""Compute connected components by alternating large-star and small-star joins.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both
steps rewire edges towards smaller nodes and never increase the edge count. A chain shrinks by a
constant factor in every pass, and no component is ever collected into a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shardmill.operators.skew import Lookup
from shardmill.sources.scratch import materialize, write_scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """Return every ``node`` that has a neighbour, with the smallest node it can reach as ``component``.

    ``links`` is an edge list with two columns of the same orderable type. Edge direction, duplicate
    edges, self-loops and edges with a null endpoint are ignored.
    """
    pairs = links.toDF("one", "other").filter(col("one") != col("other"))
    edges = materialize(
        pairs.select(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        # A checkpoint would retain Spark's size estimate, whose digit count multiplies with every join in a pass.
        edges = write_scratch_table(_small_star(_large_star(edges)).distinct(), "links")
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def union_components(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find within a task: merge each pair's trees and point every node at the smallest root in its set."""
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest"), join_key
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour."""
    joined = _min_neighbour_lookup(edges, "low").attach(edges, "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    joined = _min_neighbour_lookup(edges, "high").attach(edges)
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").count() == 0
