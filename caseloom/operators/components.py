"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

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

from caseloom.operators.groups import find_skewed_keys, skew_join
from caseloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has endpoint columns ``a`` and ``b``. Roots have no output row of their own.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten long paths geometrically and never increase the edge
    count. Edges of high-degree nodes are spread across tasks to mitigate skew.
    """
    edges = materialize(
        edge_list.filter("a != b")
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _has_converged(degrees := _compute_degrees(edges)):
        skewed_nodes = find_skewed_keys(degrees, ["end"])
        edges = materialize(_small_star(_large_star(edges, skewed_nodes), skewed_nodes))
    return edges


def _with_min_neighbour(
    edges: DataFrame, endpoint: str, skewed_nodes: DataFrame
) -> DataFrame:
    """Add the ``smallest`` neighbour of ``endpoint``, or null if none is smaller than the endpoint."""
    min_neighbours = edges.groupBy(col("node").alias(endpoint)).agg(
        F.min("root").alias("smallest")
    )
    skewed_keys = skewed_nodes.withColumnRenamed("end", endpoint)
    return skew_join(
        edges, min_neighbours, [endpoint], ["node", "root"], "left", skewed_keys
    )


def _large_star(edges: DataFrame, skewed_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to itself if smaller."""
    edges_with_min = _with_min_neighbour(edges, "root", skewed_nodes)
    return edges_with_min.select(
        "node", coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame, skewed_nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        _with_min_neighbour(edges, "node", skewed_nodes)
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each endpoint (``end``) with its degree ``n`` and whether it ``points`` to a root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("n")
    )


def _has_converged(degrees: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    return degrees.filter("points = 1 and n > 1").isEmpty()
