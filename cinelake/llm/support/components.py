"""Local and distributed connected components."""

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

from cinelake.llm.support.skew import lookup, with_group_minimum
from cinelake.llm.support.staging import staged, staging_area


class UnionFind:
    """Task-local union-find, used so that a task emits at most one edge per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._numbers[left]
        right = self._numbers[right]
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while (self._roots != (grandparents := self._roots[self._roots])).any():
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in each input node's component."""
        return self._nodes[self._roots[self._numbers]]


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` must be materialized, with one row per ``node``. ``edges`` has the columns ``node``
    and ``other``. Also adds ``root``, the smallest node in the component, which identifies it
    even when ids are null or duplicated.
    """
    with staging_area(nodes.sparkSession) as stage:
        edges = stage(_canonicalize_edges(edges, "node", "other"))
        # Alternating large-star/small-star takes O(log^2 n) steps at worst (Kiveris et al. 2014).
        while not _is_star_forest(edges):
            edges = stage(_small_star_step(stage(_large_star_step(edges))))
        roots = edges.withColumnRenamed("other", "root")
        nodes_with_roots = staged(
            nodes.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
    labels = (
        nodes_with_roots.groupBy("root")
        .agg(F.min("first_id").alias("component_id"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    return lookup(nodes_with_roots, labels, ["root"], ["node"]).withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    neighbours = with_group_minimum(symmetric_edges, "node", "other", "least")
    larger = neighbours.filter(col("other") > col("node"))
    return _canonicalize_edges(
        larger.withColumn("least", least("node", "least")), "other", "least"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    neighbours = with_group_minimum(edges, "node", "other", "least")
    member = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _canonicalize_edges(
        neighbours.withColumn("member", member), "member", "least"
    )


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "other"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0
