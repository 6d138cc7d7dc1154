"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import salted_join
from tripflow.scratch import materialize


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node``, given edges from ``node`` to a smaller ``parent``.

    The root is the smallest node in the component. Each iteration redirects every edge to its
    parent's smallest parent (pointer jumping), which halves the depth of a chain. A node with
    multiple parents keeps the smallest and links the others to it. The edge count never grows,
    and no task has to hold an entire component. Every iteration is materialized, so losing an
    executor only requires recomputing part of one iteration.
    """
    edges = materialize(
        edges.select("node", "parent").distinct().withColumn("moved", F.lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_compress_paths(edges.drop("moved")))
    return edges.select("node", F.col("parent").alias("root"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    ancestors = salted_join(
        edges, min_parents.toDF("parent", "grandparent"), ["parent"], "left"
    )
    dst = F.coalesce("grandparent", "parent")
    is_extra_parent = F.col("parent") != F.col("smallest")
    src = F.when(is_extra_parent, F.col("smallest")).otherwise(F.col("node"))
    return (
        ancestors.join(min_parents, "node")
        .filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .agg(F.max(is_extra_parent | F.col("grandparent").isNotNull()).alias("moved"))
    )
