"""Distributed union-find for computing connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import numbers
from rentlake.llm.corpus import hash_partition_id, compute_num_partitions
from rentlake.scratch import ScratchTables

_FOREST_SCHEMA = "node bigint, root bigint"


def union_find(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its connected component.

    Root nodes are omitted. Each task first runs union-find on its local edges. Every iteration then applies pointer
    jumping, repartitions by node and reruns the local union-find, until all trees are flat. Partitioning by node
    rather than by root prevents skew from very large components.
    """
    scratch = ScratchTables(edges.sparkSession)
    forest = scratch.store(
        edges.toDF("node", "root").mapInArrow(_union_batches, _FOREST_SCHEMA)
    )
    while True:
        n_pointers, n_unconverged = _measure_convergence(forest)
        if not n_unconverged:
            return forest
        next_roots = scratch.store(
            forest.groupBy("node").agg(F.min("root")).toDF("root", "next")
        )
        jumped = forest.join(next_roots, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
        n_partitions = compute_num_partitions(
            edges.sparkSession, n_pointers, links_per_task
        )
        merged = jumped.groupBy(hash_partition_id(n_partitions, "node")).applyInArrow(
            lambda table: _union_links(table), _FOREST_SCHEMA
        )
        previous_forest = forest
        forest = scratch.store(merged)
        scratch.free(previous_forest, next_roots)


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an edge list and their roots (the smallest id in each connected component)."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := parent[parent], parent):
            parent = compressed
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    is_child = nodes[parent] != nodes
    return nodes[is_child], nodes[parent[is_child]]


def _measure_convergence(forest: DataFrame) -> tuple[int, int]:
    """Count the parent pointers and the unconverged nodes (those with several parents, or a parent and children)."""
    as_node = forest.select(
        "node", F.lit(1).alias("pointers"), F.lit(0).alias("is_root")
    )
    as_root = forest.select("root", F.lit(0), F.lit(1))
    nodes = (
        as_node.union(as_root)
        .groupBy("node")
        .agg(F.sum("pointers").alias("out"), F.max("is_root").alias("into"))
    )
    return nodes.select(
        F.sum("out"), F.count_if(F.col("out") + F.col("into") > 1)
    ).first()


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _union_links(batch).to_batches()


def _union_links(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    return pa.table(
        list(find_roots(*numbers(edges, "node", "root"))), names=["node", "root"]
    )
