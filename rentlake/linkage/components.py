"""Connected components of a graph partitioned into blocks, with no edges between blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.relational import make_struct
from rentlake.operators.sizing import transform_by_group_size
from rentlake.scratch import materialize


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` in `edges` (`block`, `a`, `b`) with its `component`, identified by one of its node ids.

    Blocks that fit in a single task are solved locally. Larger ones are contracted across the cluster until they fit.
    """
    return transform_by_group_size(
        materialize(edges),
        ["block"],
        small=_find_local_components,
        hot=lambda hot_edges: _contract_graph(hot_edges, seed),
    )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Find components by randomized contraction (Bögeholz, Brand and Todor, 2020), in O(log n) rounds even for chains.

    Each node's representative is the first node in a random ordering of itself and its neighbours.
    """
    a, b = F.col("a"), F.col("b")
    min_endpoint = F.least(
        *(
            make_struct(draw=F.xxhash64(F.lit(seed), endpoint), node=endpoint)
            for endpoint in (a, b)
        )
    )
    endpoints = edges.select(
        F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("first")
    )
    leaders = materialize(
        endpoints.groupBy("node").agg(
            F.min_by("first.node", "first.draw").alias("leader")
        )
    )
    edges_with_leaders = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    contracted = edges_with_leaders.filter(
        F.col("leader_a") != F.col("leader_b")
    ).select(
        "block",
        F.least("leader_a", "leader_b").alias("a"),
        F.greatest("leader_a", "leader_b").alias("b"),
    )
    leader_components = connected_components(
        contracted.distinct(), seed + 1
    ).withColumnRenamed("node", "leader")
    return leaders.join(leader_components, "leader", "left").select(
        "node", F.coalesce("component", "leader").alias("component")
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    blocks = edges.groupBy("block").agg(
        F.collect_list(F.struct("a", "b")).alias("edges")
    )
    return blocks.mapInArrow(_label_nodes, "node bigint, component bigint")


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components using vectorized union-find (hooking and pointer jumping) on each batch of complete blocks."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate(batch["edges"].flatten().flatten()), return_inverse=True
        )
        a, b = np.split(endpoints, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})
