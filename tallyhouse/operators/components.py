"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.runtime import checkpoint, fits_one_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component of each ``node``, given undirected edges (``a``, ``b``) of long ids with no self-loops.

    ``component`` is the smallest node id in the component, and ``size`` is its node count. Each iteration merges
    every node into a pseudo-randomly chosen neighbour, which shrinks the graph by a constant factor regardless
    of its diameter, until the remaining edge count is small enough for a single task.
    """
    edges = checkpoint(edges)
    mappings = []
    while not fits_one_task(edges.sparkSession, edges.count()):
        mappings.append(checkpoint(_min_hash_neighbours(edges, seed=len(mappings))))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))
    labels = _local_connected_components(edges)
    if not mappings:
        return labels

    labels = labels.select(
        "node", _component_label(len(mappings), "component").alias("label")
    )
    for iteration, mapping in reversed(list(enumerate(mappings))):
        labels = mapping.join(
            labels.withColumnRenamed("node", "merged"), "merged", "left"
        ).select(
            "node",
            coalesce("label", _component_label(iteration, "merged")).alias("label"),
        )
    labels = checkpoint(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(checkpoint(components), "label").select(
        "node", "component", "size"
    )


def _component_label(iteration: int, id_col: str) -> Column:
    """Label a fully contracted component. The iteration is included because another group may reuse the same id."""
    return struct(lit(iteration).alias("pass"), col(id_col).alias("name"))


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("lot"), col(node_col).alias("id")
        )

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(
            least(F.min(build_sort_key("other")), build_sort_key("node"))["id"].alias(
                "merged"
            )
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _local_connected_components(edges: DataFrame) -> DataFrame:
    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[root], "size": np.bincount(root)[root]}
        )

    return edges.coalesce(1).mapInArrow(
        run_union_find, "node bigint, component bigint, size bigint"
    )
