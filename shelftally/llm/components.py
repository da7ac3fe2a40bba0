"""Connected components of a distributed graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shelftally.llm.joins import Materializer, attach
from shelftally.llm.tasks import map_batches

LINKS_PER_TASK = 500_000


def connected_components(input_edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``input_edges`` has two columns of numeric node ids. Each iteration contracts each task's local subgraph, hooks
    every node to its smallest neighbour and applies path halving, so long chains converge in O(log n) iterations.
    """
    edges = store(input_edges.toDF("node", "root"))
    while True:
        edges = store(_contract_edges(edges))
        parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_ancestors = attach(
            attach(edges, parents, "node"),
            parents.toDF("root", "grandparent"),
            "root",
            "left",
        )
        is_parent_edge = col("root") == col("parent")
        if edges_with_ancestors.filter(
            ~is_parent_edge | col("grandparent").isNotNull()
        ).isEmpty():
            return parents.toDF("node", "root")
        node = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = store(
            edges_with_ancestors.select(
                node.alias("node"), coalesce("grandparent", "root").alias("root")
            ).distinct()
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded-size chunks of edges into star graphs, preserving the connected components."""
    chunk_size = LINKS_PER_TASK

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            edge_count += len(batch)
            if edge_count >= chunk_size:
                yield _build_star_edges(np.hstack(buffer))
                buffer, edge_count = [], 0
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    return map_batches(
        edges.coalesce(edges.count() // chunk_size + 1),
        contract_partition,
        "node long, root long",
    )


def _build_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
