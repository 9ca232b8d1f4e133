"""Connected components of a graph with 64-bit node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.tasks import Batches, map_batches
from riskloom.operators.graphs import connected_components
from riskloom.sources.workspace import materialized


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union ``src`` with ``dst`` in place, so ``roots`` holds each component's smallest index."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(edges: DataFrame, max_edges_per_task: int) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, labelled by one member's id.

    The edges are counted first. Graphs of up to ``max_edges_per_task`` edges use in-memory
    union-find in a single task, which saves several shuffles. Larger graphs use distributed
    contraction, which yields the same components.
    """
    edges = materialized(edges.toDF("a", "b"))
    if edges.count() > max_edges_per_task:
        return connected_components(edges)
    return map_batches(
        edges.coalesce(1), _union_find_partition, "node long, component long"
    )


def _union_find_partition(batches: Batches) -> Batches:
    endpoints = [np.column_stack([batch["a"], batch["b"]]).ravel() for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_edges(roots, node_indices[0::2], node_indices[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
