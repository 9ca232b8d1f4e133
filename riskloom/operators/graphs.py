"""Iterative graph algorithms. Results are materialized in the shared folder to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialized

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, a member node's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node
    to the lowest-hashing node among itself and its neighbours, which shrinks any graph by a
    constant fraction. Even a long chain therefore converges in a logarithmic number of iterations,
    each on less data. Nodes with no edge to another node are excluded.
    """
    edges = materialized(_canonicalize_edges(edges.toDF("a", "b")))
    mappings = []
    while not edges.isEmpty():
        mapping = materialized(_find_min_neighbours(edges, seed=len(mappings)))
        remapped = lookup_join(
            lookup_join(edges, mapping.toDF("a", "new_a"), "a"),
            mapping.toDF("b", "new_b"),
            "b",
        )
        edges = materialized(
            _canonicalize_edges(remapped.select("new_a", "new_b").toDF("a", "b"))
        )
        mappings.append(mapping)

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("target", "component"), "target"
        )
        components = resolved.select(
            "node", coalesce("component", "target").alias("component")
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name), col(name).alias("node")) for name in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("target"))
    )


def bipartite_page_rank(
    edges: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return the ``degree`` and ``rank`` of each node in ``ranked_col`` of distinct undirected edges.

    Ranks start uniform and are updated synchronously ``iterations`` times. In a bipartite graph
    each side depends only on the other's previous ranks, so each iteration computes only the side
    that the result needs. Ranks are kept at a mean of 1 and normalised to sum to 1 at the end.
    """
    edges = materialized(edges.select(ranked_col, other_col))
    node_count = edges.select(
        count_distinct(ranked_col) + count_distinct(other_col)
    ).scalar()
    degree = count("*").alias("degree")

    source, target = (
        (other_col, ranked_col) if iterations % 2 else (ranked_col, other_col)
    )
    nodes = edges.groupBy(source).agg(degree, lit(1.0).alias("rank"))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            nodes = materialized(nodes)
        contributions = nodes.select(
            source, (col("rank") / col("degree")).alias("share")
        )
        nodes = (
            lookup_join(edges, contributions, source, "inner")
            .groupBy(target)
            .agg(degree, (1 - damping + damping * F.sum("share")).alias("rank"))
        )
        source, target = target, source
    return nodes.withColumn("rank", col("rank") / node_count)
