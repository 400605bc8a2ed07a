"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.workspace import CheckpointFn, written

NUM_SALTS = 1024


def connected_components(
    edges: DataFrame, checkpoint: CheckpointFn = written
) -> DataFrame:
    """Given (node, parent) edges, return one row per ``node`` with its component's minimum id as ``parent``.

    Connected ids are usually close in value, so after sorting most components fall within one batch
    and are resolved locally. The remaining partial components form a much smaller graph.
    """
    local_labels = checkpoint(
        _label_local_components(edges.distinct().sort("parent", "node")).distinct()
    )
    if _is_star_forest(local_labels):
        return local_labels
    cross_edges = (
        _with_min_parent(local_labels)
        .filter("parent != smallest")
        .selectExpr("parent AS node", "smallest AS parent")
    )
    roots = _contract_to_stars(checkpoint(cross_edges.distinct()), checkpoint).toDF(
        "parent", "root"
    )
    joined = local_labels.join(roots, "parent", "left")
    return checkpoint(
        joined.selectExpr("node", "coalesce(root, parent) AS parent").distinct()
    )


def _label_local_components(edges: DataFrame) -> DataFrame:
    """Label nodes by running union-find independently on each bounded-size Arrow batch."""

    # Nested so it is serialized with the task and executors do not need this package installed.
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(node: Hashable, parents: dict) -> Hashable:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            parents = {}
            for edge in zip(
                batch["node"].to_pylist(), batch["parent"].to_pylist(), strict=True
            ):
                min_root, max_root = sorted(
                    find_root(endpoint, parents) for endpoint in edge
                )
                parents[max_root] = min_root
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, [find_root(node, parents) for node in nodes]],
                schema=batch.schema,
            )

    return edges.mapInArrow(label_batches, edges.schema)


def _contract_to_stars(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Rewire edges, each pointing to a smaller parent, until every node points to its component's minimum.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). Each iteration roughly halves the longest path and never adds edges.
    """
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    bidirectional_edges = edges.union(edges.select("parent", "node"))
    return (
        _with_min_parent(bidirectional_edges)
        .filter("parent > node")
        .selectExpr("parent AS node", "least(node, smallest) AS parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    edge_exprs = ("if(parent = smallest, node, parent) AS node", "smallest AS parent")
    return _with_min_parent(edges).selectExpr(*edge_exprs).distinct()


def _with_min_parent(edges: DataFrame) -> DataFrame:
    """Add each node's minimum parent as ``smallest``.

    Edges are salted to avoid skew, so a high-degree node sends only one row per salt to a single task.
    """
    salted = edges.selectExpr("*", f"pmod(xxhash64(parent), {NUM_SALTS}) AS salt")
    min_parents = (
        salted.groupBy("node", "salt")
        .agg(expr("min(parent) AS smallest"))
        .withColumn("smallest", expr("min(smallest) OVER (PARTITION BY node)"))
    )
    return salted.join(min_parents, ["node", "salt"]).drop("salt")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent after adding a self-loop to each parent."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    return (
        with_self_loops.groupBy("node")
        .agg(expr("min(parent) != max(parent) AS torn"))
        .filter("torn")
        .isEmpty()
    )
