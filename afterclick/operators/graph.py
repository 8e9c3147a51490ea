"""Connected components and forest roots, computed in a number of iterations logarithmic in the longest path.

Each iteration is checkpointed to shared storage, which truncates the query plan and limits the cost of a lost executor
to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from afterclick.operators.skew import join_skewed
from afterclick.sources.workspace import Workspace

# Arrow batches per locally contracted chunk: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_CHUNK = 1_000_000
# Pointer jumps per iteration. Each iteration multiplies the distance that a pointer spans by this value plus one.
_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Label each node of the undirected ``edges`` (two columns) with the smallest node in its component.

    Returns one row of ``node`` and ``component`` for every node except those smallest nodes. Iterations alternate the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Between
    iterations, each task contracts the edges in its partition, which eliminates most iterations. Larger partitions
    eliminate more, so passing ``n_edges`` caps the number of tasks at the number of chunks.
    """
    workspace = Workspace(edges.sparkSession)
    edges = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = edges.hint("rebalance", "low")
        if n_edges is not None:
            edges = edges.coalesce(n_edges // _EDGES_PER_CHUNK + 1)
        edges = workspace.store_instead(_collapse_locally(edges))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    node_flags = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(neighbour < node) AS tangled"))
    )
    return node_flags.where("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return (
        join_skewed(edges, min_neighbours, ["low"], "left")
        .selectExpr("high", "coalesce(smallest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_skewed(edges, min_neighbours, ["high"])
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _collapse_locally(edges: DataFrame) -> DataFrame:
    """Contract each chunk of edges into a star forest with the same connectivity, using union-find."""
    batches_per_chunk = _BATCHES_PER_CHUNK

    def collapse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_per_chunk)):
            edges_pdf = pd.concat(chunk)
            codes, nodes = pd.factorize(
                pd.concat([edges_pdf["high"], edges_pdf["low"]]), sort=True
            )
            high, low = np.split(codes, 2)
            root = np.arange(len(nodes))
            while (root[high] != root[low]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[high], root[low]),
                    np.minimum(root[high], root[low]),
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})

    return edges.mapInPandas(collapse_partition, edges.schema)


def find_forest_roots(parent_links: DataFrame) -> DataFrame:
    """Compute each node's ``root`` and ``depth`` by pointer jumping.

    ``parent_links`` has one row of ``node`` and ``parent`` per non-root node. Each iteration advances the pointers of
    unresolved nodes along their ancestors' pointers. Raises ``ValueError`` on a cycle.
    """
    workspace = Workspace(parent_links.sparkSession)
    pointers = workspace.store(
        parent_links.selectExpr(
            "node", "parent", "parent AS root", "1L AS depth", "false AS done"
        )
    )
    n_pending = None
    while n_pending != 0:
        ancestors = pointers.selectExpr(
            "node AS root", "root AS its_root", "depth AS its_depth", "done AS its_done"
        )
        pending = pointers.where("NOT done")
        for _ in range(_HOPS_PER_PASS):
            pending = join_skewed(pending, ancestors, ["root"], "left").selectExpr(
                "node",
                "parent",
                "coalesce(its_root, root) AS root",
                "depth + coalesce(its_depth, 0) AS depth",
                "coalesce(its_done, true) AS done",
            )
        pointers = workspace.store_instead(pending.unionByName(pointers.where("done")))
        prev_n_pending = n_pending
        n_pending = pointers.where("NOT done").count()
        if n_pending == prev_n_pending:
            raise ValueError("the links contain a cycle")
    return pointers.drop("done")
