"""Connected components by iterative graph contraction.

Each task contracts a bounded block of edges. Nodes shared between blocks link the local components, producing a
smaller graph for the next level. Each local component is represented by a pseudo-random node, so even a long chain
shrinks by a constant factor per level, and much faster when neighbouring nodes have similar ids.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.sizing import checkpoint_with_size
from stopwise.sources.workspace import checkpoint_rows

BLOCK_EDGES = 100_000


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest given as an array of parent indices."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the node pairs in ``edges`` and return the updated ``roots``. Merged components keep the lowest root."""
    roots = roots.copy()
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        np.minimum.at(roots, roots[edges].max(axis=1), roots[edges].min(axis=1))
        roots = find_roots(roots)
    return roots


def _contract_block(
    batches: Iterator[pd.DataFrame], level: int
) -> Iterator[pd.DataFrame]:
    edges = [batch.to_numpy() for batch in batches]
    if not edges:
        return
    codes, nodes = pd.factorize(np.concatenate(edges).ravel())
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(level)), kind="stable"
    )
    encoded_edges = np.argsort(hash_order)[codes].reshape(-1, 2)
    roots = merge_roots(np.arange(len(nodes)), encoded_edges)
    yield pd.DataFrame(
        {"node": nodes[hash_order], "component": nodes[hash_order[roots]]}
    )


def connected_components(
    edges: DataFrame, edges_per_block: int | None = None
) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``, identified by one of its member nodes."""
    node_type = edges.dtypes[0][1]
    schema = f"node {node_type}, component {node_type}"
    levels = []
    remaining = checkpoint_with_size(edges.toDF("a", "b"))
    while (
        num_blocks := math.ceil(remaining.count / (edges_per_block or BLOCK_EDGES))
    ) > 1:
        contract = partial(_contract_block, level=len(levels))
        local_labels = remaining.rows.repartitionByRange(
            num_blocks, "a", "b"
        ).mapInPandas(contract, schema)
        # Each node has at most one row per block, so high-degree nodes do not skew this window.
        local_labels = checkpoint_rows(
            local_labels.withColumn(
                "chosen", F.min("component").over(Window.partitionBy("node"))
            )
        )
        levels.append(local_labels.selectExpr("node", "chosen AS component").distinct())
        remaining = checkpoint_with_size(
            local_labels.where("chosen != component")
            .selectExpr("chosen AS a", "component AS b")
            .distinct()
        )

    # coalesce(1) is safe: the remaining edges were just counted and fit in a single block.
    labels = checkpoint_rows(
        remaining.rows.coalesce(1).mapInPandas(
            partial(_contract_block, level=len(levels)), schema
        )
    )
    for level in reversed(levels):
        resolved = level.join(labels.toDF("component", "final"), "component", "left")
        labels = checkpoint_rows(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels
