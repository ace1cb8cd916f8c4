"""Shortest-path cost from every node to the nearest of many targets in a directed graph.

Relaxing one link per Spark job would take as many jobs as the longest path has links. Instead the links are
partitioned into bounded blocks of related nodes, at least one per task. Each iteration propagates the *frontier*, the
nodes whose total cost has just decreased, until it converges within each block. Only the frontier is joined and
checkpointed, and only the blocks that it touches are shuffled.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id, struct

from stopwise.operators.components import connected_components
from stopwise.operators.sizing import (
    Sized,
    repartition_for_parallelism,
    checkpoint_with_size,
    target_parallelism,
)
from stopwise.sources.workspace import checkpoint_rows

LINKS_PER_BLOCK = 200_000

_FRONTIERS_PER_MERGE = 16


def _relax_block(links: pd.DataFrame) -> pd.DataFrame:
    """Relax one block's links to convergence from the targets that have a ``total``, and return the improved nodes."""
    codes, nodes = pd.factorize(pd.concat([links["source"], links["target"]]))
    sources, targets = np.split(codes, 2)
    totals = np.full(len(nodes), np.inf)
    totals[targets] = links["total"].fillna(np.inf)
    initial_totals = totals.copy()
    costs = links["cost"].to_numpy()
    active = np.isfinite(totals[targets])
    while active.any():
        previous_totals = totals.copy()
        np.minimum.at(
            totals, sources[active], previous_totals[targets[active]] + costs[active]
        )
        active = (totals < previous_totals)[targets]
    return pd.DataFrame(
        {"node": nodes, "total": totals, "found_in": links["block"].iloc[0]}
    )[totals < initial_totals]


def _assign_blocks(sized_links: Sized, targets: Sized, block_links: int) -> DataFrame:
    """Assign each link a ``block``. No path passes through a target, so components between targets are co-located."""
    links = sized_links.rows
    num_blocks = max(
        math.ceil(sized_links.count / block_links),
        target_parallelism(links.sparkSession),
    )
    inner_links_df = targets.like(targets.rows.selectExpr("node AS target")).attach_to(
        links, ["target"], "left_anti"
    )
    components = checkpoint_with_size(
        connected_components(inner_links_df.select("source", "target")).toDF(
            "source", "part"
        )
    )
    partitioned_df = components.attach_to(links, ["source"], "left").repartitionByRange(
        num_blocks, "part", "region", "source", "target"
    )
    return checkpoint_rows(
        partitioned_df.select(
            "source", "target", "cost", spark_partition_id().alias("block")
        )
    )


def shortest_paths_to_targets(
    links: DataFrame, targets_df: DataFrame, block_links: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return the minimum ``total`` cost for each ``node`` that is a target or can reach one.

    ``links`` has the columns source, target, cost (non-negative) and region, a locality hint that can be any value
    nearby links tend to share. The region only affects the number of iterations. ``targets_df`` has a single column
    of distinct nodes.
    """
    frontier = checkpoint_with_size(
        targets_df.toDF("node").selectExpr("node", "0D AS total", "-1 AS found_in")
    )
    links = _assign_blocks(checkpoint_with_size(links), frontier, block_links)
    visited_dfs = [frontier.rows]

    def get_min_totals(dfs: list[DataFrame]) -> DataFrame:
        best_df = (
            reduce(DataFrame.union, dfs)
            .groupBy("node")
            .agg(F.min(struct("total", "found_in")).alias("best"))
        )
        return best_df.select("node", "best.*")

    while frontier.count:
        seeds = frontier.like(frontier.rows.withColumnRenamed("node", "target"))
        # A block has already fully propagated the totals that it found itself.
        active_blocks_df = (
            seeds.attach_to(links, ["target"])
            .where("block != found_in")
            .select("block")
            .distinct()
        )
        # The broadcast side has at most one row per block.
        active_links_df = seeds.attach_to(
            links.join(broadcast(active_blocks_df), "block", "left_semi"),
            ["target"],
            "left",
        )
        candidates_df = (
            repartition_for_parallelism(active_links_df, ["block"])
            .groupBy("block")
            .applyInPandas(_relax_block, frontier.rows.schema)
        )
        known_df = reduce(DataFrame.union, visited_dfs).selectExpr(
            "node AS known_node", "total AS known_total"
        )
        is_not_improved = expr("node = known_node AND known_total <= total")
        frontier = checkpoint_with_size(
            get_min_totals([candidates_df]).join(known_df, is_not_improved, "left_anti")
        )
        visited_dfs.append(frontier.rows)
        if len(visited_dfs) > _FRONTIERS_PER_MERGE:
            visited_dfs = [checkpoint_rows(get_min_totals(visited_dfs))]
    return get_min_totals(visited_dfs).drop("found_in")
