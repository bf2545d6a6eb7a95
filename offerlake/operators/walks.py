"""Block-partitioned PageRank over a weighted graph.

Each node starts with one unit of mass and propagates a damped fraction of the mass it receives. Its score
is its normalized accumulated mass. Edges are partitioned into blocks of bounded size. In each iteration,
a task propagates mass within its block until convergence, and only mass leaving the block is shuffled.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.measures import row_count, total
from offerlake.operators.skew import with_group_aggregates
from offerlake.sources.scratch import Scratch, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EDGES = 500_000

_MASS_SCHEMA = "node string, mass double, pending double"


def _propagate_block_mass(
    edges: pd.DataFrame, inflow: pd.DataFrame, tolerance: float
) -> pd.DataFrame:
    """Return the mass each node receives within one block, and how much of it is pending propagation."""
    if edges.empty or inflow.empty:
        return pd.DataFrame({"node": [], "mass": [], "pending": []})
    endpoint_idx, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    source_idx, target_idx = np.split(endpoint_idx, 2)
    share = edges["share"].to_numpy()
    # A node can propagate mass locally only if all of its outgoing edges are in this block.
    is_local = np.bincount(source_idx, edges["shards"] == 1, len(nodes)) > 0

    residual = (
        inflow.set_index("node")["pending"].reindex(nodes, fill_value=0.0).to_numpy()
    )
    accumulated = np.zeros(len(nodes))
    threshold = residual.sum() * tolerance
    while residual.sum() > threshold:
        delta = np.bincount(target_idx, residual[source_idx] * share, len(nodes))
        accumulated += delta
        residual = delta * is_local
    return pd.DataFrame(
        {
            "node": nodes,
            "mass": accumulated,
            "pending": np.where(is_local, residual, accumulated),
        }
    )


def _block_id(node_col: str, shard: Column, num_blocks: int) -> Column:
    return (
        (F.pmod(F.xxhash64(node_col), F.lit(num_blocks)) + shard) % num_blocks
    ).alias("block")


def _partition_edges(
    edges: DataFrame, damping: float, num_blocks: int, block_edges: int
) -> DataFrame:
    """Assign each edge a `block` and a `share`, the damped fraction of its source's mass that it propagates.

    A node's outgoing edges are co-located, except that high-degree nodes are split into multiple `shards`.
    """
    return (
        with_group_aggregates(
            edges, ["source"], ["target"], degree=row_count(), outflow=total("weight")
        )
        .withColumn("shards", F.ceil(F.col("degree") / block_edges))
        .withColumn("share", damping * F.col("weight") / F.col("outflow"))
        .select(
            "source",
            "target",
            "share",
            "shards",
            _block_id("source", F.pmod(F.xxhash64("target"), "shards"), num_blocks),
        )
    )


def _propagate_pending_mass(
    state: DataFrame, edge_blocks: DataFrame, num_blocks: int, tolerance: float
) -> DataFrame:
    """Run one iteration, propagating each node's pending mass through the blocks that hold its edges."""
    inflow = (
        state.where("shards > 0 AND pending > 0")
        .withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
        .select("node", "pending", _block_id("node", F.col("shard"), num_blocks))
    )
    contributions = (
        edge_blocks.groupBy("block")
        .cogroup(inflow.groupBy("block"))
        .applyInPandas(
            lambda edges_pdf, inflow_pdf: _propagate_block_mass(
                edges_pdf, inflow_pdf, tolerance
            ),
            _MASS_SCHEMA,
        )
    )
    return (
        state.withColumn("pending", F.lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("shards").alias("shards"),
            F.sum("mass").alias("mass"),
            F.sum("pending").alias("pending"),
        )
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from distinct edges (`source`, `target`, `weight`).

    `edges` is scanned more than once, so it should be cheap to reread. The random walk follows an edge
    with probability `damping`; otherwise, or from a dangling node, it teleports to a random node.
    Scores sum to 1, and their L1 error is at most twice `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    num_blocks = max(1, math.ceil(edges.count() / block_edges))
    with Scratch(edges.sparkSession) as scratch:
        # Partition the edges by block once and cache them, so that iterations only shuffle mass.
        edge_blocks = scratch.keep(
            _partition_edges(edges, damping, num_blocks, block_edges)
        )
        edge_blocks = (
            edge_blocks.repartition(num_blocks, "block")
            .sortWithinPartitions("block")
            .persist()
        )
        try:
            nodes = edge_blocks.selectExpr(
                "stack(2, source, shards, target, 0L) AS (node, shards)"
            )
            state = nodes.groupBy("node").agg(F.max("shards").alias("shards"))
            state = state.withColumns({"mass": F.lit(1.0), "pending": F.lit(1.0)})
            while True:
                state = scratch.keep(
                    _propagate_pending_mass(
                        state, edge_blocks, num_blocks, tolerance * (1 - damping)
                    )
                )
                total_mass, pending_mass = state.selectExpr(
                    "sum(mass)", "sum(IF(shards > 0, pending, 0))"
                ).first()
                if (
                    not pending_mass
                    or pending_mass / (1 - damping) <= tolerance * total_mass
                ):
                    return materialize(
                        state.select(
                            "node", (F.col("mass") / total_mass).alias("score")
                        )
                    )
        finally:
            edge_blocks.unpersist()
