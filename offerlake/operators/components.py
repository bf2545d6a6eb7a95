"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond").

Edges are first contracted locally within blocks of bounded size, which resolves short chains in one pass.
Large-star and small-star steps then alternate until every component is a star rooted at its smallest node.
The iteration count is logarithmic in chain length. A high-degree node's neighbours are never collected in one task.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.measures import min_measure
from offerlake.operators.skew import with_group_aggregates
from offerlake.sources.scratch import Scratch

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EDGES = 500_000


def _contract_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Replace a block's edges with one edge from each non-root node to the smallest node reachable in the block."""
    endpoint_codes, nodes = pd.factorize(
        pd.concat([edges["node"], edges["root"]]), sort=True
    )
    left, right = np.split(endpoint_codes, 2)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pd.DataFrame({"node": nodes, "root": nodes[parent]})[
        parent != np.arange(len(nodes))
    ]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    return (
        with_group_aggregates(
            bidirectional_edges,
            ["centre"],
            ["other"],
            least=min_measure(F.least("centre", "other")),
        )
        .where("other > centre")
        .selectExpr("other AS node", "least AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregates(edges, ["node"], ["root"], least=min_measure("root"))
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or both incoming and outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, points)")
    return (
        endpoints.groupBy("name")
        .agg(F.expr("any(points) AND count(*) > 1").alias("open"))
        .where("open")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, scratch: Scratch, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `input_edges` is an edge list with two string columns. Roots have no row of their own in the result.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = scratch.keep(edges.where("node != root").distinct())
    num_blocks = max(1, math.ceil(edges.count() / edges_per_block))
    edges = scratch.keep(
        edges.groupBy(
            F.pmod(F.xxhash64("node", "root"), F.lit(num_blocks))
        ).applyInPandas(_contract_block, edges.schema)
    )
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    return edges
