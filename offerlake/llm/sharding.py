"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node at or after its key's hash,
and continues clockwise if that shard is full. All rows in the arc between two nodes follow the same route,
so overflow is resolved from per-arc row counts, a table whose size depends only on the ring. Each row's shard
and slot are then derived from its rank on the ring, using only built-in functions.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.frames import inline_integer_table, unpack_row, pack_row
from offerlake.llm.ordering import with_row_index
from offerlake.sources.scratch import Scratch

RING_BITS = 63

Ring = list[tuple[int, int]]


def build_hash_ring(n_shards: int, virtual_nodes: int) -> Ring:
    """Return (position, shard) pairs in clockwise order. A shard's positions are independent of the shard count."""

    def hash_position(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8]
        ) >> (64 - RING_BITS)

    return sorted(
        (hash_position(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def _arcs_by_cell(ring: Ring, cell_shift: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield (cell, arc, low, high) for each fixed-width cell an arc overlaps, making the range lookup an equi-join.

    The range after the last node is a separate arc that wraps around to the first node.
    """
    low = 0
    for arc, high in enumerate([position for position, _ in ring] + [2**RING_BITS - 1]):
        for cell in range(low >> cell_shift, (high >> cell_shift) + 1):
            yield cell, arc, low, high
        low = high + 1


def _route_arcs(
    ring: Ring, arc_counts: Mapping[int, int], n_shards: int, slack: float
) -> Iterator[tuple[int, ...]]:
    """Yield (arc, first rank, row count, shard, first slot, hops) for each range of rows assigned to one shard.

    All arcs advance clockwise in lockstep, so another shard's overflow never displaces a row from its primary shard.
    """
    base_capacity, remainder = divmod(
        math.ceil(sum(arc_counts.values()) * (1 + slack)), n_shards
    )
    capacity = [base_capacity + (shard < remainder) for shard in range(n_shards)]
    load = [0] * n_shards
    pending = dict(sorted(arc_counts.items()))
    end_rank = dict(zip(pending, accumulate(pending.values()), strict=True))
    for hops in count():
        if not pending:
            return
        for arc, n_rows in pending.items():
            _, shard = ring[(arc + hops) % len(ring)]
            if n_assigned := min(n_rows, capacity[shard] - load[shard]):
                yield arc, end_rank[arc] - n_rows, n_assigned, shard, load[shard], hops
                load[shard] += n_assigned
                pending[arc] -= n_assigned
        pending = {arc: n_rows for arc, n_rows in pending.items() if n_rows}


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard`, its `slot` in that shard (contiguous from 0) and its `hops` past full shards.

    No shard gets more than `1 + slack` times the mean row count, rounded up. With no slack, shard sizes
    differ by at most one. More slack or more virtual nodes keep more rows at their primary node, so fewer
    are reassigned when shards or rows are added. The input is sorted once, so pass only the data you need.

    Every row is assigned. Null is treated like any other key. Any number of rows may share a key, including
    duplicate rows: they are ranked consecutively in input order and overflow normally. Empty input produces
    empty output. Existing columns with the same names as the added ones are replaced.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark = df.sparkSession
    ring = build_hash_ring(n_shards, virtual_nodes)
    cell_shift = RING_BITS - len(ring).bit_length()
    arcs = inline_integer_table(
        spark, ["cell", "arc", "low", "high"], _arcs_by_cell(ring, cell_shift)
    )

    position = F.shiftrightunsigned(F.xxhash64(key), 64 - RING_BITS)
    with_arcs = (
        df.select(
            pack_row(),
            position.alias("position"),
            F.shiftright(position, cell_shift).alias("cell"),
        )
        .join(F.broadcast(arcs), "cell")
        .filter("position BETWEEN low AND high")
        .select(
            "row", "position", "arc", F.monotonically_increasing_id().alias("serial")
        )
    )
    with Scratch(spark) as scratch:
        ranked = with_row_index(scratch.keep(with_arcs), ["position", "serial"], "rank")

    # The driver collects one count per arc and broadcasts at most one route per arc plus one per shard.
    arc_counts = dict(ranked.groupBy("arc").count().collect())
    route_columns = ["arc", "first_rank", "taken", "shard", "first_slot", "hops"]
    routes = inline_integer_table(
        spark, route_columns, _route_arcs(ring, arc_counts, n_shards, slack)
    )
    assigned = (
        ranked.join(F.broadcast(routes), "arc")
        .filter("rank >= first_rank AND rank < first_rank + taken")
        .selectExpr(
            "row",
            "int(shard) AS shard",
            "first_slot + rank - first_rank AS slot",
            "int(hops) AS hops",
        )
    )
    return unpack_row(assigned, "shard", "slot", "hops")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows to new `shard=N` partition directories in slot order. Large shards are written by multiple tasks."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
