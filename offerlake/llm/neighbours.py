"""Approximate nearest neighbours by inner product, for a table of queries against a table of vectors.

Both tables are hash-partitioned into blocks of bounded size. Each pair of blocks is one task, which searches
a kd-tree over low-dimensional projections (see `projected_search`). Every vector is indexed, nothing is
fitted or broadcast, and only each block's top matches per query are shuffled downstream.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import lengths_to_offsets, concat_ranges
from offerlake.llm.projected_search import ProjectedIndex
from offerlake.operators.ranking import first_per_group, top_per_group
from offerlake.sources.scratch import materialize

VALUES_PER_BLOCK = 1 << 21
QUERY_BATCH_SIZE = 1024

NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall(
        "vector",
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )
    valid_vectors = vectors.filter(
        vectors.id.isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return materialize(
        first_per_group(valid_vectors, ["id"], ["vector"]).withColumn(
            "width", F.size("vector")
        )
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = pc.list_flatten(table["vector"]).to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _search_tile(
    tile: pa.Table,
    k: int,
    skip_self: bool,
    projections: int,
    confidence: float,
    seed: int,
) -> pa.Table:
    query_rows = tile.filter(tile["is_query"])
    if len(query_rows) in (0, len(tile)):
        return NEIGHBOUR_SCHEMA.empty_table()
    query_ids, queries = _to_matrix(query_rows)
    ids, vectors = _to_matrix(tile.filter(pc.invert(tile["is_query"])))

    # Index each distinct vector once, ordered by its smallest id. A match expands to its k + 1 smallest ids.
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    first_indices, inverse, group_sizes = np.unique(
        first_indices[inverse.ravel()], return_inverse=True, return_counts=True
    )
    grouped_ids, group_offsets, vectors = (
        ids[np.argsort(inverse, kind="stable")],
        lengths_to_offsets(group_sizes),
        vectors[first_indices],
    )
    index = ProjectedIndex(vectors, k + 1, projections, confidence, seed)

    results = []
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        neighbours = index.search(queries[batch])
        # Sum in a fixed order so that a pair's floating-point score does not depend on its block.
        scores = sum(
            queries[batch, [axis]] * vectors[neighbours, axis]
            for axis in range(vectors.shape[1])
        )
        counts = np.minimum(group_sizes[neighbours], k + 1)
        columns = [
            np.repeat(query_ids[batch], counts.sum(axis=1)),
            grouped_ids[
                concat_ranges(group_offsets[neighbours.ravel()], counts.ravel())
            ],
            np.repeat(scores, counts.ravel()),
        ]
        results.append(pa.table(columns, schema=NEIGHBOUR_SCHEMA))
    pairs = pa.concat_tables(results)
    return (
        pairs.filter(pc.not_equal(pairs["query_id"], pairs["vec_id"]))
        if skip_self
        else pairs
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    skip_self: bool = True,
    projections: int = 10,
    confidence: float = 0.97,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_numbers: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Each true neighbour is found with a probability of at least `confidence`. With `skip_self`, the
    candidate that has the query's id is excluded. A block holds about `block_numbers` vector components.

    Ties are broken by the smaller id. Rows are dropped if their id is null or their vector is null, empty, zero,
    or contains a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Only vectors of equal dimension are compared. Other columns are ignored, and the result
    is empty if there are no queries or no candidates.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence between 0 and 1"
        )
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    num_query_blocks, num_index_blocks = (
        math.ceil((df.agg(F.sum("width")).first()[0] or 1) / block_numbers)
        for df in (queries, candidates)
    )
    # Extra query blocks do not affect the result, and keep all cores busy when the index is small.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(num_query_blocks, math.ceil(parallelism / num_index_blocks))

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, skip_self, projections, confidence, seed)

    tiled_queries = queries.select(
        "*",
        hash_to_block(num_query_blocks).alias("query_block"),
        explode_blocks(num_index_blocks).alias("index_block"),
    )
    tiled_candidates = candidates.select(
        "*",
        explode_blocks(num_query_blocks).alias("query_block"),
        hash_to_block(num_index_blocks).alias("index_block"),
    )
    matches = (
        tiled_queries.withColumn("is_query", F.lit(True))
        .unionByName(tiled_candidates.withColumn("is_query", F.lit(False)))
        .groupBy("width", "query_block", "index_block")
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    ranked = top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
