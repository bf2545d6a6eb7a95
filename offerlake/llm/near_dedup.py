"""Near-duplicate document detection using bottom-k sketches from a single hash function.

1. Reduce each text to its k smallest shingle hashes, and collapse texts with equal shingle sets into one node.
2. Build an inverted index with prefix filtering: index each node under just enough of its rarest values that
   any pair that could pass the similarity estimate shares a posting list. Most nodes have no candidates.
3. Partition the candidate nodes and their texts into tiles of bounded size. Within a tile, posting lists give
   the overlaps, the union's sketch estimates the similarity, and the full sets verify it (see `sketches`).
4. Compute connected components over the resulting edges.

No step enumerates all pairs in a group, and large clusters of variants are connected in a linear-time pre-pass.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.frames import (
    threshold_to_fraction,
    unpack_row,
    clean_text_column,
    pack_row,
)
from offerlake.llm.joins import broadcast_if_small, salted_join
from offerlake.llm.sketches import min_sketch_overlap, shingle_sets, spanning_links
from offerlake.operators.components import connected_components
from offerlake.operators.ranking import drop_copies, first_per_group
from offerlake.sources.scratch import Scratch, materialize

# Target number of shingles per block. Each document counts as at least `MIN_WEIGHT` shingles.
BLOCK_WEIGHT = 1_000_000
MIN_WEIGHT = 4_000

Linker = Callable[[DataFrame], DataFrame]


def _compute_sketches(texts: DataFrame, shingle_words: int, k: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, fingerprints, sketches = [], [], []
            for shingles in shingle_sets(batch["text"], shingle_words):
                sizes.append(len(shingles))
                fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sketches.append(shingles[:k].copy())
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(sizes, pa.int64()))
                .append_column("fingerprint", pa.array(fingerprints, pa.binary()))
                .append_column("sketch", pa.array(sketches, pa.list_(pa.int64())))
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, n_shingles long, fingerprint binary, sketch array<long>"
    return texts.mapInArrow(sketch_partition, schema)


def _build_postings(
    nodes: DataFrame, k: int, min_overlap: int, scratch: Scratch
) -> DataFrame:
    """Return each candidate `node`, its indexed `values`, and the smallest node in their posting lists (`anchor`).

    A pair that passes the estimate shares a minimum fraction of each sketch, so its rarest shared value is
    in the prefix of both. Values unique to one node sort first and need no posting list.
    """
    required_overlap = F.ceil(F.size("sketch") * min_overlap / k).cast("int")
    values = nodes.select(
        "node", required_overlap.alias("needed"), F.explode("sketch").alias("value")
    )
    value_stats = values.groupBy("value").agg(
        F.count("*").alias("count"), F.min("node").alias("leader")
    )
    value_stats = scratch.keep(value_stats.filter("count > 1"))
    return (
        salted_join(values, value_stats, ["value"], ["node"], sizes=value_stats)
        .groupBy("node", "needed")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value", "leader"))).alias(
                "lists"
            )
        )
        .filter("size(lists) >= needed")
        .selectExpr("node", "slice(lists, 1, size(lists) - needed + 1) AS lists")
        .selectExpr(
            "node", "lists.value AS values", "array_min(lists.leader) AS anchor"
        )
    )


def _with_texts(
    postings: DataFrame, nodes: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    candidates = scratch.keep(
        nodes.join(postings, "node", "left_semi").select(
            "node", "doc_id", "text_hash", "n_shingles"
        )
    )
    candidate_texts = drop_copies(
        texts.join(broadcast_if_small(candidates), ["doc_id", "text_hash"]), ["node"]
    )
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT))
    return candidate_texts.select("node", "text", weight.alias("weight")).join(
        postings, "node"
    )


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each `group`, adding its number of `blocks` and each member's `block`."""
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    with_block_counts = salted_join(members, block_counts, ["group"], ["node"])
    return with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64("node", "group"), "blocks")
    )


def _chain_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the next in a tile, which is enough to connect a group of highly similar members."""
    tile_indices = F.array_distinct(
        F.array("block", (F.col("block") + 1) % F.col("blocks"))
    )
    replicated = members.filter("blocks > 1").withColumn(
        "side", F.explode(tile_indices)
    )
    return replicated.select(
        F.xxhash64("group", "side").alias("tile"),
        "node",
        F.col("node").alias("label"),
        "text",
    )


def _cross_group_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member with every block of each group it shares a posting list with.

    Comparisons within an already `connected` group are redundant and are skipped.
    """
    postings = members.select(
        "node", "group", "blocks", "connected", F.explode("values").alias("value")
    )
    groups_by_value = postings.selectExpr(
        "value", "group AS host", "blocks AS host_blocks"
    ).distinct()
    candidate_groups = (
        salted_join(postings, groups_by_value, ["value"], ["node"])
        .filter("NOT (connected AND host = group)")
        .select("node", "host", "host_blocks")
        .distinct()
    )
    block_pair = F.array(F.xxhash64("group", "block"), F.xxhash64("host", "host_block"))
    return (
        members.join(candidate_groups, "node")
        .withColumn("host_block", F.expr("explode(sequence(0L, host_blocks - 1))"))
        .select(
            F.xxhash64(F.sort_array(block_pair)).alias("tile"),
            "node",
            F.expr("IF(connected, group, node) AS label"),
            "text",
        )
    )


def _make_linker(
    shingle_words: int, k: int, min_overlap: int, threshold: Fraction
) -> Linker:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile_shingles = [
            shingles
            for texts in tile["text"].chunks
            for shingles in shingle_sets(texts, shingle_words)
        ]
        pairs = np.array(
            list(
                spanning_links(
                    tile_shingles, tile["label"].to_numpy(), k, min_overlap, threshold
                )
            ),
            np.int64,
        )
        src, dst = tile["node"].to_numpy()[pairs.reshape(-1, 2).T]
        return pa.table({"one": src, "other": dst})

    return lambda tiles: tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "one long, other long"
    )


def _find_component_roots(
    members: DataFrame, find_edges: Linker, block_weight: int, scratch: Scratch
) -> DataFrame:
    """Return each linked `node` with the `root` of its component. Roots themselves have no row."""
    grouped = members.withColumns({"group": F.col("anchor"), "connected": F.lit(False)})
    blocks = scratch.keep(_assign_blocks(grouped, block_weight))
    if blocks.filter("blocks > 1").isEmpty():
        return connected_components(find_edges(_cross_group_tiles(blocks)), scratch)

    # Components larger than a block become their own groups, with negative ids to avoid colliding with anchors.
    initial_components = connected_components(find_edges(_chain_tiles(blocks)), scratch)
    with_roots = members.join(initial_components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_flags = with_roots.groupBy("root").agg(
        (F.sum("weight") > block_weight).alias("connected")
    )
    group_id = F.expr("IF(connected, -1 - root, anchor)")
    regrouped = salted_join(with_roots, component_flags, ["root"], ["node"]).withColumn(
        "group", group_id
    )
    blocks = scratch.keep(_assign_blocks(scratch.keep(regrouped), block_weight))
    return connected_components(
        find_edges(_cross_group_tiles(blocks)).union(initial_components), scratch
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    miss_probability: float = 1e-7,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` per row.

    Two documents are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles, over
    their full texts, is at least `threshold`. There are no false positives, and a pair exactly at the threshold
    is missed with probability at most `miss_probability`. `component_id` is the smallest id in the connected
    component, and the document with that id is `kept`.

    A text shorter than `shingle_words` is a single shingle. A null or wordless text has no shingles and is
    never linked. A row with a null id is never linked either; it is kept and has a null component. Duplicate
    rows get the same result, and different texts with the same id are separate documents. Other columns are
    ignored.
    """
    threshold_fraction = threshold_to_fraction(threshold)
    min_overlap = min_sketch_overlap(sketch_size, threshold_fraction, miss_probability)
    text = clean_text_column(text_col)
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, shingle_words, sketch_size))
        comparable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        deduplicated = first_per_group(
            comparable, ["fingerprint"], ["doc_id", "text_hash"]
        )
        nodes = scratch.keep(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        postings = scratch.keep(
            _build_postings(nodes, sketch_size, min_overlap, scratch)
        )
        members = scratch.keep(_with_texts(postings, nodes, texts, scratch))
        roots = _find_component_roots(
            members,
            _make_linker(shingle_words, sketch_size, min_overlap, threshold_fraction),
            block_weight,
            scratch,
        )

        with_roots = scratch.keep(
            nodes.join(roots, "node", "left").selectExpr(
                "fingerprint",
                "struct(doc_id, text_hash) AS own",
                "coalesce(root, node) AS root",
            )
        )
        canonical_docs = with_roots.groupBy("root").agg(F.min("own").alias("first"))
        canonical_lookup = salted_join(
            with_roots, canonical_docs, ["root"], ["fingerprint"]
        ).select("fingerprint", "first")
        return materialize(
            salted_join(
                sketches.drop("sketch"),
                canonical_lookup,
                ["fingerprint"],
                ["doc_id"],
                "left",
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "IF(doc_id IS NULL OR first IS NULL, doc_id, first.doc_id) AS component_id",
                "doc_id IS NULL OR first IS NULL OR first = struct(doc_id, text_hash) AS kept",
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the original rows that `near_duplicate_components` marks as kept, deduplicated by id and text.

    All rows with a null id are retained. `options` are forwarded to `near_duplicate_components`.
    """
    key_cols = ["doc_id", "text_hash"]
    components = near_duplicate_components(
        docs, id_col=id_col, text_col=text_col, **options
    )
    key_counts = (
        components.filter("doc_id IS NOT NULL").groupBy(*key_cols, "kept").count()
    )
    affected_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    packed_rows = docs.select(
        pack_row(),
        F.col(id_col).alias("doc_id"),
        F.xxhash64(clean_text_column(text_col)).alias("text_hash"),
    )
    retained_rows = packed_rows.join(
        broadcast_if_small(affected_keys), key_cols, "left_anti"
    )
    if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        exact_duplicates = packed_rows.join(
            broadcast_if_small(duplicate_keys), key_cols, "left_semi"
        )
        retained_rows = retained_rows.unionByName(
            drop_copies(exact_duplicates, key_cols)
        )
    return unpack_row(retained_rows)
