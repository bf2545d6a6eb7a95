"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf `i` holds `rank << 32 | i` for the pair that starts at symbol `i`, and every internal node holds the
minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three
leaves, each in logarithmic time, so a piece of `n` bytes takes O(n log n) time rather than O(n^2).
"""

import numpy as np
import pandas as pd

from offerlake.llm.arrays import lengths_to_offsets

NO_RANK = 2**30
NO_PAIR = NO_RANK << 32
POSITION_MASK = 2**32 - 1
TOMBSTONE = -1

# Minimum number of pieces for vectorization to pay off, and maximum number of leaves that fit in the CPU cache.
LOCKSTEP_PIECES = 16
LOCKSTEP_LEAVES = 1 << 16


class MergeTable:
    """BPE merge rules as rows of (left id, right id, merged id), ordered by rank."""

    def __init__(self, table: np.ndarray):
        pairs = table[:, 0] << 32 | table[:, 1]
        self._pairs = pd.Index(pairs)
        self._ranks = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self._merged = np.ascontiguousarray(table[:, 2])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece until no merge rule applies. Takes and returns flattened ids with their offsets."""
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        symbols = symbols.astype(np.int32)
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            width = 1 << depth
            batch_size = max(1, LOCKSTEP_LEAVES // width)
            for start in range(0, len(piece_indices), batch_size):
                batch = piece_indices[start : start + batch_size]
                in_bounds = np.arange(width) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[in_bounds]
                grid = np.full(in_bounds.shape, TOMBSTONE, np.int64)
                grid[in_bounds] = symbols[positions]
                if len(batch) >= LOCKSTEP_PIECES:
                    symbols[positions] = self._merge_in_lockstep(grid)[in_bounds]
                else:
                    symbols[positions] = np.array(
                        [self._merge_one(piece) for piece in grid.tolist()]
                    )[in_bounds]
        keep_mask = symbols != TOMBSTONE
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_one(self, piece: list[int]) -> list[int]:
        """Merge one piece, padded with `TOMBSTONE` to a power of two. Removed symbols also become `TOMBSTONE`."""
        width = len(piece)
        symbols = [*piece, TOMBSTONE]
        prev_pos = list(range(-1, width))
        next_pos = list(range(1, width + 2))
        tree = [NO_PAIR] * (2 * width)

        def update_leaf(pos: int) -> None:
            node = width + pos
            tree[node] = (
                self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], NO_RANK)
                << 32
                | pos
            )
            while node > 1 and tree[node >> 1] != (
                min_child := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_child

        for pos in range(width):
            update_leaf(pos)
        while tree[1] < NO_PAIR:
            pos = tree[1] & POSITION_MASK
            removed = next_pos[pos]
            symbols[pos], symbols[removed] = int(self._merged[tree[1] >> 32]), TOMBSTONE
            next_pos[pos] = next_pos[removed]
            prev_pos[next_pos[pos]] = pos
            for changed in (max(prev_pos[pos], 0), pos, removed):
                update_leaf(changed)
        return symbols[:width]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, NO_RANK, ranks) << 32 | positions

    def _merge_in_lockstep(self, grid: np.ndarray) -> np.ndarray:
        """Vectorized `_merge_one` over all rows. Each iteration merges the root pair of every unfinished tree."""
        num_pieces, width = grid.shape
        padded = np.pad(grid, ((0, 0), (0, 1)), constant_values=TOMBSTONE)
        trees = np.empty((num_pieces, 2 * width), np.int64)
        trees[:, width:] = self._leaves(padded[:, :-1], padded[:, 1:], np.arange(width))
        for level_size in (width >> shift for shift in range(1, width.bit_length())):
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        symbols, trees = padded.ravel(), trees.ravel()
        prev_pos = np.tile(np.arange(-1, width), num_pieces)
        next_pos = np.tile(np.arange(1, width + 2), num_pieces)
        active = np.arange(num_pieces)
        while len(active := active[trees[active * (2 * width) + 1] < NO_PAIR]):
            tree_start = active * (2 * width)
            row_start = active * (width + 1)
            roots = trees[tree_start + 1]
            pos = roots & POSITION_MASK
            removed = next_pos[row_start + pos]
            successor = next_pos[row_start + removed]
            predecessor = np.maximum(prev_pos[row_start + pos], 0)
            symbols[row_start + pos], symbols[row_start + removed] = (
                self._merged[roots >> 32],
                TOMBSTONE,
            )
            next_pos[row_start + pos], prev_pos[row_start + successor] = successor, pos

            changed = np.stack([predecessor, pos])
            leaves = self._leaves(
                symbols[row_start + changed],
                symbols[row_start + next_pos[row_start + changed]],
                changed,
            )
            trees[tree_start + width + changed], trees[tree_start + width + removed] = (
                leaves,
                NO_PAIR,
            )
            nodes = np.stack([predecessor, pos, removed]) + width
            for _ in range(1, width.bit_length()):
                nodes >>= 1
                parents = tree_start + nodes
                children = parents + nodes
                trees[parents] = np.minimum(trees[children], trees[children + 1])
        return padded[:, :-1]
