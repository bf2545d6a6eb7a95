"""Shingle sets, bottom-k sketches (Broder, 1997), and near-duplicate linking within a bounded tile of documents."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerlake.llm.arrays import (
    dictionary_encode_words,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_slices,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NO_VALUE = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. The first k form its bottom-k sketch.

    Only A-Z is lowercased. A text with fewer than `width` words has one shingle, or none if it has no words.
    """
    for batch in text_slices([texts]):
        words, codes, offsets = dictionary_encode_words(
            pc.ascii_split_whitespace(pc.ascii_lower(batch))
        )
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[codes]
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            span = min(width, len(doc_hashes))
            shingles = np.zeros(
                min(len(doc_hashes) - span + 1, len(doc_hashes)), np.uint64
            )
            for step in range(span):
                shingles = (
                    shingles + doc_hashes[step : step + len(shingles)]
                ) * HASH_MULTIPLIER
                shingles ^= shingles >> np.uint64(32)
            ordered = np.sort(shingles.view(np.int64))
            yield np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def min_sketch_overlap(k: int, threshold: Fraction, miss_probability: float) -> int:
    """Return the minimum number of the union's k smallest values that a candidate pair must share.

    A similar pair falls below this overlap with probability at most `miss_probability`.
    """
    cumulative_probability = 0
    for shared in range(k + 1):
        cumulative_probability += (
            math.comb(k, shared) * threshold**shared * (1 - threshold) ** (k - shared)
        )
        if cumulative_probability > miss_probability:
            break
    if shared == 0:
        raise ValueError(
            f"sketches of {k} values are too small for that threshold and miss probability"
        )
    return shared


def union_estimates(
    sketch: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each candidate sketch, the number of shared values in the union's sketch and that sketch's size."""
    k = len(sketch)
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
    )
    is_valid = merged != NO_VALUE
    is_duplicate = np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0))) & is_valid
    rank = np.cumsum(is_valid & ~is_duplicate, axis=1)
    return (is_duplicate & (rank <= k)).sum(axis=1), np.minimum(rank[:, -1], k)


class _Tile:
    def __init__(
        self, sets: list[np.ndarray], k: int, shared: int, threshold: Fraction
    ):
        self._k = k
        self._shared = shared
        self._threshold = threshold
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._offsets = lengths_to_offsets(self._sizes)
        self._codes, distinct = pd.factorize(np.concatenate(sets))
        self._marks = np.full(len(distinct), -1, np.int32)
        self._sketches = np.full((len(sets), k), NO_VALUE)
        for sketch, shingles in zip(self._sketches, sets, strict=True):
            sketch[: len(shingles)] = shingles[:k]
        order = np.argsort(self._sketches, axis=None)
        self._list_values = self._sketches.ravel()[order]
        self._list_members = order // k

    def similar(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the eligible documents that match `probe` on sketch overlap, estimated Jaccard and exact Jaccard."""
        values = self._sketches[probe, : self._sizes[probe]]
        starts, ends = (
            np.searchsorted(self._list_values, values, side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            self._list_members[concat_ranges(starts, ends - starts)],
            minlength=len(eligible),
        )
        candidates = np.flatnonzero(
            eligible & (overlaps * self._k >= self._shared * len(values))
        )

        n_shared, n_sampled = union_estimates(
            self._sketches[probe], self._sketches[candidates]
        )
        candidates = candidates[n_shared * self._k >= self._shared * n_sampled]

        sizes = self._sizes[candidates]
        self._marks[self._codes[self._offsets[probe] : self._offsets[probe + 1]]] = (
            probe
        )
        intersection = row_sums(
            self._marks[self._codes[concat_ranges(self._offsets[candidates], sizes)]]
            == probe,
            lengths_to_offsets(sizes),
        )
        union = sizes + self._sizes[probe] - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]


def spanning_links(
    sets: list[np.ndarray], labels: np.ndarray, k: int, shared: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges of the similarity graph. Documents with equal `labels` are already connected.

    Documents in small components are probed first, and the search stops once all unprobed documents are in
    one component, so a large cluster of near-duplicates needs only a few probes and one edge per member.
    """
    tile = _Tile(sets, k, shared, threshold)
    component = pd.factorize(labels)[0]
    unprobed = np.ones(len(sets), bool)
    while (
        component[pending := np.flatnonzero(unprobed)] != component[pending[0]]
    ).any():
        probe = pending[np.bincount(component)[component[pending]].argmin()]
        unprobed[probe] = False
        matches = tile.similar(probe, unprobed & (component != component[probe]))
        matched_components, first_indices = np.unique(
            component[matches], return_index=True
        )
        yield from ((probe, neighbour) for neighbour in matches[first_indices])
        component[np.isin(component, matched_components)] = component[probe]
