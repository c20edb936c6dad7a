"""A hierarchical index for Hamming search over 64-bit fingerprints (Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray order share many bits. Each tree node covers a contiguous
range of them and stores their common bits, excluding those already stored by an ancestor. Every
bit is therefore compared exactly once on a root-to-leaf path, the mismatches sum to the Hamming
distance, and a subtree is pruned as soon as the partial distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
MAX_PAIRS_PER_STEP = 1 << 21


class Level(NamedTuple):
    """The nodes at one tree depth, each covering `width` fingerprints."""

    width: int
    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of distinct unsigned fingerprints. `levels` is ordered from root to leaves."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        self.levels: list[Level] = []
        and_bits = or_bits = self.fingerprints
        width = 1
        while len(and_bits) > 1:
            common_mask = ~(and_bits ^ or_bits)
            bits = and_bits
            group_starts = np.arange(0, len(bits), FANOUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            node_masks = (
                common_mask & np.repeat(and_bits ^ or_bits, FANOUT)[: len(bits)]
            )
            self.levels.insert(0, Level(width, node_masks, bits & node_masks))
            width *= FANOUT
        self.levels.insert(0, Level(width, ~(and_bits ^ or_bits), and_bits))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair within Hamming distance `max_distance` once, in bounded batches."""
        size = len(self.fingerprints)
        batch_size = MAX_PAIRS_PER_STEP // max(size, 1) + 1
        for start in range(0, size, batch_size):
            yield self._later_neighbours(
                np.arange(start, min(start + batch_size, size)), max_distance
            )

    def _later_neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the matches positioned after each index in `queries` in one vectorized traversal."""
        nodes = np.zeros(len(queries), np.intp)
        distances = np.zeros(len(queries), np.uint8)
        for width, masks, patterns in self.levels:
            children = nodes[:, None] * FANOUT + np.arange(FANOUT)
            masked_bits = self.fingerprints[queries, None] & masks.take(
                children, mode="clip"
            )
            child_distances = distances[:, None] + np.bitwise_count(
                masked_bits ^ patterns.take(children, mode="clip")
            )
            in_range = (children >= (queries[:, None] + 1) // width) & (
                children < len(masks)
            )
            candidates = np.flatnonzero((child_distances <= max_distance) & in_range)
            queries = queries[candidates // FANOUT]
            nodes = children.take(candidates)
            distances = child_distances.take(candidates)
        return self.fingerprints[queries], self.fingerprints[nodes]
