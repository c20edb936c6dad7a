"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range `[start, end)` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    previous_lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, ordered by position.

    No segment has a zero-sum prefix or suffix. Only positive scores can start or extend a
    segment, so the loop skips all others. Each candidate points to the nearest earlier candidate
    that starts at a lower cumulative sum; following these pointers keeps the overall running
    time linear.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    steps = (
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    )
    stack: list[_Candidate] = []
    for position, total_before, total_after in zip(*steps, strict=True):
        start, lower_index = position, len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].total_before >= total_before:
                lower_index = stack[lower_index].previous_lower
            if lower_index < 0 or stack[lower_index].total_after >= total_after:
                break
            merged = stack[lower_index]
            del stack[lower_index:]
            start = merged.start
            total_before = merged.total_before
            lower_index = merged.previous_lower
        stack.append(
            _Candidate(start, position + 1, total_before, total_after, lower_index)
        )
    return [
        Segment(
            candidate.start,
            candidate.end,
            candidate.total_after - candidate.total_before,
        )
        for candidate in stack
    ]
