"""Find all maximal scoring segments of a sequence in linear time.

Based on Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences"
(ISMB 1999).
"""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The items ``start <= i < end`` and the sum of their scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower_start: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in sequence order.

    These are the highest-scoring segment and, recursively, those to its left and right. Each
    candidate points to its nearest predecessor with a lower starting prefix sum, so a search never
    visits a candidate twice. The loop iterates over positive scores only.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    stack: list[_Candidate] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        total_before = prefix_sums[i]
        total_after = prefix_sums[i + 1]
        prev = len(stack) - 1
        while True:
            while prev >= 0 and stack[prev].total_before >= total_before:
                prev = stack[prev].lower_start
            if prev < 0 or stack[prev].total_after >= total_after:
                break
            merged = stack[prev]
            del stack[prev:]
            start = merged.start
            total_before = merged.total_before
            prev = merged.lower_start
        stack.append(_Candidate(start, i + 1, total_before, total_after, prev))
    return [
        Segment(c.start, c.end, float(c.total_after - c.total_before)) for c in stack
    ]
