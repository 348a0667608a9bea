"""Find high-scoring segments in a sequence of scores and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate with a lower `total_before`, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal scoring segments, with exclusive ends, in one linear pass (Ruzzo and Tompa 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right.
    Every prefix and suffix of a segment has a positive sum.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        start = index
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total:
                break
            previous = candidates[lower_index]
            del candidates[lower_index:]
            start = previous.start
            total_before = previous.total_before
            lower_index = previous.lower
        candidates.append(
            _Candidate(start, index + 1, total_before, total, lower_index)
        )
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores (Karlin and Altschul 1990).

    In a sequence of n random scores, about `scale * n * exp(-decay * s)` segments score at least s.
    """

    decay: float = 1.0
    scale: float = 1.0

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log of the E-value, the number of segments expected to reach `score` by chance."""
        return self.decay * score - math.log(self.scale * length)

    def joint_surprise(self, scores: Sequence[float], length: int) -> float:
        """Return the segments' joint negative log-probability, using the sum statistic of Karlin and Altschul 1993.

        Uses the top r segments, with r chosen to maximize the result. Returns 0 if there are no segments.
        """
        best = total = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.surprise(score, length)
            correction = (
                math.lgamma(count + 1)
                + math.lgamma(count)
                - (count - 1) * math.log(max(total, 1))
            )
            best = max(best, total + min(correction, 0))
        return best


def fit_extreme_values(
    scores: np.ndarray, probabilities: np.ndarray
) -> ExtremeValueDistribution:
    """Fit the extreme value distribution for scores that occur with the given probabilities.

    At least one score must be positive, and the expected score must be negative. The decay is the positive root of
    E[exp(decay * score)] = 1. The closed form for the scale assumes a random walk with small downward steps and
    upward jumps.
    """
    low = 0.0
    high = float(np.min(-np.log(probabilities[scores > 0]) / scores[scores > 0]))
    for _ in range(60):
        decay = (low + high) / 2
        low, high = (
            (decay, high)
            if probabilities @ np.exp(decay * scores) < 1
            else (low, decay)
        )
    drift = probabilities @ scores
    tilted_drift = probabilities @ (scores * np.exp(high * scores))
    return ExtremeValueDistribution(high, float(high * drift**2 / tilted_drift))
