"""Brute-force reference implementations of the curve algorithms, written directly from their definitions."""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise

import numpy as np


def rainflow(values: Sequence[float]) -> Counter:
    """Count rainflow cycles by depth."""
    levels = [level for level, _ in groupby(int(value) for value in values)]
    reversals = [
        b for a, b, c in zip(levels, levels[1:], levels[2:]) if (b - a) * (c - b) < 0
    ]
    levels = [levels[0], *reversals, levels[-1]] if len(levels) > 1 else []
    cycles, start = Counter(), 0
    while start + 3 < len(levels):
        a, b, c, d = levels[start : start + 4]
        if abs(b - c) <= abs(a - b) and abs(b - c) <= abs(c - d):
            cycles[abs(b - c)] += 1
            del levels[start + 1 : start + 3]
            start = 0
        else:
            start += 1
    for a, b in pairwise(levels):
        cycles[abs(a - b)] += 0.5
    return cycles


def odometer_repairs(times: Sequence[int], values: Sequence[float]) -> list[tuple]:
    """Return (time, value, replacement) for each point outside the earliest longest non-decreasing subsequence."""

    def sort_key(indices: tuple) -> tuple:
        return -len(indices), indices

    longest_by_start = {}
    for i in reversed(range(len(values))):
        tails = [
            longest_by_start[j]
            for j in range(i + 1, len(values))
            if values[j] >= values[i]
        ]
        longest_by_start[i] = (i, *min(tails, key=sort_key, default=()))
    subsequence = min(longest_by_start.values(), key=sort_key)
    return [
        (
            times[i],
            values[i],
            values[max((j for j in subsequence if j < i), default=subsequence[0])],
        )
        for i in sorted(set(range(len(values))) - set(subsequence))
    ]


def vertical_errors(times: Sequence[int], values: Sequence[float]) -> list[float]:
    """Return each point's vertical distance from the line through the first and last points."""
    slope = (values[-1] - values[0]) / (times[-1] - times[0] or 1)
    return [
        abs(value - values[0] - slope * (time - times[0]))
        for time, value in zip(times, values)
    ]


def douglas_peucker_count(times: Sequence[int], values: Sequence[float]) -> int:
    """Count the points retained by Douglas-Peucker simplification with a vertical tolerance of 1.5."""
    distances = vertical_errors(times, values)
    split_index = int(np.argmax(distances))
    if distances[split_index] <= 1.5:
        return min(len(values), 2)
    segments = [slice(None, split_index + 1), slice(split_index, None)]
    return (
        sum(
            douglas_peucker_count(times[segment], values[segment])
            for segment in segments
        )
        - 1
    )
