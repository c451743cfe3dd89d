"""Balanced partitioning of items into windows by multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
from bisect import insort
from collections.abc import Sequence

import numpy as np


def difference(lengths: Sequence[int], n_windows: int) -> tuple[np.ndarray, int]:
    """Return each item's zero-based window index and the largest window total. ``lengths`` must not be empty.

    Each item starts in its own partition, with all other windows empty. The two partitions with the largest spread
    are merged, pairing the largest window of one with the smallest of the other, until one partition remains.
    """
    # Each partition lists its non-empty windows in ascending order as (total, first item) tuples.
    partitions = [
        (-length, item, [(length, item)]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    parents = list(range(len(lengths)))
    while len(partitions) > 1:
        (_, partition_id, a), (_, _, b) = heapq.heappop(partitions), heapq.heappop(
            partitions
        )
        if len(a) < len(b):
            a, b = b, a
        # Each side's largest windows map to the other's empty windows, so only the rest need to be paired.
        n_paired = max(0, len(a) + len(b) - n_windows)
        to_insert = b[n_paired:]
        for (total_a, item_a), (total_b, item_b) in zip(
            a[:n_paired], reversed(b[:n_paired])
        ):
            parents[max(item_a, item_b)] = min(item_a, item_b)
            to_insert.append((total_a + total_b, min(item_a, item_b)))
        del a[:n_paired]
        for window in to_insert:
            insort(a, window)
        min_total = a[0][0] if len(a) == n_windows else 0
        heapq.heappush(partitions, (min_total - a[-1][0], partition_id, a))

    for item, parent in enumerate(parents):
        parents[item] = parents[parent]
    return np.unique(parents, return_inverse=True)[1], partitions[0][2][-1][0]


def assign_windows(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's window index, increasing the window count from its lower bound until all fit ``capacity``."""
    if not lengths:
        return np.empty(0, int)
    n_windows = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    while True:
        assignments, max_total = difference(lengths, n_windows)
        if max_total <= capacity:
            return assignments
        n_windows += 1 + n_windows // 256
