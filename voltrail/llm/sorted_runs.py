"""Front coding and LCP-aware (longest common prefix) loser tree merging for sorted runs of fixed-width byte strings.

See Ng and Kakehi (2008) for the merge algorithm, and Bingmann, Sanders and Schimek (2020) for its distributed use.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Front-coded ascending keys: LCP lengths with the previous key (``shares``) and remaining bytes (``tails``)."""

    shares: np.ndarray
    tails: bytes


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    return np.argsort(
        np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable"
    )


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of the prefix that each row of a byte matrix shares with the previous row."""
    differs = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def front_code(keys: np.ndarray) -> Run:
    """Front-code a byte matrix whose rows are sorted in ascending order."""
    lcps = common_prefix_lengths(keys).astype(np.uint16)
    return Run(
        lcps, keys[np.arange(keys.shape[1], dtype=np.uint16) >= lcps[:, None]].tobytes()
    )


def merge_runs(
    runs: Sequence[Run], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs, returning a sorted byte matrix, its LCP array and each key's index in the concatenated runs."""
    keys, lcps, source_indices = bytearray(), [], []
    key = b""
    for tail_length, tail, source_index, _ in _loser_tree_merge(runs, width):
        key = key[: width - tail_length] + tail.to_bytes(tail_length, "big")
        keys += key
        lcps.append(width - tail_length)
        source_indices.append(source_index)
    return (
        np.frombuffer(keys, np.uint8).reshape(-1, width),
        np.array(lcps, int),
        np.array(source_indices, int),
    )


def _loser_tree_merge(
    runs: Sequence[Run], width: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(tail length, tail as an integer, source index, run index)`` entries in merged order.

    Each tree node stores the loser of its comparison, truncated to the tail where it differs from the winner. All
    entries on the last winner's path are thus encoded relative to that winner, as is the next key of its run. The entry
    with the shorter tail wins outright, and equal lengths compare only the tails, so known prefixes are never reread.
    """
    run_offsets = accumulate((len(run.shares) for run in runs), initial=0)
    iterators = [
        _iter_run_entries(run, i, offset, width)
        for i, (run, offset) in enumerate(zip(runs, run_offsets))
    ]
    masks = [(1 << 8 * length) - 1 for length in range(width + 1)]
    losers = [None] * len(runs)

    def advance_run(run_index: int) -> tuple | None:
        winner = next(iterators[run_index])
        node = (run_index + len(runs)) >> 1
        while node:
            loser = losers[node]
            if loser is None:
                losers[node] = winner
                return None
            if loser < winner:
                winner, loser = loser, winner
            if loser[0] == winner[0]:
                tail_length = ((loser[1] ^ winner[1]).bit_length() + 7) >> 3
                loser = (tail_length, loser[1] & masks[tail_length], loser[2], loser[3])
            losers[node] = loser
            node >>= 1
        return winner

    min_entry = None
    for run_index in range(len(runs)):
        min_entry = advance_run(run_index)
    while min_entry and min_entry[0] <= width:
        yield min_entry
        min_entry = advance_run(min_entry[3])


def _iter_run_entries(
    run: Run, run_index: int, run_offset: int, width: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a run's entries, then repeat a sentinel that sorts after every key and is unique to this run."""
    end = 0
    for source_index, lcp in enumerate(run.shares.tolist(), run_offset):
        start, end = end, end + width - lcp
        yield end - start, int.from_bytes(
            run.tails[start:end], "big"
        ), source_index, run_index
    yield from repeat((width + 1 + run_index, 0, 0, run_index))
