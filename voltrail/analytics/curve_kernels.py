"""Sequential kernels for the curve algorithms. Each processes one bounded block of points within a task."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np

# Maximum number of refinement passes per outline, and the estimated number of vertices each split adds.
_OUTLINE_LEVELS = 16
_VERTICES_PER_SPLIT = 8


def extract_full_cycles(levels: Iterable[int]) -> tuple[list[int], list[int]]:
    """Run four-point rainflow counting and return the full-cycle depths and the residual turning points."""
    depths, residual = [], []
    for level in levels:
        if residual and level == residual[-1]:
            continue
        if len(residual) > 1 and (level > residual[-1]) == (
            residual[-1] > residual[-2]
        ):
            residual.pop()
        residual.append(level)
        while len(residual) >= 4:
            a, b, c, d = residual[-4:]
            if abs(b - c) > min(abs(a - b), abs(c - d)):
                break
            depths.append(abs(b - c))
            del residual[-3:-1]
    return depths, residual


def douglas_peucker(
    times: np.ndarray,
    values: np.ndarray,
    tolerance: float,
    can_resolve: Callable[[int, int, float, bool], bool],
) -> Iterator[tuple[int, int, bool]]:
    """Split a curve at the point of maximum vertical error until all points are within the tolerance.

    Yields the first and last index of each final segment, and whether it is finished. A segment is left unfinished if
    ``can_resolve`` returns false, meaning its farthest point may be missing from the input. The callback receives both
    indexes, the largest error a missing point could have without changing the result, and whether several points tie
    for the split.
    """
    segments = [(0, len(times) - 1)]
    while segments:
        first, last = segments.pop()
        interior = slice(first + 1, last)
        endpoints = [first, last]
        errors = (
            vertical_distances(
                times[interior], values[interior], times[endpoints], values[endpoints]
            )
            if last - first > 1
            else None
        )
        if errors is None or (max_error := errors.max()) <= tolerance:
            yield first, last, can_resolve(first, last, tolerance, False)
            continue
        farthest = interior.start + np.flatnonzero(errors == max_error)
        if not can_resolve(first, last, max_error, len(farthest) > 1):
            yield first, last, False
            continue
        # Break ties with the middle point to keep the splits balanced on a regular sawtooth.
        split = int(farthest[len(farthest) // 2])
        segments += [(first, split), (split, last)]


def vertical_distances(
    times: np.ndarray,
    values: np.ndarray,
    endpoint_times: np.ndarray,
    endpoint_values: np.ndarray,
) -> np.ndarray:
    """Return each point's vertical distance from the line between two enclosing endpoints."""
    slope = (endpoint_values[1] - endpoint_values[0]) / _elapsed_since(
        endpoint_times, endpoint_times[0]
    )[1]
    return np.abs(
        values - endpoint_values[0] - slope * _elapsed_since(times, endpoint_times[0])
    )


def compute_hull_outline(
    times: np.ndarray, values: np.ndarray, tolerance: float, max_vertices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertex indexes of piecewise convex hulls around a curve, and the hull thickness at each vertex.

    Between any two vertices, no point lies farther from their line than the farthest vertex or the thickness at either
    end. Hulls are split where they are thickest, until all are within the tolerance or ``max_vertices`` is reached.
    The result exceeds that limit only if the single hull of the whole curve does.
    """
    xs = _elapsed_since(times, times[0])
    is_split = np.zeros(len(times), dtype=bool)
    outline = None
    for _ in range(_OUTLINE_LEVELS):
        lower = _lower_hulls(xs, values, is_split)
        upper = _lower_hulls(xs, -values, is_split)
        vertices = np.union1d(lower, upper)
        if outline and len(vertices) > max_vertices:
            break
        thickness = np.abs(
            _interpolate_hull(xs, values, upper, vertices)
            - _interpolate_hull(xs, values, lower, vertices)
        )
        outline = vertices, thickness
        n_splits = min(
            np.count_nonzero(thickness > tolerance),
            (max_vertices - len(vertices)) // _VERTICES_PER_SPLIT,
        )
        if n_splits <= 0:
            break
        is_split[vertices[np.argsort(-thickness, kind="stable")[:n_splits]]] = True
    return outline


def _lower_hulls(xs: np.ndarray, ys: np.ndarray, is_split: np.ndarray) -> np.ndarray:
    """Return the vertex indexes of the lower convex hull of each segment between consecutive split points."""

    def is_vertex(a, b, c):
        return is_split[b] | (
            (xs[b] - xs[a]) * (ys[c] - ys[a]) > (ys[b] - ys[a]) * (xs[c] - xs[a])
        )

    # Vectorized passes prune most points; once they stop making progress, a monotone chain scan handles the rest.
    candidates = np.arange(len(xs))
    prev_count = np.inf
    while 2 < len(candidates) < 0.9 * prev_count:
        prev_count = len(candidates)
        candidates = candidates[
            np.r_[
                True, is_vertex(candidates[:-2], candidates[1:-1], candidates[2:]), True
            ]
        ]
    hull = []
    for index in candidates.tolist():
        while len(hull) > 1 and not is_vertex(hull[-2], hull[-1], index):
            hull.pop()
        hull.append(index)
    return np.array(hull)


def _interpolate_hull(
    xs: np.ndarray, ys: np.ndarray, hull: np.ndarray, indexes: np.ndarray
) -> np.ndarray:
    """Linearly interpolate an upper or lower hull at ``xs[indexes]``."""
    left = hull[np.searchsorted(hull, indexes, "right") - 1]
    right = hull[np.searchsorted(hull, indexes)]
    return ys[left] + (ys[right] - ys[left]) * (xs[indexes] - xs[left]) / np.maximum(
        xs[right] - xs[left], 1
    )


def _elapsed_since(times: np.ndarray, start: np.int64) -> np.ndarray:
    """Return the time elapsed since an earlier ``start`` as uint64, because the difference may overflow int64."""
    return (times - start).view(np.uint64)


def chain_lengths(
    values: np.ndarray, weights: np.ndarray, beyond: np.ndarray
) -> np.ndarray:
    """Return the length of the longest non-decreasing subsequence (chain) starting at each value.

    Each value counts as ``weights`` points. ``beyond`` is the length of its longest continuation after this block.
    """
    lengths = []
    # Pareto frontier of the chains so far, ordered by descending start value and therefore by ascending length.
    negated_starts, best_lengths = [], []
    for value, weight, continuation_length in zip(
        values[::-1].tolist(), weights[::-1].tolist(), beyond[::-1].tolist()
    ):
        position = bisect_right(negated_starts, -value)
        length = weight + max(
            continuation_length, best_lengths[position - 1] if position else 0
        )
        dominated = slice(position, bisect_right(best_lengths, length, lo=position))
        negated_starts[dominated], best_lengths[dominated] = [-value], [length]
        lengths.append(length)
    return np.array(lengths[::-1], dtype=np.int64)


def earliest_chain_mask(
    lengths: np.ndarray, weights: np.ndarray, wanted: int
) -> np.ndarray:
    """Return a mask of this block's points in the earliest chain whose remaining length is ``wanted``.

    Among points with the same chain length, later ones have lower values. The first point with the required length is
    therefore the highest candidate and always extends the chain, so values need not be compared.
    """
    mask = np.zeros(len(lengths), dtype=bool)
    for index, (length, weight) in enumerate(zip(lengths.tolist(), weights.tolist())):
        if length == wanted:
            mask[index] = True
            wanted -= weight
    return mask
