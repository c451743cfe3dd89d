"""Algorithms on whole SOC curves: simplification and rainflow cycle counting.

They are inherently sequential, so they run in Python, always on a block of bounded size. A typical
vehicle fits in one block; a very long curve is split into blocks that are processed in parallel.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, min_by

from voltrail.analytics.curve_kernels import (
    extract_full_cycles,
    vertical_distances,
    douglas_peucker,
    compute_hull_outline,
)
from voltrail.operators.grouped import apply_to_sorted_groups
from voltrail.operators.ordering import with_blocks
from voltrail.operators.time_joins import join_within_intervals
from voltrail.storage import checkpoint
from voltrail.telemetry.orderings import READING_TIME

_BLOCK_KEYS = ("vehicle_id", "block_no")
_POINT_COLUMNS = ("vehicle_id", "reading_ms", "soc")
_SEGMENT_KEYS = ("vehicle_id", "segment")
_SEGMENT_ORDERING = replace(READING_TIME, keys=_SEGMENT_KEYS)

# Level of detail at which a point's block is represented.
_WHOLE_BLOCK, _CONVEX_HULLS, _FARTHEST_POINT = range(3)
_OUTLINE_COLUMNS = ("reading_ms", "soc", "block_no", "detail", "thickness")


def simplify_soc_curves(
    soc_points: DataFrame, tolerance: float = 1.5, block_rows: int = 50_000
) -> DataFrame:
    """Simplify SOC curves with Douglas-Peucker, staying within ``tolerance`` of every dropped point.

    A long curve is split only at points that the algorithm retains anyway. One task receives its first and last blocks
    and the outlines of the inner blocks, and splits while that input is guaranteed to contain the farthest point. Tight
    outlines let it finish nearly all segments. Unfinished segments go to another pass, each at least one block shorter.
    """

    def simplify_segment(
        times: np.ndarray,
        socs: np.ndarray,
        block_nos: np.ndarray,
        detail_levels: np.ndarray,
        thickness: np.ndarray,
    ) -> Iterable[tuple]:
        outline_indexes = np.flatnonzero(detail_levels != _WHOLE_BLOCK)
        has_error_bounds = _FARTHEST_POINT not in detail_levels

        def can_resolve(
            first: int, last: int, allowed_error: float, is_tie: bool
        ) -> bool:
            if (
                not len(outline_indexes)
                or last < outline_indexes[0]
                or first > outline_indexes[-1]
                or last - first == len(times) - 1
            ):
                return True
            if is_tie and block_nos[last] - block_nos[first] < 2:
                # Defer to the next pass, which reads a segment this short in full, including ties the outlines omit.
                return False
            return has_error_bounds and bool(
                max(thickness[first], thickness[last]) <= allowed_error
            )

        for first, last, is_finished in douglas_peucker(
            times, socs, tolerance, can_resolve
        ):
            yield int(times[first]), float(socs[first]), int(times[last]), float(
                socs[last]
            ), is_finished

    schema = "start_ms bigint, start_soc double, end_ms bigint, end_soc double, is_finished boolean"
    points = soc_points.selectExpr(*_POINT_COLUMNS, "0L AS segment")
    pass_results = []
    while True:
        blocks = with_blocks(checkpoint(points), _SEGMENT_ORDERING, block_rows)
        outlines = _compute_block_outlines(blocks, tolerance, block_rows)
        segments = checkpoint(
            apply_to_sorted_groups(
                outlines, _SEGMENT_KEYS, _OUTLINE_COLUMNS, simplify_segment, schema
            )
        )
        endpoints_expr = (
            "stack(2, start_ms, start_soc, end_ms, end_soc) AS (reading_ms, soc)"
        )
        pass_results.append(segments.selectExpr("vehicle_id", endpoints_expr))
        unfinished = segments.filter("NOT is_finished")
        if unfinished.isEmpty():
            return reduce(DataFrame.union, pass_results).distinct()
        long_curves = blocks.filter("n_blocks > 2").select(*_POINT_COLUMNS).distinct()
        points = join_within_intervals(
            long_curves, unfinished, READING_TIME
        ).selectExpr(*_POINT_COLUMNS, "start_ms AS segment")


def _compute_block_outlines(
    blocks: DataFrame, tolerance: float, block_rows: int
) -> DataFrame:
    """Keep each segment's first and last blocks in full and reduce its inner blocks to convex hull vertices.

    An inner block falls back to its farthest point if even a single hull exceeds the vertex limit.
    """

    def outline_block(
        times: np.ndarray, socs: np.ndarray, *segment_columns: np.ndarray
    ) -> Iterable[tuple]:
        n_blocks, start_ms, start_soc, end_ms, end_soc = (
            column[0] for column in segment_columns
        )
        max_vertices = 4 * block_rows // int(n_blocks)
        (vertices, thickness), detail_level = (
            compute_hull_outline(times, socs, tolerance, max_vertices),
            _CONVEX_HULLS,
        )
        if len(vertices) > max_vertices:
            errors = vertical_distances(
                times,
                socs,
                np.array([start_ms, end_ms]),
                np.array([start_soc, end_soc]),
            )
            vertices, thickness, detail_level = (
                [errors.argmax()],
                [np.inf],
                _FARTHEST_POINT,
            )
        return (
            (int(times[index]), float(socs[index]), detail_level, float(gap))
            for index, gap in zip(vertices, thickness)
        )

    is_inner = expr("block_no BETWEEN 1 AND n_blocks - 2")
    endpoint_aggs = {
        "start_ms": F.min("reading_ms"),
        "start_soc": min_by("soc", "reading_ms"),
        "end_ms": F.max("reading_ms"),
        "end_soc": max_by("soc", "reading_ms"),
    }
    long_segments = blocks.filter("n_blocks > 2").groupBy(*_SEGMENT_KEYS, "n_blocks")
    segment_endpoints = long_segments.agg(
        *(agg.alias(name) for name, agg in endpoint_aggs.items())
    )
    # Replicate the endpoints per block; otherwise the join would shuffle a whole segment into one task.
    endpoints_per_block = segment_endpoints.withColumn(
        "block_no", expr("explode(sequence(1, n_blocks - 2))")
    ).drop("n_blocks")
    inner_outlines = apply_to_sorted_groups(
        blocks.filter(is_inner).join(endpoints_per_block, [*_SEGMENT_KEYS, "block_no"]),
        [*_SEGMENT_KEYS, "block_no"],
        ["reading_ms", "soc", "n_blocks", *endpoint_aggs],
        outline_block,
        "reading_ms bigint, soc double, detail int, thickness double",
    )
    outer_blocks = blocks.filter(~is_inner).withColumns(
        {"detail": lit(_WHOLE_BLOCK), "thickness": lit(0.0)}
    )
    return outer_blocks.select(*_SEGMENT_KEYS, *_OUTLINE_COLUMNS).unionByName(
        inner_outlines
    )


def rainflow_cycles(soc_points: DataFrame, block_rows: int = 50_000) -> DataFrame:
    """Count charge cycles per vehicle and depth in whole percent. Residual ranges count as half cycles.

    A cycle that closes within a block also closes in the whole curve. The residual first diverges and then
    converges, so each block passes at most about 200 turning points to the merge step.
    """

    def count_block_cycles(_: np.ndarray, socs: np.ndarray) -> Iterable[tuple]:
        depths, residual = extract_full_cycles(np.floor(socs).astype(int).tolist())
        cycle_counts = Counter(depths)
        yield list(cycle_counts), list(cycle_counts.values()), residual

    def merge_block_cycles(
        _: np.ndarray,
        depths: np.ndarray,
        counts: np.ndarray,
        block_residuals: np.ndarray,
    ) -> Iterable[tuple]:
        cross_block_depths, residual = extract_full_cycles(
            np.concatenate(block_residuals).tolist()
        )
        cycle_counts = Counter(cross_block_depths)
        for depth, count in zip(
            np.concatenate(depths).tolist(), np.concatenate(counts).tolist()
        ):
            cycle_counts[depth] += count
        for a, b in pairwise(residual):
            cycle_counts[abs(a - b)] += 0.5
        return ((depth, float(count)) for depth, count in cycle_counts.items())

    blocks = with_blocks(checkpoint(soc_points), READING_TIME, block_rows)
    summary_schema = "depths array<int>, counts array<bigint>, left_open array<int>"
    block_summaries = apply_to_sorted_groups(
        blocks, _BLOCK_KEYS, ["reading_ms", "soc"], count_block_cycles, summary_schema
    )
    return apply_to_sorted_groups(
        block_summaries,
        ["vehicle_id"],
        block_summaries.columns[1:],
        merge_block_cycles,
        "depth int, cycles double",
    )
