"""Test curve simplification, rainflow counting and odometer repair against brute force, with one or many blocks."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise
from unittest.mock import DEFAULT, Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import make_dataframe, to_sorted_tuples
from tests.comparison import select
from voltrail.analytics import curves, odometer_repair
from voltrail.analytics.curve_kernels import (
    chain_lengths,
    extract_full_cycles,
    earliest_chain_mask,
    compute_hull_outline,
)
from voltrail.analytics.odometer_repair import repair_odometers
from voltrail.functions.clock import MINUTE
from voltrail.plans import battery, movement

Curves = dict[str, tuple[list[int], list[float]]]


def evenly_spaced_curves(series: dict[str, list[float]]) -> Curves:
    return {
        vehicle: ([n * 20 * MINUTE for n in range(len(values))], values)
        for vehicle, values in series.items()
    }


def read_curves(data_dir: str, table_name: str, value_col: str) -> Curves:
    list_aggs = (
        f"list(reading_ms ORDER BY reading_ms), list({value_col} ORDER BY reading_ms)"
    )
    rows = select(
        data_dir,
        f"SELECT vehicle_id, {list_aggs} FROM {table_name} GROUP BY vehicle_id",
    )
    return {
        vehicle: (times.tolist(), values.tolist())
        for vehicle, times, values in rows.itertuples(index=False)
    }


def make_points_df(spark, series: Curves, value_col: str):
    rows = [
        (vehicle, *point) for vehicle, curve in series.items() for point in zip(*curve)
    ]
    return make_dataframe(
        spark, rows[::-1], f"vehicle_id string, reading_ms bigint, {value_col} double"
    )


def charge_curves() -> Curves:
    rng = random.Random(2)
    steps = [rng.uniform(-2, 2) for _ in range(600)]
    random_walk = accumulate(
        steps, lambda soc, step: min(max(soc + step, 1), 100), initial=50
    )
    noisy = [rng.choice([0.5, 10, 10.9, 11, 12, 100]) for _ in range(200)]
    return evenly_spaced_curves(
        {
            "walk": list(random_walk),
            "noisy": noisy,
            "flat": [40.2, 40.9] * 20,
            "lone": [5.0],
        }
    )


def expected_cycles(series: Curves) -> list[tuple]:
    return sorted(
        (vehicle, *cycle)
        for vehicle, (_, soc) in series.items()
        for cycle in brute_force.rainflow(soc).items()
    )


def expected_repairs(series: Curves) -> list[tuple]:
    return sorted(
        (vehicle, *repair)
        for vehicle, curve in series.items()
        for repair in brute_force.odometer_repairs(*curve)
    )


def assert_valid_simplification(simplified_rows: list[tuple], series: Curves) -> None:
    for vehicle, (times, values) in series.items():
        simplified_times, simplified_values = zip(
            *(
                point
                for row_vehicle, *point in simplified_rows
                if row_vehicle == vehicle
            )
        )
        assert (simplified_times[0], simplified_times[-1]) == (times[0], times[-1])
        assert len(
            set(zip(simplified_times, simplified_values)) & set(zip(times, values))
        ) == len(simplified_times)
        for first, last in pairwise(np.searchsorted(times, simplified_times)):
            assert (
                max(
                    brute_force.vertical_errors(
                        times[first : last + 1], values[first : last + 1]
                    )
                )
                <= 1.5 + 1e-9
            )
    assert len(simplified_rows) <= 2 * sum(
        brute_force.douglas_peucker_count(*curve) for curve in series.values()
    )


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=40))
def test_rainflow_kernel_matches_brute_force(levels):
    depths, residual = extract_full_cycles(levels)
    half_cycles = Counter(abs(a - b) for a, b in pairwise(residual))
    assert Counter(depths) + Counter(
        {depth: n / 2 for depth, n in half_cycles.items()}
    ) == brute_force.rainflow(levels)


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=9))
def test_chain_kernels_find_earliest_longest_non_decreasing_subsequence(values):
    subsets = (
        subset
        for size in range(len(values), 0, -1)
        for subset in combinations(range(len(values)), size)
    )
    expected = next(
        subset
        for subset in subsets
        if all(values[i] <= values[j] for i, j in pairwise(subset))
    )
    weights = np.ones(len(values), int)
    lengths = chain_lengths(np.array(values), weights, np.zeros_like(weights))
    assert (
        tuple(np.flatnonzero(earliest_chain_mask(lengths, weights, lengths.max())))
        == expected
    )


@pytest.mark.parametrize("block_rows", [10_000, 15])
def test_rainflow_cycles_are_independent_of_block_size(spark, block_rows):
    series = charge_curves()
    assert to_sorted_tuples(
        curves.rainflow_cycles(make_points_df(spark, series, "soc"), block_rows)
    ) == expected_cycles(series)


@pytest.mark.parametrize("block_rows", [10_000, 30, 8])
def test_simplification_reduces_points_within_tolerance(spark, block_rows):
    series = charge_curves()
    assert_valid_simplification(
        to_sorted_tuples(
            curves.simplify_soc_curves(
                make_points_df(spark, series, "soc"), block_rows=block_rows
            )
        ),
        series,
    )


def test_linear_segments_keep_no_points_at_block_boundaries(spark):
    rng = random.Random(3)
    ramp = [10 + step / 10 + rng.uniform(-0.2, 0.2) for step in range(600)]
    series = evenly_spaced_curves(
        {"flat": [50.0] * 600, "ramp": ramp, "roof": ramp + ramp[::-1]}
    )
    assert_valid_simplification(
        to_sorted_tuples(
            curves.simplify_soc_curves(
                make_points_df(spark, series, "soc"), block_rows=30
            )
        ),
        series,
    )


def test_long_flat_curve_with_noise_just_within_tolerance_keeps_only_endpoints(spark):
    soc_expr = (
        "IF(id IN (0, 199999), 50, 48.6 + pmod(xxhash64(id), 2801) / 1000D) AS soc"
    )
    points_df = spark.range(200_000).selectExpr(
        "'flat' AS vehicle_id", "id * 30000 AS reading_ms", soc_expr
    )
    assert to_sorted_tuples(curves.simplify_soc_curves(points_df), "reading_ms") == [
        (0,),
        (199_999 * 30_000,),
    ]


def test_damped_sawtooth_takes_at_most_one_pass_per_block(spark, monkeypatch):
    series = evenly_spaced_curves(
        {"saw": [50 + (-1) ** step * (40 - step / 20) for step in range(600)]}
    )
    with_blocks_spy = Mock(wraps=curves.with_blocks)
    monkeypatch.setattr(curves, "with_blocks", with_blocks_spy)
    assert (
        curves.simplify_soc_curves(
            make_points_df(spark, series, "soc"), block_rows=150
        ).count()
        == 600
    )
    assert with_blocks_spy.call_count <= 4


def test_simplifying_many_charge_cycles_matches_single_block_result_in_two_passes(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    turning_points = [50 + (-1) ** i * rng.uniform(10, 45) for i in range(41)]
    socs = np.interp(np.arange(20_000) / 500, range(41), turning_points) + rng.uniform(
        -0.4, 0.4, 20_000
    )
    socs[rng.choice(20_000, 30)] = rng.uniform(1, 100, 30)
    points_df = make_points_df(
        spark, evenly_spaced_curves({"busy": socs.tolist()}), "soc"
    )
    single_block_result = to_sorted_tuples(curves.simplify_soc_curves(points_df))
    with_blocks_spy = Mock(
        wraps=curves.with_blocks,
        side_effect=[DEFAULT, DEFAULT, AssertionError("a third pass")],
    )
    monkeypatch.setattr(curves, "with_blocks", with_blocks_spy)
    assert (
        to_sorted_tuples(curves.simplify_soc_curves(points_df, block_rows=1000))
        == single_block_result
    )


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(1, 12)), min_size=1, max_size=60),
    st.integers(0, 60),
)
def test_hull_outline_bounds_error_of_omitted_points(steps, limit):
    times = np.cumsum([gap for gap, _ in steps])
    values = np.array([float(value) for _, value in steps])
    vertices, thickness = compute_hull_outline(times, values, 1.5, limit)
    for a, b in combinations(range(len(vertices)), 2):
        segment = slice(vertices[a], vertices[b] + 1)
        errors = np.abs(
            values - np.interp(times, times[vertices[[a, b]]], values[vertices[[a, b]]])
        )
        assert (
            errors[segment].max()
            <= max(*errors[vertices[a : b + 1]], thickness[a], thickness[b]) + 1e-9
        )


def test_long_history_with_local_faults_is_repaired_in_independent_segments(
    spark, monkeypatch
):
    monkeypatch.setattr(
        odometer_repair,
        "_measure_chains",
        Mock(side_effect=AssertionError("solved block by block")),
    )
    series = evenly_spaced_curves(
        {"jittery": [100 + step + 3 * (step % 4 == 0) for step in range(300)]}
    )
    assert to_sorted_tuples(
        repair_odometers(make_points_df(spark, series, "odometer_km"), 20)
    ) == expected_repairs(series)


@pytest.mark.parametrize("block_rows", [10_000, 40])
def test_odometer_repair_matches_brute_force_for_any_block_size(spark, block_rows):
    rng = random.Random(4)
    series = evenly_spaced_curves(
        {
            "glitches": [
                rng.choice([1, 900]) if rng.random() < 0.1 else 100 + step // 3
                for step in range(110)
            ],
            "random": [rng.randrange(1, 12) for _ in range(70)],
            "restarted": [*range(500, 545), *range(1, 60)],
            "rolled back": [*range(100, 160, 2), *range(131, 200, 2)],
            "shuffled": [
                3 * start + step
                for start in rng.sample(range(1, 100), 95)
                for step in range(start % 3 + 1)
            ],
            "tie": [2, 1],
            "sound": [1, 1, 2],
        }
    )
    assert to_sorted_tuples(
        repair_odometers(make_points_df(spark, series, "odometer_km"), block_rows)
    ) == expected_repairs(series)


def test_rainflow_cycles_on_edge_case_messages(spark, awkward_dir):
    series = read_curves(awkward_dir, "soc_points", "soc")
    assert to_sorted_tuples(
        battery.battery_rainflow_cycles(spark, awkward_dir)
    ) == expected_cycles(series)


def test_simplification_on_edge_case_messages(spark, awkward_dir):
    series = read_curves(awkward_dir, "soc_points", "soc")
    assert_valid_simplification(
        to_sorted_tuples(battery.soc_trace_thinning(spark, awkward_dir)), series
    )


def test_odometer_repair_on_edge_case_messages(spark, awkward_dir):
    series = read_curves(awkward_dir, "odometer_points", "km")
    assert to_sorted_tuples(
        movement.odometer_repair(spark, awkward_dir)
    ) == expected_repairs(series)
