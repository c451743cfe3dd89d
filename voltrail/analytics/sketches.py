"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from voltrail.functions.clock import DAY, HOUR, floor_to, utc_date, week_start

# 16,384 registers, for a standard error below 1%.
_HLL_PRECISION = 14


def required_counters(error_share: float) -> int:
    """Return how many counters a frequent-items sketch needs to bound its error to ``error_share`` of all items."""
    # The sketch's error bound is 3.5 / slots, and Spark allocates four slots for every three counters.
    return math.ceil(3.5 * 0.75 / error_share)


def hourly_vehicle_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the vehicles that reported in each hour."""
    return (
        readings.filter("vehicle_id IS NOT NULL")
        .groupBy(floor_to("msg_ms", HOUR).alias("hour_start_ms"))
        .agg(hll_sketch_agg(xxhash64("vehicle_id"), _HLL_PRECISION).alias("sketch"))
    )


def active_vehicle_estimates(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per hour, day and week using only the hourly sketches."""
    hour = col("hour_start_ms")
    periods = create_map(
        lit("hour"),
        hour,
        lit("day"),
        floor_to(hour, DAY),
        lit("week"),
        week_start(hour),
    )
    return (
        hourly_sketches.select(
            explode(periods).alias("grain", "period_start_ms"), "sketch"
        )
        .groupBy("grain", "period_start_ms")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_vehicles"))
    )


def metric_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate daily percentiles per metric across all vehicles, with a rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "reading_value", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        readings.filter("metric_code IS NOT NULL AND reading_value IS NOT NULL")
        .groupBy(utc_date("msg_ms").alias("msg_date"), "metric_code")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("pct", "estimate"))
        .select("msg_date", "metric_code", "pct", "n_values", "estimate")
    )


def heavy_vehicles(
    readings: DataFrame, min_share: float = 0.02, error_share: float = 0.004
) -> DataFrame:
    """Find heavy hitters: vehicles that send at least ``min_share`` of an hour's readings.

    The count error is at most ``error_share`` of the hourly total, so vehicles up to ``2 * error_share`` below
    the threshold may also be reported.
    """
    k = math.ceil(1 / (min_share - 2 * error_share))
    top_k = expr(
        f"approx_top_k(vehicle_id, {k}, {max(k, required_counters(error_share))})"
    )
    return (
        readings.filter("vehicle_id IS NOT NULL")
        .groupBy(floor_to("msg_ms", HOUR).alias("hour_start_ms"))
        .agg(top_k.alias("leaders"), count("*").alias("hour_readings"))
        .select(
            "hour_start_ms",
            inline("leaders").alias("vehicle_id", "approx_readings"),
            "hour_readings",
        )
        .filter(
            col("approx_readings") >= (min_share - error_share) * col("hour_readings")
        )
    )
