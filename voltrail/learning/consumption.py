"""Estimation of battery charge consumption per kilometre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, when

from voltrail.functions.clock import MINUTE, floor_to

# Larger deltas between consecutive reports from a moving vehicle indicate a reporting gap or a gauge error.
_MAX_LEG_KM = 5
_MAX_LEG_SOC = 5


def driving_totals(legs: DataFrame) -> DataFrame:
    """Sum ``driven_km`` and ``soc_used`` per vehicle from odometer and SoC readings and their ``prev_`` lag columns."""
    return (
        legs.selectExpr(
            "vehicle_id",
            "odometer_km - prev_odometer_km AS km",
            "prev_soc - soc AS used",
        )
        .filter(f"km > 0 AND km <= {_MAX_LEG_KM} AND abs(used) <= {_MAX_LEG_SOC}")
        .groupBy("vehicle_id")
        .agg(F.sum("km").alias("driven_km"), F.sum("used").alias("soc_used"))
    )


def consumption_samples(readings: DataFrame, window_ms: int = 10 * MINUTE) -> DataFrame:
    """Compute ``km`` driven and charge ``used`` per vehicle and reading-time window, dropping implausible samples."""

    def first_and_last(gauge: str) -> tuple[Column, Column]:
        measured_ms = when(col(gauge).isNotNull(), col("reading_ms"))
        return min_by(gauge, measured_ms), max_by(gauge, measured_ms)

    (first_km, last_km), (first_soc, last_soc) = first_and_last(
        "odometer_km"
    ), first_and_last("soc")
    return (
        readings.groupBy(
            "vehicle_id", floor_to("reading_ms", window_ms).alias("window_start_ms")
        )
        .agg((last_km - first_km).alias("km"), (first_soc - last_soc).alias("used"))
        .filter("km BETWEEN 1 AND 30 AND used BETWEEN 0 AND 30")
    )


def fit_consumption(
    samples: DataFrame,
    vehicles: DataFrame,
    min_samples: int = 10,
    min_range_km: float = 0.05,
) -> DataFrame:
    """Fit charge used on distance per model by least squares, in one pass. Estimates are null on insufficient data."""
    has_enough_data = (
        f"count(*) >= {min_samples} AND max(km) - min(km) >= {min_range_km}"
    )
    squared_error = "regr_syy(used, km) - regr_slope(used, km) * regr_sxy(used, km)"
    coefficients = {
        "soc_per_km": "regr_slope(used, km)",
        "intercept": "regr_intercept(used, km)",
        "rmse": f"sqrt(greatest({squared_error}, 0) / count(*))",
    }
    return (
        samples.join(vehicles.select("vehicle_id", "model_name"), "vehicle_id")
        .groupBy("model_name")
        .agg(
            count("*").alias("n_samples"),
            *(
                expr(f"IF({has_enough_data}, {formula}, NULL) AS {name}")
                for name, formula in coefficients.items()
            ),
        )
    )
