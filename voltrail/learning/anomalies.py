"""Anomaly scoring of daily vehicle features against per-model baselines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    grouping,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from voltrail.analytics.battery import MAX_SOC_STEP
from voltrail.analytics.movement import is_driven_step
from voltrail.functions.clock import utc_date
from voltrail.operators.lookup import join_lookup
from voltrail.storage import checkpoint
from voltrail.telemetry.signals import (
    extract_status_events,
    compute_gauge_deltas,
    build_timeline,
)
from voltrail.telemetry.status import status_changes

_TOTAL_COLUMNS = [
    "n_reports",
    "n_status_changes",
    "distance_km",
    "offline_km",
    "soc_used",
    "soc_charged",
    "n_gauge_jumps",
]

# Minimum log-scale standard deviation per feature, which guards against near-constant features.
FEATURES = {**dict.fromkeys(_TOTAL_COLUMNS, 0.3), "soc_per_km": 0.03}

# Additive smoothing for the charge-to-distance ratio, to avoid extreme values on days with very little driving.
_RATIO_DAMPING = 3

# The 10th and 90th percentiles of a normal distribution lie this many standard deviations from its median.
_P90_Z_SCORE = 1.2816


def daily_vehicle_features(signals: DataFrame) -> DataFrame:
    """Aggregate features per vehicle and UTC day, using record time so on-board clock errors cannot shift the day."""
    signals = checkpoint(signals)
    events = extract_status_events(signals)
    timeline = checkpoint(build_timeline(signals))
    km_deltas = compute_gauge_deltas(
        timeline, "odometer_km", also=["msg_ms", "offline"]
    ).withColumn("sound", is_driven_step())
    soc_deltas = compute_gauge_deltas(timeline, "soc", also=["msg_ms"]).withColumn(
        "sound", F.abs("rise") <= MAX_SOC_STEP
    )
    gauge_jumps_sql = "int(NOT sound) AS n_gauge_jumps"
    feature_dfs = [
        _select_daily_features(events, "1 AS n_reports"),
        _select_daily_features(
            status_changes(events).filter("previous_status IS NOT NULL"),
            "1 AS n_status_changes",
        ),
        _select_daily_features(
            km_deltas,
            "IF(sound, rise, 0) AS distance_km",
            "IF(sound AND offline AND prev_offline, rise, 0) AS offline_km",
            gauge_jumps_sql,
        ),
        _select_daily_features(
            soc_deltas,
            "IF(sound, greatest(-rise, 0), 0) AS soc_used",
            "IF(sound, greatest(rise, 0), 0) AS soc_charged",
            gauge_jumps_sql,
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            feature_dfs,
        )
        .groupBy("vehicle_id", "day")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS))
        .withColumn(
            "soc_per_km",
            (col("soc_used") + _RATIO_DAMPING) / (col("distance_km") + _RATIO_DAMPING),
        )
    )


def fit_baselines(daily_features: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute p10, p50 and p90 of each log-scaled feature per ``model_name`` with at least ``min_days`` vehicle-days.

    The row with a null model holds the pooled baseline across all vehicles. Percentiles are used because the
    anomalies being detected would distort the mean and variance.
    """
    percentiles = [
        percentile_approx(log1p(name), [0.1, 0.5, 0.9]).alias(name) for name in FEATURES
    ]
    return (
        daily_features.rollup("model_name")
        .agg(
            grouping("model_name").alias("pooled"),
            count("*").alias("n_days"),
            struct(*percentiles).alias("norm"),
        )
        .filter(f"pooled = 1 OR (model_name IS NOT NULL AND n_days >= {min_days})")
        .drop("pooled")
    )


def score_anomalies(daily_features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the ``anomaly_score``, the largest robust z-score of any feature, and that feature as ``main_cause``."""
    top_feature = greatest(
        *(
            struct(_z_score(name).alias("z"), lit(name).alias("name"))
            for name in FEATURES
        )
    )
    pooled_baseline = baselines.filter("model_name IS NULL").select("norm").scalar()
    return (
        join_lookup(daily_features, baselines, "model_name")
        .withColumn("norm", coalesce("norm", pooled_baseline))
        .withColumn("worst", top_feature)
        .selectExpr(
            "vehicle_id",
            "day",
            *FEATURES,
            "worst.z AS anomaly_score",
            "worst.name AS main_cause",
        )
    )


def _select_daily_features(df: DataFrame, *feature_exprs: str) -> DataFrame:
    return df.withColumn("day", utc_date("msg_ms")).selectExpr(
        "vehicle_id", "day", *feature_exprs
    )


def _z_score(feature: str) -> Column:
    """Return the absolute robust z-score, scaled per side of the median as idle days far outnumber very busy ones."""
    value = log1p(feature)
    p10, median, p90 = (col("norm")[feature][index] for index in range(3))
    stddev = when(value < median, median - p10).otherwise(p90 - median) / _P90_Z_SCORE
    return F.abs(value - median) / greatest(stddev, lit(FEATURES[feature]))
