"""Queries that fit, save and apply models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltrail.learning import anomalies, consumption, forecast, usage, wear
from voltrail.plans import resolve_work_dir
from voltrail.sources.tables import read_table
from voltrail.storage import checkpoint, write_table
from voltrail.telemetry.signals import gauge_points, vehicle_signals
from voltrail.telemetry.status import status_events

# Battery checks on or after this date are held out as the wear model's test set.
WEAR_HELD_OUT_FROM = date(2024, 3, 25)


def consumption_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the SoC consumption per kilometre for each vehicle model."""
    run_dir = resolve_work_dir(spark, work_dir, "consumption")
    points = gauge_points(_read_messages(spark, data_dir), "soc", "odometer_km")
    fitted_models = consumption.fit_consumption(
        consumption.consumption_samples(points), _read_vehicles(spark, data_dir)
    )
    return write_table(fitted_models, f"{run_dir}/consumption")


def battery_wear_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    held_out_from: date = WEAR_HELD_OUT_FROM,
) -> DataFrame:
    """Train a wear classifier on workshop battery checks and score every registered vehicle."""
    run_dir = resolve_work_dir(spark, work_dir, "model", "quality")
    points = gauge_points(
        _read_messages(spark, data_dir), "soc", "odometer_km", "temperature"
    )
    features = wear.wear_features(points, _read_vehicles(spark, data_dir))
    labels = wear.wear_labels(
        read_table(spark, data_dir, "battery_checks"), held_out_from
    )
    return wear.classify_wear(features, labels, run_dir)


def usage_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster vehicles by time-of-day usage profile and save the centroids."""
    run_dir = resolve_work_dir(spark, work_dir, "centres")
    profiles = usage.usage_profiles(status_events(_read_messages(spark, data_dir)))
    return usage.cluster_usage(profiles, f"{run_dir}/centres")


def fleet_activity_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast each fleet's hourly activity for the last day from prior days, and write error metrics to ``errors``."""
    run_dir = resolve_work_dir(spark, work_dir, "errors")
    messages = _read_messages(spark, data_dir)
    last_day = forecast.last_day_start(messages)
    activity = forecast.hourly_activity(
        status_events(messages), _read_vehicles(spark, data_dir), last_day
    )
    forecasts = checkpoint(forecast.forecast_activity(checkpoint(activity)))
    write_table(forecast.forecast_errors(forecasts), f"{run_dir}/errors")
    return forecasts.drop("baseline")


def vehicle_day_anomaly_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a daily baseline per vehicle model, and compute an anomaly score for each vehicle-day."""
    run_dir = resolve_work_dir(spark, work_dir, "norms")
    daily_features = anomalies.daily_vehicle_features(
        vehicle_signals(_read_messages(spark, data_dir))
    )
    daily_features = checkpoint(
        daily_features.join(
            _read_vehicles(spark, data_dir).select("vehicle_id", "model_name"),
            "vehicle_id",
            "left",
        )
    )
    baselines = write_table(anomalies.fit_baselines(daily_features), f"{run_dir}/norms")
    return anomalies.score_anomalies(daily_features, baselines)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_messages")


def _read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles")
