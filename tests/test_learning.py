"""Tests for the machine learning models, evaluated on held-out data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, percentile_approx, unix_millis

from tests.awkward import BUSY, VEHICLES
from tests.builders import (
    GB,
    KM,
    SOC,
    make_dataframe,
    make_message,
    make_reading,
    to_sorted_tuples,
    write_tables,
)
from tests.comparison import run_sql, select
from voltrail.functions.clock import DAY, HOUR, MINUTE
from voltrail.learning import forecast, usage, wear
from voltrail.plans import battery, learning
from voltrail.plans.catalog import sql_definitions
from voltrail.sources.schemas import TABLE_SCHEMAS
from voltrail.sources.tables import read_table
from voltrail.telemetry.status import status_events


def make_drive_reports(
    vehicle_id: str,
    start_ms: int,
    soc_per_km: float,
    distance_km: int,
    start_km: float = 1000,
) -> list[tuple[int, list]]:
    """Build (timestamp, payload) pairs for a drive that starts fully charged and covers one kilometre per minute."""
    timestamps = [start_ms + km * MINUTE for km in range(distance_km + 1)]
    values = [
        {GB: 1, SOC: 100 - km * soc_per_km, KM: start_km + km}
        for km in range(distance_km + 1)
    ]
    return [
        (ms, [make_reading(vehicle_id, *entry, ms) for entry in metrics.items()])
        for ms, metrics in zip(timestamps, values)
    ]


def make_report(ms: int, vehicle_id: str, code: str, value: float) -> tuple[int, list]:
    return ms, [make_reading(vehicle_id, code, value, ms)]


def to_messages(reports: list[tuple[int, list]]) -> list[dict]:
    return [
        make_message(offset, payload, ms)
        for offset, (ms, payload) in enumerate(reports)
    ]


def test_wear_model_meets_auc_threshold_on_test_set(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.1")
    scores = (
        learning.battery_wear_classifier(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("vehicle_id")
    )
    assert len(scores) == read_table(spark, data_dir, "vehicles").count()
    assert scores["wear_score"].between(0, 1).all()

    checks = (
        read_table(spark, data_dir, "battery_checks")
        .toPandas()
        .dropna()
        .sort_values(["checked_on", "check_id"])
    )
    test_set = scores[scores["label_use"] == "test"].join(
        checks.groupby("vehicle_id").last()
    )
    assert (test_set["checked_on"] >= learning.WEAR_HELD_OUT_FROM).all()
    worn_scores, healthy_scores = (
        test_set.loc[test_set["worn"] == label, "wear_score"].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(worn_scores[:, None] - healthy_scores) + 1).mean() / 2
    assert auc >= 0.8
    assert spark.read.parquet(f"{tmp_path}/quality").first().auc == pytest.approx(
        auc, abs=0.01
    )


def test_held_out_labels_do_not_leak_into_wear_scores(spark, tmp_path):
    schema = ", ".join(
        ["vehicle_id string", *(f"{name} double" for name in wear.FEATURES)]
    )
    features_df = make_dataframe(
        spark, [(f"v{n}", n / 100, n % 3, 0.0) for n in range(20)], schema
    )

    def train_and_score(run_name: str, worn_ids: set[int]) -> list[float]:
        checks = [
            (n, f"v{n}", date(2024, 3, 24 + n % 2), int(n in worn_ids))
            for n in range(18)
        ]
        labels_df = wear.wear_labels(
            make_dataframe(spark, checks, TABLE_SCHEMAS["battery_checks"]),
            date(2024, 3, 25),
        )
        return [
            row[-1]
            for row in to_sorted_tuples(
                wear.classify_wear(features_df, labels_df, f"{tmp_path}/{run_name}")
            )
        ]

    assert train_and_score("one", {10, 14, 16, 1}) == pytest.approx(
        train_and_score("other", {10, 14, 16, 15, 17})
    )
    assert train_and_score("one class", {1, 3}) == [0.5] * 20


def test_wear_labels_use_latest_valid_check_per_vehicle(spark):
    checks = [
        (1, "a", date(2024, 3, 30), None),
        (2, "a", None, 1),
        (4, "a", date(2024, 3, 24), 0),
        (3, "a", date(2024, 3, 24), 1),
        (5, "b", date(2024, 3, 25), 1),
        (5, "b", date(2024, 3, 25), 1),
        (6, "b", date(2024, 3, 1), 0),
    ]
    labels_df = wear.wear_labels(
        make_dataframe(spark, checks, TABLE_SCHEMAS["battery_checks"]),
        date(2024, 3, 25),
    )
    assert to_sorted_tuples(labels_df) == [("a", 0, "train"), ("b", 1, "test")]


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.01")
    events = (
        status_events(read_table(spark, data_dir, "vehicle_messages"))
        .where("acc_status = 1")
        .toPandas()
    )
    counts = (
        events.groupby(["vehicle_id", events["msg_ms"] % DAY // (4 * HOUR)])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters = (
        learning.usage_clusters(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("vehicle_id")
        .sort_index()
    )
    assert clusters["n_events"].to_dict() == counts.sum(axis=1).to_dict()
    cluster_means = profiles.groupby(clusters["cluster_no"]).transform("mean")
    np.testing.assert_allclose(
        clusters["distance"],
        np.linalg.norm(profiles - cluster_means, axis=1),
        atol=1e-12,
    )
    assert spark.read.parquet(f"{tmp_path}/centres").count() == 4

    points, costs = profiles.to_numpy(), []
    for seed in range(20):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in set(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    assert (clusters["distance"] ** 2).sum() <= 1.1 * min(costs)


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark, tmp_path):
    hours_by_vehicle = {
        "a": [0] * 20,
        "b": [1] * 30,
        "c": [0] * 29 + [4],
        "rarely seen": [9] * 19,
    }
    events = [
        (vehicle_id, 1, hour * HOUR)
        for vehicle_id, hours in hours_by_vehicle.items()
        for hour in hours
    ]
    profiles_df = usage.usage_profiles(
        make_dataframe(
            spark, events, "vehicle_id string, acc_status int, msg_ms bigint"
        )
    )
    a, b, c = to_sorted_tuples(
        usage.cluster_usage(profiles_df, f"{tmp_path}/centres"),
        "vehicle_id",
        "cluster_no",
        "distance",
    )
    assert a[1] == b[1] != c[1]
    assert a[2] == b[2] == c[2] == 0


def test_forecast_outperforms_mean_baseline_on_last_day(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.1")
    forecasts = learning.fleet_activity_forecast(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert (
        len(forecasts)
        == 24
        * read_table(spark, data_dir, "vehicles")
        .agg(count_distinct("fleet_id"))
        .first()[0]
    )
    assert (forecasts["forecast"] >= 0).all()
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.forecast_error == pytest.approx(
        ((forecasts["forecast"] - forecasts["actual"]) ** 2).sum()
    )
    assert errors.error_ratio <= 0.5


def test_target_day_does_not_leak_into_forecast(spark):
    vehicles_df = make_dataframe(
        spark,
        [("a", 1), ("idle", 2), ("no fleet", None)],
        "vehicle_id string, fleet_id bigint",
    )
    timestamps = [
        day * DAY + 8 * HOUR + offset_ms for day in range(6) for offset_ms in (0, 1)
    ] + [6 * DAY + 20 * HOUR]
    events_df = make_dataframe(
        spark,
        [("a", 1, ms) for ms in timestamps],
        "vehicle_id string, acc_status int, msg_ms bigint",
    )
    forecasts_df = forecast.forecast_activity(
        forecast.hourly_activity(events_df, vehicles_df, 6 * DAY)
    )
    rows = to_sorted_tuples(
        forecasts_df, "fleet_id", "hour_start_ms", "actual", "forecast"
    )
    assert len(rows) == 48
    expected_nonzero = [
        (1, 6 * DAY + 8 * HOUR, 0, pytest.approx(1, abs=1e-12)),
        (1, 6 * DAY + 20 * HOUR, 1, 0.0),
    ]
    assert [row for row in rows if any(row[2:])] == expected_nonzero


def test_forecast_uses_history_older_than_baseline_window(spark):
    vehicles_df = make_dataframe(
        spark, [("a", 1)], "vehicle_id string, fleet_id bigint"
    )
    timestamps = [3 * HOUR, *(day * DAY + 8 * HOUR for day in range(2, 8))]
    events_df = make_dataframe(
        spark,
        [("a", 1, ms) for ms in timestamps],
        "vehicle_id string, acc_status int, msg_ms bigint",
    )
    forecasts_df = forecast.forecast_activity(
        forecast.hourly_activity(events_df, vehicles_df, 8 * DAY)
    ).where("forecast > 0")
    assert to_sorted_tuples(forecasts_df, "hour_start_ms", "baseline") == [
        (8 * DAY + hour * HOUR, 6 / 144) for hour in (3, 8)
    ]


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng, reports = random.Random(9), []
    for vehicle_id in (f"v{n}" for n in range(8)):
        odometer_km = 1000
        for day in range(6):
            distance_km = rng.randrange(15, 25)
            reports += make_drive_reports(
                vehicle_id, day * DAY, 0.5, distance_km, odometer_km
            )
            reports += [make_report(day * DAY + HOUR, vehicle_id, SOC, 100)]
            odometer_km += distance_km
    reports += [
        make_report(2 * DAY + 2 * HOUR + n, "v1", GB, 1 + n % 2) for n in range(61)
    ]
    reports += [
        make_report(4 * DAY + 2 * HOUR + n, "v5", SOC, 100 - 90 * (n % 2))
        for n in range(31)
    ]
    vehicles = [(f"v{n}", 1, "M", "GB", 60.0, None) for n in range(6)]
    data_dir = write_tables(
        tmp_path, {"vehicle_messages": to_messages(reports), "vehicles": vehicles}
    )
    scores = (
        learning.vehicle_day_anomaly_scores(spark, data_dir)
        .toPandas()
        .sort_values("anomaly_score")
    )
    assert len(scores) == 48 and scores["anomaly_score"].notna().all()
    assert sorted(
        scores.tail(2)[["vehicle_id", "day", "main_cause"]].itertuples(index=False)
    ) == [
        ("v1", date(1970, 1, 3), "n_status_changes"),
        ("v5", date(1970, 1, 5), "n_gauge_jumps"),
    ]
    assert scores["anomaly_score"].iloc[-2] > 3 * scores["anomaly_score"].iloc[-3]


def test_range_estimates_track_per_vehicle_consumption_across_restarts(spark, tmp_path):
    write_tables(
        tmp_path,
        {
            "vehicles": [
                (vehicle_id, 1, "M", "GB", 60.0, None)
                for vehicle_id in ("frugal", "thirsty", "new")
            ]
        },
    )
    late_report = make_report(0, "frugal", SOC, 100)
    reports = [
        *make_drive_reports("frugal", 0, 0.25, 100),
        *make_drive_reports("thirsty", 0, 0.75, 100),
        *make_drive_reports("new", 0, 0, 0),
        late_report,
    ]
    messages = to_messages(reports)
    for batch in (messages[:50], messages[50:150], messages[150:]):
        data_dir = write_tables(tmp_path, {"vehicle_messages": batch})
        estimates_df = battery.remaining_range_estimates(
            spark, data_dir, f"{tmp_path}/work"
        )
    assert to_sorted_tuples(
        estimates_df, "vehicle_id", "soc", "learned_km", "range_km"
    ) == [
        ("frugal", 75, 100, pytest.approx(75 / 0.25, rel=0.1)),
        ("new", 100, 0, pytest.approx(100 / 0.5)),
        ("thirsty", 25, 100, pytest.approx(25 / 0.75, rel=0.1)),
    ]


def test_learned_distance_is_unaffected_by_late_resends_and_bad_timestamps(
    spark, tmp_path
):
    write_tables(tmp_path, {"vehicles": []})
    reports = make_drive_reports("a", 0, 1, 6)
    future_dated_report = (365 * DAY, reports[4][1])
    messages = to_messages(
        [
            *reports[:3],
            reports[0],
            reports[3],
            reports[1],
            future_dated_report,
            *reports[5:],
        ]
    )
    for batch, learned_km in ((messages[:5], 3), (messages[5:], 6)):
        data_dir = write_tables(tmp_path, {"vehicle_messages": batch})
        estimates_df = battery.remaining_range_estimates(
            spark, data_dir, f"{tmp_path}/work"
        )
        assert to_sorted_tuples(estimates_df, "learned_km") == [(learned_km,)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/work/updates"), "learned_km", "soc_per_km"
    ) == [(3, 1), (6, 1)]


def test_range_estimates_predict_held_out_trip_distances(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.01"
    messages_df = read_table(spark, str(data_dir), "vehicle_messages")
    cutoff_ms = messages_df.agg(
        percentile_approx(unix_millis("msg_time"), 0.6)
    ).first()[0]
    messages_df.where(unix_millis("msg_time") < cutoff_ms).write.parquet(
        f"{tmp_path}/vehicle_messages.parquet"
    )
    read_table(spark, str(data_dir), "vehicles").write.parquet(
        f"{tmp_path}/vehicles.parquet"
    )
    estimates = (
        battery.remaining_range_estimates(spark, str(tmp_path))
        .toPandas()
        .set_index("vehicle_id")
    )

    trips = run_sql(data_dir, sql_definitions()["trip_summaries"]).to_pandas()
    held_out = (
        trips.query(f"start_ms >= {cutoff_ms} and soc_used > 0")
        .groupby("vehicle_id")
        .sum()
        .query("distance_km > 10")
    )
    relative_errors = (
        (held_out["soc_used"] / estimates["soc_per_km"] / held_out["distance_km"] - 1)
        .abs()
        .dropna()
    )
    assert len(relative_errors) >= 20
    assert relative_errors.median() <= 0.1


def test_days_with_known_faults_get_high_anomaly_scores(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    scores = learning.vehicle_day_anomaly_scores(spark, str(data_dir)).toPandas()
    ranks = scores.set_index(["vehicle_id", "day"])["anomaly_score"].rank(pct=True)
    for query_name, time_col in {
        "odometer_faults": "reading_ms",
        "offline_movements": "to_ms",
    }.items():
        fault_days_sql = f"SELECT DISTINCT vehicle_id, epoch_ms({time_col})::DATE FROM ({sql_definitions()[query_name]})"
        fault_days = list(
            run_sql(data_dir, fault_days_sql).to_pandas().itertuples(index=False)
        )
        assert ranks[ranks.index.isin(fault_days)].mean() >= 0.75


def test_models_handle_edge_case_data(spark, awkward_dir):
    registered_ids = sorted(
        select(awkward_dir, "SELECT vehicle_id FROM vehicles")["vehicle_id"]
    )
    default_scores = [
        (vehicle_id, "train" if vehicle_id == BUSY else "none", 0.5)
        for vehicle_id in registered_ids
    ]
    assert (
        to_sorted_tuples(learning.battery_wear_classifier(spark, awkward_dir))
        == default_scores
    )
    for query, metric_col, min_rows in [
        (learning.usage_clusters, "distance", len(VEHICLES)),
        (learning.fleet_activity_forecast, "forecast", 3 * 24),
        (learning.vehicle_day_anomaly_scores, "anomaly_score", len(VEHICLES)),
        (battery.remaining_range_estimates, "range_km", len(VEHICLES)),
    ]:
        values = query(spark, awkward_dir).toPandas()[metric_col]
        assert len(values) >= min_rows
        assert (np.isfinite(values) & (values >= 0)).all()
