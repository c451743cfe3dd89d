"""Verify that estimates stay within their error bounds, even when the input exceeds sketch capacity."""

import math
import random
from collections import Counter

from tests.builders import make_log_row, to_sorted_tuples, write_tables
from tests.comparison import select
from voltrail.analytics import sketches
from voltrail.functions.clock import DAY, HOUR
from voltrail.plans import audits, text


def test_daily_and_weekly_distinct_counts_merge_hourly_sketches(spark):
    # 30,000 vehicles in each of Sunday's last two hours and Monday's first, with 50% overlap between adjacent hours.
    hours = spark.range(90_000).selectExpr(
        "id DIV 30000 AS hour", "id % 30000 AS place"
    )
    readings = hours.selectExpr(
        f"{4 * DAY} + (hour - 2) * {HOUR} AS msg_ms",
        "string(hour * 15000 + place) AS vehicle_id",
    )
    estimates = to_sorted_tuples(
        sketches.active_vehicle_estimates(
            sketches.hourly_vehicle_sketches(readings.union(readings))
        )
    )
    expected = {("day", 3 * DAY): 45_000, ("day", 4 * DAY): 30_000}
    expected |= {("week", -3 * DAY): 45_000, ("week", 4 * DAY): 30_000}
    expected |= {("hour", 4 * DAY - hour * HOUR): 30_000 for hour in range(3)}
    assert [row[:2] for row in estimates] == sorted(expected)
    assert all(
        abs(estimate / expected[grain, start] - 1) <= 0.03
        for grain, start, estimate in estimates
    )


def test_low_cardinality_vehicle_counts_are_exact_including_empty_id(
    spark, awkward_dir
):
    statement = """
        SELECT grain, epoch_ms(date_trunc(grain, epoch_ms(msg_ms))), count(DISTINCT vehicle_id)
        FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM senders) GROUP BY ALL"""
    exact_counts = select(awkward_dir, statement).itertuples(index=False)
    assert to_sorted_tuples(
        audits.approx_active_vehicles(spark, awkward_dir)
    ) == sorted(exact_counts)


def test_approx_quantiles_on_edge_case_messages(spark, awkward_dir):
    readings = select(
        awkward_dir, "SELECT msg_date, metric_code, reading_value FROM readings"
    ).dropna()
    groups = readings.groupby(["msg_date", "metric_code"])["reading_value"].agg(sorted)
    quantiles = to_sorted_tuples(audits.approx_metric_quantiles(spark, awkward_dir))
    assert len(quantiles) == 5 * len(groups)
    for day, code, pct, n, estimate in quantiles:
        assert n == len(groups[day, code])
        index = math.ceil(pct * n / 100) - 1
        rank_error = math.ceil(0.0005 * n)
        assert (
            estimate
            in groups[day, code][max(index - rank_error, 0) : index + rank_error + 1]
        )


def test_heavy_hitters_on_edge_case_messages(spark, awkward_dir):
    statement = """
        SELECT msg_ms // 3600000 * 3600000 AS hour_ms, vehicle_id, sum(n_readings)::BIGINT AS n,
               (sum(n) OVER (PARTITION BY hour_ms))::BIGINT AS total
        FROM senders GROUP BY hour_ms, vehicle_id"""
    exact_counts = list(select(awkward_dir, statement).itertuples(index=False))
    required, allowed = (
        {row for row in exact_counts if row.n >= share * row.total}
        for share in (0.02, 0.01)
    )
    assert (
        required
        <= set(to_sorted_tuples(audits.approx_heavy_vehicles(spark, awkward_dir)))
        <= allowed
    )


def test_quantile_rank_error_is_within_half_a_percent(spark):
    sizes = {"many": 200_000, "few": 3}
    readings = spark.range(200_003).selectExpr(
        "0L AS msg_ms",
        "IF(id < 200000, 'many', 'few') AS metric_code",
        "double(IF(id < 200000, id * 7919 % 200000, id - 200000) + 1) AS reading_value",
    )
    quantiles = to_sorted_tuples(
        sketches.metric_quantiles(readings),
        "metric_code",
        "pct",
        "n_values",
        "estimate",
    )
    expected_groups = [
        (code, pct, sizes[code])
        for code in sorted(sizes)
        for pct in (1, 25, 50, 75, 99)
    ]
    assert [row[:3] for row in quantiles] == expected_groups
    for _, pct, n, rank in quantiles:
        assert (
            math.floor((pct - 0.5) * n / 100)
            <= rank
            <= math.ceil((pct + 0.5) * n / 100) + 1
        )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    vehicle_id_expr = """
        CASE WHEN id % 3 = 0 THEN 'busy'
             WHEN id % 150 IN (1, 2, 4) THEN ''
             WHEN id % 150 = 5 THEN 'light'
             ELSE string(id) END AS vehicle_id"""
    readings = spark.range(150_000).selectExpr(
        f"{HOUR + 5}L AS msg_ms", vehicle_id_expr
    )
    heavy_hitters = {
        row.vehicle_id: row for row in sketches.heavy_vehicles(readings).collect()
    }
    assert set(heavy_hitters) == {"busy", ""}
    for vehicle_id, exact_count in {"busy": 50_000, "": 3_000}.items():
        assert (
            heavy_hitters[vehicle_id].hour_start_ms,
            heavy_hitters[vehicle_id].hour_readings,
        ) == (HOUR, 150_000)
        assert (
            abs(heavy_hitters[vehicle_id].approx_readings - exact_count)
            <= 0.005 * 150_000
        )


def test_frequent_words_stay_within_error_bounds_across_restarts(spark, tmp_path):
    rng, counts = random.Random(6), Counter()
    for batch_id in range(3):
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(40_000)] + [
            f"rare{batch_id}_{i}" for i in range(40_000)
        ]
        rng.shuffle(words)
        counts.update(words)
        texts = [
            None,
            "",
            *(
                " ".join(words[start : start + 500]).upper()
                for start in range(0, len(words), 500)
            ),
        ]
        lines = [
            make_log_row(1000 * batch_id + i, msg_text=line)
            for i, line in enumerate(texts)
        ]
        result = text.approx_frequent_words(
            spark, write_tables(tmp_path, {"text_lines": lines}), f"{tmp_path}/work"
        )
    total = counts.total()
    estimates = to_sorted_tuples(result)
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= {
        word for word, _, _ in estimates
    }
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert counts[word] >= 0.0005 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total
