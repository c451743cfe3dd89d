"""Reports on per-minute aggregates: rollups, revisions, event time vs. record time and a wide metrics table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from voltrail.codes import DEFAULT_CODES, MetricCodes
from voltrail.functions.clock import DAY, HOUR, MINUTE, floor_to
from voltrail.operators.ordering import with_running_aggregates
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import checkpoint, materialize_as_parquet
from voltrail.telemetry.messages import all_readings, content_digest
from voltrail.telemetry.orderings import by_arrival
from voltrail.telemetry.registry import with_catalog
from voltrail.telemetry.sums import SERIES, SERIES_WINDOW, aggregate_by_window


def sum_rollups(readings: DataFrame) -> DataFrame:
    """Sum each series by minute, hour and day. Each grain is rolled up from the next finer one."""

    def roll_up(sums: DataFrame, width_ms: int) -> DataFrame:
        window_start = floor_to("window_start_ms", width_ms).alias("window_start_ms")
        totals = [
            F.sum(name).alias(name) for name in ("total", "n_readings", "n_minutes")
        ]
        return sums.groupBy(*SERIES, window_start).agg(*totals)

    measures = [
        F.sum("reading_value").alias("total"),
        count("*").alias("n_readings"),
        expr("1L AS n_minutes"),
    ]
    minute_sums = aggregate_by_window(readings, SERIES, measures, MINUTE)
    hourly_sums = roll_up(minute_sums, HOUR)
    daily_sums = roll_up(hourly_sums, DAY)
    return (
        minute_sums.withColumn("grain", lit("minute"))
        .union(hourly_sums.withColumn("grain", lit("hour")))
        .union(daily_sums.withColumn("grain", lit("day")))
        .selectExpr(
            "grain",
            *SERIES_WINDOW,
            "total",
            "n_readings",
            "total / n_readings AS mean_value",
            "n_minutes",
        )
    )


def minute_sum_revisions(readings: DataFrame) -> DataFrame:
    """Return the running total per series and minute after each contributing message, in arrival order."""
    contributions = checkpoint(
        readings.withColumn("window_start_ms", floor_to("msg_ms", MINUTE))
        .groupBy(*SERIES_WINDOW, *ARRIVAL_COLUMNS)
        .agg(F.sum("reading_value").alias("added"))
    )
    aggregates = {
        "revision_no": (F.sum, lit(1)),
        "running_total": (F.sum, col("added")),
    }
    revisions = with_running_aggregates(
        contributions, by_arrival(*SERIES_WINDOW), aggregates
    )
    return revisions.selectExpr(
        *SERIES_WINDOW,
        "revision_no",
        *ARRIVAL_COLUMNS,
        "running_total",
        "is_last AS is_final",
    )


def minute_sums_by_both_clocks(
    readings: DataFrame, max_skew_ms: int = DAY
) -> DataFrame:
    """Compute minute sums by both event time (the vehicle's clock) and record time.

    Event time falls back to record time when it is null or the clock skew exceeds ``max_skew_ms``.
    """
    event_ms = expr(
        f"IF(reading_ms BETWEEN msg_ms - {max_skew_ms} AND msg_ms + {max_skew_ms}, reading_ms, msg_ms)"
    )
    window_starts = create_map(
        lit("own"),
        floor_to(event_ms, MINUTE),
        lit("record"),
        floor_to("msg_ms", MINUTE),
    )
    measures = []
    for clock in ("own", "record"):
        measures.append(
            expr(f"sum(IF(clock = '{clock}', reading_value, 0)) AS {clock}_total")
        )
        measures.append(expr(f"count_if(clock = '{clock}') AS {clock}_count"))
    windowed = readings.select(
        *SERIES,
        "reading_value",
        explode(window_starts).alias("clock", "window_start_ms"),
    )
    return windowed.groupBy(*SERIES_WINDOW).agg(*measures)


def resend_corrections(
    messages: DataFrame, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Return the ``excess`` to subtract and the resent reading count for each minute sum inflated by duplicates."""
    # Shuffle only a short hash of each message to find the few candidate duplicates.
    hashed = messages.withColumn(
        "hash", xxhash64("msg_key", unix_millis("msg_time"), "msg_value")
    )
    duplicate_hashes = materialize_as_parquet(
        hashed.groupBy("hash").count().filter("count > 1")
    )
    duplicates = (
        hashed.join(duplicate_hashes, "hash", "left_semi")
        .groupBy(unix_millis("msg_time"), content_digest())
        .agg(
            any_value(struct("msg_time", "msg_value")).alias("message"),
            expr("count(*) - 1 AS n_resends"),
        )
        .filter("n_resends > 0")
        .select("message.*", "n_resends")
    )
    readings = all_readings(duplicates).filter(col("metric_code").isin(codes.summed))
    measures = [
        expr("sum(reading_value * n_resends) AS excess"),
        F.sum("n_resends").alias("n_resent_readings"),
    ]
    return aggregate_by_window(
        readings.dropna(subset=["vehicle_id", "reading_value"]),
        SERIES,
        measures,
        MINUTE,
    )


def vehicle_minute_metrics(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pivot readings to one row per vehicle and minute. Codes that measure the same quantity share a column."""

    def quantity_value(quantity: str) -> Column:
        return when(col("quantity") == quantity, col("reading_value"))

    return (
        with_catalog(
            readings.filter("vehicle_id IS NOT NULL AND reading_value IS NOT NULL"),
            catalog,
        )
        .filter(
            "quantity IN ('soc', 'speed', 'mileage', 'temperature') AND NOT out_of_range"
        )
        .groupBy("vehicle_id", floor_to("msg_ms", MINUTE).alias("minute_ms"))
        .agg(
            count("*").alias("n_readings"),
            avg(quantity_value("soc")).alias("soc_mean"),
            avg(quantity_value("speed")).alias("speed_mean"),
            F.max(quantity_value("mileage")).alias("mileage_max"),
            F.max(quantity_value("temperature")).alias("temperature_max"),
        )
    )
