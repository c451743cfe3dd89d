"""Day-ahead forecast of hourly active vehicle counts per fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_millis,
    weekday,
    zeroifnull,
)

from voltrail.codes import ONLINE
from voltrail.functions.clock import DAY, HOUR, floor_to, period_no, utc_date

_BASELINE_DAYS = 6

# A day gets full coverage weight once it reaches this fraction of the busiest day's activity.
_OBSERVED_SHARE = 0.25


def last_day_start(messages: DataFrame) -> int | None:
    """Return the start of the latest message's day in epoch milliseconds, or None if there are no messages."""
    return messages.agg(floor_to(F.max(unix_millis("msg_time")), DAY)).first()[0]


def hourly_activity(
    events: DataFrame, vehicles: DataFrame, target_day_ms: int | None
) -> DataFrame:
    """Count active vehicles per fleet as ``actual``, for every target-day hour and every earlier hour with activity.

    ``days_back`` is 0 on the target day.
    """
    day_start = lit(target_day_ms).cast("long")
    fleet_vehicles = vehicles.filter("fleet_id IS NOT NULL").select(
        "vehicle_id", "fleet_id"
    )
    active_vehicle_hours = (
        events.filter(col("acc_status") == ONLINE)
        .select("vehicle_id", floor_to("msg_ms", HOUR).alias("hour_start_ms"))
        .distinct()
        .join(fleet_vehicles, "vehicle_id")
    )
    hours = sequence(day_start, day_start + (DAY - HOUR), lit(HOUR).cast("long"))
    target_hours = (
        fleet_vehicles.select("fleet_id")
        .distinct()
        .withColumn("hour_start_ms", explode(hours))
    )
    return (
        active_vehicle_hours.unionByName(target_hours, allowMissingColumns=True)
        .groupBy("fleet_id", "hour_start_ms")
        .agg(count("vehicle_id").alias("actual"))
        .withColumn(
            "days_back", period_no(day_start, DAY) - period_no("hour_start_ms", DAY)
        )
        .withColumn(
            "like_target",
            (weekday(utc_date("hour_start_ms")) < 5)
            == (weekday(utc_date(day_start)) < 5),
        )
    )


def forecast_activity(
    activity: DataFrame,
    day_type_weight: float = 8,
    pooled_weight: float = 200,
    half_life_days: float = 28,
) -> DataFrame:
    """Return each target-day hour with a ``forecast`` from all earlier days and a trailing six-day mean ``baseline``.

    The forecast is a daily level times an hourly profile. The level is a weighted mean over days with data. Days of
    the target's type (weekday or weekend) are weighted by ``day_type_weight``, doubled for the same day of the week,
    and weights halve every ``half_life_days``. Each fleet's profile is smoothed with ``pooled_weight``
    vehicle-hours of the profile pooled across all fleets, which reduces variance for small fleets.
    """
    hourly = activity.withColumn("time_of_day", pmod("hour_start_ms", lit(DAY)))
    history = hourly.filter("days_back > 0")
    days = history.groupBy("days_back", "like_target").agg(
        F.sum("actual").alias("pooled")
    )
    # Down-weight days with only a few messages: they indicate missing data rather than low activity.
    coverage = (
        least(
            col("pooled") / days.agg(F.max("pooled") * _OBSERVED_SHARE).scalar(), lit(1)
        )
        ** 2
    )
    similarity = expr(
        f"IF(like_target, {day_type_weight}, 1) * IF(days_back % 7 = 0, 2, 1)"
    )
    recency = 0.5 ** (col("days_back") / half_life_days)
    days = days.select("days_back", (coverage * similarity * recency).alias("weight"))

    agg_exprs = [
        expr("sum(actual * weight) AS weighted"),
        expr("sum(actual) AS in_all_hours"),
        expr(
            f"sum(IF(days_back <= {_BASELINE_DAYS}, actual, 0)) / {24 * _BASELINE_DAYS} AS baseline"
        ),
    ]
    fleet_totals = history.join(days, "days_back").groupBy("fleet_id").agg(*agg_exprs)
    fleet_hourly = history.groupBy("fleet_id", "time_of_day").agg(
        F.sum("actual").alias("in_this_hour")
    )
    pooled_hourly = history.groupBy("time_of_day").agg(F.sum("actual").alias("pooled"))

    level = try_divide("weighted", days.agg(F.sum("weight")).scalar())
    pooled_share = col("pooled") / history.agg(F.sum("actual")).scalar()
    profile = (zeroifnull("in_this_hour") + pooled_weight * pooled_share) / (
        col("in_all_hours") + pooled_weight
    )
    return (
        hourly.filter("days_back = 0")
        .join(fleet_totals, "fleet_id", "left")
        .join(fleet_hourly, ["fleet_id", "time_of_day"], "left")
        .join(broadcast(pooled_hourly), "time_of_day", "left")
        .withColumns(
            {
                "forecast": zeroifnull(level * profile),
                "baseline": zeroifnull("baseline"),
            }
        )
        .select("fleet_id", "hour_start_ms", "actual", "forecast", "baseline")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and for the baseline, and their ratio."""
    errors = forecasts.agg(
        expr("sum(pow(forecast - actual, 2)) AS forecast_error"),
        expr("sum(pow(baseline - actual, 2)) AS baseline_error"),
    )
    return errors.withColumn(
        "error_ratio", try_divide("forecast_error", "baseline_error")
    )
