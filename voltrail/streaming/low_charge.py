"""Alerts for low battery state of charge (SoC)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, MetricCodes
from voltrail.sinks.outputs import Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.streaming.run import Run
from voltrail.streaming.transitions import tracked_transitions, transition_table
from voltrail.telemetry.signals import MAX_SOC, in_gauge_range
from voltrail.telemetry.sums import first_soc_readings

LOW_SOC_ALERT_SCHEMA = "msg_partition int, msg_offset bigint, vehicle_id string, soc double, reading_ms bigint"


def start_low_soc_alerts(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    low: float = 20,
    recovered: float = 30,
) -> StreamingQuery:
    """Alert when a vehicle's SoC drops below ``low``, then suppress further alerts until it reaches ``recovered``."""
    alert_state = transition_table(
        messages.sparkSession, run, "levels", "vehicle_id string, is_low boolean"
    )
    soc = col("reading_value")
    # Hysteresis: values between the thresholds never change state. Once they are dropped, an alert is a transition to low.
    classified_readings = (
        first_soc_readings(messages, codes)
        .filter(in_gauge_range(soc, MAX_SOC) & ((soc < low) | (soc >= recovered)))
        .select(
            *ARRIVAL_COLUMNS,
            "vehicle_id",
            soc.alias("soc"),
            "reading_ms",
            (soc < low).alias("is_low")
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tracked_transitions(batch_df, "is_low", alert_state, batch_id) as (
            transitions,
            _,
        ):
            sink.write(
                transitions.filter("is_low").drop("is_low", "prev_is_low"), batch_id
            )

    return run.each_batch(classified_readings, process_batch)
