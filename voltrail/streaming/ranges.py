"""Streaming estimates of each vehicle's remaining range, based on its observed consumption."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, MetricCodes
from voltrail.learning.consumption import driving_totals
from voltrail.operators.lookup import join_lookup
from voltrail.operators.ordering import with_running_aggregates, with_lag_lead
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import cached
from voltrail.streaming.lookback import batch_key_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.orderings import VEHICLE_ARRIVAL
from voltrail.telemetry.signals import vehicle_signals

_PRIOR_KM = 10
_GAUGES = ["soc", "odometer_km"]
_TOTALS = ["driven_km", "soc_used"]
_DRIVING_SCHEMA = (
    "vehicle_id string, newest struct<msg_ms: bigint, soc: double>, soc double, odometer_km double, "
    "highest_ms bigint, highest_km double, driven_km double, soc_used double"
)


def driving_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the per-vehicle state table: latest SOC, last report with both gauges, and total distance and SOC used."""
    return run.table(spark, "driving", _DRIVING_SCHEMA, ["vehicle_id"])


def start_range_tracking(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    *,
    vehicles: DataFrame,
) -> StreamingQuery:
    """Update the driving table and publish :func:`range_estimates` for the vehicles in each batch.

    The latest state of charge (SOC) is selected by record time, so a late message cannot overwrite it.
    """
    spark = messages.sparkSession
    state_table = driving_table(spark, run)
    model_table = run.table(
        spark,
        "models",
        "model_name string, driven_km double, soc_used double",
        ["model_name"],
    )

    def process_batch(signals: DataFrame, batch_id: int) -> None:
        with cached(_gauge_reports(signals)) as reports:
            key_filter = batch_key_filter(reports, ["vehicle_id"])
            new_state = _update_driving_state(
                state_table.read(batch_id, key_filter), reports
            )
            with cached(_with_model(new_state, key_filter(vehicles))) as updated:
                deltas = updated.select(
                    "model_name", *(f"added_{name}" for name in _TOTALS)
                )
                model_table.upsert(
                    _model_totals(model_table.read(batch_id).union(deltas)), batch_id
                )
                sink.write(
                    _estimate_ranges(updated, model_table.read(batch_id + 1)), batch_id
                )
                state_table.upsert(updated, batch_id)

    return run.each_batch(vehicle_signals(messages, _GAUGES, codes), process_batch)


def range_estimates(
    driving_state: DataFrame, vehicles: DataFrame, prior_km: float = _PRIOR_KM
) -> DataFrame:
    """Return each vehicle's latest SOC, consumption rate and estimated ``range_km``.

    A vehicle's consumption is smoothed with a prior of ``prior_km`` at its model's average rate, so a vehicle with
    little history falls back to that average. Vehicles without a model form one group. The range is null until a
    vehicle or its peers have consumed some charge.
    """
    state_with_model = _with_model(driving_state, vehicles)
    return _estimate_ranges(state_with_model, _model_totals(state_with_model), prior_km)


def _with_model(state: DataFrame, vehicles: DataFrame) -> DataFrame:
    return state.join(
        vehicles.select("vehicle_id", "model_name"), "vehicle_id", "left"
    ).fillna({"model_name": ""})


def _model_totals(state: DataFrame) -> DataFrame:
    return state.groupBy("model_name").agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )


def _estimate_ranges(
    state_with_model: DataFrame, model_totals: DataFrame, prior_km: float = _PRIOR_KM
) -> DataFrame:
    model_rates = model_totals.selectExpr(
        "model_name", "try_divide(soc_used, driven_km) AS peer_rate"
    )
    return (
        join_lookup(
            state_with_model.filter("newest IS NOT NULL"), model_rates, "model_name"
        )
        .withColumn(
            "soc_per_km",
            expr(
                f"try_divide(soc_used + peer_rate * {prior_km}, driven_km + {prior_km})"
            ),
        )
        .selectExpr(
            "vehicle_id",
            "newest.msg_ms AS as_of_ms",
            "newest.soc AS soc",
            "driven_km AS learned_km",
            "soc_per_km",
            "IF(soc_per_km > 0, newest.soc / soc_per_km, NULL) AS range_km",
        )
    )


def _gauge_reports(signals: DataFrame) -> DataFrame:
    """Return the latest non-null value of each gauge per message and vehicle."""
    latest = [
        expr(f"max(IF({name} IS NULL, NULL, (reading_ms, {name}))).{name} AS {name}")
        for name in _GAUGES
    ]
    return signals.groupBy(*ARRIVAL_COLUMNS, "msg_ms", "vehicle_id").agg(*latest)


def _update_driving_state(state: DataFrame, reports: DataFrame) -> DataFrame:
    """Apply new reports to the driving state, and include each total's delta as an ``added_*`` column."""
    segments = with_lag_lead(
        _drop_stale_reports(state, reports), VEHICLE_ARRIVAL, _GAUGES, before=1
    )
    delta_cols = [f"added_{name}" for name in _TOTALS]
    parts = [
        reports.selectExpr(
            "vehicle_id", "IF(soc IS NULL, NULL, (msg_ms, soc)) AS newest"
        ),
        state.select("vehicle_id", "newest", *_TOTALS),
        segments,
        driving_totals(segments).select(
            "*", *(col(name).alias(alias) for name, alias in zip(_TOTALS, delta_cols))
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
        .groupBy("vehicle_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("newest", "highest_ms", "highest_km")
            ),
            *(max_by(name, struct(*ARRIVAL_COLUMNS)).alias(name) for name in _GAUGES),
            *(zeroifnull(F.sum(name)).alias(name) for name in (*_TOTALS, *delta_cols)),
        )
    )


def _drop_stale_reports(state: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the stored report plus new reports that have both gauges and raise the maximum time or odometer value.

    A late redelivery would otherwise rewind the odometer and double-count the distance. Only one of the two has to
    increase, so a single bad timestamp or odometer value cannot block all further updates.
    """
    high_water_marks = {"highest_ms": col("msg_ms"), "highest_km": col("odometer_km")}
    seed_rows = state.withColumns(
        {"msg_partition": lit(-(2**31)), "msg_offset": lit(0)}
    )
    columns = ["vehicle_id", *ARRIVAL_COLUMNS, *_GAUGES, *high_water_marks]
    complete = (
        reports.withColumns(high_water_marks)
        .select(columns)
        .union(seed_rows.select(columns))
        .dropna(subset=_GAUGES)
    )
    running_max = {
        "earlier_ms": (F.max, col("highest_ms")),
        "earlier_km": (F.max, col("highest_km")),
    }
    with_max = with_running_aggregates(
        complete, VEHICLE_ARRIVAL, running_max, inclusive=False
    )
    return with_max.filter(
        "earlier_ms IS NULL OR highest_ms > earlier_ms OR highest_km > earlier_km"
    ).select(columns)
