"""Enrich telemetry with reference data from the vehicle registry and the metric catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from voltrail.operators.lookup import join_lookup


def with_valid_capacity(vehicles: DataFrame) -> DataFrame:
    """Set ``battery_kwh`` to null unless it is positive and finite."""
    capacity = col("battery_kwh")
    return vehicles.withColumn(
        "battery_kwh", when((capacity > 0) & (capacity < float("inf")), capacity)
    )


def with_catalog(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join readings to the metric catalog, adding ``quantity`` and the ``listed`` and ``out_of_range`` flags.

    A null or NaN bound is treated as unbounded.
    """
    lookup = catalog.selectExpr(
        "metric_code", "quantity", "min_value", "max_value", "true AS listed"
    )
    out_of_range_sql = "reading_value < nanvl(min_value, NULL) OR reading_value > nanvl(max_value, NULL)"
    return join_lookup(readings, lookup, "metric_code").selectExpr(
        *readings.columns,
        "quantity",
        "listed IS TRUE AS listed",
        f"({out_of_range_sql}) IS TRUE AS out_of_range",
    )
