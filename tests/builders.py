"""Builders for small test inputs. All vehicles, messages and texts created with these helpers are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltrail.sources.schemas import TABLE_SCHEMAS, VEHICLE_MESSAGES_SCHEMA

GB, ACC = "GB_VEH_STATUS", "BUS_ACC_STATUS"
GB_SOC, SOC = "GB_VEH_SOC", "BMS_SOC"
GB_KM = "GB_VEH_TOTAL_MILEAGE"
KM = "BUS_TOTAL_MILEAGE"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_reading(vehicle_id, metric_code, value, ms=0) -> dict:
    return {
        "vehicleId": vehicle_id,
        "metricCode": metric_code,
        "value": value,
        "timestamp": ms,
    }


def make_log_row(
    offset: int, ms: float = 0, partition: int = 0, key=None, **extra_columns
) -> dict:
    msg_time = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": msg_time,
        "msg_key": key,
        **extra_columns,
    }


def make_message(
    offset: int, payload, ms: float = 0, partition: int = 0, key=None
) -> dict:
    """Build a telemetry message. Bytes and None payloads are used as is; anything else is serialized to JSON."""
    if payload is not None and not isinstance(payload, bytes):
        payload = json.dumps(payload, ensure_ascii=False).encode()
    return make_log_row(
        offset, ms, partition, key, msg_value=payload, topic="VEHICLE_DATA"
    )


def make_arrow_table(rows: Sequence, schema: str) -> pa.Table:
    """Build an Arrow table from dict or tuple rows and a flat Spark DDL schema string."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Sequence, schema: str = VEHICLE_MESSAGES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Append one Parquet file to each of the given tables."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write then rename so a stream never reads a partial file. Spark ignores names starting with an underscore.
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
