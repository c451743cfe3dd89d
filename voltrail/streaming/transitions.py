"""Detect changes in a per-vehicle value across micro-batches.

Spark's per-key stateful operators send all of a key's rows in a micro-batch to one task. To avoid that skew, this
module compares each micro-batch in chunks and carries one row per vehicle forward in a state table.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltrail.operators.ordering import with_lag_lead
from voltrail.operators.ranking import last_per_key
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.storage import cached
from voltrail.streaming.lookback import batch_key_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.orderings import VEHICLE_ARRIVAL

_POSITION_TYPES = {"msg_partition": "int", "msg_offset": "bigint", "batch_id": "bigint"}


class Transitions(NamedTuple):
    changes: DataFrame
    last_rows: DataFrame


def transition_table(
    spark: SparkSession, run: Run, name: str, schema: str
) -> KeyedTable:
    """Return the state table into which each batch upserts its last row per vehicle, keyed by vehicle and partition.

    A topic's partitions are interleaved, so the last row delivered may not be the last in arrival order. The table
    holds both: the former has the highest ``batch_id``, and the latter has the highest partition.
    """
    position_schema = ", ".join(
        f"{column} {dtype}" for column, dtype in _POSITION_TYPES.items()
    )
    return run.table(
        spark,
        name,
        f"{schema}, {position_schema}",
        ["vehicle_id", "msg_partition"],
        order=["msg_offset"],
    )


def to_initial_state(rows: DataFrame) -> DataFrame:
    """Add null position columns so the rows can initialize a :func:`transition_table`."""
    return rows.withColumns(
        {column: lit(None).cast(dtype) for column, dtype in _POSITION_TYPES.items()}
    )


@contextmanager
def tracked_transitions(
    rows: DataFrame, column: str, table: KeyedTable, batch_id: int
) -> Iterator[Transitions]:
    """Yield the batch rows whose non-null ``column`` differs from the vehicle's previous value, ``prev_<column>``.

    ``table`` must be a :func:`transition_table` and is updated when the block exits. The batch is read once;
    only its changes and each vehicle's last row are cached and yielded.
    """
    prev_col = f"prev_{column}"
    next_col = f"next_{column}"
    has_changed = f"{column} IS DISTINCT FROM {prev_col}"
    windowed = with_lag_lead(rows, VEHICLE_ARRIVAL, [column], before=1, after=1)
    with cached(windowed.filter(f"{has_changed} OR {next_col} IS NULL")) as candidates:
        first_rows = candidates.filter(f"{prev_col} IS NULL").drop(prev_col)
        last_rows = candidates.filter(f"{next_col} IS NULL")
        stored = table.read(batch_id, batch_key_filter(first_rows, ["vehicle_id"]))
        previous = last_per_key(stored, ["vehicle_id"], ["batch_id"]).selectExpr(
            "vehicle_id", f"{column} AS {prev_col}"
        )
        with_prev = candidates.filter(f"{prev_col} IS NOT NULL").unionByName(
            first_rows.join(previous, "vehicle_id", "left")
        )
        yield Transitions(with_prev.filter(has_changed).drop(next_col), last_rows)
        table.upsert(
            last_rows.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
