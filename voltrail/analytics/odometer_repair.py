"""Repair odometer series to be non-decreasing by discarding as few points as possible.

The retained points form the longest non-decreasing subsequence (chain), with ties resolved to the earliest one. A
typical series is solved in a single task. A longer one is collapsed into runs that are retained or discarded as a
unit, then split into independent pieces wherever no earlier value exceeds any later value. Pieces are solved in
parallel. Only a piece that still exceeds one block is processed block by block, which is slow but exact and uses
bounded memory.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, lit

from voltrail.analytics.curve_kernels import chain_lengths, earliest_chain_mask
from voltrail.operators.grouped import apply_to_sorted_groups
from voltrail.operators.lookup import join_summary
from voltrail.operators.ordering import (
    Ordering,
    with_running_aggregates,
    group_consecutive_rows,
    with_blocks,
    with_lag_lead,
)
from voltrail.operators.time_joins import join_as_of
from voltrail.storage import checkpoint, empty_table, materialize_as_parquet
from voltrail.telemetry.orderings import READING_TIME, by_time

_POINT_COLUMNS = ["vehicle_id", "reading_ms", "odometer_km"]
_RUN_COLUMNS = [*_POINT_COLUMNS, "last_reading_ms", "last_odometer_km", "n_rows"]
_PIECE_KEYS = ("vehicle_id", "piece_no")
_BY_VALUE = Ordering(
    keys=("vehicle_id",),
    order=("odometer_km", "reading_ms"),
    chunk=("odometer_km", *READING_TIME.chunk),
    coarse_chunk=("floor(odometer_km / 100)",),
)
_BY_VALUE_DESC = Ordering(
    keys=_PIECE_KEYS, order=("negated_km",), chunk=("floor(negated_km / 100)",)
)


def repair_odometers(
    odometer_points: DataFrame, block_rows: int = 250_000
) -> DataFrame:
    """Return the discarded points with their repaired values.

    Values are forward-filled from the previous retained point, or backfilled from the first one if none precedes.
    """
    blocks = with_blocks(checkpoint(odometer_points), READING_TIME, block_rows)
    repairs = _repair_short_series(blocks.where("n_blocks = 1").select(_POINT_COLUMNS))
    long_series = blocks.where("n_blocks > 1").select(_POINT_COLUMNS)
    return (
        repairs
        if long_series.isEmpty()
        else repairs.union(_repair_long_series(long_series, block_rows))
    )


def _longest_chain_mask(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    lengths = chain_lengths(values, weights, beyond=np.zeros_like(weights))
    return earliest_chain_mask(lengths, weights, wanted=lengths.max())


def _repair_short_series(points: DataFrame) -> DataFrame:
    def repair_series(times: np.ndarray, values: np.ndarray) -> Iterable[tuple]:
        in_chain = _longest_chain_mask(values, np.ones(len(values), int))
        repaired = np.maximum.accumulate(
            np.where(in_chain, values, values[in_chain][0])
        )
        return zip(
            times[~in_chain].tolist(),
            values[~in_chain].tolist(),
            repaired[~in_chain].tolist(),
        )

    schema = "reading_ms bigint, odometer_km double, repaired_km double"
    return apply_to_sorted_groups(
        points, ["vehicle_id"], ["reading_ms", "odometer_km"], repair_series, schema
    )


def _repair_long_series(points: DataFrame, block_rows: int) -> DataFrame:
    pieces = checkpoint(_with_piece_numbers(checkpoint(_collapse_into_runs(points))))
    blocks = with_blocks(pieces, replace(READING_TIME, keys=_PIECE_KEYS), block_rows)
    retained_runs = _select_chain_in_single_task(blocks.where("n_blocks = 1"))
    multi_block_runs = blocks.where("n_blocks > 1").drop("n_blocks")
    if not multi_block_runs.isEmpty():
        retained_runs = retained_runs.union(
            _trace_longest_chains(
                _measure_chains(
                    materialize_as_parquet(multi_block_runs, partition_by=["block_no"])
                )
            )
        )
    retained_runs = checkpoint(retained_runs)

    matched = join_as_of(
        points, retained_runs, READING_TIME, ["last_reading_ms", "last_odometer_km"]
    )
    discarded = matched.where("last_reading_ms IS NULL OR last_reading_ms < reading_ms")
    first_values = retained_runs.groupBy("vehicle_id").agg(
        F.min("odometer_km").alias("first_km")
    )
    repaired_expr = "coalesce(last_odometer_km, first_km) AS repaired_km"
    return join_summary(discarded, first_values, ["vehicle_id"]).selectExpr(
        *_POINT_COLUMNS, repaired_expr
    )


def _collapse_into_runs(points: DataFrame) -> DataFrame:
    """Collapse points adjacent in both time and value order into runs.

    A longest chain includes either all of a run's points or none of them.
    """
    by_value = with_lag_lead(points, _BY_VALUE, ["reading_ms"], before=1)
    by_value = by_value.withColumnRenamed("prev_reading_ms", "next_lower_ms")
    continues_run = expr("next_lower_ms = prev_reading_ms")
    return group_consecutive_rows(
        by_value, READING_TIME, ["odometer_km", "next_lower_ms"], continues_run
    ).select(_RUN_COLUMNS)


def _with_piece_numbers(runs: DataFrame) -> DataFrame:
    """Add ``piece_no`` to each run.

    Any chain in one piece can be extended by any chain in the next, so pieces can be solved independently.
    """
    with_prefix_max = with_running_aggregates(
        runs,
        READING_TIME,
        {"highest": (F.max, col("last_odometer_km"))},
        inclusive=False,
    )
    with_reversed_time = checkpoint(
        with_prefix_max.withColumn("mirrored_ms", bitwise_not("reading_ms"))
    )
    with_suffix_min = checkpoint(
        with_running_aggregates(
            with_reversed_time,
            by_time("mirrored_ms"),
            {"lowest": (F.min, col("odometer_km"))},
        )
    )
    is_boundary = expr("IF(highest <= lowest, 1, 0)")
    return with_running_aggregates(
        with_suffix_min, READING_TIME, {"piece_no": (F.sum, is_boundary)}
    ).select(*_RUN_COLUMNS, "piece_no")


def _select_chain_in_single_task(runs: DataFrame) -> DataFrame:
    def select_chain(*columns: np.ndarray) -> Iterable[tuple]:
        _, values, _, _, weights = columns
        in_chain = _longest_chain_mask(values, weights)
        return zip(*(column[in_chain].tolist() for column in columns))

    schema = runs.select(_RUN_COLUMNS[1:]).schema.toDDL()
    return apply_to_sorted_groups(
        runs, _PIECE_KEYS, _RUN_COLUMNS[1:], select_chain, schema
    ).select(_RUN_COLUMNS)


def _measure_chains(runs: DataFrame) -> list[DataFrame]:
    """Return each block with the ``length`` of the longest chain starting at each run, computed last block first."""

    def compute_lengths(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("reading_ms")
        values, weights, suffix_lengths = (
            block[name].to_numpy() for name in ("odometer_km", "n_rows", "length")
        )
        return block.assign(length=chain_lengths(values, weights, suffix_lengths))

    measured_blocks = []
    schema = "vehicle_id string, piece_no bigint, negated_km double, length bigint"
    suffix_chains = empty_table(runs.sparkSession, schema)
    for block_no in range(runs.agg(F.max("block_no")).first()[0], -1, -1):
        block = runs.where(col("block_no") == block_no).withColumn(
            "negated_km", -col("odometer_km")
        )
        starts = block.selectExpr(*_PIECE_KEYS, "negated_km", "0L AS length").union(
            suffix_chains
        )
        starts = starts.groupBy(*_PIECE_KEYS, "negated_km").agg(
            F.max("length").alias("length")
        )
        starts = materialize_as_parquet(
            with_running_aggregates(
                starts,
                _BY_VALUE_DESC,
                {"above": (F.max, col("length"))},
                inclusive=False,
            )
        )
        block = block.join(starts, [*_PIECE_KEYS, "negated_km"])
        block = block.selectExpr(*runs.columns, "greatest(length, above) AS length")
        measured_blocks.insert(
            0,
            materialize_as_parquet(
                block.groupBy(*_PIECE_KEYS).applyInPandas(compute_lengths, block.schema)
            ),
        )
        # Prune a chain if another one starts at a higher value and is at least as long.
        non_dominated = starts.where("length > coalesce(above, 0)").select(
            suffix_chains.columns
        )
        suffix_chains = non_dominated.union(
            measured_blocks[0].selectExpr(*_PIECE_KEYS, "-odometer_km", "length")
        )
    return measured_blocks


def _trace_longest_chains(measured_blocks: list[DataFrame]) -> DataFrame:
    """Reconstruct each piece's earliest longest chain across the blocks and return its runs."""

    def trace_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("reading_ms")
        in_chain = earliest_chain_mask(
            block["length"].to_numpy(),
            block["n_rows"].to_numpy(),
            block["wanted"].iloc[0],
        )
        return block.assign(
            kept=in_chain,
            wanted=block["wanted"] - (in_chain * block["n_rows"]).cumsum(),
        )

    remaining_lengths = (
        reduce(DataFrame.union, measured_blocks)
        .groupBy(*_PIECE_KEYS)
        .agg(F.max("length").alias("wanted"))
    )
    retained_runs = []
    for block in measured_blocks:
        trace_input = block.join(remaining_lengths, list(_PIECE_KEYS)).withColumn(
            "kept", lit(False)
        )
        traced = materialize_as_parquet(
            trace_input.groupBy(*_PIECE_KEYS).applyInPandas(
                trace_block, trace_input.schema
            )
        )
        retained_runs.append(traced.where("kept").select(_RUN_COLUMNS))
        remaining_lengths = traced.groupBy(*_PIECE_KEYS).agg(
            F.min("wanted").alias("wanted")
        )
    return reduce(DataFrame.union, retained_runs)
