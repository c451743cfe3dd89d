"""Filters that prune a state table to the keys a micro-batch can affect.

They make the cost of a batch depend on how late its messages are rather than on how long the job has run.
The filters scan the batch, so it should be cached.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from voltrail.operators.lookup import join_summary
from voltrail.sinks.keyed_table import KeyFilter


def batch_key_filter(
    batch_df: DataFrame, keys: Sequence[str], time: str | None = None
) -> KeyFilter:
    """Build a filter for the keys present in the batch. Pass a time key as ``time`` to enable Parquet data skipping."""

    def filter_state(state_df: DataFrame) -> DataFrame:
        if time:
            state_df = state_df.filter(
                col(time).between(*batch_df.agg(F.min(time), F.max(time)).first())
            )
        return state_df.join(batch_df.select(*keys).distinct(), list(keys), "left_semi")

    return filter_state


def time_range_filter(
    batch_df: DataFrame,
    batch_time_col: str,
    state_time_col: str,
    back_ms: int,
    ahead_ms: int | None,
) -> KeyFilter:
    """Build a filter for keys within each vehicle's time range in the batch, extended by ``back_ms`` and ``ahead_ms``.

    If ``ahead_ms`` is None, the range has no upper bound.
    """
    lower_bound = (F.min(batch_time_col) - back_ms).alias("_earliest")
    upper_bound = (
        lit(2**63 - 1) if ahead_ms is None else F.max(batch_time_col) + ahead_ms
    ).alias("_latest")

    def filter_state(state_df: DataFrame) -> DataFrame:
        pruned_df = state_df.filter(
            col(state_time_col).between(*batch_df.agg(lower_bound, upper_bound).first())
        )
        with_bounds = join_summary(
            pruned_df,
            batch_df.groupBy("vehicle_id").agg(lower_bound, upper_bound),
            ["vehicle_id"],
        )
        return with_bounds.filter(f"{state_time_col} BETWEEN _earliest AND _latest")

    return filter_state
