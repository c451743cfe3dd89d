"""First, last and top-k rows per key. Rows that cannot qualify are dropped map-side, before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _extreme_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _extreme_per_key(df, keys, order_by, min_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, with a one-based ``rank_no``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_values = struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(non_key_values, struct(*order_by)).alias("_row")
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
