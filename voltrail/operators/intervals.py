"""Time interval merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_ms: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's ``[start_ms, end_ms]`` intervals that overlap or are at most ``max_gap_ms`` apart.

    Each key's intervals are sorted in a single task. Pre-aggregate them to about one per ``max_gap_ms``, so that
    their count depends on the time range rather than on the key's row count.
    """
    by_start = Window.partitionBy(*keys).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_apart", col("start_ms") - prev_max_end > max_gap_ms)
        .withColumn("_group", count_if("_apart").over(by_start))
        .groupBy(*keys, "_group")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *(F.sum(s).alias(s) for s in sums)
        )
        .drop("_group")
    )
