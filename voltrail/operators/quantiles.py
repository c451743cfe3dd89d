"""Exact percentiles per key, without collecting all of a key's values in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exists, expr, shiftright, when

from voltrail.storage import checkpoint

_BUCKET_BITS = 16


def exact_percentiles(
    df: DataFrame, key: str, column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``n_values`` and the named nearest-rank percentiles of an integer column per key, ignoring nulls.

    A histogram locates the bucket containing each target rank, and only those buckets are sorted.
    A bucket has at most 65,536 distinct values.
    """
    counts = checkpoint(
        df.filter(col(column).isNotNull())
        .groupBy(key, column)
        .agg(count("*").alias("_n"))
    )
    counts = counts.withColumn("_bucket", shiftright(column, _BUCKET_BITS))
    ranks = {
        name: expr(f"greatest(({percent} * n_values + 99) DIV 100, 1)")
        for name, percent in percentiles.items()
    }

    key_window = Window.partitionBy(key)
    target_buckets = (
        counts.groupBy(key, "_bucket")
        .agg(F.sum("_n").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_bucket")) - col("_size")
        )
        .withColumn("n_values", F.sum("_size").over(key_window))
        .filter(
            exists(
                array(*ranks.values()),
                lambda rank: (rank - col("_below")).between(1, col("_size")),
            )
        )
    )
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(column)
    return (
        counts.join(target_buckets, [key, "_bucket"])
        .withColumn("_rank", col("_below") + F.sum("_n").over(bucket_window))
        .groupBy(key, "n_values")
        .agg(
            *(
                F.min(when(col("_rank") >= rank, col(column))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
