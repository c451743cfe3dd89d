"""Skew-resistant joins that avoid shuffling all rows of a hot key into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence, spark_partition_id

_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, max_broadcast_rows: int = 100_000
) -> DataFrame:
    """Left-join a narrow lookup table. Runs a count, then broadcasts the table if it is small and salts it otherwise."""
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), key, "left")
    salted = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return (
        df.withColumn("_salt", spark_partition_id() % _SALT_BUCKETS)
        .join(salted, [key, "_salt"], "left")
        .drop("_salt")
    )


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``df`` to an aggregate of any size that was grouped by the join keys.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join, so the
    aggregate is rebalanced to discard its existing partitioning.
    """
    return df.join(summary.hint("rebalance"), list(keys))
