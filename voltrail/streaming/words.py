"""Streaming word counts over lines of text."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from voltrail.analytics.sketches import required_counters
from voltrail.analytics.text import word_counts
from voltrail.functions.clock import HOUR, floor_to
from voltrail.functions.text import words
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import Sink
from voltrail.streaming.run import Run

WORD_COUNT_RECORD_SCHEMA = "msg_key string, msg_value string"

_SUMMARY_TYPE = "struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"
_SUMMARY_SHARDS = 64


def start_word_count_feed(lines: DataFrame, sink: Sink, run: Run) -> StreamingQuery:
    """Start a query that publishes each updated count as a decimal string, keyed by word."""
    return run.publish(
        word_counts(lines).selectExpr("word AS msg_key", "string(n) AS msg_value"), sink
    )


def hourly_word_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the table of word counts per hour of message time."""
    return run.table(
        spark,
        "hourly_words",
        "hour_start_ms bigint, word string, n bigint",
        ["hour_start_ms", "word"],
    )


def start_hourly_word_counts(lines: DataFrame, run: Run) -> StreamingQuery:
    """Start a query that upserts hourly word counts. Late-arriving lines update the hour of their message time."""
    hour_start = floor_to(unix_millis("msg_time"), HOUR).alias("hour_start_ms")
    occurrences = lines.select(hour_start, explode(words("msg_text")).alias("word"))
    counts = occurrences.groupBy("hour_start_ms", "word").agg(count("*").alias("n"))
    return run.each_batch(counts, hourly_word_table(lines.sparkSession, run).upsert)


def word_summary_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the table of bounded-size frequent-items sketches, whose fixed set of shards covers all words seen."""
    return run.table(
        spark,
        "word_summaries",
        f"shard int, summary {_SUMMARY_TYPE}, n_words bigint",
        ["shard"],
    )


def start_word_summaries(
    lines: DataFrame, run: Run, relative_error: float = 0.0002
) -> StreamingQuery:
    """Start a query that upserts the sketches. Each count is accurate to ``relative_error`` times the total words."""
    # Any sharding is correct. Sharding by partition ID builds one sketch per task and distributes the merge.
    shard = (spark_partition_id() % _SUMMARY_SHARDS).alias("shard")
    summaries = (
        lines.select(shard, explode(words("msg_text")).alias("word"))
        .groupBy("shard")
        .agg(
            expr(
                f"approx_top_k_accumulate(word, {required_counters(relative_error)}) AS summary"
            ),
            count("*").alias("n_words"),
        )
    )
    return run.each_batch(summaries, word_summary_table(lines.sparkSession, run).upsert)


def frequent_words(
    summaries: DataFrame, min_support: float = 0.001, relative_error: float = 0.0002
) -> DataFrame:
    """Return words whose relative frequency is at least ``min_support``.

    The result may include false positives up to ``2 * relative_error`` below that threshold.
    """
    k = math.ceil(1 / (min_support - 2 * relative_error))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {required_counters(relative_error)}), {k})"
    return (
        summaries.groupBy(lit(True))
        .agg(expr(top_k_sql).alias("leaders"), F.sum("n_words").alias("total_words"))
        .select(inline("leaders").alias("word", "approx_count"), "total_words")
        .filter(
            col("approx_count") >= (min_support - relative_error) * col("total_words")
        )
    )
