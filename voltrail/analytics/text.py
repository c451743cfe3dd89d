"""Word counts and payload transformations. Functions that take text lines also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
)

from voltrail.functions.clock import HOUR
from voltrail.functions.text import tokens, utf16_length, words
from voltrail.operators.ranking import top_per_key
from voltrail.sources.schemas import ARRIVAL_COLUMNS


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per token, with its position in the line."""
    return lines.select(
        *ARRIVAL_COLUMNS, posexplode(tokens("msg_text")).alias("token_pos", "word")
    )


def word_counts(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each token across all lines."""
    return tokenize_lines(lines).groupBy("word").agg(count("*").alias("n"))


def document_word_counts(documents: DataFrame) -> DataFrame:
    """Compute total count and document frequency per language and word, without shuffling document IDs."""
    return (
        documents.select("lang", words("text").alias("words"))
        .selectExpr(
            "lang",
            "stack(2, false, words, true, array_distinct(words)) AS (once_each, words)",
        )
        .select("lang", "once_each", explode("words").alias("word"))
        .groupBy("lang", "word")
        .agg(
            count_if(~col("once_each")).alias("n"),
            count_if("once_each").alias("n_documents"),
        )
    )


def trending_words(hourly_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` words per hour with the largest hour-over-hour increase in count."""
    previous_counts = hourly_counts.selectExpr(
        f"hour_start_ms + {HOUR} AS hour_start_ms", "word", "n AS n_before"
    )
    gains = (
        hourly_counts.join(previous_counts, ["hour_start_ms", "word"], "left")
        .withColumn("gain", expr("n - coalesce(n_before, 0)"))
        .filter("gain > 0")
    )
    top_words = top_per_key(gains, ["hour_start_ms"], [desc("gain"), "word"], top_n)
    return top_words.select("hour_start_ms", "rank_no", "word", "n", "gain")


def long_payloads(lines: DataFrame, length_threshold: int = 5) -> DataFrame:
    """Return the lines longer than ``length_threshold`` UTF-16 code units."""
    return lines.filter(utf16_length("msg_text") > length_threshold)


def tag_payloads(lines: DataFrame) -> DataFrame:
    """Prefix each payload with ``R`` and append its original length."""
    return lines.withColumn(
        "msg_text",
        concat(lit("R"), "msg_text", utf16_length("msg_text").cast("string")),
    )


def payload_lengths(lines: DataFrame) -> DataFrame:
    """Replace each payload with its length as a decimal string."""
    return lines.withColumn("msg_text", utf16_length("msg_text").cast("string"))
