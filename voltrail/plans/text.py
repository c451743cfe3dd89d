"""Queries on the text stream and on stored documents."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics import text
from voltrail.plans import resolve_work_dir
from voltrail.sinks.outputs import FolderSink
from voltrail.sources.schemas import ARRIVAL_COLUMNS, TEXT_LINES_SCHEMA
from voltrail.sources.tables import read_table, stream_table
from voltrail.streaming import words
from voltrail.streaming.relay import write_through
from voltrail.streaming.run import Run, await_jobs


def text_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the text stream from the earliest offset and return the archived lines."""
    run_dir = resolve_work_dir(spark, work_dir)
    archive_sink = FolderSink(f"{run_dir}/lines")
    await_jobs(Run(run_dir).publish(_stream_lines(spark, data_dir), archive_sink))
    archived = archive_sink.read(spark, TEXT_LINES_SCHEMA)
    return archived.selectExpr(
        *ARRIVAL_COLUMNS, "msg_key", "unix_millis(msg_time) AS msg_ms", "msg_text"
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the stored lines, returning one row per token."""
    return text.tokenize_lines(read_table(spark, data_dir, "text_lines"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the stored lines."""
    return text.word_counts(read_table(spark, data_dir, "text_lines"))


def word_count_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish running word counts from the stream and return the latest count for each word."""
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/counts")
    await_jobs(
        words.start_word_count_feed(_stream_lines(spark, data_dir), sink, Run(run_dir))
    )
    published = sink.read(spark, words.WORD_COUNT_RECORD_SCHEMA, last_per=["msg_key"])
    return published.selectExpr("msg_key AS word", "bigint(msg_value) AS n")


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts per language over the stored documents."""
    return text.document_word_counts(read_table(spark, data_dir, "documents"))


def trending_words(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly word counts from the stream and rank each hour's ten fastest-growing words."""
    run = Run(resolve_work_dir(spark, work_dir))
    await_jobs(words.start_hourly_word_counts(_stream_lines(spark, data_dir), run))
    return text.trending_words(words.hourly_word_table(spark, run).read())


def approx_frequent_words(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find words that make up at least 0.1% of the stream, keeping state bounded regardless of vocabulary size."""
    run = Run(resolve_work_dir(spark, work_dir))
    await_jobs(words.start_word_summaries(_stream_lines(spark, data_dir), run))
    return words.frequent_words(words.word_summary_table(spark, run).read())


def long_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored lines longer than five characters."""
    return text.long_payloads(read_table(spark, data_dir, "text_lines")).select(
        *ARRIVAL_COLUMNS, "msg_text"
    )


def tagged_payload_relay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tag the stream's long lines with their length and relay them through intermediate storage."""
    tagged = text.tag_payloads(text.long_payloads(_stream_lines(spark, data_dir)))
    return _relay(tagged, resolve_work_dir(spark, work_dir)).selectExpr(
        *ARRIVAL_COLUMNS, "msg_text AS tagged"
    )


def payload_length_relay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each line in the stream to its length and relay the result through intermediate storage."""
    lengths = text.payload_lengths(_stream_lines(spark, data_dir))
    return _relay(lengths, resolve_work_dir(spark, work_dir)).selectExpr(
        *ARRIVAL_COLUMNS, "msg_key", "msg_text AS length_text"
    )


def _stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "text_lines", any_order=True)


def _relay(lines: DataFrame, folder: str) -> DataFrame:
    run = Run(f"{folder}/restart")
    sink = FolderSink(f"{folder}/lines")
    write_job, intermediate_stream = write_through(
        lines, f"{folder}/intermediate", run.of("store")
    )
    await_jobs(write_job, run.of("continue").publish(intermediate_stream, sink))
    return sink.read(lines.sparkSession, TEXT_LINES_SCHEMA)
