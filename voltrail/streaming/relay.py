"""Persist a stream of text lines and read the stored copy back as a new stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltrail.sinks.outputs import KafkaSink, claim_folder
from voltrail.sources.kafka import Topic
from voltrail.sources.schemas import TEXT_LINES_SCHEMA
from voltrail.sources.streams import read_stream
from voltrail.sources.tables import backlog_batch_bytes
from voltrail.streaming.run import Run, await_jobs


def write_through(
    lines: DataFrame, location: str, run: Run
) -> tuple[StreamingQuery, DataFrame]:
    """Write lines to a folder or topic, and return the write query and a stream that reads the stored copy.

    The writer and reader restart independently. With an ``availableNow`` trigger, this blocks until the write
    finishes so that downstream queries see every line.
    """
    spark = lines.sparkSession
    if topic := Topic.parse(location):
        query = run.publish(
            lines.withColumnRenamed("msg_text", "msg_value"), KafkaSink(topic)
        )
    else:
        query = run.start(
            spark, lines.writeStream.format("parquet").option("path", location)
        )
        try:
            claim_folder(spark, location, query.id)
        except FileExistsError:
            query.stop()
            raise
    if run.interval is None:
        await_jobs(query)
    return query, read_stream(
        spark, location, TEXT_LINES_SCHEMA, batch_bytes=backlog_batch_bytes(spark)
    )
