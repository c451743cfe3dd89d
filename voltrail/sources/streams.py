"""Streaming and batch readers for logs stored in Kafka topics or Parquet directories."""

import re

from pyspark.sql import DataFrame, SparkSession

from voltrail.files import escape_glob, single_file_size
from voltrail.session import rebind_to_session, clone_session
from voltrail.sinks.outputs import FolderSink
from voltrail.sinks.parts import complete_parts
from voltrail.sources.kafka import Topic

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Keep splits small: logs compress 10x, and the decoded output of each split is cached and read as a single block.
_MAX_SPLIT_BYTES = 16 << 20


def read_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    batch_limit: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a log from the beginning.

    ``batch_limit`` caps each micro-batch, in records for Kafka and in files for a file source. ``batch_bytes`` caps
    file batches by size instead. The Kafka default scales with the cluster. By default, a file source reads all
    pending files in one batch, so it does not matter how records are split across files. With a limit, files are
    read oldest first, and order-sensitive jobs require that to match arrival order. Larger file batches increase
    the number of tasks, not their size.
    """
    if topic := Topic.parse(location):
        return topic.read_stream(spark, schema, batch_limit)
    limits = {"maxFilesPerTrigger": batch_limit, "maxBytesPerTrigger": batch_bytes}
    read_session = clone_session(spark, {_SPLIT_SETTING: str(_split_bytes(spark))})
    reader = read_session.readStream.options(
        **{name: limit for name, limit in limits.items() if limit is not None}
    )
    if single_file_size(spark, location) is not None:
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        location = f"{escape_glob(location[:-1])}[{location[-1]}]"
    return rebind_to_session(
        spark, reader.schema(schema).parquet(location).drop("batch_id", "attempt")
    )


def read_log(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Batch-read a log from a Kafka topic, a Parquet table, or the committed batches in a job's output directory."""
    if topic := Topic.parse(location):
        return topic.read(spark, schema)
    if complete_parts(spark, location):
        return FolderSink(location).read(spark, schema)
    return spark.read.schema(schema).parquet(location)


def _split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes, capped at ``_MAX_SPLIT_BYTES``."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SETTING).lower()
    ).groups()
    return min(int(number) * 1024 ** "bkmgtp".index(unit or "b"), _MAX_SPLIT_BYTES)
