"""Start, await and stop streaming jobs."""

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltrail.session import is_local
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import Sink

# Explicit session settings take precedence over these defaults.
_QUERY_DEFAULTS = {
    # Keep aggregation state on disk, since it outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce a small cached batch into one output file instead of one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_START_LOCK = threading.Lock()
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger configuration for a streaming job.

    Attributes:
        folder: Root folder for checkpoints and state, accessible to all executors. Reusing it resumes the job.
        interval: A trigger interval such as ``"10 seconds"``. If None, the job processes all available input and stops.
    """

    folder: str
    interval: str | None = None

    def of(self, job_name: str) -> "Run":
        """Return a run scoped to a job's subfolder, so several jobs can share this root folder."""
        return replace(self, folder=f"{self.folder}/{job_name}")

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a state table stored under this run's folder."""
        return KeyedTable(spark, f"{self.folder}/{name}", schema, keys, order)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this run's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = _QUERY_DEFAULTS | (
            _local_mode_defaults(spark) if is_local(spark) else {}
        )
        with _START_LOCK, _default_settings(spark, defaults):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new rows or, for an aggregation, its updated rows."""
        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def publish(self, records: DataFrame, sink: Sink) -> StreamingQuery:
        """Write each micro-batch to a sink."""
        return self.each_batch(records, sink.write)


def await_jobs(*queries: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Wait until all queries terminate, one fails or ``stop`` is set, then stop any that are still active."""
    try:
        running = list(queries)
        while running and not (stop and stop.is_set()):
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        stop_jobs(*queries)


def stop_jobs(*queries: StreamingQuery, grace_seconds: float = 60) -> None:
    """Stop each query after its current batch or the grace period. An interrupted batch is replayed on restart."""
    deadline = time.monotonic() + grace_seconds
    active = [
        (query, _last_progress_timestamp(query)) for query in queries if query.isActive
    ]
    while active:
        for query, initial_ts in active:
            if (
                not query.status["isTriggerActive"]
                or _last_progress_timestamp(query) != initial_ts
                or time.monotonic() > deadline
            ):
                query.stop()
        active = [(query, initial_ts) for query, initial_ts in active if query.isActive]
        time.sleep(_POLL_SECONDS if active else 0)


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return None if progress is None else progress.timestamp


def _local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        # Each partition has its own state store, and Spark's default of 200 overloads a single machine.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # On a local filesystem, the default manager spawns several processes per file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
