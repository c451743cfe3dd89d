"""Caching helpers and storage for intermediate results and output tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from voltrail.session import rebind_to_session, is_local, clone_session

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = "16"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="voltrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream consumers do not recompute it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that joins are planned with accurate size statistics."""
    return write_table(
        rows, new_scratch_path(rows.sparkSession, "scratch"), partition_by
    )


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup within the context, so each write's shuffle files are deleted when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but materialize eagerly so that Spark has size statistics to broadcast small results."""
    with cached(rows):
        rows.write.format("noop").mode("append").save()
        yield rows


def partitioned_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer partitioned by the given columns, if any.

    Each task keeps one file open per output partition, avoiding Spark's default of buffering and sorting all rows
    first. A task falls back to sorting its remaining rows only if it reaches the concurrent writer limit.
    """
    if not partition_by:
        return rows.write
    spark = rows.sparkSession
    write_session = clone_session(
        spark,
        {
            _MAX_OPEN_FILES_SETTING: spark.conf.get(
                _MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES
            )
        },
    )
    return rebind_to_session(write_session, rows).write.partitionBy(*partition_by)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Raise if the table already exists."""
    partitioned_writer(rows, partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(rows.columns) if partition_by else written_df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
