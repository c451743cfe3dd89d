"""Readers for input tables, each stored in the data directory as a file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.files import single_file_size
from voltrail.sources.schemas import TABLE_SCHEMAS
from voltrail.sources.streams import read_stream

# Evenly distributed repartition keys for tables that cost far more to parse than to shuffle.
_REPARTITION_KEYS = {
    "vehicle_messages": "msg_offset",
    "text_lines": "msg_offset",
    "documents": "doc_id",
}
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10

_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, parsed: bool = True
) -> DataFrame:
    """Read an input table. If most rows will not be parsed, set ``parsed=False`` to skip small-file repartitioning."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return _repartition_small_file(df, name, path) if parsed else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    any_order: bool = False,
    parsed: bool = True,
) -> DataFrame:
    """Stream a stored log, including any files added later.

    Set ``any_order`` for order-insensitive jobs to split a large backlog into batches sized to the cluster.
    """
    path = f"{data_dir}/{name}.parquet"
    df = read_stream(
        spark,
        path,
        TABLE_SCHEMAS[name],
        batch_bytes=backlog_batch_bytes(spark) if any_order else None,
    )
    return _repartition_small_file(df, name, path) if parsed else df


def backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch input size, in bytes, needed to fully utilize the cluster."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def _repartition_small_file(df: DataFrame, name: str, path: str) -> DataFrame:
    """Repartition a file too small for the scan to parallelize across cores. Larger tables are not shuffled."""
    if name not in _REPARTITION_KEYS:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_size = single_file_size(df.sparkSession, path)
    if (
        file_size is None
        or not 2 * _MIN_TASK_BYTES <= file_size <= num_cores // 2 * _MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(
        min(num_cores, file_size // _MIN_TASK_BYTES), _REPARTITION_KEYS[name]
    )
