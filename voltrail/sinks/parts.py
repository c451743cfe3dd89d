"""Write-once Parquet directories (parts) that become visible only when committed.

Each write attempt uses its own directory, ``<root>/<part>/attempt=<id>``, so a retry never modifies
the partial output of an interrupted run.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltrail.files import matching_paths, remove_folder
from voltrail.storage import partitioned_writer

_SUCCESS_MARKER = "_SUCCESS"


def complete_parts(
    spark: SparkSession, root: str, pattern: str = "*"
) -> dict[str, str]:
    """Map the name of each committed part to its directory."""
    markers = sorted(
        matching_paths(spark, root, f"{pattern}/attempt=*/{_SUCCESS_MARKER}")
    )
    return {
        marker.split("/")[-3]: marker.removesuffix(f"/{_SUCCESS_MARKER}")
        for marker in markers
    }


def write_part(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> str | None:
    """Write a part and return its new directory, or None if the part was already committed."""
    if complete_parts(df.sparkSession, root, name):
        # A replayed batch must still be evaluated so that upstream stateful operators commit their state.
        df.write.format("noop").mode("append").save()
        return None
    attempt_dir = f"{root}/{name}/attempt=a{uuid.uuid4().hex}"
    writer = partitioned_writer(df, partition_by).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(attempt_dir)
    return attempt_dir


def delete_part_attempt(spark: SparkSession, attempt_dir: str) -> None:
    """Delete a directory returned by :func:`write_part` in this run, leaving the part's other attempts intact."""
    part_dir = attempt_dir.rpartition("/")[0]
    remove_folder(
        spark,
        attempt_dir if len(matching_paths(spark, part_dir, "*")) > 1 else part_dir,
    )
