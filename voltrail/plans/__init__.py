"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output also take a
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Streaming queries stop once all
available input is processed; rerunning one with the same ``work_dir`` processes only new files. Batch queries
can be rerun in the same directory only where documented.
"""

from pyspark.sql import SparkSession

from voltrail.files import matching_paths
from voltrail.storage import new_scratch_path


def resolve_work_dir(
    spark: SparkSession, work_dir: str | None, *new_tables: str
) -> str:
    """Return the directory for a query's outputs and checkpoints. Raise if it already contains any of ``new_tables``."""
    for name in new_tables:
        if work_dir and matching_paths(spark, work_dir, name):
            raise FileExistsError(
                f"{work_dir}/{name} exists, and this query does not resume. Use a new work folder."
            )
    return work_dir or new_scratch_path(spark, "query")
