"""Versioned tables that support full or dynamic partition overwrites without deleting data.

Each run adds a numbered version that becomes visible only when committed. Readers never see partial writes, and a
failed run leaves the table unchanged.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from voltrail.files import escape_glob, matching_paths
from voltrail.sinks.parts import complete_parts, write_part
from voltrail.storage import empty_table

_VERSION_PREFIX = "version="


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table, or only the partitions present in ``df`` if partitioned, and return the new snapshot."""
    spark = df.sparkSession
    write_part(
        df,
        path,
        f"{_VERSION_PREFIX}{max(_list_versions(spark, path), default=0) + 1}",
        partition_by,
    )
    return read_current(spark, path, df.schema.toDDL(), partition_by)


def read_current(
    spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the latest version of each partition. Return an empty DataFrame if the table was never written."""
    pattern = "/".join(f"{name}=*" for name in partition_by)
    latest_dir_by_partition = {}
    for _, folder in sorted(_list_versions(spark, path).items()):
        for partition in (
            matching_paths(spark, folder, pattern) if partition_by else [folder]
        ):
            latest_dir_by_partition[partition.removeprefix(folder)] = folder
    paths_by_version = defaultdict(list)
    for partition, folder in latest_dir_by_partition.items():
        paths_by_version[folder].append(escape_glob(folder + partition))
    dfs = [
        spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        for folder, paths in paths_by_version.items()
    ]
    return reduce(DataFrame.unionByName, dfs, empty_table(spark, schema))


def _list_versions(spark: SparkSession, path: str) -> dict[int, str]:
    parts = complete_parts(spark, path, f"{_VERSION_PREFIX}*")
    return {
        int(name.removeprefix(_VERSION_PREFIX)): folder
        for name, folder in parts.items()
    }
