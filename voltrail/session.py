"""SparkSession helpers for CLI jobs and for steps that need an isolated configuration."""

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# These take effect only when the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Several jobs share a session, and each reuses its generated code in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Values set by spark-submit or spark-defaults.conf take precedence over these.
TUNING_DEFAULTS = {
    # Telemetry compresses 10x, so even small files and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "262144",
    # Splitting skewed join partitions is worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. These settings do not affect query results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with ``spark``'s config overridden by ``settings``, leaving queries in ``spark`` unaffected."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            # Application-wide configs cannot be set at runtime and already apply to every session.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame to ``spark``. File scans still use the session that opened the files."""
    view_name = f"voltrail_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a dummy column to keep that plan distinct from the input's.
    df.withColumn(view_name, lit(view_name)).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).drop(view_name)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
