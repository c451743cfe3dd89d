"""K-means clustering of vehicles by time-of-day usage profile."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
)

from voltrail.codes import ONLINE
from voltrail.functions.clock import DAY
from voltrail.storage import checkpoint, write_table

_BLOCKS_PER_DAY = 6


def usage_profiles(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Build a ``profile`` of online event shares per four-hour UTC block for each vehicle with enough online events."""
    block = floor(pmod("msg_ms", lit(DAY)) / (DAY // _BLOCKS_PER_DAY))
    shares = [
        expr(f"count_if(block = {index}) / count(*)")
        for index in range(_BLOCKS_PER_DAY)
    ]
    return (
        events.filter(col("acc_status") == ONLINE)
        .withColumn("block", block)
        .groupBy("vehicle_id")
        .agg(count("*").alias("n_events"), array(*shares).alias("profile"))
        .filter(col("n_events") >= min_events)
    )


def cluster_usage(
    profiles: DataFrame, centroids_path: str, k: int = 4, restarts: int = 6
) -> DataFrame:
    """Return each vehicle's cluster and distance to its centroid, and write the centroids to ``centroids_path``."""
    assigned = _assign_clusters(checkpoint(profiles), k, restarts)
    means = array(*(avg(col("profile")[block]) for block in range(_BLOCKS_PER_DAY)))
    centroids = assigned.groupBy("cluster_no").agg(
        count("*").alias("n_vehicles"), means.alias("centre")
    )
    distance = "sqrt(aggregate(zip_with(profile, centre, (p, c) -> pow(p - c, 2)), 0D, (sum, x) -> sum + x))"
    # Safe to broadcast: there are at most k centroids.
    return assigned.join(
        broadcast(write_table(centroids, centroids_path)), "cluster_no"
    ).selectExpr("vehicle_id", "n_events", "cluster_no", f"{distance} AS distance")


def _assign_clusters(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost k-means run. Skip fitting if there are at most k distinct profiles."""
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if len(distinct_profiles) <= k:
        position = array_position(
            lit(distinct_profiles).cast("array<array<double>>"), col("profile")
        )
        return profiles.withColumn("cluster_no", position.cast("int") - 1)

    vectors = profiles.withColumn("features", array_to_vector("profile"))

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, predictionCol="cluster_no").fit(vectors)

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(vectors).drop("features")
