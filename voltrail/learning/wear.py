"""Battery wear classification, trained on workshop inspection results."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    when,
)

from voltrail.learning.consumption import driving_totals
from voltrail.operators.lookup import join_lookup
from voltrail.operators.ordering import with_lag_lead
from voltrail.operators.ranking import last_per_key
from voltrail.storage import checkpoint, materialize_as_parquet, write_table
from voltrail.telemetry.orderings import READING_TIME

_LOG = logging.getLogger(__name__)

FEATURES = ["excess_consumption", "excess_temperature", "excess_age"]

# A vehicle's excess consumption has weight 0.5 at this distance, approaching 1 at several times the distance.
_SHRINKAGE_KM = 10


def wear_labels(inspections: DataFrame, holdout_start: date) -> DataFrame:
    """Return each vehicle's latest valid label, assigned to train if before ``holdout_start`` and to test otherwise."""
    valid_inspections = inspections.filter(
        "vehicle_id IS NOT NULL AND checked_on IS NOT NULL AND worn IN (0, 1)"
    )
    split = when(col("checked_on") < lit(holdout_start), "train").otherwise("test")
    latest = last_per_key(valid_inspections, ["vehicle_id"], ["checked_on", "check_id"])
    return latest.select(
        "vehicle_id", col("worn").cast("double"), split.alias("label_use")
    )


def wear_features(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute each registered vehicle's deviations from the medians for its model, filling missing values with 0.

    A worn battery has less capacity, so its SoC drops faster per kilometre. It also tends to be hotter and older.
    """
    readings = checkpoint(readings)
    complete_readings = readings.filter("soc IS NOT NULL AND odometer_km IS NOT NULL")
    totals = driving_totals(
        with_lag_lead(complete_readings, READING_TIME, ["soc", "odometer_km"], before=1)
    )
    vehicle_metrics = materialize_as_parquet(
        vehicles.join(totals, "vehicle_id", "left")
        .join(
            readings.groupBy("vehicle_id").agg(avg("temperature").alias("temperature")),
            "vehicle_id",
            "left",
        )
        .selectExpr(
            "vehicle_id",
            "coalesce(model_name, string(battery_kwh), '') AS peer_group",
            "IF(soc_used > 0, ln(soc_used / driven_km), NULL) AS consumption",
            f"driven_km / (driven_km + {_SHRINKAGE_KM}) AS trust",
            "temperature",
            "-unix_date(in_service_on) / 365.25D AS age",
        )
    )
    medians = vehicle_metrics.groupBy("peer_group").agg(
        *(
            percentile_approx(name, 0.5).alias(f"usual_{name}")
            for name in ("consumption", "temperature", "age")
        )
    )
    # Wear changes consumption by tens of percent. Clip larger deviations (gauge faults) so they don't dominate the fit.
    clipped = "IF(abs(excess) > 0.3, 0.3 * sign(excess), excess)"
    return (
        join_lookup(vehicle_metrics, medians, "peer_group")
        .withColumn("excess", expr("consumption - usual_consumption"))
        .selectExpr(
            "vehicle_id",
            f"trust * {clipped} AS excess_consumption",
            "temperature - usual_temperature AS excess_temperature",
            "age - usual_age AS excess_age",
        )
        .fillna(0.0, FEATURES)
    )


def train_wear_model(examples: DataFrame, model_path: str) -> bool:
    """Fit and save a logistic regression on the training split. Return False if either class is missing."""
    train_df = examples.filter("label_use = 'train'")
    if not _has_both_classes(train_df):
        return False
    LogisticRegression(labelCol="worn", regParam=0.01).fit(
        _with_feature_vector(train_df)
    ).save(model_path)
    return True


def score_wear(features: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``wear_score``, the probability that the battery is worn."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(features)
    )
    # Round off floating-point noise that depends on task completion order.
    return predictions.select(
        *features.columns,
        F.round(vector_to_array("probability")[1], 6).alias("wear_score"),
    )


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row with the test split's vehicle count, worn battery count and ROC AUC."""
    test_df = scored.filter("label_use = 'test'")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="wear_score", labelCol="worn"
    )
    auc = evaluator.evaluate(test_df) if _has_both_classes(test_df) else None
    _LOG.info("Battery wear: area under the ROC curve on held-out labels is %s", auc)
    counts = test_df.agg(
        count("*").alias("n_test"), count_if(col("worn") == 1).alias("n_worn")
    )
    return counts.withColumn("auc", lit(auc).cast("double"))


def classify_wear(features: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Train, score every vehicle with the saved ``model``, and write a ``quality`` report to ``output_dir``.

    If the training split is missing either class, every score defaults to 0.5.
    """
    examples = checkpoint(
        features.join(labels, "vehicle_id", "left").fillna({"label_use": "none"})
    )
    model_path = f"{output_dir}/model"
    if train_wear_model(examples, model_path):
        scored = score_wear(examples, model_path)
    else:
        scored = examples.withColumn("wear_score", lit(0.5))
    write_table(evaluate_holdout(scored), f"{output_dir}/quality")
    return scored.select("vehicle_id", "label_use", "wear_score")


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(array(*FEATURES)))


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(F.min("worn") < F.max("worn")).first()[0])
