"""Model monitoring queries over the serving logs: ranking quality, calibration, drift and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.clock import DAY, WEEK, period_index
from txnrisk.operators import latency, metrics
from txnrisk.operators.calibration import apply_calibration
from txnrisk.operators.review import (
    apply_feedback,
    get_current_scores,
    join_scores_with_labels,
)
from txnrisk.plans import training
from txnrisk.plans.features import measure_drift
from txnrisk.queries.inputs import (
    FEATURE_COLUMNS,
    load_clean_transactions,
    read_dataset,
    load_current_decisions,
    build_enriched_warehouse,
    create_scratch_warehouse,
)
from txnrisk.sources.scratch import materialize

BY_VERSION = ["model_version"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per model version: the fraction of fraud/non-fraud pairs in which the fraud scores higher."""
    return metrics.ranking_quality(
        _load_labelled_scores(spark, data_dir), BY_VERSION
    ).drop("n_rows", "avg_precision")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per model version, which is more informative than ROC AUC when fraud is rare."""
    return metrics.ranking_quality(
        _load_labelled_scores(spark, data_dir), BY_VERSION
    ).drop("n_legit", "roc_auc")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every score of each model version, for threshold selection."""
    return metrics.precision_recall_curve(
        _load_labelled_scores(spark, data_dir), BY_VERSION
    )


def weekly_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ROC AUC per model version and transaction week, to show when retraining is due."""
    weekly_scores = _load_labelled_scores(spark, data_dir).withColumn(
        "week_no", period_index(F.col("transaction_dt"), WEEK)
    )
    return metrics.approximate_auc(weekly_scores, [*BY_VERSION, "week_no"])


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model version's logged scores to fraud probabilities using analyst-corrected labels."""
    score_levels = _compute_corrected_score_levels(spark, data_dir)
    return apply_calibration(
        score_levels,
        training.calibrate_scores(create_scratch_warehouse(spark), score_levels),
    )


def current_fraud_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction's current score, labelled or not, to a probability comparable across model versions."""
    calibration = training.calibrate_scores(
        create_scratch_warehouse(spark),
        _compute_corrected_score_levels(spark, data_dir),
    )
    scores = get_current_scores(read_dataset(spark, data_dir, "inference_log"))
    calibrated = apply_calibration(
        materialize(scores.select("transaction_id", "model_version", "risk_score")),
        calibration,
    )
    return calibrated.withColumnRenamed("calibrated_score", "fraud_probability")


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff_day: int = 150
) -> DataFrame:
    """Measure the weekly drift of each numeric feature against the baseline period before the cutoff."""
    warehouse = build_enriched_warehouse(
        spark, data_dir, ("transaction_dt", *FEATURE_COLUMNS)
    )
    return measure_drift(warehouse, cutoff_day * DAY)


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact request count and mean, p50 and p99 scoring latency, per model version and overall."""
    return latency.summarize_latency(read_dataset(spark, data_dir, "scoring_requests"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency per model version using quantile sketches."""
    return latency.summarize_daily_latency(
        read_dataset(spark, data_dir, "scoring_requests")
    )


def _compute_corrected_score_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = apply_feedback(
        load_clean_transactions(spark, data_dir, "is_fraud"),
        load_current_decisions(spark, data_dir),
    )
    labelled_scores = join_scores_with_labels(
        read_dataset(spark, data_dir, "inference_log"), labels
    )
    return materialize(metrics.score_levels(labelled_scores, BY_VERSION))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load_clean_transactions(spark, data_dir, "transaction_dt", "is_fraud")
    return join_scores_with_labels(
        read_dataset(spark, data_dir, "inference_log"), labels
    )
