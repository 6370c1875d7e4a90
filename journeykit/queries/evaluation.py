"""Queries that evaluate model performance on earlier scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.models import evaluation, significance
from journeykit.sources.catalog import read_input


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unpivot_scores(read_input(spark, data_dir, "scored_users"))


def _load_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.curve_points(_load_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return evaluation.roc_curve(_load_curve_points(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    return evaluation.pr_curve(_load_curve_points(spark, data_dir))


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and PR AUC."""
    metrics = evaluation.curve_metrics(_load_curve_points(spark, data_dir))
    return metrics.select(
        *evaluation.GROUP, "n_cases", "n_positive", "roc_auc", "pr_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC in a single pass, for very large datasets."""
    return evaluation.approx_roc_auc(_load_scores(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and Matthews correlation at thresholds of 5% to 95%."""
    return evaluation.threshold_metrics(_load_scores(spark, data_dir))


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes Youden's J statistic for each model."""
    return evaluation.youden_threshold(_load_curve_points(spark, data_dir))


def precision_at_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's top-decile precision and its lift over the base rate."""
    return evaluation.precision_at_top(_load_scores(spark, data_dir))


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float | None = None
) -> DataFrame:
    """Compute each model's confusion matrix at ``threshold``, defaulting to its Youden threshold."""
    return evaluation.confusion_matrix(_load_curve_points(spark, data_dir), threshold)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models in each scoring run on five metrics and flag the best."""
    comparison = evaluation.model_comparison(_load_scores(spark, data_dir))
    return comparison.select(
        *evaluation.GROUP,
        "roc_auc",
        "pr_auc",
        "f1",
        "mcc",
        "precision_top10",
        "is_best"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the actual purchase rate in each score decile of each model."""
    return evaluation.score_calibration(_load_scores(spark, data_dir))


def model_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the ROC AUC difference between two models on the same users is statistically significant."""
    return significance.model_difference_test(
        significance.pair_model_scores(read_input(spark, data_dir, "scored_users"))
    )
