"""Queries for user segmentation and for comparing buyers with non-buyers."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.definitions import HIGH_VALUE_BUYS
from journeykit.operators import cohorts, retention, segments
from journeykit.queries.common import export_events, log_events, log_rows, log_users


def segment_users(
    spark: SparkSession, data_dir: str, min_buys: int = HIGH_VALUE_BUYS
) -> DataFrame:
    """Return the sizes of the high-value and lost segments, as counts and relative to all viewers."""
    return segments.segment_summary(log_rows(spark, data_dir), min_buys)


def high_value_users(
    spark: SparkSession, data_dir: str, min_buys: int = HIGH_VALUE_BUYS
) -> DataFrame:
    """List the users with at least ``min_buys`` purchases (three by default)."""
    return segments.high_value_users(log_rows(spark, data_dir), min_buys)


def lost_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who viewed products and never bought."""
    return segments.lost_users(log_rows(spark, data_dir))


def purchase_histogram(
    spark: SparkSession, data_dir: str, max_buys: int = 10
) -> DataFrame:
    """Count buyers by their number of purchases, from 1 to ``max_buys``."""
    return segments.purchase_histogram(log_rows(spark, data_dir), max_buys)


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means of six behaviour features between buyers and non-buyers."""
    return cohorts.cohort_means(log_users(spark, data_dir))


def cohort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of six behaviour features for buyers and non-buyers."""
    return cohorts.cohort_distribution(log_users(spark, data_dir))


def viewer_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers with non-buying viewers on four metrics from the tracker export."""
    return cohorts.viewer_cohort_means(export_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first-seen date."""
    return retention.user_retention(log_events(spark, data_dir))


def purchase_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a user's first view, favourite or add-to-cart of an item to its purchase."""
    return retention.purchase_lead_times(log_events(spark, data_dir))
