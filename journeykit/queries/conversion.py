"""Queries for conversion funnels and session drop-off patterns."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.operators import funnels, losses
from journeykit.operators.sessions import build_sessions
from journeykit.queries.common import log_events, log_sessions


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who view, add to cart and buy, with conversion rates between stages."""
    return funnels.user_funnel(log_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions at the cart and purchase stages, with conversion and drop-off rates."""
    return funnels.session_funnel(log_sessions(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and session funnel stage, with its share of the first and previous stages."""
    events = log_events(spark, data_dir)
    return funnels.funnel_stages(events, build_sessions(events))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strictly ordered funnel (view, cart, purchase) for users and sessions."""
    return funnels.ordered_funnel(log_events(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user funnel and the number of non-buying viewers for each product category."""
    return funnels.category_funnel(log_events(spark, data_dir))


def loss_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session with its drop-off pattern, if any."""
    labelled_sessions = losses.loss_patterns(log_sessions(spark, data_dir))
    return labelled_sessions.select("session_id", "user_id", "has_buy", "loss_pattern")


def loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-converting sessions by drop-off pattern: views only, abandoned cart or favourite only."""
    return losses.loss_distribution(log_sessions(spark, data_dir))


def hourly_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions and drop-off patterns by session start hour."""
    return losses.hourly_outcomes(log_sessions(spark, data_dir))


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when the user later purchased each item in an abandoned cart."""
    events = log_events(spark, data_dir)
    return losses.cart_recovery(events, build_sessions(events))
