"""Summary metrics, JSON reports and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.operators import observation, reports, sketches
from journeykit.operators.sessions import supplied_sessions
from journeykit.plans.analysis import publish_metrics, read_metrics
from journeykit.plans.dashboard import read_charts, refresh_charts
from journeykit.plans.user_tables import build_tables
from journeykit.queries.common import (
    export_events,
    log_events,
    log_rows,
    log_sessions,
    open_workspace,
)


def behavior_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of view, cart, favourite and purchase events."""
    return reports.behavior_distribution(log_rows(spark, data_dir))


def window_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the observation window, ignoring outlier timestamps, and count events before, in and after it."""
    return observation.window_anchor(log_events(spark, data_dir))


def daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day from the start of the observation window, excluding earlier outliers."""
    return observation.daily_events(log_events(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, buyers, items and categories per day and overall."""
    return sketches.daily_reach(log_events(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, user, session and buyer counts, the mean session length and the date range."""
    return reports.overview_kpis(log_sessions(spark, data_dir))


def core_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tracker export in one row: buyers, lost users, session funnel and loss pattern shares."""
    events = export_events(spark, data_dir)
    return reports.core_summary(events, supplied_sessions(events))


def publish_analysis_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the workspace tables, publish their metrics as five JSON documents and return all the metrics."""
    workspace = open_workspace(spark, output)
    build_tables(workspace, log_rows(spark, data_dir), with_paths=False)
    publish_metrics(workspace)
    return read_metrics(workspace)


def refresh_dashboard_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the aggregate tables for the dashboard's overview, funnel and path pages."""
    workspace = open_workspace(spark, output)
    refresh_charts(workspace, log_rows(spark, data_dir))
    return read_charts(workspace)
