"""Full pipeline runs, reruns and incremental table refreshes from the feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.operators.shapes import cross_join_all
from journeykit.plans import refresh
from journeykit.plans.layout import EVENTS, METRICS, PREDICTIONS, SESSIONS, USERS
from journeykit.plans.steps import RunOptions, run_steps
from journeykit.queries.common import log_rows, open_workspace, raw_files
from journeykit.sources.catalog import input_path, read_input
from journeykit.sources.keyed_table import KeyedTable
from journeykit.sources.scratch import checkpoint
from journeykit.sources.tables import Workspace


def run_all_steps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: RunOptions = RunOptions(boosted=False),
) -> DataFrame:
    """Run the sample, tables, analysis and model steps on the raw CSV files and return the stored predictions."""
    workspace = open_workspace(spark, output)
    run_steps(workspace, replace(options, raw_path=raw_files(spark, data_dir)))
    return workspace.read(PREDICTIONS)


def _snapshot_table_sizes(
    workspace: Workspace, run_name: str, options: RunOptions
) -> DataFrame:
    """Checkpoint the current row and conversion counts before a later run overwrites the tables."""
    row_counts = (
        workspace.read(name).agg(F.count("*").alias(f"n_{name}"))
        for name in (EVENTS, SESSIONS, USERS)
    )
    overview = workspace.read(f"{METRICS}/overview").select(
        F.col("n_converted_sessions").alias("n_buying_sessions"),
        F.col("n_converted_users").alias("n_buyers"),
    )
    run_columns = F.lit(run_name).alias("run"), F.lit(options.gap_minutes).alias(
        "gap_minutes"
    )
    return checkpoint(cross_join_all(*row_counts, overview).select(*run_columns, "*"))


def resume_and_rerun_steps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_gap_minutes: int = 60,
) -> DataFrame:
    """Resume a run after its tables step, rerun it with a different session gap, and compare the output counts."""
    workspace = open_workspace(spark, output)
    initial_options = RunOptions(log_path=input_path(data_dir, "behavior_log"))
    run_steps(workspace, initial_options, ["tables"])
    run_steps(workspace, initial_options, ["analysis"])
    resumed_counts = _snapshot_table_sizes(workspace, "resumed", initial_options)

    rerun_options = replace(initial_options, gap_minutes=new_gap_minutes)
    run_steps(workspace, rerun_options, ["tables", "analysis"])
    return resumed_counts.unionByName(
        _snapshot_table_sizes(workspace, "changed", rerun_options)
    )


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log, upsert the feed's new, late, corrected and redelivered events, and return the merged log."""
    log_table = refresh.store_log(
        open_workspace(spark, output), log_rows(spark, data_dir)
    )
    refresh.merge_feed(log_table, read_input(spark, data_dir, "behavior_feed"))
    return log_table.read()


def _refresh_and_read_table(
    workspace: Workspace, data_dir: str, table: refresh.PerUserTable
) -> DataFrame:
    log = log_rows(workspace.spark, data_dir)
    feed = read_input(workspace.spark, data_dir, "behavior_feed")
    refresh.store_per_user(workspace, table, log)
    refresh.refresh_per_user(workspace, [table], log, feed)
    return KeyedTable(workspace.spark, workspace.path(table.name)).read()


def refresh_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sessions table from the log, then incrementally refresh the users affected by the feed."""
    return _refresh_and_read_table(
        open_workspace(spark, output), data_dir, refresh.SESSIONS_TABLE
    )


def refresh_user_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the user features table from the log, then incrementally refresh the users affected by the feed."""
    return _refresh_and_read_table(
        open_workspace(spark, output), data_dir, refresh.USERS_TABLE
    )
