"""Event log sampling and sample representativeness checks."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.definitions import SEED
from journeykit.operators import panels, quality, sampling
from journeykit.plans.layout import SAMPLE
from journeykit.plans.sample import draw_sample
from journeykit.queries.common import log_rows, open_workspace, raw_files
from journeykit.sources.catalog import read_input
from journeykit.sources.raw_csv import read_event_csv


def sample_complete_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample users from the raw CSV files, then write, validate and read back their full event histories."""
    workspace = open_workspace(spark, output)
    draw_sample(
        workspace, read_event_csv(spark, raw_files(spark, data_dir)), size, seed
    )
    return workspace.read(SAMPLE)


def head_sample(
    spark: SparkSession, data_dir: str, size: int = sampling.HEAD_ROWS
) -> DataFrame:
    """Return the first ``size`` rows of the log as a preview."""
    return sampling.head_sample(log_rows(spark, data_dir), size)


def head_vs_full(
    spark: SparkSession, data_dir: str, size: int = sampling.HEAD_ROWS
) -> DataFrame:
    """Compare the behaviour distribution and conversion rate of the head sample with the full log."""
    log = log_rows(spark, data_dir).select("event_id", "behavior_type")
    return quality.sample_vs_full(log, sampling.head_sample(log, size))


def user_sample_vs_full(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Compare the behaviour distribution and conversion rate of a user-level sample with the full log."""
    log = log_rows(spark, data_dir)
    return quality.sample_vs_full(
        log, sampling.sample_events(log, sampling.sample_users(log, size, seed))
    )


def distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag behaviour types whose share of the full log deviates from the expected share."""
    return quality.distribution_check(log_rows(spark, data_dir))


def panel_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full event history of every user in each panel, and read it back."""
    workspace = open_workspace(spark, output)
    histories = panels.panel_histories(
        log_rows(spark, data_dir), read_input(spark, data_dir, "user_panels")
    )
    workspace.write("panel_histories", histories)
    return workspace.read("panel_histories")


def panel_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every user in each panel appears in the log, and report each panel's sample size."""
    return panels.panel_integrity(
        log_rows(spark, data_dir), read_input(spark, data_dir, "user_panels")
    )


def panel_distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag panels that deviate from the expected behaviour distribution."""
    return panels.panel_distribution_check(
        log_rows(spark, data_dir), read_input(spark, data_dir, "user_panels")
    )
