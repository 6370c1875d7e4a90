"""Session paths and the journey transition graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS
from journeykit.operators import journeys, path_rankings, paths
from journeykit.operators.timeline import SUPPLIED
from journeykit.queries.common import export_events, log_events


def raw_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncompressed behaviour path of each session."""
    return paths.raw_paths(log_events(spark, data_dir))


def top_raw_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank the most frequent uncompressed behaviour paths."""
    return path_rankings.top_raw_paths(log_events(spark, data_dir), k)


def top_compressed_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the most frequent paths after collapsing consecutive repeated behaviours."""
    return path_rankings.top_compressed_paths(log_events(spark, data_dir), k)


def top_paths_by_outcome(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the most frequent compressed paths for purchases and for each loss pattern."""
    ranked_paths = path_rankings.top_paths(
        log_events(spark, data_dir), paths.COMPRESSED, k, by_outcome=True
    )
    return ranked_paths.select("outcome", "path", "n_sessions", "share", "path_rank")


def approx_frequent_paths(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find every uncompressed path followed by at least ``min_share`` of sessions, with approximate counts."""
    return path_rankings.frequent_paths(log_events(spark, data_dir), min_share)


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the journey graph: transition counts between behaviours, including start and end nodes."""
    return journeys.transitions(log_events(spark, data_dir))


def journey_links(
    spark: SparkSession, data_dir: str, show_pseudo: bool = True
) -> DataFrame:
    """Convert the journey graph to indexed links between known nodes, for a Sankey diagram."""
    return journeys.journey_links(
        journey_transitions(spark, data_dir), show_pseudo=show_pseudo
    )


def behavior_flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the four behaviours within tracker-supplied sessions, as indexed links."""
    links = journeys.journey_links(
        journeys.transitions(export_events(spark, data_dir), SUPPLIED), BEHAVIORS
    )
    return links.select(
        "source_index", "target_index", F.col("n_transitions").alias("n_moves")
    )


def journey_buy_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a purchase before the session ends, for each state of the journey graph."""
    return journeys.journey_buy_probability(journey_transitions(spark, data_dir))


def category_buy_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each category, the probability that a session browsing it leads to a purchase."""
    return journeys.category_buy_probability(log_events(spark, data_dir))
