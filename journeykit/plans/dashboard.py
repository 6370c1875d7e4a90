"""Small aggregate tables for the dashboard's overview, funnel and path pages."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.operators.events import valid_events
from journeykit.operators.funnels import STAGES, session_funnel, user_funnel
from journeykit.operators.observation import daily_events
from journeykit.operators.path_rankings import top_raw_paths
from journeykit.operators.reports import behavior_distribution
from journeykit.operators.sessions import build_sessions
from journeykit.operators.shapes import union_by_name
from journeykit.plans.layout import DASHBOARD
from journeykit.runtime import run_together
from journeykit.sources.tables import Workspace


def _unpivot_stages(funnel: DataFrame) -> DataFrame:
    return funnel.unpivot([], list(STAGES), "stage", "n")


# Maps each chart to a function that computes its label and count columns from the events.
CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "behaviors": lambda events: behavior_distribution(events).select(
        "behavior_type", "n_events"
    ),
    "days": lambda events: daily_events(events).select(
        F.col("event_date").cast("string"), "n_events"
    ),
    "user_funnel": lambda events: _unpivot_stages(user_funnel(events)),
    "session_funnel": lambda events: _unpivot_stages(
        session_funnel(build_sessions(events))
    ),
    "paths": lambda events: top_raw_paths(events).select("path", "n_sessions"),
}


def refresh_charts(workspace: Workspace, log: DataFrame) -> dict[str, int]:
    """Overwrite the chart tables under ``dashboard`` and return the row count of each."""
    events = valid_events(log)

    def write_chart(chart: str) -> int:
        return workspace.write(
            f"{DASHBOARD}/{chart}", CHARTS[chart](events).toDF("label", "n")
        )

    return run_together(
        workspace.spark, {chart: partial(write_chart, chart) for chart in CHARTS}
    )


def read_charts(workspace: Workspace) -> DataFrame:
    """Read all chart tables as rows of ``chart``, ``label`` and ``n``."""
    return union_by_name(
        workspace.read(f"{DASHBOARD}/{chart}").select(F.lit(chart).alias("chart"), "*")
        for chart in CHARTS
    )
