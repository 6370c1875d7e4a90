"""Compute metrics from the stored tables and publish them as five JSON documents."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import LOSS_PATTERNS, PATH_SEPARATOR
from journeykit.operators.cohorts import cohort_means
from journeykit.operators.funnels import session_funnel, user_funnel
from journeykit.operators.journeys import transitions
from journeykit.operators.losses import loss_patterns, loss_totals
from journeykit.operators.reports import overview_kpis
from journeykit.operators.shapes import explode_records, cross_join_all, union_by_name
from journeykit.operators.timeline import SUPPLIED
from journeykit.plans.layout import EVENTS, METRICS, SESSIONS, USERS
from journeykit.plans.user_tables import read_built_tables
from journeykit.runtime import run_together
from journeykit.sizing import bounded_tasks
from journeykit.sources.tables import Workspace

logger = logging.getLogger(__name__)

DOCUMENTS = ("funnel", "loss_patterns", "feature_compare", "transitions", "overview")


@dataclass(frozen=True)
class AnalysisReport:
    """The number of sessions that have no purchase and match no loss pattern."""

    n_unexplained_sessions: int


def publish_metrics(workspace: Workspace) -> AnalysisReport:
    """Overwrite the documents under ``metrics`` with metrics computed from the stored tables."""
    events, sessions, users = read_built_tables(workspace, EVENTS, SESSIONS, USERS)
    n_unexplained = (
        loss_patterns(sessions)
        .filter(~F.col("has_buy") & F.col("loss_pattern").isNull())
        .count()
    )
    if n_unexplained:
        logger.warning(
            "%d sessions without a purchase fit no loss pattern", n_unexplained
        )

    funnels = {"user": user_funnel(events), "session": session_funnel(sessions)}
    documents = {
        "funnel": cross_join_all(
            *(
                funnel.select(F.struct("*").alias(level))
                for level, funnel in funnels.items()
            )
        ),
        "loss_patterns": loss_totals(sessions).withColumnsRenamed(
            {f"n_{name}": name for name in LOSS_PATTERNS}
        ),
        "feature_compare": cohort_means(users),
        "transitions": transitions(events, SUPPLIED),
        "overview": overview_kpis(sessions),
    }
    writes = {
        name: partial(workspace.write, f"{METRICS}/{name}", df, "json")
        for name, df in documents.items()
    }
    with bounded_tasks(workspace.spark):
        run_together(workspace.spark, writes)
    return AnalysisReport(n_unexplained)


def _unpivot_metrics(
    document: DataFrame, named_values: list[tuple[Column | str, Column]]
) -> DataFrame:
    return document.select(
        explode_records(
            {"metric": name, "value": value.cast("double")}
            for name, value in named_values
        )
    )


def read_metrics(workspace: Workspace) -> DataFrame:
    """Read every published metric as a row of ``document``, ``metric`` and ``value``.

    Dates are converted to days since 1970-01-01, and loss patterns that do not occur are omitted. In
    transition names, any arrow or backslash within a behaviour is escaped with a backslash.
    """
    funnel, losses, cohorts, edges, overview = (
        workspace.read(f"{METRICS}/{name}") for name in DOCUMENTS
    )
    stages = [
        f"{level.name}.{name}"
        for level in funnel.schema
        for name in level.dataType.names
    ]
    escaped_nodes = (
        F.regexp_replace(column, rf"[\\{PATH_SEPARATOR}]", r"\\$0")
        for column in ("source", "target")
    )
    metric_dfs = (
        _unpivot_metrics(funnel, [(name, F.col(name)) for name in stages]),
        _unpivot_metrics(
            losses, [(name, F.col(name)) for name in losses.columns]
        ).filter((F.col("value") > 0) | ~F.col("metric").isin(*LOSS_PATTERNS)),
        _unpivot_metrics(
            cohorts,
            [
                (F.concat("metric", F.lit(f".{name}")), F.col(name))
                for name in ("converted", "lost")
            ],
        ),
        _unpivot_metrics(
            edges,
            [(F.concat_ws(PATH_SEPARATOR, *escaped_nodes), F.col("n_transitions"))],
        ),
        _unpivot_metrics(
            overview,
            [
                (name, F.unix_date(name) if dtype == "date" else F.col(name))
                for name, dtype in overview.dtypes
            ],
        ),
    )
    return union_by_name(
        df.select(F.lit(name).alias("document"), "*")
        for name, df in zip(DOCUMENTS, metric_dfs)
    )
