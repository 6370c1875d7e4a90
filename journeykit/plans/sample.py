"""Draw, validate and store a sample of users with their full event histories."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from journeykit.definitions import SEED
from journeykit.errors import DataError
from journeykit.operators.quality import distribution_check, sample_integrity
from journeykit.operators.sampling import sample_events, sample_users
from journeykit.plans.layout import SAMPLE, SAMPLED_USERS
from journeykit.runtime import run_together
from journeykit.sources.tables import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SampleReport:
    """The size of a sample, and the behaviours whose share deviates from the expected distribution."""

    n_events: int
    n_users: int
    events_per_user: float | None
    deviating: tuple[str, ...]


def draw_sample(
    workspace: Workspace, log: DataFrame, size: int | None = None, seed: int = SEED
) -> SampleReport:
    """Write sampled user ids to ``sampled_users`` (CSV) and all their events to ``sample`` (Parquet).

    Fails if the log has fewer users than ``size``, or if the stored sample does not contain exactly
    the sampled users. An unexpected behaviour distribution only logs a warning.
    """
    workspace.write(
        SAMPLED_USERS, sample_users(log, size, seed).hint("rebalance"), "csv"
    )
    sampled_users = workspace.read(SAMPLED_USERS)
    n_events = workspace.write(
        SAMPLE, sample_events(log, sampled_users).hint("rebalance"), "parquet"
    )

    sample = workspace.read(SAMPLE)
    checks = run_together(
        workspace.spark,
        {
            "users": sample_integrity(sample, sampled_users).first,
            "mix": distribution_check(sample).filter("deviates").collect,
        },
    )
    integrity = checks["users"]
    if not integrity.is_complete or integrity.n_events != n_events:
        raise DataError(
            f"the sample lacks {integrity.n_missing} drawn users and has {n_events - integrity.n_events} rows of others"
        )
    for row in checks["mix"]:
        logger.warning(
            "%s is %.2f%% of the sample, not about %.1f%%",
            row.behavior_type,
            row.pct,
            row.expected_pct,
        )
    deviating = tuple(row.behavior_type for row in checks["mix"])
    report = SampleReport(
        n_events, integrity.n_found, integrity.events_per_user, deviating
    )
    logger.info("%s", report)
    return report
