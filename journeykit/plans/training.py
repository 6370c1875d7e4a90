"""Train the purchase classifiers on the stored tables and publish evaluation reports."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import FEATURE_DAYS, TEST_SHARE, WINDOW_DAYS
from journeykit.functions.clock import to_utc_time
from journeykit.models import evaluation
from journeykit.models.classifiers import (
    BOOSTED,
    MODELS,
    ModelSettings,
    feature_importance,
    fit_models,
    predictions,
)
from journeykit.models.splits import split_summary, stratified_split, time_training_set
from journeykit.operators.features import feature_matrix
from journeykit.operators.observation import ObservationWindow, observation_window
from journeykit.plans.layout import EVENTS, MODEL_REPORTS, PREDICTIONS, SESSIONS, USERS
from journeykit.plans.user_tables import read_built_tables
from journeykit.runtime import run_together
from journeykit.sources.scratch import checkpoint
from journeykit.sources.tables import Workspace

logger = logging.getLogger(__name__)

GROUP_SPLIT, TIME_SPLIT = SPLITS = ("group", "time")

METRICS = (
    "prevalence",
    "roc_auc",
    "pr_auc",
    "precision",
    "recall",
    "f1",
    "mcc",
    "youden_threshold",
    "f1_youden",
    "precision_top10",
    "is_best",
)


@dataclass(frozen=True)
class TrainingReport:
    """Train and test set sizes, and the model with the highest PR AUC, if any."""

    n_train: int
    n_test: int
    best_model: str | None


def _labelled_users(
    workspace: Workspace, split_name: str
) -> tuple[DataFrame, ObservationWindow | None]:
    """Return the labelled users and the observation window (``None`` for a group split or an empty log)."""
    if split_name == GROUP_SPLIT:
        return read_built_tables(workspace, USERS)[0], None
    if split_name == TIME_SPLIT:
        events, sessions = read_built_tables(workspace, EVENTS, SESSIONS)
        window = observation_window(events)
        return time_training_set(events, sessions, window), (
            None if events.isEmpty() else window
        )
    raise ValueError(f"unknown split {split_name!r}; choose from {SPLITS}")


def _split_metadata(
    split_name: str, test_share: float, window: ObservationWindow | None
) -> list[Column]:
    """Build the report columns that describe the split strategy and its time boundaries."""
    descriptions = {
        GROUP_SPLIT: f"stratified random user split (test {100 * test_share:g}%)",
        TIME_SPLIT: f"time split (features ≤ day {FEATURE_DAYS}, label days {FEATURE_DAYS + 1}-{WINDOW_DAYS})",
    }
    boundaries = {
        "feature_cutoff": window and window.feature_cutoff,
        "label_end": window and window.label_end,
    }
    return [
        F.lit(descriptions[split_name]).alias("split_description"),
        F.lit(test_share).alias("test_share"),
        *(
            to_utc_time(F.lit(epoch_s).cast("long")).alias(name)
            for name, epoch_s in boundaries.items()
        ),
    ]


def write_report(workspace: Workspace, name: str, rows: DataFrame) -> int:
    """Overwrite the named JSON report under ``model_reports``."""
    return workspace.write(f"{MODEL_REPORTS}/{name}", rows, "json")


def read_report(workspace: Workspace, name: str) -> DataFrame:
    """Read the named JSON report from ``model_reports``."""
    return workspace.read(f"{MODEL_REPORTS}/{name}")


def train_models(
    workspace: Workspace,
    split_name: str = GROUP_SPLIT,
    test_share: float = TEST_SHARE,
    include_boosted: bool = True,
    settings: ModelSettings = ModelSettings(),
) -> TrainingReport:
    """Fit the classifiers, then write their test set ``predictions`` and ``model_reports``.

    The ``group`` split predicts any purchase from a user's full history; the ``time`` split
    predicts days 8 to 10 from days 1 to 7. The best model and its Youden threshold are selected on
    the test set, so the F1 at that threshold is optimistic. Each report is self-contained: the
    metrics include the split metadata, and both curves include ROC AUC and PR AUC.
    """
    users, window = _labelled_users(workspace, split_name)
    split = stratified_split(feature_matrix(users), test_share, settings.seed)
    model_names = [name for name in MODELS if include_boosted or name != BOOSTED]
    models = fit_models(split.filter(~F.col("is_test")), model_names, settings)
    workspace.write(
        PREDICTIONS, predictions(split.filter("is_test"), models, split_name)
    )

    split_sizes = split_summary(split).first()
    scores = evaluation.unpivot_scores(workspace.read(PREDICTIONS))
    points = evaluation.curve_points(scores)
    metrics = checkpoint(
        evaluation.model_comparison(scores, points).select(
            *evaluation.GROUP,
            *_split_metadata(split_name, test_share, window),
            *(
                F.lit(split_sizes[name]).cast("long").alias(name)
                for name in ("n_train", "n_test")
            ),
            *METRICS,
        )
    )
    best_model = metrics.filter("is_best").agg(F.max("model")).first()[0]
    # Small enough to broadcast: one row per model.
    auc_metrics = F.broadcast(metrics.select(*evaluation.GROUP, "roc_auc", "pr_auc"))
    reports = {
        "metrics": metrics.coalesce(1),
        "roc_curve": evaluation.roc_curve(points).join(auc_metrics, evaluation.GROUP),
        "pr_curve": evaluation.pr_curve(points).join(auc_metrics, evaluation.GROUP),
        "confusion_matrix": evaluation.confusion_matrix(
            points.filter(F.col("model") == best_model)
        ),
        "feature_importance": feature_importance(workspace.spark, models),
    }
    run_together(
        workspace.spark,
        {
            name: partial(write_report, workspace, name, df)
            for name, df in reports.items()
        },
    )
    report = TrainingReport(split_sizes.n_train, split_sizes.n_test, best_model)
    logger.info("%s", report)
    return report
