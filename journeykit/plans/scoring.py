"""Persist a purchase model and use it to score recently active users."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.models.classifiers import LOGISTIC, ModelSettings, fit_models, score
from journeykit.models.evaluation import TOP_PCT
from journeykit.models.splits import strict_time_training_set
from journeykit.operators.events import time_window
from journeykit.operators.features import feature_matrix, user_features
from journeykit.operators.observation import ObservationWindow
from journeykit.operators.skew import flag_top_percent
from journeykit.plans.layout import SCORES, SCORING_MODEL
from journeykit.sizing import bounded_tasks
from journeykit.sources.scratch import checkpoint, materialize
from journeykit.sources.tables import Workspace


def store_scoring_model(
    workspace: Workspace,
    events: DataFrame,
    window: ObservationWindow,
    model_name: str = LOGISTIC,
    settings: ModelSettings = ModelSettings(),
) -> None:
    """Fit a model on the full strict time-split training set and save the pipeline, including scaling."""
    with bounded_tasks(workspace.spark):
        train_df = checkpoint(feature_matrix(strict_time_training_set(events, window)))
    fit_models(train_df, [model_name], settings)[model_name].write().overwrite().save(
        workspace.path(SCORING_MODEL)
    )


def recent_events(events: DataFrame, window: ObservationWindow) -> DataFrame:
    """Return the events at the end of the window, using a lookback as long as the training feature period."""
    lookback_seconds = window.feature_cutoff - window.anchor
    return time_window(
        events, window.label_end - lookback_seconds + 1, window.label_end
    )


def score_recent_users(
    workspace: Workspace, events: DataFrame, window: ObservationWindow
) -> int:
    """Score the users in ``recent_events`` with the saved model and overwrite the ``scores`` table.

    Flags the top decile, breaking ties by lowest user ID. Returns the number of users scored.
    """
    recent = recent_events(events, window)
    event_counts = recent.groupBy("user_id").agg(F.count("*").alias("n_recent_events"))
    users = feature_matrix(user_features(recent)).join(event_counts, "user_id")

    model = PipelineModel.load(workspace.path(SCORING_MODEL))
    with bounded_tasks(workspace.spark):
        scores = materialize(
            score(users, model).select("user_id", "n_recent_events", "probability")
        )
    ranked = flag_top_percent(
        scores, [], [F.desc("probability"), "user_id"], TOP_PCT, "in_top_decile"
    )
    return workspace.write(SCORES, ranked)
