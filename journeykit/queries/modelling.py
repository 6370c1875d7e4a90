"""Train/test splits, and training and scoring for the purchase models."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.definitions import SEED, TEST_SHARE
from journeykit.functions.clock import to_utc_time
from journeykit.models import classifiers, clustering, monitoring, scaling, splits
from journeykit.models.classifiers import ModelSettings
from journeykit.operators.features import FEATURES, feature_matrix, user_features
from journeykit.operators.observation import observation_window
from journeykit.operators.shapes import union_by_name
from journeykit.plans import training, tuning
from journeykit.plans.layout import DEPTH_METRICS, SCORES
from journeykit.plans.scoring import (
    recent_events,
    score_recent_users,
    store_scoring_model,
)
from journeykit.plans.user_tables import build_tables
from journeykit.queries.common import log_events, log_rows, log_users, open_workspace
from journeykit.runtime import run_together
from journeykit.sources.scratch import materialize
from journeykit.sources.tables import Workspace


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split users into reproducible training and test sets, stratified by purchase label."""
    return splits.stratified_split(
        splits.user_labels(log_events(spark, data_dir)), test_share, seed
    )


def time_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Label users seen by day 7 by their purchases on days 8 to 10, and split them into training and test sets."""
    events = log_events(spark, data_dir)
    window = observation_window(events)
    cutoff = to_utc_time(F.lit(window.feature_cutoff)).alias("feature_cutoff")
    return splits.time_split(events, window, test_share, seed).select(
        "user_id", cutoff, "bought", "is_test"
    )


def _split_feature_matrix(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    return splits.stratified_split(
        feature_matrix(log_users(spark, data_dir)), seed=seed
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the feature matrix to z-scores using training set statistics."""
    return scaling.standardize(_split_feature_matrix(spark, data_dir)).select(
        "user_id", "bought", "is_test", *FEATURES
    )


def class_weights(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Report the class counts of the train/test split and the weights that correct for class imbalance."""
    return scaling.class_weights(
        splits.user_labels(log_events(spark, data_dir)), test_share
    )


def _fit_models(
    spark: SparkSession, data_dir: str, names: Sequence[str], settings: ModelSettings
) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Fit the named models on the training set and return them with the test set."""
    split_df = _split_feature_matrix(spark, data_dir, settings.seed)
    return classifiers.fit_models(
        split_df.filter(~F.col("is_test")), names, settings
    ), split_df.filter("is_test")


def _score_test_users(
    spark: SparkSession, data_dir: str, name: str, settings: ModelSettings
) -> DataFrame:
    models, test_df = _fit_models(spark, data_dir, [name], settings)
    return classifiers.score(test_df, models[name]).select(
        "user_id", F.col("bought").alias("y_true"), "probability"
    )


def logistic_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit a class-balanced logistic regression and score the held-out users."""
    return _score_test_users(spark, data_dir, classifiers.LOGISTIC, settings)


def forest_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit a class-balanced random forest and score the held-out users."""
    return _score_test_users(spark, data_dir, classifiers.FOREST, settings)


def tune_forest_depth(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    depths: Sequence[int] = tuning.DEPTHS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    n_trees: int = ModelSettings.n_trees,
) -> DataFrame:
    """Tune random forest depth on the validation set, and evaluate only the selected model on the test set."""
    workspace = open_workspace(spark, output)
    settings = ModelSettings(seed=seed, n_trees=n_trees)
    tuning.tune_forest_depth(
        workspace, log_users(spark, data_dir), depths, test_share, settings
    )
    return workspace.read(DEPTH_METRICS)


def cluster_users(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = clustering.N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all users by their behavioural features, and include each cluster's size and buyer share."""
    return clustering.cluster_users(
        feature_matrix(log_users(spark, data_dir)), n_clusters, seed=seed
    )


def cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = clustering.N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Profile each cluster by its distinguishing features, to help name the segments."""
    users = materialize(feature_matrix(log_users(spark, data_dir)))
    assignments = clustering.cluster_users(users, n_clusters, seed=seed).select(
        "user_id", "cluster_no"
    )
    return clustering.cluster_profiles(users.join(assignments, "user_id"))


def boosted_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit class-balanced gradient-boosted trees and score the held-out users."""
    return _score_test_users(spark, data_dir, classifiers.BOOSTED, settings)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Rank features by importance for each of the three models, and write the report as JSON."""
    workspace = open_workspace(spark, output)
    models, _ = _fit_models(spark, data_dir, classifiers.MODELS, settings)
    training.write_report(
        workspace, "feature_importance", classifiers.feature_importance(spark, models)
    )
    return training.read_report(workspace, "feature_importance")


def _train_and_read_metrics(
    workspace: Workspace,
    data_dir: str,
    split_name: str,
    test_share: float,
    boosted: bool,
    settings: ModelSettings,
) -> DataFrame:
    log_df = log_rows(workspace.spark, data_dir)
    build_tables(
        workspace,
        log_df,
        with_paths=False,
        with_events=split_name == training.TIME_SPLIT,
    )
    training.train_models(workspace, split_name, test_share, boosted, settings)
    return training.read_report(workspace, "metrics").select(
        "model", "n_train", "n_test", *training.METRICS
    )


def train_group_split_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = TEST_SHARE,
    boosted: bool = True,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train the classifiers on full user histories, publish predictions and reports, and return the metrics."""
    return _train_and_read_metrics(
        open_workspace(spark, output),
        data_dir,
        training.GROUP_SPLIT,
        test_share,
        boosted,
        settings,
    )


def train_time_split_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = TEST_SHARE,
    boosted: bool = True,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train the classifiers to predict purchases on days 8 to 10 from days 1 to 7; publish and return the metrics."""
    return _train_and_read_metrics(
        open_workspace(spark, output),
        data_dir,
        training.TIME_SPLIT,
        test_share,
        boosted,
        settings,
    )


def publish_model_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on both splits without boosting, and return a summary of each model's published reports."""
    root_workspace = open_workspace(spark, output)

    def train_and_summarize(split_name: str) -> DataFrame:
        workspace = Workspace(spark, root_workspace.path(split_name))
        join_keys = ["split_name", "model"]
        _train_and_read_metrics(
            workspace, data_dir, split_name, TEST_SHARE, False, settings
        )
        split_metadata = training.read_report(workspace, "metrics").select(
            *join_keys,
            "split_description",
            "test_share",
            "feature_cutoff",
            "label_end",
            "n_train",
            "n_test",
            "prevalence"
        )
        auc_metrics = training.read_report(workspace, "roc_curve").filter(
            "point_no = 0"
        )
        return split_metadata.join(
            auc_metrics.select(*join_keys, "roc_auc", "pr_auc"), join_keys, "left"
        )

    return union_by_name(
        run_together(
            spark,
            {name: partial(train_and_summarize, name) for name in training.SPLITS},
        ).values()
    )


def score_current_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a purchase model, use it to score recently active users and flag the top decile."""
    workspace = open_workspace(spark, output)
    events = log_events(spark, data_dir)
    window = observation_window(events)
    store_scoring_model(workspace, events, window)
    score_recent_users(workspace, events, window)
    return workspace.read(SCORES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training set and the users currently being scored."""
    events = log_events(spark, data_dir)
    window = observation_window(events)
    training_features = feature_matrix(splits.strict_time_training_set(events, window))
    return monitoring.feature_drift(
        training_features, feature_matrix(user_features(recent_events(events, window)))
    )


def backtest_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: retrain daily on point-in-time data and evaluate on subsequent purchases."""
    events = log_events(spark, data_dir)
    return monitoring.backtest(events, observation_window(events).anchor)
