"""Stratified train/test splits of users, and training sets with time-based feature and label windows."""

import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import SEED, TEST_SHARE
from journeykit.operators.events import time_window
from journeykit.operators.features import (
    FEATURES,
    features_as_of,
    purchase_labels,
    user_features,
)
from journeykit.operators.observation import ObservationWindow
from journeykit.operators.sampling import distinct_users, stratified_sample_filter
from journeykit.operators.segments import user_counts
from journeykit.operators.timeline import BY_GAP, Timeline
from journeykit.sizing import bounded_tasks
from journeykit.sources.scratch import checkpoint


def user_labels(events: DataFrame) -> DataFrame:
    """Label each user with ``bought``: 1 if they made any purchase, otherwise 0."""
    return user_counts(events).select(
        "user_id", (F.col("n_buy") > 0).cast("int").alias("bought")
    )


def class_sizes(users: DataFrame) -> Counter:
    """Count the users in each ``bought`` class."""
    return Counter(dict(users.groupBy("bought").count().collect()))


def holdout_class_sizes(sizes: Counter, test_share: float = TEST_SHARE) -> Counter:
    """Return test set sizes per class: ``ceil(test_share * n)`` in total, with the buyer count rounded half up."""
    if not 0 < test_share < 1:
        raise ValueError("the test share must lie between 0 and 1")
    n_test = math.ceil(Fraction(str(test_share)) * sizes.total())
    n_buyers = math.floor(
        Fraction(n_test * sizes[1], sizes.total() or 1) + Fraction(1, 2)
    )
    return Counter({0: n_test - n_buyers, 1: n_buyers})


def stratified_split(
    users: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` using a deterministic stratified split with exact class sizes.

    The input is checkpointed, so the result is cheap to read more than once.
    """
    with bounded_tasks(users.sparkSession):
        users = checkpoint(users)
    is_test = stratified_sample_filter(
        users,
        F.col("bought"),
        lambda sizes: holdout_class_sizes(sizes, test_share),
        seed,
    )
    return users.withColumn("is_test", is_test)


def split_summary(split: DataFrame) -> DataFrame:
    """Return one row with the train and test user counts and the share of buyers in the test set."""
    is_test = F.col("is_test")
    return split.agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.avg(F.when(is_test, F.col("bought"))).alias("prevalence"),
    )


def time_split(
    events: DataFrame,
    window: ObservationWindow,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the users seen by the cutoff, labelled by purchases from the cutoff to the end of the window."""
    known_users = distinct_users(time_window(events, end=window.feature_cutoff))
    labelled_users = purchase_labels(
        known_users, events, window.feature_cutoff, window.label_end
    )
    return stratified_split(labelled_users, test_share, seed)


def time_training_set(
    events: DataFrame, sessions: DataFrame, window: ObservationWindow
) -> DataFrame:
    """Return the same users and labels as ``time_split``, with features as of the cutoff.

    The feature and label windows overlap: a session spanning the cutoff is counted in full, and a purchase
    exactly at the cutoff falls in both. Use ``strict_time_training_set`` to avoid this leakage.
    """
    features = features_as_of(events, sessions, window.feature_cutoff)
    return purchase_labels(features, events, window.feature_cutoff, window.label_end)


def strict_time_training_set(
    events: DataFrame, window: ObservationWindow, timeline: Timeline = BY_GAP
) -> DataFrame:
    """Build features only from events up to the cutoff (0 if undefined), and labels from strictly later purchases."""
    feature_events = time_window(events, end=window.feature_cutoff)
    features = user_features(feature_events, timeline).fillna(0, list(FEATURES))
    return purchase_labels(
        features, events, window.feature_cutoff + 1, window.label_end
    )
