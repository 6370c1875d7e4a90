"""Feature standardization and class weighting."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import TEST_SHARE
from journeykit.models.splits import class_sizes, holdout_class_sizes
from journeykit.operators.features import FEATURES
from journeykit.operators.shapes import create_literal_df


def z_score_expressions(
    training: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, str]:
    """Build each feature's z-score SQL from the training mean and population standard deviation (1 if constant).

    MLlib's StandardScaler instead divides by the sample standard deviation and zeroes constant columns.
    """
    moments = training.selectExpr(
        *(f"array(avg(`{name}`), stddev_pop(`{name}`))" for name in features)
    )
    return {
        name: f"(`{name}` - double('{mean or 0.0!r}')) / double('{stddev or 1.0!r}')"
        for name, (mean, stddev) in zip(features, moments.first())
    }


def standardize(
    split_matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Convert the features of a train/test split to z-scores, using only training statistics to avoid leakage."""
    z_scores = z_score_expressions(split_matrix.filter(~F.col("is_test")), features)
    return split_matrix.withColumns(
        {name: F.expr(z_score) for name, z_score in z_scores.items()}
    )


def balanced_weights(class_counts: Counter) -> dict[int, float | None]:
    """Compute weights that balance the two classes while keeping the total weight equal to the user count."""
    return {
        label: (
            class_counts.total() / (2 * class_counts[label])
            if class_counts[label]
            else None
        )
        for label in (0, 1)
    }


def boosting_weights(class_counts: Counter) -> dict[int, float]:
    """Compute weights that balance the two classes, with the non-buyer weight fixed at 1."""
    return {0: 1.0, 1: class_counts[0] / max(class_counts[1], 1)}


def class_weights(users: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Return each class's train and test counts in the stratified split, along with its training weights."""
    class_counts = class_sizes(users)
    test_counts = holdout_class_sizes(class_counts, test_share)
    train_counts = class_counts - test_counts
    balanced = balanced_weights(train_counts)
    boosting = boosting_weights(train_counts)
    shares = {
        label: test_counts[label] / test_counts.total() if test_counts.total() else None
        for label in (0, 1)
    }
    return create_literal_df(
        users.sparkSession,
        "bought INT, n_train BIGINT, n_test BIGINT, test_share DOUBLE, balanced_weight DOUBLE, "
        "boosting_weight DOUBLE",
        [
            (
                label,
                train_counts[label],
                test_counts[label],
                shares[label],
                balanced[label],
                boosting[label],
            )
            for label in (0, 1)
        ],
    )
