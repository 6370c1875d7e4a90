"""Tests that user clusters are compact, cover all users and have converged, checked against NumPy."""

import numpy as np
import pandas as pd
import pytest

from journeykit.models.clustering import (
    cluster_profiles,
    cluster_users,
    refine_centroids,
)
from journeykit.operators.features import FEATURES
from journeykit.operators.shapes import create_literal_df
from journeykit.queries import modelling
from journeykit.queries.features_sql import BUILD_USER_TABLES
from tests.compare import assert_rows, run_sql


def standardize_log_features(users: pd.DataFrame) -> np.ndarray:
    log_values = np.log1p(users[list(FEATURES)].fillna(0).to_numpy(float))
    return (log_values - log_values.mean(axis=0)) / np.where(
        np.ptp(log_values, axis=0), log_values.std(axis=0), 1
    )


@pytest.mark.parametrize("shop_name", ["medium_shop", "odd_shop"])
def test_users_are_assigned_to_nearest_of_five_centroids(spark, request, shop_name):
    data_dir = request.getfixturevalue(shop_name)
    users = (
        run_sql(data_dir, BUILD_USER_TABLES)
        .to_pandas()
        .sort_values("user_id", ignore_index=True)
    )
    actual = (
        modelling.cluster_users(spark, data_dir)
        .toPandas()
        .sort_values("user_id", ignore_index=True)
    )
    assert actual[["user_id", "bought"]].equals(users[["user_id", "bought"]])

    clusters = actual.groupby("cluster_no")
    points = standardize_log_features(users)
    sort_keys = list(zip(-clusters.size(), clusters.user_id.min()))
    assert list(clusters.groups) == [1, 2, 3, 4, 5] and sort_keys == sorted(sort_keys)
    assert list(actual.cluster_size) == list(clusters.bought.transform("size"))
    assert list(actual.cluster_buyer_share) == pytest.approx(
        list(clusters.bought.transform("mean"))
    )

    centroids = pd.DataFrame(points).groupby(actual.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[actual.index, actual.cluster_no - 1], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster_no - 1) >= 0.99
    assert np.mean(actual.distance**2) <= 13


def test_three_distinct_points_form_three_clusters_regardless_of_label(spark):
    rows = [(9, 1, 0.0), (8, 0, 0.0), (7, 1, 5.0), (1, 1, 5.0), (5, 0, 6.0)]
    users = create_literal_df(
        spark, "user_id BIGINT, bought INT, x DOUBLE", rows
    ).selectExpr("*", "0.1D AS constant")
    expected = [
        (9, 1, 2, 0.0, 2, 0.5),
        (8, 0, 2, 0.0, 2, 0.5),
        (7, 1, 1, 0.0, 2, 1.0),
        (1, 1, 1, 0.0, 2, 1.0),
    ]
    assert_rows(
        cluster_users(users, features=["x", "constant"]),
        [*expected, (5, 0, 3, 0.0, 1, 0.0)],
    )


def test_empty_cluster_centroids_are_reinitialized(spark):
    points = spark.range(30).selectExpr(
        "id AS user_id", "0 AS bought", "array(id % 3 * 10 + id / 100) AS point"
    )
    _, clusters = refine_centroids(points, [[10.0], [10.0], [500.0]], 3)
    assert sorted((cluster.first_user, cluster.n_users) for cluster in clusters) == [
        (0, 10),
        (1, 10),
        (2, 10),
    ]


def test_empty_log_produces_no_clusters(spark, empty_shop):
    actual = modelling.cluster_users(spark, empty_shop)
    assert actual.isEmpty() and actual.schema.simpleString() == (
        "struct<user_id:bigint,bought:int,cluster_no:int,distance:double,cluster_size:bigint,"
        "cluster_buyer_share:double>"
    )


def test_profiles_match_per_cluster_feature_means(spark, small_shop):
    users = (
        run_sql(small_shop, BUILD_USER_TABLES)
        .to_pandas()
        .sort_values("user_id", ignore_index=True)
    )
    assignments = (
        modelling.cluster_users(spark, small_shop)
        .toPandas()
        .sort_values("user_id", ignore_index=True)
        .cluster_no
    )
    features = users[list(FEATURES)].fillna(0).astype(float)
    centroids = (
        pd.DataFrame(standardize_log_features(users), columns=FEATURES)
        .groupby(assignments)
        .mean()
    )
    explained_variance = (centroids.loc[assignments] ** 2).mean()

    expected = []
    for cluster_no, cluster_features in features.groupby(assignments):
        z_scores = centroids.loc[cluster_no]
        for rank, name in enumerate(
            sorted(FEATURES, key=lambda name: (-round(abs(z_scores[name]), 9), name)), 1
        ):
            stats = (
                cluster_features[name].mean(),
                features[name].mean(),
                z_scores[name],
                explained_variance[name],
            )
            expected.append(
                (int(cluster_no), len(cluster_features), name, *map(float, stats), rank)
            )
    assert_rows(modelling.cluster_profiles(spark, small_shop), expected)


def test_constant_feature_has_zero_z_score_and_explained_variance(spark):
    users = spark.range(7).selectExpr(
        "if(id < 3, 2, 1) AS cluster_no", "if(id < 3, 9D, 0D) AS x", "0.1D AS constant"
    )
    profiles = cluster_profiles(users, ["constant", "x"]).where("cluster_no = 2")
    expected = [
        (2, 3, "x", 9.0, 27 / 7, (4 / 3) ** 0.5, 1.0, 1),
        (2, 3, "constant", 0.1, 0.1, 0.0, 0.0, 2),
    ]
    assert_rows(profiles, expected)
    assert cluster_profiles(users.limit(0), ["x"]).isEmpty()
