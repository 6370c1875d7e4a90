"""Behavioural segmentation: k-means on log-transformed, standardized user features."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from journeykit.definitions import SEED
from journeykit.models.classifiers import in_fixed_order
from journeykit.models.scaling import z_score_expressions
from journeykit.operators.features import FEATURES
from journeykit.operators.shapes import explode_records, create_literal_df
from journeykit.runtime import run_together
from journeykit.sources.scratch import checkpoint, materialize

N_CLUSTERS = 5

# Clustering has converged when at most this fraction of users is closer to another centroid than to their own.
_REASSIGNMENT_TOLERANCE = 0.001

# Floating-point error makes a constant feature's cluster means differ slightly. Treat variance up to this as zero.
_VARIANCE_EPSILON = 1e-18

_Point = Sequence[float]


def cluster_users(
    users: DataFrame,
    n_clusters: int = N_CLUSTERS,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    n_starts: int = 3,
) -> DataFrame:
    """Assign ``feature_matrix`` users to ``n_clusters`` non-empty clusters, or fewer if there are fewer distinct points.

    Each feature is transformed to the z-score of ``ln(1 + value)``, so that a few very active accounts do not
    dominate the scale. ``bought`` is not used as a feature. Each user gets a ``cluster_no`` (1 is the largest cluster,
    with ties broken by lowest user id), the ``distance`` to its centroid, and its ``cluster_size`` and
    ``cluster_buyer_share``. The lowest-cost model of ``n_starts`` seeded k-means runs is used.
    """
    if n_clusters < 2:
        raise ValueError("there must be at least two clusters")
    log_features = materialize(
        users.select(
            "user_id", "bought", *(F.log1p(name).alias(name) for name in features)
        )
    )
    point = F.expr(
        f"array({', '.join(z_score_expressions(log_features, features).values())})"
    ).alias("point")
    n_users = log_features.count()
    points = checkpoint(
        in_fixed_order(log_features, n_users, users_for_one_task=5000).select(
            "user_id", "bought", point
        )
    )

    centroids = (
        _fit_kmeans(points, n_clusters, range(seed, seed + n_starts))
        if n_users
        else [[0.0] * len(features)]
    )
    assignments, clusters = refine_centroids(points, centroids, n_clusters)
    ranked = sorted(
        clusters, key=lambda cluster: (-cluster.n_users, cluster.first_user)
    )
    cluster_lookup = create_literal_df(
        users.sparkSession,
        "cluster BIGINT, cluster_no INT, place INT, cluster_size BIGINT, cluster_buyer_share DOUBLE",
        [
            (row.cluster, rank, clusters.index(row), row.n_users, row.buyer_share)
            for rank, row in enumerate(ranked, 1)
        ],
    )
    return assignments.join(F.broadcast(cluster_lookup), "cluster").selectExpr(
        "user_id",
        "bought",
        "cluster_no",
        "sqrt(to_means[place]) AS distance",
        "cluster_size",
        "cluster_buyer_share",
    )


def cluster_profiles(users: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute per-cluster feature statistics from a ``feature_matrix`` with a ``cluster_no`` column.

    Returns one row per cluster and feature, with ``cluster_mean`` and ``overall_mean`` in the original units.
    On the standardized log scale, ``z_score`` is the cluster's deviation from the overall mean, ``feature_rank``
    ranks a cluster's features by absolute z-score, and ``explained_share`` is the ratio of between-cluster to total
    variance. Constant features have a ``z_score`` and ``explained_share`` of 0. Users are aggregated in a single pass.
    """
    moments = {
        f"moments_{i}": F.struct(
            F.avg(name).alias("mean"),
            F.avg(F.log1p(name)).alias("centre"),
            F.var_pop(F.log1p(name)).alias("spread"),
        )
        for i, name in enumerate(features)
    }
    clusters = users.groupBy("cluster_no").agg(
        F.count("*").alias("cluster_size"),
        *(value.alias(column) for column, value in moments.items()),
    )
    per_feature = explode_records(
        {"feature": name, "moments": F.col(column)}
        for name, column in zip(features, moments)
    )
    feature_stats = clusters.select("*", per_feature).select(
        "cluster_no", "cluster_size", "feature", "moments.*"
    )

    def size_weighted_mean(value: Column) -> Column:
        feature_window = Window.partitionBy("feature")
        return F.sum(value * F.col("cluster_size")).over(feature_window) / F.sum(
            "cluster_size"
        ).over(feature_window)

    centred = feature_stats.withColumn(
        "shift", F.col("centre") - size_weighted_mean(F.col("centre"))
    )
    between_variance = size_weighted_mean(F.col("shift") ** 2)
    total_variance = between_variance + size_weighted_mean(F.col("spread"))
    has_variance = total_variance > _VARIANCE_EPSILON
    profiles = centred.select(
        "cluster_no",
        "cluster_size",
        "feature",
        F.col("mean").alias("cluster_mean"),
        size_weighted_mean(F.col("mean")).alias("overall_mean"),
        F.when(has_variance, F.col("shift") / F.sqrt(total_variance))
        .otherwise(0.0)
        .alias("z_score"),
        F.when(has_variance, between_variance / total_variance)
        .otherwise(0.0)
        .alias("explained_share"),
    )
    rank_window = Window.partitionBy("cluster_no").orderBy(
        F.round(F.abs("z_score"), 9).desc(), "feature"
    )
    return profiles.withColumn("feature_rank", F.row_number().over(rank_window))


def _fit_kmeans(
    points: DataFrame, n_clusters: int, seeds: Sequence[int]
) -> list[_Point]:
    vectors = points.select(array_to_vector("point").alias("features"))
    fit_jobs = {
        seed: partial(
            KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3).fit, vectors
        )
        for seed in seeds
    }
    models = run_together(points.sparkSession, fit_jobs).values()
    # Round before comparing: floating-point summation order can make equal costs differ slightly.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def refine_centroids(
    points: DataFrame, centroids: Sequence[_Point], n_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Run Lloyd's algorithm from the given centroids until there are enough clusters and assignments converge.

    MLlib may stop early or leave a cluster empty. A missing centroid is reinitialized at an extreme point of the
    largest cluster with multiple distinct points. Each iteration lowers the sum of squares, so the loop terminates.

    Returns the points with their ``cluster`` and squared distances ``to_means``, and the clusters in ``to_means`` order.
    """
    mean = F.expr(
        f"array({', '.join(f'avg(point[{axis}])' for axis in range(len(centroids[0])))})"
    )
    while True:
        nearest = F.array_position("to_centres", F.array_min("to_centres"))
        assignments = points.withColumn(
            "to_centres", _squared_distances(centroids)
        ).withColumn("cluster", nearest)
        clusters = sorted(
            assignments.groupBy("cluster")
            .agg(
                F.count("*").alias("n_users"),
                F.min("user_id").alias("first_user"),
                F.avg("bought").alias("buyer_share"),
                mean.alias("mean"),
                F.array_distinct(F.array(F.min("point"), F.max("point"))).alias("ends"),
            )
            .collect()
        )
        centroids = [cluster.mean for cluster in clusters] or centroids
        assignments = assignments.withColumn("to_means", _squared_distances(centroids))
        splittable = [cluster for cluster in clusters if len(cluster.ends) > 1]
        if len(clusters) < n_clusters and splittable:
            largest = max(splittable, key=lambda cluster: cluster.n_users)
            centroids.append(max(largest.ends, key=partial(math.dist, largest.mean)))
        elif (
            not clusters
            or _reassignment_rate(assignments, clusters) <= _REASSIGNMENT_TOLERANCE
        ):
            return assignments, clusters


def _reassignment_rate(assignments: DataFrame, clusters: Sequence[Row]) -> float:
    position = F.array_position(
        F.lit([cluster.cluster for cluster in clusters]), F.col("cluster")
    ).cast("int")
    return assignments.agg(
        F.avg(
            (F.element_at("to_means", position) > F.array_min("to_means")).cast("int")
        )
    ).first()[0]


def _squared_distances(centroids: Sequence[_Point]) -> Column:
    centroid_literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_diffs = "zip_with(point, centre, (x, y) -> (x - y) * (x - y))"
    return F.expr(
        f"transform(array({centroid_literals}), centre -> aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))"
    )
