"""Purchase model monitoring: feature drift and backtesting of daily retraining."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import FEATURE_DAYS, WINDOW_DAYS
from journeykit.functions.clock import DAY_SECONDS
from journeykit.models import evaluation
from journeykit.models.classifiers import (
    LOGISTIC,
    ModelSettings,
    fit_model,
    predictions,
)
from journeykit.models.splits import class_sizes, strict_time_training_set
from journeykit.operators.features import FEATURES, feature_matrix
from journeykit.operators.observation import ObservationWindow
from journeykit.operators.shapes import create_literal_df, union_by_name
from journeykit.operators.skew import running_totals
from journeykit.runtime import run_together
from journeykit.sizing import bounded_tasks
from journeykit.sources.scratch import materialize

LABEL_DAYS = WINDOW_DAYS - FEATURE_DAYS
BACKTEST_DAYS = range(LABEL_DAYS + 1, FEATURE_DAYS + 1)

_N_BINS = 10

# A value must exceed a bin edge by more than rounding error. Bin shares are floored so empty bins keep PSI finite.
_EDGE_SLACK, _MIN_SHARE = 1e-9, 0.0001

_BACKTEST_METRICS = ("roc_auc", "pr_auc", "precision_top10")


def feature_drift(
    training: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare two feature matrices, returning counts, means and the population stability index (PSI) per feature.

    Bin edges are the exact deciles of the training values. PSI is null if either dataset is empty.
    """
    datasets = {"training": training, "current": current}
    values = union_by_name(
        users.unpivot([], list(features), "feature", "value").withColumn(
            "side", F.lit(side)
        )
        for side, users in datasets.items()
    )
    counts = materialize(
        values.groupBy("feature", "value").agg(
            *(F.count_if(F.col("side") == side).alias(side) for side in datasets)
        )
    )
    cumulative_counts = running_totals(
        counts, ["feature"], ["value"], {"seen": F.col("training")}
    )
    deciles = (
        F.expr(f"min(if(seen * {_N_BINS} >= {k} * total_seen, value, NULL))")
        for k in range(1, _N_BINS)
    )
    summary = cumulative_counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"n_{side}") for side in datasets),
        *(
            F.try_divide(F.sum(F.col(side) * F.col("value")), F.sum(side)).alias(
                f"{side}_mean"
            )
            for side in datasets
        ),
        F.array(*deciles).alias("edges"),
    )

    summary_cols = [name for name in summary.columns if name != "edges"]
    bin_index = F.size(
        F.filter("edges", lambda edge: F.col("value") - edge > _EDGE_SLACK)
    )
    bins = (
        counts.join(F.broadcast(summary), "feature")
        .groupBy(*summary_cols, bin_index.alias("bin"))
        .agg(
            *(
                F.greatest(
                    F.try_divide(F.sum(side), f"n_{side}"), F.lit(_MIN_SHARE)
                ).alias(side)
                for side in datasets
            )
        )
    )
    psi = F.expr(
        "if(least(n_training, n_current) > 0, sum((`current` - training) * ln(`current` / training)), NULL)"
    )
    all_features = create_literal_df(
        training.sparkSession, "feature STRING", [(name,) for name in features]
    )
    drift = bins.groupBy(*summary_cols).agg(psi.alias("psi"))
    return all_features.join(drift, "feature", "left").fillna(
        0, [f"n_{side}" for side in datasets]
    )


def backtest(
    events: DataFrame,
    anchor: int,
    days: Sequence[int] = BACKTEST_DAYS,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train and evaluate a logistic model on each cutoff day, returning one row of metrics per day.

    Each model is trained on the snapshot from three days earlier, the latest with complete labels, and evaluated
    on the purchases of the next three days. Metrics are null unless the training data contains both classes.
    """
    spark = events.sparkSession

    def build_snapshot(day: int) -> DataFrame:
        window = ObservationWindow(
            anchor,
            anchor + day * DAY_SECONDS,
            anchor + (day + LABEL_DAYS) * DAY_SECONDS,
        )
        return materialize(feature_matrix(strict_time_training_set(events, window)))

    snapshot_days = {*days, *(day - LABEL_DAYS for day in days)}
    with bounded_tasks(spark):
        snapshots = run_together(
            spark, {day: partial(build_snapshot, day) for day in snapshot_days}
        )
    class_counts = {day: class_sizes(users) for day, users in snapshots.items()}

    def train_and_score(day: int) -> DataFrame:
        model = fit_model(LOGISTIC, snapshots[day - LABEL_DAYS], settings)
        return predictions(snapshots[day], {LOGISTIC: model}, str(day))

    def summarize_population(day: int) -> tuple:
        n_scored = class_counts[day].total()
        return (
            day,
            class_counts[day - LABEL_DAYS].total(),
            n_scored,
            class_counts[day][1] / n_scored if n_scored else None,
        )

    schema = "cutoff_day INT, n_train BIGINT, n_scored BIGINT, prevalence DOUBLE"
    report = create_literal_df(
        spark, schema, [summarize_population(day) for day in days]
    )
    training_jobs = {
        day: partial(train_and_score, day)
        for day in days
        if len(class_counts[day - LABEL_DAYS]) == 2
    }
    if not training_jobs:
        return report.withColumns(
            {name: F.lit(None).cast("double") for name in _BACKTEST_METRICS}
        )
    scores = evaluation.unpivot_scores(
        materialize(union_by_name(run_together(spark, training_jobs).values()))
    )
    day = F.col("split_name").cast("int").alias("cutoff_day")
    return report.join(
        evaluation.model_comparison(scores).select(day, *_BACKTEST_METRICS),
        "cutoff_day",
        "left",
    )
