"""Distributed evaluation of binary classifiers from their scores.

The operators take *predictions*: one row per ``split_name``, ``model`` and user, with ``y_true`` and
``score``. A score at or above a threshold predicts a purchase. Scores are never binned, except by
``approx_roc_auc``, and a model's predictions never have to fit in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.functions.columns import ratio, total
from journeykit.models.classifiers import MODELS
from journeykit.operators.shapes import explode_records
from journeykit.operators.skew import running_totals, flag_top_percent
from journeykit.operators.timeline import cumulative_window

GROUP = ["split_name", "model"]

DECISION_THRESHOLD = 0.5
SELECTABLE_THRESHOLDS_PCT = range(5, 96)
TOP_PCT = 10


def unpivot_scores(scored: DataFrame) -> DataFrame:
    """Unpivot the ``prob_<model>`` columns into one row per prediction, dropping invalid labels and scores."""
    score_cols = [
        F.col(name).alias(name.removeprefix("prob_"))
        for name in scored.columns
        if name.startswith("prob_")
    ]
    labelled = scored.filter(F.col("y_true").isin(0, 1))
    predictions = labelled.unpivot(
        ["split_name", "user_id", "y_true"], score_cols, "model", "score"
    )
    return predictions.filter(F.col("score").between(0.0, 1.0))


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("y_true") == 1).alias("n_positive"),
        F.count_if(F.col("y_true") == 0).alias("n_negative"),
    ]


def curve_points(predictions: DataFrame) -> DataFrame:
    """Return one row per group and distinct score, with its class counts and the ``tp`` and ``fp`` at or above it.

    The ROC and PR curves and most metrics are derived from these points. ``total_tp`` and ``total_fp`` are the
    group's positive and negative counts.
    """
    counts = predictions.groupBy(*GROUP, "score").agg(*_class_counts())
    increments = {
        "point_no": F.lit(1),
        "tp": F.col("n_positive"),
        "fp": F.col("n_negative"),
    }
    return running_totals(counts, GROUP, [F.desc("score")], increments)


def _with_origin(points: DataFrame) -> DataFrame:
    """Prepend the origin (point 0, with no positive predictions) to each group's curve."""
    is_real_flags = F.when(F.col("point_no") == 1, F.lit([False, True])).otherwise(
        F.lit([True])
    )
    is_real = F.col("is_real")
    counts = {
        name: F.when(is_real, F.col(name)).otherwise(0)
        for name in ("point_no", "tp", "fp")
    }
    threshold = F.when(is_real, F.col("score"))
    return points.withColumn("is_real", F.explode(is_real_flags)).withColumns(
        {**counts, "threshold": threshold}
    )


def _precision(tp: Column, fp: Column) -> Column:
    """Compute precision, defined as 1 at the origin, where there are no positive predictions."""
    return F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))


def roc_curve(points: DataFrame) -> DataFrame:
    """Compute the true and false positive rates at each of the ``curve_points``."""
    rates = F.try_divide("tp", "total_tp").alias("tpr"), F.try_divide(
        "fp", "total_fp"
    ).alias("fpr")
    return _with_origin(points).select(
        *GROUP, "point_no", "threshold", "tp", "fp", *rates
    )


def pr_curve(points: DataFrame) -> DataFrame:
    """Compute precision and recall at each of the ``curve_points``."""
    precision = _precision(F.col("tp"), F.col("fp")).alias("precision")
    recall = (
        F.when(F.col("is_real"), F.try_divide("tp", "total_tp"))
        .otherwise(0.0)
        .alias("recall")
    )
    return _with_origin(points).select(
        *GROUP, "point_no", "threshold", precision, recall
    )


def roc_auc() -> Column:
    """Aggregate ``curve_points`` into ROC AUC: the probability that a positive outranks a negative, with ties as 0.5."""
    concordant_pairs = F.sum(
        F.col("n_negative") * (F.col("tp") - F.col("n_positive") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("n_positive").cast("double") * F.sum("n_negative")
    )


def pr_auc() -> Column:
    """Aggregate ``curve_points`` into PR AUC: the trapezoidal area under ``pr_curve``, not average precision."""
    tp = F.col("tp")
    fp = F.col("fp")
    n_positive = F.col("n_positive")
    height = (
        _precision(tp, fp) + _precision(tp - n_positive, fp - F.col("n_negative"))
    ) / 2
    return F.try_divide(F.sum(n_positive * height), F.sum(n_positive))


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def _with_decision_metrics(counts: DataFrame) -> DataFrame:
    """Add ``fn``, ``tn``, precision, recall, F1 and MCC, given ``tp``, ``fp``, ``n_positive`` and ``n_negative``."""
    confusion_counts = counts.withColumns(
        {
            "fn": F.col("n_positive") - F.col("tp"),
            "tn": F.col("n_negative") - F.col("fp"),
        }
    )
    # Cast to double because products of counts would overflow 64-bit integers.
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    return confusion_counts.withColumns(
        {
            "precision": ratio(tp, tp + fp),
            "recall": ratio(tp, tp + fn),
            "f1": _f1(tp, fp, fn),
            "mcc": ratio(
                tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
            ),
        }
    )


def _prediction_counts(is_predicted_positive: Column) -> list[Column]:
    """Build aggregates for the class totals and for ``tp`` and ``fp`` among the rows predicted positive."""
    return [
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
        total(F.when(is_predicted_positive, F.col("n_positive"))).alias("tp"),
        total(F.when(is_predicted_positive, F.col("n_negative"))).alias("fp"),
    ]


def curve_metrics(
    points: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ROC AUC, PR AUC, the decision metrics at ``threshold`` and the Youden point for each group.

    The Youden threshold is the highest score that maximises Youden's J (TPR - FPR). If J never
    exceeds 0, the threshold is null and the Youden point has no positive predictions.
    """
    # Scaling J by both class sizes makes it an integer, so ties compare exactly.
    tp = F.col("tp").cast("decimal(18,0)")
    fp = F.col("fp").cast("decimal(18,0)")
    scaled_j = tp * F.col("total_fp") - fp * F.col("total_tp")
    group_metrics = points.groupBy(*GROUP).agg(
        *_prediction_counts(F.col("score") >= threshold),
        roc_auc().alias("roc_auc"),
        pr_auc().alias("pr_auc"),
        F.max(
            F.when(scaled_j > 0, F.struct(scaled_j.alias("j"), "score", "tp", "fp"))
        ).alias("best"),
    )
    best_tp = F.coalesce("best.tp", F.lit(0))
    best_fp = F.coalesce("best.fp", F.lit(0))
    youden_cols = {
        "n_cases": F.col("n_positive") + F.col("n_negative"),
        "youden_threshold": F.col("best.score"),
        "youden_tp": best_tp,
        "youden_fp": best_fp,
        "youden_j": ratio(best_tp, "n_positive") - ratio(best_fp, "n_negative"),
        "f1_youden": _f1(best_tp, best_fp, F.col("n_positive") - best_tp),
    }
    return _with_decision_metrics(group_metrics).withColumns(youden_cols).drop("best")


def youden_threshold(points: DataFrame) -> DataFrame:
    """Return the threshold that maximises Youden's J for each group, with its J and F1."""
    threshold = F.col("youden_threshold").alias("threshold")
    return curve_metrics(points).select(*GROUP, threshold, "youden_j", "f1_youden")


def confusion_matrix(points: DataFrame, threshold: float | None = None) -> DataFrame:
    """Compute each group's confusion matrix at ``threshold``, which defaults to the group's Youden threshold."""
    use_youden = threshold is None
    metrics = curve_metrics(points) if use_youden else curve_metrics(points, threshold)
    prefix = "youden_" if use_youden else ""
    counts_by_label = {
        0: (F.col("n_negative"), F.col(f"{prefix}fp")),
        1: (F.col("n_positive"), F.col(f"{prefix}tp")),
    }
    cells = explode_records(
        {
            "y_true": y_true,
            "y_pred": y_pred,
            "n_cases": n_cases,
            "share_of_actual": ratio(n_cases, n_actual),
        }
        for y_true, (n_actual, n_predicted_positive) in counts_by_label.items()
        for y_pred, n_cases in enumerate(
            (n_actual - n_predicted_positive, n_predicted_positive)
        )
    )
    return metrics.select(*GROUP, cells)


def threshold_metrics(
    predictions: DataFrame, thresholds_pct: Sequence[int] = SELECTABLE_THRESHOLDS_PCT
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and Matthews correlation at whole-percent thresholds.

    Predictions are aggregated once, by the highest threshold they reach, so no sort is needed.
    """
    score = F.col("score")
    # Multiplying by 100 can introduce rounding error, so compare the score with the nearest threshold as a double.
    nearest_pct = F.floor(score * 100 + 0.5)
    reached_pct = (nearest_pct - (score < nearest_pct / 100).cast("int")).alias(
        "reached_pct"
    )
    buckets = predictions.groupBy(*GROUP, reached_pct).agg(*_class_counts())
    buckets_by_threshold = buckets.withColumn(
        "threshold_pct", F.explode(F.lit(list(thresholds_pct)))
    )
    counts = buckets_by_threshold.groupBy(*GROUP, "threshold_pct").agg(
        *_prediction_counts(F.col("reached_pct") >= F.col("threshold_pct"))
    )
    return _with_decision_metrics(counts).drop("n_positive", "n_negative")


def precision_at_top(predictions: DataFrame) -> DataFrame:
    """Compute precision in each group's top score decile, and its lift over the group's prevalence."""
    flagged = flag_top_percent(
        predictions, GROUP, [F.desc("score"), "user_id", "y_true"], TOP_PCT, "is_top"
    )
    group_metrics = flagged.groupBy(*GROUP).agg(
        F.count("*").alias("n_cases"),
        F.count_if("is_top").alias("n_top"),
        F.avg(F.when(F.col("is_top"), F.col("y_true"))).alias("precision_top10"),
        F.avg("y_true").alias("prevalence"),
    )
    return group_metrics.withColumn(
        "lift", F.try_divide("precision_top10", "prevalence")
    )


def score_calibration(predictions: DataFrame) -> DataFrame:
    """Compute score statistics and the observed purchase rate per group and decile. Decile 1 has the highest scores."""
    ranked = running_totals(
        predictions, GROUP, [F.desc("score"), "user_id", "y_true"], {"place": F.lit(1)}
    )
    return ranked.groupBy(
        *GROUP, F.expr("int(10 * (place - 1) div total_place + 1) AS decile")
    ).agg(
        F.count("*").alias("n_cases"),
        F.count_if(F.col("y_true") == 1).alias("n_positive"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.avg("y_true").alias("purchase_rate"),
    )


def model_comparison(
    predictions: DataFrame, points: DataFrame | None = None
) -> DataFrame:
    """Compute all metrics per group. ``is_best`` flags each split's highest PR AUC, with ties broken by ``MODELS`` order."""
    metrics = curve_metrics(curve_points(predictions) if points is None else points)
    comparison = metrics.join(precision_at_top(predictions).drop("n_cases"), GROUP)
    # Round before ranking: floating-point summation order can make equal AUCs differ slightly.
    rank_window = Window.partitionBy("split_name").orderBy(
        F.round("pr_auc", 12).desc(),
        F.array_position(F.lit(list(MODELS)), F.col("model")),
        "model",
    )
    return comparison.withColumn(
        "is_best", F.col("pr_auc").isNotNull() & (F.row_number().over(rank_window) == 1)
    )


def approx_roc_auc(predictions: DataFrame, resolution: int = 500) -> DataFrame:
    """Approximate ROC AUC in one pass without sorting the input, with an error of at most ``1.5 / resolution``.

    Each class is represented by ``resolution`` evenly spaced quantiles of its scores. Unlike fixed-width
    bins, quantiles adapt to the score distribution, however concentrated it is.
    """
    percentiles_sql = ", ".join(f"{(i + 0.5) / resolution}D" for i in range(resolution))
    class_quantiles = predictions.groupBy(*GROUP, "y_true").agg(
        F.count("*").alias("n_cases"),
        F.percentile_approx(
            "score", F.expr(f"array({percentiles_sql})"), 4 * resolution
        ).alias("quantiles"),
    )
    quantile_scores = class_quantiles.select(
        *GROUP, "y_true", "n_cases", F.explode("quantiles").alias("score")
    )
    label_by_col = {"n_positive": 1, "n_negative": 0}
    points = quantile_scores.groupBy(*GROUP, "score").agg(
        *_class_counts(),
        *(
            F.max(F.when(F.col("y_true") == y, F.col("n_cases"))).alias(f"all_{name}")
            for name, y in label_by_col.items()
        ),
    )
    tp = F.sum("n_positive").over(
        cumulative_window(Window.partitionBy(*GROUP).orderBy(F.desc("score")))
    )
    return (
        points.withColumn("tp", tp)
        .groupBy(*GROUP)
        .agg(
            *(
                F.coalesce(F.max(f"all_{name}"), F.lit(0)).alias(name)
                for name in label_by_col
            ),
            roc_auc().alias("approx_auc"),
        )
    )
