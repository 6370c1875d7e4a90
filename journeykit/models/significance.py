"""DeLong's test for comparing two models' ROC AUCs on the same users (DeLong, DeLong and Clarke-Pearson, 1988).

The test needs each sample's placement value: the fraction of the opposite class it is correctly ranked against.
To avoid pairwise comparisons, placement values are computed from cumulative sums over the distinct scores
and joined back to the samples. A skew-aware join handles heavily tied scores.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.models.evaluation import curve_points
from journeykit.operators.shapes import explode_records
from journeykit.operators.skew import skew_aware_join
from journeykit.sources.scratch import materialize

# Critical z-score for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96

_PAIR_KEYS = ["split_name", "model_a", "model_b"]


def pair_model_scores(predictions: DataFrame) -> DataFrame:
    """Pair the ``prob_<model>`` columns in column order, keeping rows with a binary label and two valid scores."""
    models = [
        name.removeprefix("prob_")
        for name in predictions.columns
        if name.startswith("prob_")
    ]
    if len(models) < 2:
        raise ValueError("a comparison needs the scores of two models")
    pairs = explode_records(
        {
            "model_a": a,
            "model_b": b,
            "score_a": F.col(f"prob_{a}"),
            "score_b": F.col(f"prob_{b}"),
        }
        for a, b in combinations(models, 2)
    )
    samples = predictions.filter(F.col("y_true").isin(0, 1)).select(
        "split_name", "y_true", pairs
    )
    return samples.filter("score_a BETWEEN 0 AND 1 AND score_b BETWEEN 0 AND 1")


def model_difference_test(
    samples: DataFrame, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Return both AUCs, their difference and its standard error per split and pair from ``pair_model_scores``.

    AUCs are null unless both classes are present. ``std_error`` and ``significant`` need two samples per class.
    """
    class_stats = (
        _with_placement_values(samples)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count_if(F.col("y_true") == 1).alias("n_positive"),
            F.count_if(F.col("y_true") == 0).alias("n_negative"),
            *(
                F.expr(
                    f"sum(cast(y_true * wins_{side} AS DECIMAL(28, 0))) AS wins_{side}"
                )
                for side in "ab"
            ),
            *(
                F.expr(
                    f"var_samp(wins_a - wins_b) FILTER (WHERE y_true = {y}) AS variance_{y}"
                )
                for y in (0, 1)
            ),
        )
    )
    positives = F.col("n_positive").cast("double")
    negatives = F.col("n_negative").cast("double")
    max_wins = 2 * positives * negatives
    numerators = {
        "auc_a": F.col("wins_a"),
        "auc_b": F.col("wins_b"),
        "auc_diff": F.col("wins_a") - F.col("wins_b"),
    }
    std_error = F.try_divide(
        F.sqrt(F.col("variance_1") * positives + F.col("variance_0") * negatives),
        max_wins,
    )
    return class_stats.select(
        *_PAIR_KEYS,
        "n_positive",
        "n_negative",
        *(
            F.try_divide(wins.cast("double"), max_wins).alias(name)
            for name, wins in numerators.items()
        ),
        std_error.alias("std_error"),
    ).withColumn("significant", F.abs("auc_diff") > critical_z * F.col("std_error"))


def _with_placement_values(samples: DataFrame) -> DataFrame:
    """Add integer-scaled placement values: 2 per correctly ranked opposite-class sample and 1 per tie."""
    model_keys = {
        side: F.struct("model_a", "model_b", F.lit(side).alias("side")) for side in "ab"
    }
    unpivoted_scores = explode_records(
        {"model": model_keys[side], "score": F.col(f"score_{side}")} for side in "ab"
    )
    wins = F.expr(
        "array(2 * tp - n_positive, 2 * (total_fp - fp) + n_negative) AS wins"
    )
    points = curve_points(samples.select("split_name", "y_true", unpivoted_scores))
    placements = materialize(points.select("split_name", "model.*", "score", wins))
    for side in "ab":
        lookup = placements.filter(F.col("side") == side).select(
            *_PAIR_KEYS, F.col("score").alias(f"score_{side}"), "wins"
        )
        joined = skew_aware_join(samples, lookup, [*_PAIR_KEYS, f"score_{side}"])
        samples = joined.withColumn(f"wins_{side}", F.get("wins", "y_true")).drop(
            "wins"
        )
    return samples
