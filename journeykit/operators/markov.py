"""Absorption probabilities for a Markov chain built from transition counts in the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.functions.columns import ratio, total
from journeykit.sources.scratch import checkpoint, materialize

# Iterations to run in one job before checkpointing and testing for convergence.
_STEPS_PER_CHECK = 6


def absorption_probability(
    transitions: DataFrame, tolerance: float = 1e-10, max_steps: int | None = None
) -> DataFrame:
    """Compute each state's probability of being absorbed at the goal, to within ``tolerance``.

    ``transitions`` has columns ``state``, ``next_state``, a count ``n`` and ``wins``. A null next state
    marks absorption: at the goal if ``wins`` is true, otherwise elsewhere. The result has ``state``,
    its outgoing transition count ``n_out`` and ``probability``.

    Probabilities are propagated in Spark with one join per step. The success rate of the unabsorbed
    probability mass is bounded by the minimum and maximum per-state rates over the latest steps. These
    bounds tighten as the chain mixes, so the result converges long before all mass is absorbed.
    """
    transitions = materialize(transitions)
    # Self-loops only delay absorption, so normalize by the transitions that leave the state.
    states = transitions.groupBy("state").agg(
        F.sum("n").alias("n_out"),
        total(
            F.when(~F.col("next_state").eqNullSafe(F.col("state")), F.col("n"))
        ).alias("n_leaving"),
        total(F.when(F.col("wins"), F.col("n"))).alias("n_wins"),
    )
    edges = checkpoint(
        _transition_probabilities(transitions, states).repartition("via")
    )
    previous = states.select(
        "state", F.lit(0.0).alias("won"), F.lit(1.0).alias("undecided")
    )
    n_steps = 0
    while max_steps is None or n_steps < max_steps:
        batch_steps = (
            _STEPS_PER_CHECK
            if max_steps is None
            else min(_STEPS_PER_CHECK, max_steps - n_steps)
        )
        current = previous
        for _ in range(batch_steps):
            current = _propagate_probabilities(current, edges)
        current = checkpoint(current)
        n_steps = n_steps + batch_steps
        max_unabsorbed, min_rate, max_rate = _convergence_bounds(previous, current)
        if max_unabsorbed * (max_rate - min_rate) / 2 <= tolerance:
            probability = F.least(
                F.col("won") + F.col("undecided") * (min_rate + max_rate) / 2,
                F.lit(1.0),
            )
            return states.join(current, "state").select(
                "state", "n_out", probability.alias("probability")
            )
        previous = current
    raise DataError(
        f"the chain did not settle to within {tolerance} in {max_steps} steps"
    )


def _transition_probabilities(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Return the probability (``share``) of each next state (``via``), plus one goal (``win``) row per state."""
    outgoing = transitions.filter(F.col("next_state") != F.col("state")).join(
        states, "state"
    )
    transient_edges = outgoing.select(
        "state", "next_state", ratio("n", "n_leaving"), F.lit(0.0)
    )
    absorbing_edges = states.select(
        "state", "state", F.lit(0.0), ratio("n_wins", "n_leaving")
    )
    return transient_edges.union(absorbing_edges).toDF("state", "via", "share", "win")


def _propagate_probabilities(probabilities: DataFrame, edges: DataFrame) -> DataFrame:
    joined = edges.join(
        probabilities.withColumnRenamed("state", "via").hint("shuffle_hash"), "via"
    )
    return joined.groupBy("state").agg(
        F.expr("sum(win + share * won) AS won"),
        F.expr("sum(share * undecided) AS undecided"),
    )


def _convergence_bounds(
    previous: DataFrame, current: DataFrame
) -> tuple[float, float, float]:
    """Return the largest unabsorbed mass and the min and max success rates of the newly absorbed mass.

    If no mass was absorbed between the two iterates, none ever will be, so both rates are zero.
    """
    joined = current.join(
        previous.toDF("state", "won_earlier", "undecided_earlier"), "state"
    )
    rate = F.expr("try_divide(won - won_earlier, undecided_earlier - undecided)")
    bounds = joined.agg(F.max("undecided"), F.min(rate), F.max(rate)).first()
    return tuple(min(max(bound or 0.0, 0.0), 1.0) for bound in bounds)
