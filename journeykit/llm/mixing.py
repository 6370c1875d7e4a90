"""Data source mixing to target weights by hierarchical budget allocation.

A token budget is split by weight at each level of a domain, language and source hierarchy. If a
node has too few tokens for its allocation, the shortfall is redistributed to its siblings, and
goes to other branches only once all siblings are exhausted. Each source is then sampled epoch by
epoch, with a different seeded shuffle per epoch, until its budget is met.

Only built-in Spark functions run on the executors, and no text is sorted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.definitions import SEED
from journeykit.functions.columns import ColumnOrName, as_column, total
from journeykit.llm.columns import carried, int_div, text_or_empty, words
from journeykit.operators.skew import block_running_totals, skew_aware_join
from journeykit.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")
ADDED_COLUMNS = ("domain", "n_tokens", "epoch", "draw")

# Placeholder for a null language or source in the hierarchy.
UNKNOWN = ""

# Weights are scaled to integer millionths, so that budgets are exact and independent of summation order.
_WEIGHT_UNITS = 1_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    Weights are relative among siblings. The default weight is 1, and a weight of 0 excludes the node.
    A key may also be a path such as ``("web", "de")``, which overrides the plain name for that path.
    Without ``total_tokens``, the budget is ``corpus_share`` of the input's tokens.
    """

    source_domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str | tuple[str, str], float] = field(default_factory=dict)
    source_weights: Mapping[str | tuple[str, str, str], float] = field(
        default_factory=dict
    )
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = [
            weight for level in LEVELS for weight in self.weights(level).values()
        ]
        if (
            self.max_epochs < 1
            or min([*weights, self.corpus_share, self.total_tokens or 0]) < 0
        ):
            raise ValueError(
                "weights and budgets must not be negative, and max_epochs must be at least 1"
            )

    def weights(self, level: str) -> Mapping:
        """Return the weights for one of the ``LEVELS``."""
        return {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]


def mix(
    docs: DataFrame,
    recipe: MixtureConfig,
    tokens: ColumnOrName | None = None,
    domain: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per occurrence of a document in the mixture, with the ``ADDED_COLUMNS``.

    ``tokens`` gives each row's token count and defaults to its word count. Sorting a source by ``(epoch, draw)``
    gives its sampling order. Documents are never truncated, so the last one may exceed a source's budget,
    substantially if it is very long. ``domain`` gives each row's domain; if omitted or null, ``recipe`` supplies it.

    A null language or source forms its own node. Documents without tokens, such as null and empty texts,
    are never sampled. Rows with the same id and text are counted separately and sampled together. Input columns
    with the same names as the added ones are replaced. If the corpus cannot meet the budget, everything
    available is returned. Empty input gives an empty result.
    """
    n_tokens = F.size(words(text_or_empty())) if tokens is None else as_column(tokens)
    source = F.coalesce("source", F.lit(UNKNOWN))
    fallback_domain = _lookup(
        recipe.source_domains, source, F.lit(recipe.default_domain)
    )
    rows = docs.select(
        carried(docs, ADDED_COLUMNS),
        (
            fallback_domain
            if domain is None
            else F.coalesce(as_column(domain), fallback_domain)
        ).alias("domain"),
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
        source.alias("source"),
        F.xxhash64("doc_id", "text").alias("identity"),
        # The generator blocks pushdown of the filter below, which would count every text's words a second time.
        F.explode(F.array(n_tokens.cast("long"))).alias("n_tokens"),
    ).filter("n_tokens > 0")
    sizes = materialize(rows.drop("carried"))
    budgets = allocate_source_budgets(
        sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available")), recipe
    )
    cutoffs = materialize(_compute_sampling_cutoffs(sizes, budgets, recipe.seed))

    in_last_epoch = F.coalesce(
        _sampling_hash(recipe.seed, F.col("whole_epochs")) <= F.col("last_draw"),
        F.lit(False),
    )
    n_epochs = F.col("whole_epochs") + in_last_epoch.cast("int")
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))
    sampled = skew_aware_join(rows, cutoffs, list(LEVELS)).withColumn(
        "epoch", F.explode(epochs)
    )
    return sampled.select(
        "carried.*",
        "domain",
        "n_tokens",
        "epoch",
        _sampling_hash(recipe.seed, F.col("epoch")).alias("draw"),
    )


def resample(
    docs: DataFrame,
    recipe: MixtureConfig,
    tokens: ColumnOrName | None = None,
    domain: ColumnOrName | None = None,
) -> DataFrame:
    """Return the rows sampled by ``mix``, with exactly their original columns."""
    return mix(
        docs.withColumn("document", carried(docs)), recipe, tokens, domain
    ).select("document.*")


def allocate_source_budgets(sources: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to the ``(domain, lang, source, available)`` rows with positive weights.

    The budgets sum to exactly the configured total, capped at the tokens available in ``max_epochs`` epochs.
    """
    weights = {
        f"{level}_weight": _weight(recipe, depth) for depth, level in enumerate(LEVELS)
    }
    weighted_sources = materialize(
        sources.withColumns(weights).filter(F.least(*weights) > 0)
    )
    budget = recipe.total_tokens
    if budget is None:
        budget = round(recipe.corpus_share * sources.agg(total("available")).first()[0])

    allocations = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        nodes = weighted_sources.groupBy(*parent_keys, level).agg(
            F.sum("available").alias("available"),
            F.max(f"{level}_weight").alias("weight"),
        )
        if allocations is None:
            nodes = nodes.withColumn("budget", F.lit(budget).cast("long"))
        else:
            nodes = nodes.join(allocations.drop("available"), parent_keys)
        allocations = _allocate_sibling_budgets(
            nodes, parent_keys, level, recipe.max_epochs
        )
    return materialize(allocations)


def _allocate_sibling_budgets(
    nodes: DataFrame, parent_keys: list[str], node_key: str, max_epochs: int
) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capping each at its capacity.

    Ordering by capacity per unit of weight puts exhausted nodes first. The others split the remaining
    budget, rounded on running totals so that no tokens are lost. Window partitions hold one row per sibling.
    """
    siblings = Window.partitionBy(*parent_keys)
    capacity = F.col("available") * max_epochs
    weight = F.col("weight")
    cumulative = siblings.orderBy(capacity / weight, node_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(38, 0)")

    remaining_budget = F.col("budget") - F.sum(capacity).over(cumulative) + capacity
    remaining_weight = (
        F.sum(weight).over(siblings) - F.sum(weight).over(cumulative) + weight
    )
    flagged = nodes.withColumn(
        "dry",
        to_decimal(capacity) * remaining_weight
        <= to_decimal(remaining_budget) * weight,
    )

    uncapped_budget = F.col("budget") - F.sum(
        F.when(F.col("dry"), capacity).otherwise(0)
    ).over(siblings)
    uncapped_weight = F.when(F.col("dry"), 0).otherwise(weight)

    def prorate(weight_sum: Column) -> Column:
        return int_div(
            to_decimal(uncapped_budget) * weight_sum,
            to_decimal(F.sum(uncapped_weight).over(siblings)),
        )

    running_weight = F.sum(uncapped_weight).over(cumulative)
    allocation = F.when(F.col("dry"), capacity).otherwise(
        prorate(running_weight) - prorate(running_weight - weight)
    )
    return flagged.select(
        *parent_keys, node_key, "available", allocation.alias("budget")
    )


def _compute_sampling_cutoffs(
    sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's ``whole_epochs`` and the ``last_draw`` hash cutoff of its partial epoch, if any."""
    epoch_plans = budgets.select(
        *LEVELS,
        int_div(F.col("budget"), F.col("available")).cast("int").alias("whole_epochs"),
        (F.col("budget") % F.col("available")).alias("remainder"),
    )
    last_epoch = (
        skew_aware_join(sizes, epoch_plans.filter("remainder > 0"), list(LEVELS))
        .groupBy(
            *LEVELS,
            "remainder",
            _sampling_hash(seed, F.col("whole_epochs")).alias("draw"),
        )
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_totals = block_running_totals(
        last_epoch, LEVELS, ["draw"], {"read": F.col("n_tokens")}
    )
    cutoffs = (
        running_totals.filter("read - n_tokens < remainder")
        .groupBy(*LEVELS)
        .agg(F.max("draw").alias("last_draw"))
    )
    return epoch_plans.drop("remainder").join(cutoffs, list(LEVELS), "left")


def _sampling_hash(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, "identity")


def _lookup(mapping: Mapping, key: Column, default: Column) -> Column:
    """Look up a name, or a path given as an array, falling back to ``default``."""
    if not mapping:
        return default
    keys = F.array(
        *(F.lit(name if isinstance(name, str) else list(name)) for name in mapping)
    )
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(keys, F.lit(list(mapping.values()))), key),
        default,
    )


def _weight(recipe: MixtureConfig, depth: int) -> Column:
    scaled_weights = {
        key: round(weight * _WEIGHT_UNITS)
        for key, weight in recipe.weights(LEVELS[depth]).items()
    }
    by_name = {
        key: weight for key, weight in scaled_weights.items() if isinstance(key, str)
    }
    by_path = {
        key: weight for key, weight in scaled_weights.items() if key not in by_name
    }
    name_weight = _lookup(by_name, F.col(LEVELS[depth]), F.lit(_WEIGHT_UNITS))
    return _lookup(by_path, F.array(*LEVELS[: depth + 1]), name_weight).cast("long")
