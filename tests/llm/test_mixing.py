"""Check hierarchical token budget allocation by weight and sampling of each source to meet its budget."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from journeykit.llm.columns import WORD_PATTERN
from journeykit.llm.mixing import (
    LEVELS,
    MixtureConfig,
    mix,
    resample,
    allocate_source_budgets,
)
from journeykit.llm.production import MIXTURE_CONFIG
from journeykit.llm.queries import source_mixture
from journeykit.operators.shapes import create_literal_df
from tests.llm.corpus import make_df

LEAF_SCHEMA = "domain STRING, lang STRING, source STRING, available BIGINT"
TREE = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "de", "c", 500),
    ("books", "en", "d", 150),
]


def compute_budgets(spark, leaves, recipe):
    rows = allocate_source_budgets(
        create_literal_df(spark, LEAF_SCHEMA, leaves), recipe
    ).collect()
    return {(row.domain, row.lang, row.source): row.budget for row in rows}


def reference_budgets(leaves, recipe, budget, path=()):
    """Allocate a budget recursively by weight, capping each node at its capacity and redistributing the excess."""
    if len(path) == len(LEVELS):
        return {path: budget}
    capacity = Counter()
    weights = recipe.weights(LEVELS[len(path)])
    for leaf in leaves:
        if leaf[: len(path)] == path:
            capacity[leaf[len(path)]] += leaf[-1] * recipe.max_epochs
    weight = {name: weights.get(name, 1) for name in capacity}
    uncapped = sorted(
        capacity, key=lambda name: (Fraction(capacity[name], weight[name]), name)
    )
    allocations = {}
    while (
        uncapped
        and capacity[name := uncapped[0]] * sum(map(weight.get, uncapped))
        <= budget * weight[name]
    ):
        allocations[uncapped.pop(0)], budget = capacity[name], budget - capacity[name]
    for n, name in enumerate(uncapped):
        preceding_weight, cumulative_weight, total_weight = (
            sum(map(weight.get, names))
            for names in (uncapped[:n], uncapped[: n + 1], uncapped)
        )
        allocations[name] = (
            budget * cumulative_weight // total_weight
            - budget * preceding_weight // total_weight
        )
    subtree_budgets = (
        reference_budgets(leaves, recipe, allocation, (*path, name))
        for name, allocation in allocations.items()
    )
    return {
        leaf: allocation
        for subtree in subtree_budgets
        for leaf, allocation in subtree.items()
    }


def reference_mixture(spark, docs, recipe):
    """Sample each source in seeded hash order, epoch by epoch, until its token budget is met."""
    doc_hash = F.xxhash64("doc_id", "text")
    sort_keys_col = F.array(
        *(
            F.xxhash64(F.lit(recipe.seed), F.lit(epoch), doc_hash)
            for epoch in range(recipe.max_epochs)
        )
    )
    leaves = defaultdict(list)
    for doc_id, text, lang, source, sort_keys in docs.select(
        "doc_id", "text", "lang", "source", sort_keys_col
    ).collect():
        if n_tokens := len(re.findall(WORD_PATTERN, text or "")):
            domain = recipe.source_domains.get(source, recipe.default_domain)
            leaves[domain, lang or "", source or ""].append(
                (doc_id, n_tokens, sort_keys)
            )
    sizes = [
        (*leaf, sum(n_tokens for _, n_tokens, _ in rows))
        for leaf, rows in leaves.items()
    ]
    total_budget = recipe.total_tokens or round(
        recipe.corpus_share * sum(size[-1] for size in sizes)
    )
    for leaf, budget in reference_budgets(sizes, recipe, total_budget).items():
        last_key = None
        for epoch in range(recipe.max_epochs):
            for doc_id, n_tokens, sort_keys in sorted(
                leaves[leaf], key=lambda row: row[2][epoch]
            ):
                if budget > 0 or sort_keys[epoch] == last_key:
                    budget = budget - n_tokens
                    last_key = sort_keys[epoch]
                    yield doc_id, leaf[0], n_tokens, epoch


@pytest.mark.parametrize(
    "settings, expected",
    [
        pytest.param({"total_tokens": 80}, [10, 10, 20, 40], id="enough everywhere"),
        pytest.param(
            {"total_tokens": 200}, [40, 10, 50, 100], id="a sibling makes up a shortage"
        ),
        pytest.param(
            {"total_tokens": 1000},
            [415, 10, 425, 150],
            id="another domain makes up a dry one",
        ),
        pytest.param(
            {"total_tokens": 1400}, [740, 10, 500, 150], id="a dry language too"
        ),
        pytest.param(
            {"total_tokens": 1000, "max_epochs": 3},
            [245, 30, 275, 450],
            id="epochs add supply",
        ),
        pytest.param(
            {"corpus_share": 9.0, "max_epochs": 2},
            [2000, 20, 1000, 300],
            id="more than there is",
        ),
        pytest.param(
            {"total_tokens": 100, "domain_weights": {"books": 0.25}},
            [30, 10, 40, 20],
            id="weights",
        ),
        pytest.param(
            {"total_tokens": 80, "lang_weights": {"en": 9, ("web", "en"): 3}},
            [20, 10, 10, 40],
            id="paths",
        ),
        pytest.param(
            {"total_tokens": 81, "source_weights": {"d": 0}},
            [31, 10, 40, None],
            id="left out, and rounding",
        ),
    ],
)
def test_budgets_match_hand_computed_values(spark, settings, expected):
    actual = compute_budgets(spark, TREE, MixtureConfig(**settings))
    assert [actual.get(leaf[:3]) for leaf in TREE] == expected


def test_trillion_token_budgets_sum_exactly_to_total(spark):
    leaves = [("web", "en", f"s{n}", 10**13 + n) for n in range(7)]
    recipe = MixtureConfig(source_weights={"s1": 1000}, total_tokens=3 * 10**13 + 1)
    assert sum(compute_budgets(spark, leaves, recipe).values()) == recipe.total_tokens


def test_source_mixture_matches_reference(spark, any_corpus):
    actual = (
        source_mixture(spark, any_corpus)
        .select("doc_id", "domain", "n_tokens", "epoch")
        .collect()
    )
    docs = spark.read.parquet(f"{any_corpus}/documents.parquet")
    assert Counter(actual) == Counter(reference_mixture(spark, docs, MIXTURE_CONFIG))


def test_downsamples_large_source_and_upsamples_small_source(spark, tiny_tasks):
    docs = make_df(
        spark,
        "documents",
        [(n, "a b c", "en", "scarce" if n < 10 else "crowded") for n in range(200)],
    )
    recipe = MixtureConfig(total_tokens=150, max_epochs=3, seed=7)
    actual = (
        mix(docs.repartition(3), recipe)
        .select("doc_id", "domain", "n_tokens", "epoch")
        .collect()
    )
    assert Counter(actual) == Counter(reference_mixture(spark, docs, recipe))
    assert Counter((row.doc_id < 10, row.epoch) for row in actual) == {
        (0, 0): 25,
        (1, 0): 10,
        (1, 1): 10,
        (1, 2): 5,
    }


def test_resample_uses_existing_domain_and_token_count_columns(spark):
    columns = (
        "id AS doc_id",
        "'a' AS text",
        "'en' AS lang",
        "'s' AS source",
        "if(id < 30, 'code', NULL) AS domain",
    )
    docs = spark.range(60).selectExpr(*columns, "10 AS n_tokens")
    sampled_df = resample(
        docs,
        MixtureConfig(domain_weights={"code": 3}, total_tokens=200),
        "n_tokens",
        "domain",
    )
    assert sampled_df.columns == docs.columns
    assert Counter(row.domain for row in sampled_df.collect()) == {"code": 15, None: 5}


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})
