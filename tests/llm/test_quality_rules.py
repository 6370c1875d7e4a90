"""Tests for quality rule metrics and host-level document filtering."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from journeykit.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_rules,
    fit_beta_prior,
    filter_by_rules,
    extract_host,
)
from journeykit.llm.queries import rule_verdicts
from journeykit.llm.queries_sql import RULE_VERDICTS
from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_sql, make_df, prose, read_rows


def plainly_measured(doc):
    content = (doc["text"] or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(content.count, b"#*$%&|<>")),
        len(lines) - len({*lines}),
    )
    return (
        doc["doc_id"],
        *counts,
        n_repeat,
        len(words) < 50 or 2 * n_repeat > len(words),
    )


def test_rule_verdicts_match_sql_and_python_reference(spark, any_corpus):
    verdicts = rule_verdicts(spark, any_corpus)
    assert_matches_sql(verdicts, any_corpus, RULE_VERDICTS)
    metrics = verdicts.select("doc_id", *METRIC_COLUMNS, "base_failed")
    assert_rows(metrics, map(plainly_measured, read_rows(any_corpus, "documents")))


@pytest.mark.parametrize("pages_per_host, n_spam_pages", [(1, 0), (1, 300), (2, 0)])
def test_host_without_failures_is_kept_in_low_quality_corpus(
    spark, pages_per_host, n_spam_pages
):
    is_short = np.random.default_rng(0).random((1000, pages_per_host)) < 0.6
    pages = [(str(host), short) for host, row in enumerate(is_short) for short in row]
    pages += [("spam", n % 4 > 0) for n in range(n_spam_pages)]
    docs = make_df(
        spark,
        "documents",
        [(0, "short" if short else prose(0, 60), "en", host) for host, short in pages],
    )
    kept_counts = Counter(row.source for row in filter_by_rules(docs).collect())
    assert kept_counts == Counter(
        host for host, short in pages if not short and host != "spam"
    )


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y A b c": (11, 11, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "😀 é <b>|\n \n \nx\nx\r\nx\nx": (6, 11, 3, 2, 4),
        "go on " * 100_000: (200_000, 400_000, 0, 0, 200_000),
    }
    metrics = apply_rules(make_df(spark, "documents", enumerate(expected)))
    assert_rows(
        metrics.select("doc_id", *METRIC_COLUMNS),
        [(n, *values) for n, values in enumerate(expected.values())],
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(["again"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    docs = make_df(
        spark,
        "documents",
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)]
        ),
    )
    assert_rows(filter_by_rules(docs).select("doc_id"), [(1,), (2,)])


def test_host_filter_drops_large_low_quality_host_but_not_small_one(spark, tiny_tasks):
    host_stats = {f"fine{n}": (40, 2 + n % 3) for n in range(12)} | {
        "large": (300, 225),
        "small": (4, 3),
        None: (10, 9),
    }
    docs = [
        (
            n,
            "too short" if n < n_failed else prose(n, 60),
            "en",
            host and f"https://WWW.{host}.example/{n}",
        )
        for host, (n_docs, n_failed) in host_stats.items()
        for n in range(n_docs)
    ]
    verdicts = apply_rules(make_df(spark, "documents", docs), extract_host("source"))
    expected = {
        host and f"{host}.example": n_docs - n_failed
        for host, (n_docs, n_failed) in host_stats.items()
    }
    del expected["large.example"]
    assert_rows(
        verdicts.filter("kept").groupBy(extract_host("source")).count(),
        expected.items(),
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 60, 20_000)
    hosts = pa.table(
        {
            "n_docs": n_docs,
            "n_failed": rng.binomial(n_docs, rng.beta(2, 8, len(n_docs))),
        }
    )
    assert fit_beta_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (2, 8), rel=0.1
    )
