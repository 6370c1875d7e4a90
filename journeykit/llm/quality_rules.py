"""Rule-based quality filtering at the document and host level.

Metrics are computed for each text, and rule failures are aggregated by host. Each host's failure rate is
shrunk towards the mean across hosts using a fitted beta prior, so two bad pages do not get a small host
rejected, while two thousand do for a large one. The host results are then joined back to the documents.

Only built-in Spark functions run on the executors, and text metrics are computed without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.functions.columns import ColumnOrName, as_column
from journeykit.llm.columns import (
    WORD_PATTERN,
    carried,
    evaluate_once,
    text_or_empty,
    words,
)
from journeykit.operators.skew import skew_aware_join
from journeykit.sources.scratch import materialize

# Characters that indicate leftover markup or spam.
SYMBOL_PATTERN = "[#*$%&|<>]"

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "host_failure_rate", "host_rejected")

# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the document and host rules.

    A document that is too short or too repetitive fails the base rules and is rejected. Too many
    symbols or duplicate lines do not reject it, but count towards its host's failure rate like a base failure.
    A host is rejected if its observed failure rate exceeds the threshold and its posterior mean also does by
    ``host_margin`` posterior standard deviations. The prior can therefore prevent a rejection, but never cause one.
    """

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbol_pct: int = 10
    max_dup_line_pct: int = 50
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^www\.", ""
    )


def apply_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: RuleThresholds = RuleThresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``METRIC_COLUMNS`` and ``VERDICT_COLUMNS`` to the input columns, or to just the ``keep`` columns.

    A document is ``kept`` unless it fails the base rules or its host is rejected. A null text has no
    words, so it fails. A document with a null host skips the host check and has a null ``host_failure_rate``.
    Long texts are not truncated, and a metric exactly at its threshold passes. Duplicate rows are each counted
    and returned. Empty input returns an empty DataFrame. Input columns with the same names as the new ones
    are replaced.
    """
    passthrough = carried(
        docs.select(*keep) if keep else docs, [*METRIC_COLUMNS, *VERDICT_COLUMNS]
    )
    doc_metrics = materialize(
        docs.select(
            passthrough,
            as_column(host).alias("host"),
            F.inline(F.array(compute_text_metrics(text_or_empty()))),
        )
    )
    base_failed = (F.col("n_words") < rules.min_words) | _exceeds_pct(
        "n_repeat_words", rules.max_repeat_word_pct, "n_words"
    )
    failed = (
        base_failed
        | _exceeds_pct("n_symbols", rules.max_symbol_pct, "word_chars")
        | _exceeds_pct("n_dup_lines", rules.max_dup_line_pct, "n_lines")
    )
    host_rates = estimate_host_failure_rates(
        doc_metrics.select("host", failed.alias("failed"))
    )
    rate_lower_bound = F.col("host_failure_rate") - rules.host_margin * F.col(
        "deviation"
    )
    host_rejected = F.coalesce(
        F.least(rate_lower_bound, "own_rate") > rules.max_host_failure_rate,
        F.lit(False),
    )
    return skew_aware_join(doc_metrics, host_rates, ["host"], "left").select(
        "carried.*",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~host_rejected).alias("kept"),
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def filter_by_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as ``kept``, preserving the input schema."""
    nested_docs = docs.select(
        carried(docs).alias("document"), "text", as_column(host).alias("host")
    )
    return (
        apply_rules(nested_docs, "host", rules, keep=["document"])
        .filter("kept")
        .select("document.*")
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Estimate each host's failure rate from ``(host, failed)`` rows.

    Returns the observed rate (``own_rate``), the posterior mean (``host_failure_rate``) and the
    posterior standard deviation (``deviation``).
    """
    host_counts = materialize(
        outcomes.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(host_counts)
    posterior_strength = F.col("n_docs") + alpha + beta
    posterior_mean = (F.col("n_failed") + alpha) / posterior_strength
    stddev = F.sqrt(posterior_mean * (1 - posterior_mean) / (posterior_strength + 1))
    observed_rate = (F.col("n_failed") / F.col("n_docs")).alias("own_rate")
    return host_counts.select(
        "host",
        observed_rate,
        posterior_mean.alias("host_failure_rate"),
        stddev.alias("deviation"),
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally so that a very large one does not dominate the prior. The variance of the true
    rates is estimated from how often two documents from the same host both fail. Single-document hosts have no
    such pair and contribute only to the mean. If no host has a pair, the variance is unknown and the weakest
    prior is used.
    """
    n_docs = F.col("n_docs").cast("double")
    n_failed = F.col("n_failed").cast("double")
    mean, multi_doc_mean, pair_failure_rate = host_counts.agg(
        F.avg(n_failed / n_docs),
        F.avg(F.when(n_docs > 1, n_failed / n_docs)),
        F.avg(F.try_divide(n_failed * (n_failed - 1), n_docs * (n_docs - 1))),
    ).first()
    mean, strength = mean or 0.0, _WEAKEST_PRIOR
    if pair_failure_rate is not None:
        variance = pair_failure_rate - 2 * mean * multi_doc_mean + mean**2
        strength = (
            mean * (1 - mean) / variance - 1 if variance > 0 else _STRONGEST_PRIOR
        )
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the text's ``METRIC_COLUMNS`` and ``n_lines``. Blank lines are ignored.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that duplicate an earlier one,
    and ``n_repeat_words`` the words covered by any word trigram that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(parsed: Column) -> Column:
        metrics = {
            "n_words": F.size(parsed.words),
            "word_chars": F.length(F.array_join(parsed.words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(parsed.lines),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": evaluate_once(
                _window_hashes(parsed.words), _count_words_in_repeats
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return evaluate_once(
        F.struct(words(text).alias("words"), lines.alias("lines")), build_metrics
    )


def _exceeds_pct(count_col: str, pct: int, total_col: str) -> Column:
    return 100 * F.col(count_col) > pct * F.col(total_col)


def _window_hashes(text_words: Column) -> Column:
    """Return a 64-bit hash of each word trigram."""
    first_words = F.slice(text_words, 1, F.greatest(F.size(text_words) - 2, F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(word, text_words[i + 1], text_words[i + 2]),
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) for n words, however repetitive the text is.
    """

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram.hash == F.get(trigrams, i - 1).hash) | (
                trigram.hash == F.get(trigrams, i + 1).hash
            )

        return F.filter(trigrams, is_duplicate).start

    def count_covered_words(starts: Column) -> Column:
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
            )
        )

    trigrams = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_duplicates,
        evaluate_once(
            evaluate_once(trigrams, find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
