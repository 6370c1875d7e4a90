"""Check the join-based filter audit against brute-force evaluation of every filter order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from journeykit.errors import MissingInputError
from journeykit.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    read_failing_ids,
    materialize_failing_ids,
    write_failing_ids,
)
from journeykit.llm.production import audited_filters
from journeykit.llm.queries import filter_interactions
from journeykit.llm.queries_sql import FILTER_INTERACTIONS
from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_sql, make_df


def brute_force_audit(docs, predicates, labelled_ids):
    """Compute the expected audit rows for ``(id, text, _, part)`` documents and one set of labelled ids."""
    rows, total_removed = [], Counter()
    for part in {doc[3] for doc in docs}:
        part_docs = [doc for doc in docs if doc[3] == part]
        for order in permutations(predicates):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                failing, removed = list(filter(predicates[name], part_docs)), list(
                    filter(predicates[name], remaining)
                )
                remaining = [doc for doc in remaining if doc not in removed]
                n_exclusive = sum(
                    sum(predicate(doc) for predicate in predicates.values()) == 1
                    for doc in failing
                )
                n_labelled_removed = sum(doc[0] in labelled_ids for doc in removed)
                metrics = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    n_exclusive,
                    n_labelled_removed,
                )
                rows.append((part, ">".join(order), step, *metrics, name))
                total_removed[part, name] += len(removed)
    return [(*row, total_removed[row[0], name], name) for *row, name in rows]


def test_filter_interactions_match_sql(spark, any_corpus):
    assert_matches_sql(
        filter_interactions(spark, any_corpus), any_corpus, FILTER_INTERACTIONS
    )


def test_audit_matches_brute_force_with_many_duplicates(spark, tiny_tasks):
    rng = random.Random(0)
    texts = [
        "ab" if n % 3 == 0 else "".join(rng.choices("abcdef", k=rng.randrange(6)))
        for n in range(150)
    ]
    docs = [(n, text, "en", rng.choice("xxyz")) for n, text in enumerate(texts)]
    text = F.col("text")
    filters = {
        "a": text.contains("a"),
        "b": text.contains("b"),
        "short": F.length(text) < 2,
        "copy": DuplicateFilter(text),
    }
    predicates = {
        "a": lambda doc: "a" in doc[1],
        "b": lambda doc: "b" in doc[1],
        "short": lambda doc: len(doc[1]) < 2,
        "copy": lambda doc: texts.index(doc[1]) < doc[0],
    }
    labelled_ids = [*range(0, 200, 4), 8, 8, None]
    label_sets = {"Wanted lost": make_df(spark, "labels", zip(labelled_ids))}
    audit_df = audit_filter_orders(
        materialize_failing_ids(make_df(spark, "documents", docs), filters), label_sets
    )
    assert "Wanted lost" in audit_df.columns
    assert_rows(audit_df, brute_force_audit(docs, predicates, labelled_ids))


def test_audited_filters_at_boundary_values(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{n % n_distinct}" for n in range(n_words))

    expected_failures = {
        make_text(200, 200): "",
        make_text(199, 199): "A",
        make_text(100, 200): "",
        make_text(100, 201): "B",
        "X" + "😀" * 49: "A",
        "X" + "😀" * 48: "AC",
        "É a | b": "AD",
        None: "A",
        "": "AE",
    }
    ids = materialize_failing_ids(
        make_df(spark, "documents", enumerate(expected_failures)), audited_filters()
    )
    actual = {
        (row.doc_id, name)
        for name, table in ids.failing.items()
        for row in table.collect()
    }
    assert actual == {
        (n, name)
        for n, names in enumerate(expected_failures.values())
        for name in names
    }


def test_id_tables_return_retained_and_removed_rows_for_filter_prefix(spark):
    docs = make_df(
        spark,
        "documents",
        [(1, "a"), (1, "a"), (None, "a"), (2, "a"), (3, "bb"), (4, "bb"), (5,), (6,)],
    )
    ids = materialize_failing_ids(
        docs, {"long": F.length("text") > 1, "copy": DuplicateFilter(F.col("text"))}
    )
    assert_rows(ids.removals([], "copy").select("doc_id"), [(2,), (4,)])
    assert_rows(ids.removals(["long"], "copy").select("doc_id"), [(2,)])
    assert_rows(
        ids.survivors(["long", "copy"]).select("doc_id"),
        [(1,), (1,), (None,), (5,), (6,)],
    )
    assert_rows(
        audit_filter_orders(ids, orders=[["copy"]]),
        [("", "copy", 1, 6, 2, 0, 1, 3, "copy")],
    )
    with pytest.raises(ValueError, match="twice"):
        audit_filter_orders(ids, orders=[["copy", "copy"]])


@pytest.mark.parametrize("texts", [["a", "a", "bb", "bb", None], []])
def test_saved_id_tables_can_be_audited_with_filter_subset(spark, tmp_path, texts):
    docs = make_df(spark, "documents", enumerate(texts))
    ids_path = str(tmp_path / "ids")
    filter_subset = {
        "too/long": F.length("text") > 1,
        "_copy": DuplicateFilter(F.col("text")),
    }
    with pytest.raises(MissingInputError):
        read_failing_ids(spark, ids_path)
    ids = materialize_failing_ids(
        docs, {"dropped": F.col("text") == "a", **filter_subset}
    )
    write_failing_ids(ids, ids_path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_failing_ids(ids, ids_path)
    with pytest.raises(ValueError, match="dropped"):
        read_failing_ids(spark, ids_path, ["unknown"])

    assert list(read_failing_ids(spark, ids_path).failing) == list(ids.failing)
    expected = audit_filter_orders(
        materialize_failing_ids(docs, filter_subset)
    ).collect()
    assert_rows(
        audit_filter_orders(read_failing_ids(spark, ids_path, list(filter_subset))),
        expected,
    )


@pytest.mark.parametrize("n_filters", [0, 11])
def test_rejects_invalid_filter_count(spark, n_filters):
    with pytest.raises(ValueError, match="1 to 10"):
        materialize_failing_ids(
            make_df(spark, "documents", []),
            {str(n): F.lit(True) for n in range(n_filters)},
        )
