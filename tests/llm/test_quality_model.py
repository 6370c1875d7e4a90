"""Check that the line-level CRF computes exact marginals, converges to its optimum and separates spam from prose."""

import string
import tracemalloc
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from journeykit.llm import production
from journeykit.llm.chain_crf import ChainCrf, fit_chain_crf
from journeykit.llm.line_features import FEATURES, extract_line_features
from journeykit.llm.quality_model import (
    _score_texts,
    fit_quality_model,
    label_lines,
    score_documents,
)
from journeykit.llm.queries import quality_scores
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_tables,
    prose,
    read_rows,
    spam,
    write_corpus,
)

STARTS = np.array([1, 0, 0, 0, 0, 1, 1, 0, 0], bool)
LABELLINGS = np.array(list(product([0.0, 1.0], repeat=len(STARTS))))


def probabilities_of_all_labellings(
    model, features, starts=STARTS, labellings=LABELLINGS
):
    centred = features - model.centre
    unary_scores = np.full(len(starts), model.bias)
    for i in range(len(starts)):
        unary_scores[i] += centred[i] @ model.weights[:, 1]
        if not starts[i]:
            unary_scores[i] += centred[i - 1] @ model.weights[:, 0]
            unary_scores[i - 1] += centred[i] @ model.weights[:, 2]
    agreements = (labellings[:, 1:] == labellings[:, :-1])[:, ~starts[1:]].sum(axis=1)
    potentials = np.exp(labellings @ unary_scores + model.coupling * agreements)
    return potentials / potentials.sum()


def reference_features(text):
    """Return the non-blank lines of a text and their features, computed by naive counting."""
    lines = [line.strip() for line in text.encode().split(b"\n") if line.strip()]
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,;:'\"()-",
        "!?",
        "|/\\_=~",
        "#*$%&<>^@+{}[]`",
    ]
    all_words, rows = text.encode().split(), []
    trigrams = list(zip(all_words, all_words[1:], all_words[2:]))
    trigram_counts = Counter(trigrams)
    for i, line in enumerate(lines):
        words = line.split()
        line_trigrams, trigrams = trigrams[: len(words)], trigrams[len(words) :]
        word_stats = [
            sum(len(word) <= 3 for word in words),
            sum(map(bytes.__eq__, words, words[1:])),
            sum(words.count(word) > 1 for word in words),
            sum(trigram_counts[trigram] > 1 for trigram in line_trigrams),
        ]
        row = [
            sum(map(line.count, chars.encode())) / (len(line) + 20)
            for chars in char_classes
        ]
        row += [
            np.log(len(words)),
            np.log((len(line) + 20) / (len(words) + 4)),
            *np.divide(word_stats, len(words) + 4),
        ]
        rows.append(
            [
                *row,
                lines.count(line) > 1,
                line[-1] in b'.?"',
                i == 0,
                i == len(lines) - 1,
            ]
        )
    return lines, np.reshape(rows, (-1, len(FEATURES)))


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force(coupling):
    rng = np.random.default_rng(0)
    model = ChainCrf(rng.normal(size=2), rng.normal(size=(2, 3)), 0.3, coupling)
    features = rng.normal(size=(9, 2))
    expected = probabilities_of_all_labellings(model, features) @ LABELLINGS
    assert model.marginals(features, STARTS) == pytest.approx(expected)


def test_fit_converges_to_local_minimum():
    rng = np.random.default_rng(1)
    observed = 0b111001100
    penalty = 0.05
    features = rng.normal(size=(9, 2))
    features /= features.std(axis=0)

    def loss(model):
        squared_norm = (model.weights**2).sum() + model.bias**2 + model.coupling**2
        return (
            -np.log(probabilities_of_all_labellings(model, features)[observed]) / 9
            + penalty * squared_norm / 2
        )

    fitted = fit_chain_crf(features, STARTS, LABELLINGS[observed], penalty)
    for delta in rng.normal(scale=0.01, size=(50, 8)):
        weights = fitted.weights + delta[2:].reshape(2, 3)
        assert loss(
            ChainCrf(
                fitted.centre,
                weights,
                fitted.bias + delta[0],
                fitted.coupling + delta[1],
            )
        ) > loss(fitted)


def test_long_chain_with_large_unary_scores_does_not_overflow():
    model = ChainCrf(np.zeros(1), np.array([[0.0, 1000.0, 0.0]]), 0.0, 5.0)
    signs = np.repeat([1.0, -1.0, 1.0], 30_000)
    assert model.marginals(signs[:, None], np.arange(len(signs)) == 0) == pytest.approx(
        (signs + 1) / 2
    )


def test_line_features_do_not_cross_document_boundaries():
    lines = extract_line_features(pa.array(["a b c\n\n a b c\r\nGO GO!", "", "a b c"]))
    assert list(zip(lines.text, lines.number, lines.length)) == [
        (0, 0, 5),
        (0, 2, 5),
        (0, 3, 6),
        (2, 0, 5),
    ]
    features = dict(zip(FEATURES, lines.features.T))
    assert features["duplicate_line"].tolist() == [1, 1, 0, 0]
    assert features["phrases_seen_in_text"] == pytest.approx([1 / 7, 1 / 7, 0, 0])
    assert features["capitals"] == pytest.approx([0, 0, 4 / 26, 0])


def test_scores_cover_all_rows_and_meet_held_out_recall(spark, any_corpus):
    scores = quality_scores(spark, any_corpus)
    assert (
        scores.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = scores.collect()
    docs = read_rows(any_corpus, "documents")
    assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in docs]
    for row, doc in zip(rows, docs):
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.3,
        )
        assert 0 <= row.score <= bool((doc["text"] or "").strip())
    labels = {
        label["doc_id"]: label["quality"] for label in read_rows(any_corpus, "labels")
    }
    for quality in (0, 1):
        correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert sum(correct) >= 0.95 * len(correct)


def test_scores_ignore_language_source_and_held_out_labels(spark, odd_corpus, tmp_path):
    tables = make_edge_case_tables()
    tables["labels"] = [
        (id_, int(not quality) if is_held_out(id_) else quality)
        for id_, quality, _ in tables["labels"]
    ]
    tables["documents"] = [
        (*row[:2], "xx", "elsewhere") for row in reversed(tables["documents"])
    ]
    assert_rows(
        quality_scores(spark, write_corpus(tmp_path, **tables)),
        quality_scores(spark, odd_corpus).collect(),
    )


def test_spam_lines_lower_score_in_proportion_to_length(spark):
    docs = make_df(
        spark, "documents", [(n, (prose if n % 2 else spam)(n, 60)) for n in range(80)]
    )
    model = fit_quality_model(
        docs,
        make_df(spark, "labels", [(n, n % 2) for n in range(80)]),
        max_docs=70,
        max_lines=300,
    )
    mixed_df = make_df(spark, "documents", [(0, f"{prose(100, 96)}\n{spam(101, 96)}")])
    lines = label_lines(mixed_df, model).orderBy("line").collect()
    assert [line.good for line in lines] == [True] * 8 + [False] * 8
    expected = sum(line.p_good * line.n_bytes for line in lines) / sum(
        line.n_bytes for line in lines
    )
    assert score_documents(mixed_df, model).first().score == pytest.approx(expected)


def test_model_fit_without_labels_gives_neutral_score(spark):
    docs = make_df(spark, "documents", [(1, "Some words."), (2, None)])
    model = fit_quality_model(docs, make_df(spark, "labels", []))
    assert_rows(score_documents(docs, model).select("score"), [(0.5,), (0.0,)])


@given(
    st.lists(st.text("aaab  \n\r.É1!", max_size=60), max_size=4),
    st.sampled_from([1, 5, 16, 1000]),
)
@settings(deadline=None)
def test_features_match_reference_for_any_window_size(texts, window):
    expected = np.concatenate([reference_features(text)[1] for text in ["", *texts]])
    assert extract_line_features(
        pa.array(texts, pa.string()), window
    ).features == pytest.approx(expected, abs=1e-6)


def test_score_is_expected_fraction_of_good_bytes(spark):
    rng = np.random.default_rng(2)
    n_features = len(FEATURES)
    model = ChainCrf(
        rng.normal(size=n_features),
        rng.normal(scale=0.3, size=(n_features, 3)),
        0.2,
        0.8,
    )
    texts = [
        f"{prose(1, 30)}\n\n{spam(2, 20)}\n{prose(1, 24)}",
        "one line",
        f"{spam(3, 5)}\r\n Grüße 12 12",
    ]

    def reference_score(text):
        lines, features = reference_features(text)
        labellings = np.array(list(product([0.0, 1.0], repeat=len(lines))))
        probs = probabilities_of_all_labellings(
            model, features, np.arange(len(lines)) == 0, labellings
        )
        return np.average(probs @ labellings, weights=list(map(len, lines)))

    scored = (
        score_documents(make_df(spark, "documents", enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-6
    )


def test_injected_spam_line_is_flagged_without_flagging_adjacent_lines(
    spark, plain_corpus
):
    docs, labels = (
        spark.read.parquet(f"{plain_corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = [
        row
        for row in docs.join(labels, "doc_id").orderBy("doc_id").collect()
        if is_held_out(row.doc_id)
    ]
    clean_docs = [
        row.text.split("\n")
        for row in held_out
        if row.quality and row.text.count("\n") >= 3
    ]
    spam_lines = [
        max(row.text.split("\n"), key=len) for row in held_out if not row.quality
    ]
    corrupted_texts = [
        "\n".join([*lines[:2], line, *lines[2:]])
        for lines, line in product(clean_docs, spam_lines)
    ]
    model = production.train_quality_model(docs, labels)
    predictions = label_lines(
        make_df(spark, "documents", enumerate(corrupted_texts)), model
    ).toPandas()
    assert (
        predictions.good[predictions.line == 2].mean() <= 0.1
        and predictions.good[predictions.line.isin([1, 3])].mean() >= 0.9
    )


@pytest.mark.parametrize("line_words", [12, 10**6])
def test_peak_memory_is_bounded_for_long_text(line_words):
    texts = pa.array([prose(0, 100_000, line_words) * 12])
    model = ChainCrf(np.zeros(len(FEATURES)), np.zeros((len(FEATURES), 3)), 0.0, 1.0)
    tracemalloc.start()
    try:
        assert _score_texts(texts, model).tolist() == [0.5]
        assert tracemalloc.get_traced_memory()[1] < 6 * texts.nbytes
    finally:
        tracemalloc.stop()
