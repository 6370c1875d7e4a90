"""Check that language identification marginalizes over all segmentations and fits only on training rows."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from journeykit.llm.language import fit_language_model, identify_languages
from journeykit.llm.lattice import (
    ChunkedLattice,
    Lattice,
    Pieces,
    add_expected_counts,
    compute_word_likelihoods,
)
from journeykit.llm.queries import language_predictions
from tests.compare import assert_rows
from tests.llm.corpus import make_df, make_edge_case_tables, read_rows, write_corpus

PIECES = Pieces([b" a", b"ab", b"aba", b"bb", b"abab", "é".encode()])
NUMBERS = {piece: piece_id for piece_id, piece in enumerate(PIECES.spellings)}


def segmentations(word: bytes):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in NUMBERS:
            yield from (
                [NUMBERS[word[:end]], *rest] for rest in segmentations(word[end:])
            )


def likelihoods(text: str, log_probs):
    return sum(
        np.exp(log_probs[piece_ids].sum(axis=0, dtype=float))
        for piece_ids in segmentations(text.encode())
    )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@given(st.lists(st.text("ab é", max_size=7), min_size=1, max_size=4))
@settings(deadline=None)
def test_lattice_matches_brute_force_segmentation(words):
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T)
    lattice = Lattice(pa.array(words), PIECES)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(
        np.log([likelihoods(word, log_probs) for word in words])
    )

    expected_counts = np.zeros(len(PIECES))
    for word in words:
        for piece_ids in segmentations(word.encode()):
            np.add.at(
                expected_counts,
                piece_ids,
                np.exp(log_probs[piece_ids, 0].sum()) / likelihoods(word, log_probs)[0],
            )
    counts = np.bincount(
        lattice.piece,
        lattice.edge_probabilities(log_probs[lattice.piece, 0]),
        len(PIECES),
    )
    assert counts == pytest.approx(expected_counts)


def reference_forward(word: bytes, log_probs):
    log_alpha = [np.zeros(log_probs.shape[1])]
    for end in range(1, len(word) + 1):
        starts = [
            start for start in range(max(end - 9, 0), end) if word[start:end] in NUMBERS
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[start] + log_probs[NUMBERS[word[start:end]]]
                    for start in starts
                ]
            )
        )
    return log_alpha[-1]


@given(st.text("abé", min_size=1, max_size=40), st.integers(1, 9))
@settings(deadline=None)
def test_chunked_lattice_matches_full_lattice_for_any_chunk_size(word, chunk_bytes):
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T)
    full = Lattice(pa.array([word]), PIECES)
    chunked = ChunkedLattice(word.encode(), PIECES, chunk_bytes)
    assert chunked.log_likelihoods(log_probs) == pytest.approx(
        full.log_likelihoods(log_probs)[0]
    )
    counts = np.bincount(
        full.piece, full.edge_probabilities(log_probs[full.piece, 0]), len(PIECES)
    )
    assert chunked.expected_uses(log_probs[:, 0]) == pytest.approx(counts)


def test_long_words_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    log_probs = np.log(rng.dirichlet(np.ones(len(PIECES)), 2).T).copy()
    words = [
        "ab" * 500,
        "a",
        "b" * 3000 + "éé" + "ab" * 700,
        "",
        "".join(rng.choice(list("abé"), 2000)),
    ]
    expected = np.array([reference_forward(word.encode(), log_probs) for word in words])
    assert compute_word_likelihoods(
        pa.array(words), PIECES, log_probs
    ) == pytest.approx(expected, rel=1e-12)

    counts = np.zeros_like(log_probs)
    lattice = Lattice(pa.array(words), PIECES)
    add_expected_counts(
        counts, pa.array(words), np.ones(5, int), np.full(5, 3), PIECES, log_probs
    )
    unweighted_counts = np.bincount(
        lattice.piece,
        lattice.edge_probabilities(log_probs[lattice.piece, 1]),
        len(PIECES),
    )
    assert counts == pytest.approx(np.outer(unweighted_counts, [0, 3]))


def test_score_is_posterior_over_all_segmentations_of_full_text(spark):
    train_df = make_df(
        spark,
        "documents",
        [(1, "abab aba ab bb", "one"), (2, "ab", "one"), (3, "bb bé ab bbb", "two")],
    )
    one_iter_model, two_iter_model = (
        fit_language_model(train_df, PIECES, iterations) for iterations in (1, 2)
    )
    train_text = " abab aba ab bb ab"
    assert (
        likelihoods(train_text, two_iter_model.log_probs)[0]
        > likelihoods(train_text, one_iter_model.log_probs)[0]
    )

    joint = likelihoods(" ab bb", two_iter_model.log_probs) * [2, 1]
    predictions = identify_languages(
        make_df(spark, "documents", [(9, "AB,\n12 bb!")]), two_iter_model
    )
    assert_rows(
        predictions,
        [
            (
                9,
                two_iter_model.languages[joint.argmax()],
                float(joint.max() / joint.sum()),
            )
        ],
    )


def test_predictions_cover_all_rows_and_meet_held_out_accuracy(
    spark, any_corpus, plain_corpus
):
    predictions = language_predictions(spark, any_corpus)
    assert (
        predictions.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    rows = predictions.collect()
    docs = read_rows(any_corpus, "documents")
    assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in docs]
    languages = {doc["lang"] for doc in docs}
    for row, doc in zip(rows, docs):
        assert row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        assert row.lang_pred in (
            languages if any(map(str.isalpha, doc["text"] or "")) else ["und"]
        )
    if any_corpus == plain_corpus:
        assert (
            np.mean(
                [
                    row.lang_pred == doc["lang"]
                    for row, doc in zip(rows, docs)
                    if row.held_out
                ]
            )
            >= 0.98
        )


def test_held_out_labels_do_not_affect_predictions(spark, odd_corpus, tmp_path):
    documents = [
        (*row[:2], "xx") if is_held_out(row[0]) else row
        for row in make_edge_case_tables()["documents"]
    ]
    predictions = language_predictions(
        spark, write_corpus(tmp_path, documents=documents)
    )
    assert_rows(predictions, language_predictions(spark, odd_corpus).collect())


def test_predicts_undetermined_without_usable_training_rows(spark):
    docs = make_df(spark, "documents", [(1, "ab", None), (2, "12", "one")])
    assert_rows(
        identify_languages(docs, fit_language_model(docs, PIECES)),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )


def test_megabyte_text_without_spaces_is_not_truncated(spark):
    model = fit_language_model(
        make_df(spark, "documents", [(1, "abab", "one"), (2, "éé", "two")]),
        PIECES,
        iterations=1,
    )
    predictions = identify_languages(
        make_df(spark, "documents", [(1, "ab" * 50_000 + "é" * 500_000)]), model
    )
    assert_rows(predictions, [(1, "two", 1.0)])
