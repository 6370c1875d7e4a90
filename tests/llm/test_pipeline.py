"""Test the corpus pipeline end to end and each stage in isolation."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from journeykit.runtime import run_together
from tests.compare import table_rows
from tests.llm.corpus import read_rows

STAGES = dict(corpus_pipeline.STAGES)

# Document ids in odd_corpus: null, empty and blank texts, a very long text, and a row that appears three times.
WITHOUT_WORDS = {50, 51, 52, 53}
VERY_LONG = 54
REPEATED = 3


@pytest.fixture(scope="module")
def alone(spark, odd_corpus, empty_corpus):
    """Return each stage's standalone output for the raw edge-case and empty corpora, computed concurrently."""

    def run_stage(stage, corpus_dir):
        return stage(
            spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
        ).toArrow()

    corpus_dirs = {"odd": odd_corpus, "empty": empty_corpus}
    jobs = {
        (name, kind): partial(run_stage, STAGES[name], corpus_dirs[kind])
        for name in STAGES
        for kind in corpus_dirs
    }
    return run_together(spark, jobs)


def doc_ids_after_stage(stage_outputs, name):
    return Counter(stage_outputs[name, "odd"]["doc_id"].to_pylist())


def test_each_stage_consumes_previous_stage_output(
    spark, any_corpus, empty_corpus, tmp_path
):
    pieces = corpus_pipeline.run(spark, any_corpus, str(tmp_path)).collect()
    tables = [pq.read_table(f"{any_corpus}/documents.parquet")]
    tables += [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.equals(tables[0].schema) for table in tables)

    raw, passed_classifier, passed_rules, deduplicated, mixed = (
        Counter(table_rows(table)) for table in tables
    )
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row[0] for row in mixed.elements()
    )
    assert all(
        len(piece.ids) == 4 * piece.length <= 4 * (4096 - piece.offset)
        for piece in pieces
    )
    assert len({(piece.doc_id, piece.epoch, piece.piece) for piece in pieces}) == len(
        pieces
    )
    # Different texts may share a doc_id, so include the token ids when identifying duplicate pieces.
    assert len(
        {(piece.doc_id, piece.piece, piece.ids, piece.sequence_id) for piece in pieces}
    ) == len(pieces)
    if any_corpus == empty_corpus:
        return
    assert raw > passed_classifier > passed_rules > deduplicated
    assert set() < set(mixed) <= set(deduplicated) and mixed != deduplicated
    assert all(len(text.split()) >= 50 for _, text, *_ in passed_rules)
    assert len({text.lower() for _, text, *_ in deduplicated}) == deduplicated.total()

    labels = {
        label["doc_id"]: label["quality"]
        for label in reversed(read_rows(any_corpus, "labels"))
    }
    clean_rows = [
        row
        for row in raw
        if labels.get(row[0]) == 1 and len((row[1] or "").split()) >= 50
    ]
    assert sum(row in passed_rules for row in clean_rows) >= 0.98 * len(clean_rows)
    assert not [row[0] for row in passed_rules if labels.get(row[0]) == 0]


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_columns_with_conflicting_names_and_handles_empty_input(
    alone, odd_corpus, name
):
    assert alone[name, "empty"].num_rows == 0
    assert alone[name, "empty"].schema.names == alone[name, "odd"].schema.names
    if name != "packing":
        assert set(table_rows(alone[name, "odd"])) <= set(
            table_rows(pq.read_table(f"{odd_corpus}/documents.parquet"))
        )


@pytest.mark.parametrize("name", ["quality_classifier", "quality_rules"])
def test_filter_drops_blank_texts_and_keeps_duplicate_rows(alone, name):
    id_counts = doc_ids_after_stage(alone, name)
    assert not WITHOUT_WORDS & set(id_counts)
    assert (id_counts[VERY_LONG], id_counts[REPEATED], id_counts[None]) == (1, 3, 2)


def test_deduplication_keeps_blank_texts_and_removes_duplicate_rows(alone):
    id_counts = doc_ids_after_stage(alone, "near_duplicates")
    assert all(
        id_counts[doc_id] == 1 for doc_id in (*WITHOUT_WORDS, VERY_LONG, REPEATED)
    )


def test_mixing_excludes_blank_texts_and_samples_duplicate_rows_together(alone):
    id_counts = doc_ids_after_stage(alone, "source_mixing")
    assert (
        id_counts
        and not WITHOUT_WORDS & set(id_counts)
        and id_counts[REPEATED] % 3 == 0
    )


def test_packing_covers_all_rows_and_assigns_duplicates_distinct_epochs(
    alone, odd_corpus
):
    pieces = alone["packing", "odd"].to_pylist()
    first_piece_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["piece"] == 0
    )
    assert first_piece_counts == Counter(
        doc["doc_id"] for doc in read_rows(odd_corpus, "documents")
    )
    assert {
        piece["length"] for piece in pieces if piece["doc_id"] in WITHOUT_WORDS
    } == {1}
    assert sorted(
        piece["epoch"] for piece in pieces if piece["doc_id"] == REPEATED
    ) == [0, 1, 2]
    assert doc_ids_after_stage(alone, "packing")[VERY_LONG] > 20
