"""Check that sequence packing preserves all tokens, respects capacity and matches reference best-two-fit."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from journeykit.errors import DataError
from journeykit.llm.packing import assemble_sequences, best_two_fit, pack
from journeykit.llm.queries import packing_manifest
from journeykit.llm.tokenizing import tokenize_in_pieces
from journeykit.llm.vocabularies import vocabulary_path
from tests.llm.corpus import make_df, prose, read_rows


def reference_best_two_fit(lengths, capacity):
    """Run naive best-two-fit bin packing, filling one sequence at a time and trying all pairs."""
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        if len(sequence) > 1:
            unpacked = sorted([*unpacked, shortest := sequence.pop()], reverse=True)
            pairs = [(a, b) for i, a in enumerate(unpacked) for b in unpacked[i + 1 :]]
            swap_candidates = [
                pair
                for pair in pairs
                if shortest < sum(pair) <= capacity - sum(sequence)
            ]
            for length in max(
                swap_candidates,
                key=lambda pair: (sum(pair), pair[1]),
                default=[shortest],
            ):
                sequence.append(length)
                unpacked.remove(length)
        sequences.append(Counter(sequence))
    return sequences


def expand_packing_plan(lengths, capacity):
    return [
        pattern
        for pattern, count in best_two_fit(Counter(lengths), capacity)
        for _ in range(count)
    ]


@given(st.lists(st.integers(1, 20), max_size=12), st.integers(1, 5))
@settings(deadline=None, max_examples=300)
def test_histogram_packing_matches_reference(lengths, repeats):
    assert expand_packing_plan(lengths * repeats, 20) == reference_best_two_fit(
        lengths * repeats, 20
    )


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [Counter([4, 3, 3])] * 2


def test_plan_size_is_bounded_for_large_counts():
    histogram = {
        length: 10**12 // length + length**3 % 1009 for length in range(1, 4097)
    }
    assert len(list(best_two_fit(histogram, 4096))) < 4 * 4096


def test_manifest_covers_all_tokens_with_high_packing_efficiency(spark, any_corpus):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("word_bpe_49k.json")))
    expected = Counter()
    for doc in read_rows(any_corpus, "documents"):
        ids = np.array(
            tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected[
                doc["doc_id"], piece, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    manifest = packing_manifest(spark, any_corpus)
    assert manifest.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    rows = manifest.orderBy("offset").collect()
    sequence_lengths = Counter()
    assert Counter(row[:5] for row in rows) == expected
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id] <= 4096 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 4096 + 1


def test_assembled_sequences_decode_to_original_texts(spark, tiny_tasks):
    path = vocabulary_path("byte_bpe_50k.json")
    eos_id = 50256
    texts = {n: f"  {prose(n, 7 * n)}\t😀" for n in range(12)}
    pieces = tokenize_in_pieces(
        make_df(spark, "documents", texts.items()), path, eos_id, max_length=64
    )
    packed = pack(pieces.selectExpr("*", "'old' AS offset", "'mine' AS row"), 64)
    assert packed.columns == [*pieces.columns, "row", "sequence_id", "offset"]
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    decode = Tokenizer.from_file(str(path)).decode
    assert {
        n: (decode(tokens[:-1]), tokens[-1]) for n, tokens in tokens_by_doc.items()
    } == {n: (texts[n], eos_id) for n in texts}


def test_duplicate_pieces_get_distinct_epochs_and_sequences(spark):
    pieces = spark.range(100).selectExpr(
        "nullif(id % 40, 0) AS doc_id", "0 AS piece", "1 + id % 2 AS length"
    )
    rows = pack(pieces.withColumn("Epoch", pieces.piece), 64, epochs=3).collect()
    assert {(row.doc_id or 0, row.epoch) for row in rows} == {
        (n % 40, n // 40) for n in range(100)
    }
    assert {(row.epoch, row.sequence_id) for row in rows} == {(0, 0), (1, 1), (2, 2)}


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(DataError, match="2 pieces"):
        pack(spark.range(6).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 4)
