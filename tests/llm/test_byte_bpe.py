"""Tests for byte-level BPE: pre-tokenization matches the regex, token IDs match tiktoken, and text round-trips."""

import hashlib
import random
import sys
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.llm.batches import to_binary_array, get_bytes_and_offsets
from journeykit.llm.byte_bpe import (
    NUMBER,
    Encoder,
    decode_documents,
    decode_spans,
    encode_documents,
)
from journeykit.llm.pair_merging import parse_ranks
from journeykit.llm.pretokenizing import (
    _Class,
    _classify_code_points,
    find_next_safe_split,
    prefix_scan,
    find_slice_starts,
)
from journeykit.llm.queries import token_round_trips
from journeykit.llm.vocabularies import vocabulary_path
from tests.compare import assert_rows, table_rows
from tests.llm.corpus import read_rows

# The pre-tokenization regex used with the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = "byte_bpe_50k.tiktoken"
BYTES = [bytes([byte]) for byte in range(256)]


@cache
def tokens_of(name: str) -> list[bytes]:
    return parse_ranks(vocabulary_path(name).read_bytes())


def library(tokens: list[bytes], pattern: str = PATTERN) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def both_encoders(name: str) -> tuple[Encoder, tiktoken.Encoding]:
    return Encoder(tokens_of(name)), library(tokens_of(name))


def assert_same_ids(
    texts: list[str], encoder: Encoder, reference: tiktoken.Encoding
) -> None:
    for text, row in zip(
        texts, encoder.encode(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        ids = reference.encode_ordinary(text)
        assert (np.frombuffer(row["ids"], NUMBER).tolist(), row["n_tokens"]) == (
            ids,
            len(ids),
        )
        end_offsets = accumulate(map(len, reference.decode_tokens_bytes(ids)))
        assert np.frombuffer(row["token_ends"], NUMBER).tolist() == list(end_offsets)


def test_round_trip_digests_match_tiktoken_ids_and_original_text(spark, any_corpus):
    def build_expected_row(doc):
        text = doc["text"] or ""
        ids = np.array(both_encoders(RANKS)[1].encode_ordinary(text), NUMBER)
        return (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = token_round_trips(spark, any_corpus)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("n_tokens", "bigint"),
        ("ids_sha256", "string"),
        ("decoded_sha256", "string"),
    ]
    assert_rows(result, map(build_expected_row, read_rows(any_corpus, "documents")))


def test_round_trip_plan_has_one_arrow_eval_and_no_shuffle(spark, plain_corpus):
    plan = (
        token_round_trips(spark, plain_corpus)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("by_batch("),
        plan.count("Exchange"),
    ) == (1, 3, 0)


def test_pretokenization_matches_regex_for_all_short_texts():
    texts = [
        "".join(text)
        for length in range(6)
        for text in product(" \n7!'ésrel", repeat=length)
    ]
    content, offsets = get_bytes_and_offsets(pa.array(texts))
    slices = to_binary_array(
        content, np.append(find_slice_starts(content, offsets), len(content))
    ).view(pa.string())
    assert slices.to_pylist() == [
        match for text in texts for match in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    "pattern, classes",
    [
        (r"\p{L}", "LETTER S_T_M_D R_V E L"),
        (r"\p{N}", "NUMBER"),
        (r"\s", "SPACE WHITE"),
    ],
)
def test_code_point_classes_match_tiktoken(pattern, classes):
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    _, actual_classes = _classify_code_points(np.frombuffer(text.encode(), np.uint8))
    indices = np.flatnonzero(
        np.isin(actual_classes, [_Class[name] for name in classes.split()])
    )
    # tiktoken drops characters that its pattern does not match.
    assert (
        "".join(text[i] for i in indices)
        == bytes(library(BYTES, pattern).encode_ordinary(text)).decode()
    )


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.text() | st.text("' \t\nstmdrvelé漢😀1.\x1c\xa0"), max_size=30))
def test_token_ids_match_tiktoken_for_arbitrary_texts(name, texts):
    assert_same_ids(texts, *both_encoders(name))


def test_token_ids_match_tiktoken_for_long_pretokens_and_chunked_texts():
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    with_whitespace = "".join(random.Random(1).choices("'sle漢 \n　", k=20_000))
    texts = [
        "x" * 20_000,
        "",
        " " * 5000 + "a",
        letters,
        "漢字" * 3000,
        with_whitespace,
        "",
    ]
    texts += [letters[:length] for length in range(90, 100)]
    assert_same_ids(
        texts, Encoder(tokens_of(RANKS), stretch_bytes=1000), both_encoders(RANKS)[1]
    )


def test_safe_split_preserves_pretokenization_of_short_texts():
    for text in map("".join, product(" \n7!'él", repeat=5)):
        content = f"{text}l".encode()
        pos = find_next_safe_split(np.frombuffer(content, np.uint8), 1)
        left, right, whole = (
            regex.findall(PATTERN, part.decode())
            for part in (content[:pos], content[pos:], content)
        )
        assert left + right == whole


@pytest.mark.parametrize("alphabet", ["{}:,'sle019", "漢字語，。", "abcXYZ019+/"])
def test_text_without_whitespace_is_encoded_in_small_chunks(alphabet):
    text = "".join(random.Random(3).choices(alphabet, k=20_000))
    content = np.frombuffer(text.encode(), np.uint8)
    assert (
        max(
            find_next_safe_split(content, start) - start
            for start in range(0, len(content), 101)
        )
        < 200
    )
    assert_same_ids(
        [text], Encoder(tokens_of(RANKS), stretch_bytes=300), both_encoders(RANKS)[1]
    )


def test_merge_can_enable_lower_rank_merge():
    rng = random.Random(2)
    merged = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in product(b"ab", repeat=length)
    ]
    tokens = BYTES + rng.sample(merged, 40)
    texts = ["".join(rng.choices("ab", k=length)) for length in range(200)]
    assert_same_ids(texts, Encoder(tokens), library(tokens))


@pytest.mark.parametrize("length", [0, 1, 2, 7, 64, 101])
def test_prefix_scan_matches_modular_cumulative_sum(length):
    items = np.random.default_rng(length).integers(0, 9, length, np.uint8)
    sums = np.add.outer(range(9), range(9)) % 9
    assert (
        prefix_scan(items, sums.astype(np.uint8)).tolist()
        == (np.cumsum(items) % 9).tolist()
    )


def test_round_trip_preserves_columns_and_replaces_invalid_utf8(spark, odd_corpus):
    # Synthetic bytes that are not valid UTF-8.
    malformed_text = F.when(
        F.col("doc_id") == 0, F.lit(b"a\xff").cast("string")
    ).otherwise(F.col("text"))
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet").withColumn(
        "text", malformed_text
    )
    result = decode_documents(
        encode_documents(docs, vocabulary_path(RANKS)), vocabulary_path(RANKS)
    )
    assert sorted(result.columns) == sorted([*docs.columns, "n_tokens", "token_ends"])
    changed = result.filter(
        "decoded != binary(coalesce(text, '')) OR encoded != 'encoded'"
    )
    assert_rows(changed.select("decoded"), [("a�".encode(),)])


def test_fused_encode_decode_matches_separate_steps(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    ranks = vocabulary_path(RANKS)
    fused = encode_documents(docs, ranks, with_decoded=True)
    assert (
        fused._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert_rows(
        fused,
        table_rows(
            decode_documents(encode_documents(docs, ranks), ranks)
            .to(fused.schema)
            .toArrow()
        ),
    )


def test_span_is_decoded_from_overlapping_tokens(spark):
    text = "Hello wide wörld"
    bounds = [None, -3, 0, 4, 5, 6, 13, 17, 99]
    spans = pa.table(
        list(zip(*product([text, None], bounds, bounds))),
        names=["text", "start", "end"],
    )
    encoded = encode_documents(spark.createDataFrame(spans), vocabulary_path(RANKS))
    for row in decode_spans(encoded, vocabulary_path(RANKS), "start", "end").collect():
        byte_range = slice(max(row.start or 0, 0), row.end and max(row.end, 0))
        lengths = np.diff(np.frombuffer(row.token_ends, NUMBER), prepend=0)
        token_indices = np.unique(
            np.repeat(np.arange(row.n_tokens), lengths)[byte_range]
        )
        assert row.span.decoded == (row.text or "").encode()[byte_range]
        assert (
            list(range(row.span.first_token, row.span.first_token + row.span.n_tokens))
            == token_indices.tolist()
        )


def test_null_ids_decode_to_empty_bytes_and_unknown_id_raises(spark):
    def decode_ids(ids):
        df = spark.createDataFrame(pa.table({"ids": pa.array([ids], pa.binary())}))
        return decode_documents(df, vocabulary_path(RANKS)).first().decoded

    assert decode_ids(None) == b""
    with pytest.raises(PythonException, match="50256 is not in the vocabulary"):
        decode_ids(np.array([1, 50256], NUMBER).tobytes())


@pytest.mark.parametrize("content", [b"no rank file", b"YQ== 1", b"YQ== 0"])
def test_rejects_invalid_rank_file(content):
    with pytest.raises(DataError):
        parse_ranks(content)
