"""Byte-level BPE: encode texts to token ids with byte offsets, and decode ids back to bytes.

Each task pre-tokenizes a batch of texts into slices using vectorized operations (``pretokenizing``). BPE merges
(``pair_merging``) run only on distinct, uncached slices; the rest come from a bounded cache. The end offset of
every token is stored, so any byte span of a text can be decoded from just the tokens that cover it.
Neither encoding nor decoding requires a shuffle.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.functions.columns import ColumnOrName, as_column
from journeykit.llm.batches import (
    WordCache,
    apply_batch_udf,
    to_binary_array,
    split_by_text_size,
    get_bytes_and_offsets,
    get_or_create_cached,
    lengths_to_offsets,
    prepare_executors,
)
from journeykit.llm.columns import carried, valid_text
from journeykit.llm.pair_merging import PairMerger, parse_ranks
from journeykit.llm.pretokenizing import find_next_safe_split, find_slice_starts

# Token ids and offsets are stored as little-endian unsigned 32-bit integers.
NUMBER = np.dtype("<u4")

ENCODED_COLUMNS = ("n_tokens", "ids", "token_ends")
_ENCODED_SCHEMA = "n_tokens BIGINT, ids BINARY, token_ends BINARY"

# Pre-tokenization chunk size (a single slice may exceed it) and size of the per-worker cache of merged slices.
_STRETCH_BYTES, _CACHE_BYTES = 2 << 20, 8 << 20


class ByteBpe:
    """Column functions that encode and decode text using the vocabulary in a rank file.

    Spark runs directly nested UDFs in one Python worker, so ``with_decoded(encode(text))`` avoids a JVM round trip.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        content = Path(rank_file).read_bytes()
        parse_ranks(content)
        prepare_executors(spark)
        self._ranks = spark.sparkContext.broadcast(content)

    def encode(self, text: Column) -> Column:
        """Encode text into a struct of ``ENCODED_COLUMNS``. The text must be non-null, valid UTF-8."""
        return apply_batch_udf(
            partial(_encode_batch, ranks=self._ranks), _ENCODED_SCHEMA, text
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes."""
        return apply_batch_udf(partial(_decode_batch, ranks=self._ranks), "BINARY", ids)

    def with_decoded(self, encoded: Column) -> Column:
        """Decode the ids in a struct from ``encode`` and add the bytes as a ``decoded`` field."""
        return apply_batch_udf(
            partial(_add_decoded_field, ranks=self._ranks),
            f"{_ENCODED_SCHEMA}, decoded BINARY",
            encoded,
        )

    def decode_span(
        self, ids: Column, token_ends: Column, start: Column, end: Column
    ) -> Column:
        """Return a struct of a byte span's covering tokens (``first_token``, ``n_tokens``) and ``decoded`` bytes."""
        input_cols = (
            ids.alias("ids"),
            token_ends.alias("ends"),
            start.cast("long"),
            end.cast("long"),
        )
        schema = "first_token BIGINT, n_tokens BIGINT, decoded BINARY"
        return apply_batch_udf(
            partial(_decode_span_batch, ranks=self._ranks),
            schema,
            F.struct(*input_cols),
        )


def encode_documents(
    docs: DataFrame, rank_file: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text, adding ``n_tokens``, ``ids`` and ``token_ends`` (exclusive end offsets in UTF-8 bytes).

    ``ids`` and ``token_ends`` are binary columns of packed ``NUMBER`` values. There are no special tokens, so
    special-token strings are encoded as ordinary text. Null and empty texts yield no tokens, and invalid UTF-8 is
    first replaced with U+FFFD. Long texts are encoded in chunks, without truncation. Every row is encoded regardless
    of its id, including duplicates. Empty input gives empty output. Existing columns are preserved unless their
    names collide with the new ones.

    ``with_decoded`` also adds the ``decoded`` column, computed in the same Python worker. Prefer it to chaining
    ``decode_documents``, which sends all ids through the JVM to a second worker.
    """
    bpe = ByteBpe(docs.sparkSession, rank_file)
    encoded = bpe.encode(valid_text())
    added_cols = ENCODED_COLUMNS
    if with_decoded:
        encoded = bpe.with_decoded(encoded)
        added_cols = (*ENCODED_COLUMNS, "decoded")
    return docs.select(carried(docs, added_cols), encoded.alias("encoded")).select(
        "carried.*", "encoded.*"
    )


def decode_documents(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from each row's ``ids``. Null or empty ids give empty bytes.

    The result is binary because slicing a token sequence can split a multi-byte character. Out-of-vocabulary ids
    raise an error. Rows are decoded independently regardless of length, and all other columns are preserved.
    """
    return encoded.withColumn(
        "decoded", ByteBpe(encoded.sparkSession, rank_file).decode(F.col("ids"))
    )


def decode_spans(
    encoded: DataFrame, rank_file: str | Path, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Add or replace ``span``, the result of ``ByteBpe.decode_span`` for the byte range ``[start, end)`` of each text.

    Only the covering tokens, located through ``token_ends``, are decoded. Spans are clamped to the text, and a null
    bound defaults to the start or end of the text. An empty span has no tokens.
    """
    input_cols = F.col("ids"), F.col("token_ends"), as_column(start), as_column(end)
    return encoded.withColumn(
        "span", ByteBpe(encoded.sparkSession, rank_file).decode_span(*input_cols)
    )


class Encoder:
    """Encodes batches of texts, caching the BPE merge result for each slice."""

    def __init__(self, tokens: list[bytes], stretch_bytes: int = _STRETCH_BYTES):
        merger = PairMerger(tokens)
        self._cache = WordCache(merger.encode, _CACHE_BYTES)
        self._token_bytes = pc.binary_length(merger.spellings).to_numpy()
        self._stretch_bytes = stretch_bytes

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text into a struct of ``ENCODED_COLUMNS``. Texts must not be null."""
        content, text_offsets = get_bytes_and_offsets(texts)
        id_chunks = [np.empty(0, NUMBER)]
        end_chunks = [np.empty(0, NUMBER)]
        n_tokens, start = np.zeros(len(texts), np.int64), 0
        while start < len(content):
            end = self._end_of_stretch(content, text_offsets, start)
            ids = self._encode_stretch(
                content[start:end], np.clip(text_offsets - start, 0, end - start)
            )
            ends = start + np.cumsum(self._token_bytes[ids], dtype=np.int64)
            counts = np.diff(np.searchsorted(ends, text_offsets, "right"))
            id_chunks.append(ids)
            end_chunks.append(
                (ends - np.repeat(text_offsets[:-1], counts)).astype(NUMBER)
            )
            n_tokens, start = n_tokens + counts, end
        columns = (
            to_binary_array(np.concatenate(chunks), lengths_to_offsets(n_tokens))
            for chunks in (id_chunks, end_chunks)
        )
        return pa.StructArray.from_arrays([n_tokens, *columns], ENCODED_COLUMNS)

    def _end_of_stretch(
        self, content: np.ndarray, text_offsets: np.ndarray, start: int
    ) -> int:
        target_end = min(start + self._stretch_bytes, len(content))
        return find_next_safe_split(
            content[: text_offsets[np.searchsorted(text_offsets, target_end)]],
            target_end,
        )

    def _encode_stretch(
        self, content: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        slices = to_binary_array(
            content, np.append(find_slice_starts(content, text_starts), len(content))
        ).dictionary_encode()
        return (
            self._cache.lookup(slices.dictionary)
            .take(slices.indices)
            .flatten()
            .to_numpy()
        )


def _encode_batch(texts: pa.Array, ranks: Broadcast) -> pa.Array:
    return get_or_create_cached(
        (Encoder, ranks.value), lambda: Encoder(parse_ranks(ranks.value))
    ).encode(texts)


def _lookup_token_bytes(
    ids: np.ndarray, ranks: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the given tokens and each token's offsets into them."""
    vocabulary = get_or_create_cached(
        (_lookup_token_bytes, ranks.value),
        lambda: pa.array(parse_ranks(ranks.value), pa.binary()),
    )
    if ids.max(initial=0) >= len(vocabulary):
        raise DataError(f"the id {ids.max()} is not in the vocabulary")
    return get_bytes_and_offsets(vocabulary.take(ids))


def _decode_batch(packed_ids: pa.Array, ranks: Broadcast) -> pa.Array:
    decoded_chunks = [pa.array([], pa.binary())]
    for batch in split_by_text_size(
        [pa.record_batch({"text": packed_ids.fill_null(b"")})]
    ):
        id_bytes, offsets = get_bytes_and_offsets(batch["text"])
        if np.any(offsets % NUMBER.itemsize):
            raise DataError("the ids are not whole 32-bit numbers")
        content, token_offsets = _lookup_token_bytes(id_bytes.view(NUMBER), ranks)
        decoded_chunks.append(
            to_binary_array(content, token_offsets[offsets // NUMBER.itemsize])
        )
    return pa.concat_arrays(decoded_chunks)


def _add_decoded_field(encoded: pa.StructArray, ranks: Broadcast) -> pa.Array:
    decoded = _decode_batch(encoded.field("ids"), ranks)
    return pa.StructArray.from_arrays(
        [*map(encoded.field, ENCODED_COLUMNS), decoded], [*ENCODED_COLUMNS, "decoded"]
    )


def _decode_span_batch(wanted: pa.StructArray, ranks: Broadcast) -> pa.Array:
    fields = {"first_token": pa.int64(), "n_tokens": pa.int64(), "decoded": pa.binary()}
    return pa.array(
        [_decode_span(*row.values(), ranks) for row in wanted.to_pylist()],
        pa.struct(fields),
    )


def _decode_span(
    packed_ids: bytes | None,
    packed_ends: bytes | None,
    start: int | None,
    end: int | None,
    ranks: Broadcast,
) -> tuple[int, int, bytes]:
    ids = np.frombuffer(packed_ids or b"", NUMBER)
    ends = np.frombuffer(packed_ends or b"", NUMBER)
    n_bytes = int(ends[-1]) if len(ends) else 0
    start = min(max(start or 0, 0), n_bytes)
    end = n_bytes if end is None else min(end, n_bytes)
    first_token = int(np.searchsorted(ends, start, "right"))
    if end <= start:
        return first_token, 0, b""
    span_ids = ids[first_token : np.searchsorted(ends, end) + 1]
    offset = int(ends[first_token - 1]) if first_token else 0
    return (
        first_token,
        len(span_ids),
        _lookup_token_bytes(span_ids, ranks)[0][
            start - offset : end - offset
        ].tobytes(),
    )
