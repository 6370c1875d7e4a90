"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from journeykit.llm.batches import (
    Batches,
    WordCache,
    to_binary_array,
    split_by_text_size,
    get_or_create_cached,
    map_batches,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    split_words,
)
from journeykit.llm.columns import valid_text

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Tokenizer output takes about 1 KB per string, so cap the batch size to bound memory use.
_STRINGS_PER_CALL = 2000


def tokenize_in_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of ``max_length`` plus a remainder.

    The result has ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``
    and ``ids`` (``ID_TYPE`` bytes). A null or empty text yields one piece containing only ``end_id``. Every
    row is encoded in full regardless of its id, with no truncation or deduplication. Empty input produces empty
    output, and other columns are ignored.

    Set ``by_word`` for tokenizers that discard whitespace. Their ids for a word do not depend on
    the surrounding words, so each distinct word is encoded once, which is several times faster.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize = partial(
        _pieces,
        definition=definition,
        end_id=end_id,
        max_length=max_length,
        by_word=by_word,
    )
    texts = docs.select(docs["doc_id"].cast("long"), valid_text().alias("text"))
    return map_batches(
        texts,
        tokenize,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)

    def encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = split_words(texts)
        ids = self._cache.lookup(words.vocabulary).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        id_list_type = pa.list_(pa.uint32())
        encoded_batches = [pa.array([], id_list_type)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], id_list_type)
            )
        return pa.concat_arrays(encoded_batches)


def _pieces(
    batches: Batches, definition: Broadcast, end_id: int, max_length: int, by_word: bool
) -> Batches:
    encoder = get_or_create_cached(definition.value, lambda: _Encoder(definition.value))
    for batch in split_by_text_size(batches):
        ids, offsets = encoder.encode(batch["text"], by_word)
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        doc_lengths = np.diff(offsets).astype(np.int64) + 1
        n_pieces = -(-doc_lengths // max_length)
        doc_idx = lengths_to_run_ids(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * max_length, max_length
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": piece_lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
            }
        )
