"""Utilities for processing Arrow batches in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from journeykit.sources.files import resolve_hadoop_path
from journeykit.sources.scratch import create_app_folder

Batches = Iterator[pa.RecordBatch]

# Target bytes of text per batch. A single long text may exceed this.
BATCH_BYTES = 4 << 20

_ARCHIVE = "journeykit-library.zip"
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark rejects a second file with the same name, so threads must not ship the library concurrently.
_SHIP_LOCK = Lock()

# Objects cached by this Python worker's current task and by its previous task.
_task_cache: dict[Hashable, Any] = {}
_previous_task_cache: dict[Hashable, Any] = {}
_TASK_LOCK = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Configure the session to run this library's functions on executors.

    Arrow batches are limited to ``BATCH_BYTES`` unless the session already sets a limit. With Spark's
    default, both the executor and each of its Python workers retain much larger buffers.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, BATCH_BYTES)
    with _SHIP_LOCK:
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so it does not have to be installed there."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    # The archive must last as long as the application, since a replacement executor can fetch it at any time.
    path = f"{create_app_folder(spark, 'library')}/{_ARCHIVE}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)


@contextmanager
def frugal_task() -> Iterator[None]:
    """Release a task's memory when it ends, since its Python worker keeps running alongside the executor.

    The system allocator lets Arrow and NumPy reuse each other's freed memory and return it to the OS.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    # When calls are nested within a task, the outermost one enters first and exits last, so it handles cleanup.
    is_outermost = _TASK_LOCK.acquire(blocking=False)
    try:
        yield
    finally:
        if is_outermost:
            _previous_task_cache.clear()
            _previous_task_cache.update(_task_cache)
            _task_cache.clear()
            pa.system_memory_pool().release_unused()
            _TASK_LOCK.release()


def get_or_create_cached(key: Hashable, factory: Callable[[], Any]) -> Any:
    """Get or create an expensive object, cached on the Python worker for as long as consecutive tasks use it."""
    if key not in _task_cache:
        _task_cache[key] = (
            _previous_task_cache.pop(key) if key in _previous_task_cache else factory()
        )
    return _task_cache[key]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply a function from this library with ``mapInArrow``, handling executor setup and memory cleanup."""

    def process_partition(batches: Batches) -> Batches:
        with frugal_task():
            yield from func(batches)

    prepare_executors(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, input_col: Column
) -> Column:
    """Apply a function from this library to a column as an Arrow UDF. Call ``prepare_executors`` first."""

    @F.arrow_udf(return_type)
    def batch_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with frugal_task():
            yield from map(func, arrays)

    return batch_udf(input_col)


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches on row boundaries into slices of about ``max_bytes`` of ``text``, which must not be null."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all ``(start, length)`` pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offsets into them."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text i has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


class WordCache:
    """Memoizes an expensive per-word function. Above ``max_bytes``, all but the latest lookup's words are evicted."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: list[pa.RecordBatch] = []

    def lookup(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        hit_indices, hit_values = [], []
        if self._known:
            matches = pc.index_in(
                pa.chunked_array([batch["word"] for batch in self._known]),
                distinct_words,
            )
            for batch, start in zip(
                self._known, lengths_to_offsets([len(batch) for batch in self._known])
            ):
                indices = matches.slice(start, len(batch)).combine_chunks()
                hit_indices.append(indices.drop_null().to_numpy())
                hit_values.append(batch["value"].filter(indices.is_valid()))
        is_new = np.ones(len(distinct_words), bool)
        for indices in hit_indices:
            is_new[indices] = False
        new_words = distinct_words.filter(is_new)
        new_values = self._compute(new_words)
        order = np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_new)]))
        result = pa.concat_arrays([*hit_values, new_values]).take(order)

        if len(new_words):
            self._known.append(
                pa.record_batch({"word": new_words, "value": new_values})
            )
        if sum(batch.nbytes for batch in self._known) > self._max_bytes:
            self._known = [pa.record_batch({"word": distinct_words, "value": result})]
        return result
