"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Labels exist only at the document level; ``line_training`` infers the line labels. A document's score is
the length-weighted mean of its lines' probabilities of being good, i.e. the expected fraction of
good text. Scoring takes a single pass over the texts, with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import SEED
from journeykit.llm.batches import (
    Batches,
    apply_batch_udf,
    to_binary_array,
    split_by_text_size,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    lengths_to_run_ids,
    prepare_executors,
)
from journeykit.llm.chain_crf import ChainCrf
from journeykit.llm.columns import text_or_empty
from journeykit.llm.line_features import FEATURES, LineFeatures, extract_line_features
from journeykit.llm.line_training import fit_line_model

# Keep batches small: features use many times more memory than the source text.
_BATCH_BYTES = 1 << 20

_FIRST_LINE = FEATURES.index("first_line")

# Record layout for each line of the training sample collected to the driver.
_LINE_DTYPE = np.dtype(
    [
        ("number", np.int32),
        ("length", np.int32),
        ("features", np.float32, len(FEATURES)),
    ]
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_lines: int = 60_000,
    seed: int = SEED,
) -> ChainCrf:
    """Fit the model on ``(doc_id, quality)`` labels, where 1 is good and 0 is bad. Features use only the text.

    Training uses a seeded sample of whole labelled documents, capped at ``max_docs`` documents and
    ``max_lines`` total lines. Null labels, other values and ids with conflicting labels are ignored,
    and duplicate rows count once. With no training examples, the model predicts 0.5 for every line.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    texts = docs.select(
        "doc_id", sample_key.alias("draw"), text_or_empty().alias("text")
    )
    line_counts = texts.select(
        "doc_id", "draw", F.size(F.split("text", "\n")).alias("n_lines")
    ).distinct()
    candidates = (
        line_counts.join(valid_labels, "doc_id")
        .orderBy("draw")
        .limit(max_docs)
        .select("draw", "label", "n_lines")
        .collect()
    )

    label_by_key, remaining_lines = {}, max_lines
    for key, label, n_lines in candidates:
        if n_lines <= remaining_lines:
            label_by_key[key], remaining_lines = label, remaining_lines - n_lines
    selected_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(list(label_by_key), pa.int64())})
    )
    sample = texts.select("draw", "text").join(
        F.broadcast(selected_keys), "draw", "left_semi"
    )
    features = map_batches(
        sample, _extract_feature_batches, "draw BIGINT, lines BINARY"
    ).dropDuplicates(["draw"])
    examples = features.toArrow().sort_by("draw")

    data, offsets = get_bytes_and_offsets(examples["lines"].combine_chunks())
    lines = data.view(_LINE_DTYPE)
    text_indices = lengths_to_run_ids(np.diff(offsets) // _LINE_DTYPE.itemsize)
    is_good = np.array(
        [label_by_key[key] for key in examples["draw"].to_pylist()], bool
    )
    return fit_line_model(
        LineFeatures(text_indices, lines["number"], lines["length"], lines["features"]),
        is_good,
        seed,
    )


def score_documents(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1. Texts that are null or have no words score 0.

    Long texts are not truncated. The score depends only on the text, so duplicate rows get the same score.
    Empty input returns an empty DataFrame. All other columns are preserved, regardless of their names.
    """
    return docs.withColumn("score", _score_column(docs, model))


def filter_by_quality(docs: DataFrame, model: ChainCrf, min_score: float) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema.

    Scoring matches ``score_documents``, so null and empty texts are dropped, and duplicate rows are
    either all kept or all dropped.
    """
    return docs.filter(_score_column(docs, model) >= min_score)


def label_lines(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return one row per non-blank line: ``doc_id``, ``line`` (0-based), ``n_bytes``, ``p_good`` and ``good``."""
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id BIGINT, line BIGINT, n_bytes BIGINT, p_good DOUBLE"
    return map_batches(
        texts, partial(_label_line_batches, model=model), schema
    ).withColumn("good", F.col("p_good") >= 0.5)


def _score_column(docs: DataFrame, model: ChainCrf) -> Column:
    prepare_executors(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = split_by_text_size([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [np.empty(0), *(_score_texts(chunk["text"], model) for chunk in chunks)]
            )
        )

    return apply_batch_udf(score_batch, "DOUBLE", text_or_empty())


def _predict_lines(texts: pa.Array, model: ChainCrf) -> tuple[LineFeatures, np.ndarray]:
    lines = extract_line_features(texts)
    return lines, model.marginals(lines.features, lines.features[:, _FIRST_LINE] > 0)


def _score_texts(texts: pa.Array, model: ChainCrf) -> np.ndarray:
    lines, p_good = _predict_lines(texts, model)
    good_bytes = np.bincount(lines.text, p_good * lines.length, len(texts))
    total_bytes = np.bincount(lines.text, lines.length, len(texts))
    # Round off floating-point noise that varies with batch composition.
    return np.round(good_bytes / np.maximum(total_bytes, 1), 9)


def _extract_feature_batches(batches: Batches) -> Batches:
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        lines = extract_line_features(batch["text"])
        data = np.frombuffer(
            np.rec.fromarrays(
                [lines.number, lines.length, lines.features], _LINE_DTYPE
            ),
            np.uint8,
        )
        offsets = (
            lengths_to_offsets(np.bincount(lines.text, minlength=len(batch)))
            * _LINE_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"draw": batch["draw"], "lines": to_binary_array(data, offsets)}
        )


def _label_line_batches(batches: Batches, model: ChainCrf) -> Batches:
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        lines, p_good = _predict_lines(batch["text"], model)
        doc_ids = batch["doc_id"].take(lines.text)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "line": lines.number,
                "n_bytes": lines.length,
                "p_good": p_good,
            }
        )
