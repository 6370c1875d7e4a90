"""Language identification using unigram models over a shared public vocabulary of subword pieces.

Each language has its own probability for every piece. A text's likelihood is marginalised over all
segmentations (Kudo, 2018), so no language is scored with another's segmentation. Pieces do not cross
word boundaries, so the likelihood factorises over words, and each distinct word is scored once.
Training counts words in Spark and runs expectation-maximisation over the counts.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.llm.batches import (
    Batches,
    WordCache,
    Words,
    to_binary_array,
    split_by_text_size,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_run_ids,
    split_words,
)
from journeykit.llm.columns import valid_text
from journeykit.llm.lattice import (
    LATTICE_CELLS,
    Pieces,
    add_expected_counts,
    compute_word_likelihoods,
)
from journeykit.sources.scratch import materialize

UNDETERMINED = "und"

# Limits the size of the broadcast model, which stores a probability for each language and piece.
MAX_LANGUAGES = 500

# ASCII digits, punctuation and control characters carry no language signal, so treat them as word separators.
_LETTERS_ONLY = np.arange(256, dtype=np.uint8)
_LETTERS_ONLY[:128] = ord(" ")
_LETTERS_ONLY[list(string.ascii_letters.encode())] = list(
    string.ascii_letters.lower().encode()
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has a row for each piece and a column for each language."""

    pieces: Pieces
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def fit_language_model(
    docs: DataFrame, pieces: Pieces, iterations: int = 3, smoothing: float = 0.01
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter, including duplicates.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all pieces, so
    pieces unseen in training favour no language. Empty input gives a model with no languages.
    """
    examples = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", valid_text().alias("text")
    )
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"the documents name more than {MAX_LANGUAGES} languages")
    n_docs = np.array(list(doc_counts.values()), float)
    uniform = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32)
    model = LanguageModel(
        pieces, list(doc_counts), np.log(n_docs / n_docs.sum()), uniform
    )
    if not doc_counts:
        return model

    spark = docs.sparkSession
    count_words = partial(_count_words, languages=model.languages)
    batch_word_counts = map_batches(
        examples, count_words, "language INT, text STRING, n BIGINT"
    )
    word_counts = materialize(
        batch_word_counts.groupBy("language", "text").agg(F.sum("n").alias("n"))
    )
    for _ in range(iterations):
        broadcast_model = spark.sparkContext.broadcast(model)
        partial_counts = map_batches(
            word_counts,
            partial(_compute_expected_counts, shared=broadcast_model),
            "cell BIGINT, uses DOUBLE",
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        broadcast_model.unpersist()
        expected_counts = np.bincount(
            totals["cell"].to_numpy(), totals["uses"].to_numpy(), uniform.size
        ).reshape(uniform.shape)
        probabilities = (1 - smoothing) * expected_counts / expected_counts.sum(
            axis=0
        ) + smoothing / len(pieces)
        model = LanguageModel(
            pieces,
            model.languages,
            model.log_priors,
            np.log(probabilities).astype(np.float32),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its posterior probability (``score``).

    Predictions depend only on the text. Ties go to the language that sorts first. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Long texts are not
    truncated, even if they have no spaces. Duplicate rows and null ids are preserved, empty input gives
    empty output, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.when(_has_letter(), valid_text()).otherwise("").alias("text"),
    )
    return map_batches(
        texts,
        partial(_predict_batches, shared=broadcast_model),
        "doc_id BIGINT, lang_pred STRING, score DOUBLE",
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _split_letter_words(texts: pa.Array) -> Words:
    content, offsets = get_bytes_and_offsets(texts)
    return split_words(
        to_binary_array(_LETTERS_ONLY[content], offsets).view(pa.string())
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and prepend a space as the start-of-word marker."""
    return pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")


def _count_words(batches: Batches, languages: list[str]) -> Batches:
    for batch in split_by_text_size(batches):
        for language in batch["lang"].unique():
            words = _split_letter_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            language_ids = np.full(
                len(counts), languages.index(language.as_py()), np.int32
            )
            yield pa.record_batch(
                {"language": language_ids, "text": words.vocabulary, "n": counts}
            ).filter(counts > 0)


def _compute_expected_counts(batches: Batches, shared: Broadcast) -> Batches:
    """Compute the expected count of each piece per language from word counts (the E-step)."""
    model = shared.value
    expected_counts = np.zeros(model.log_probs.shape)
    for batch in batches:
        languages = batch["language"].to_numpy()
        counts = batch["n"].to_numpy()
        add_expected_counts(
            expected_counts,
            _normalize_words(batch["text"]),
            languages,
            counts,
            model.pieces,
            model.log_probs,
        )
    yield pa.record_batch(
        {
            "cell": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }
    )


def _score_words(words: pa.Array, model: LanguageModel) -> pa.Array:
    log_likelihoods = compute_word_likelihoods(
        _normalize_words(words), model.pieces, model.log_probs
    )
    return pa.FixedSizeListArray.from_arrays(
        log_likelihoods.ravel(), len(model.languages)
    )


def _predict_batches(batches: Batches, shared: Broadcast) -> Batches:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    cache = WordCache(partial(_score_words, model=model))
    for batch in split_by_text_size(
        batches, 40 * LATTICE_CELLS // max(len(model.languages), 4)
    ):
        words = _split_letter_words(batch["text"])
        predictions = np.full(len(batch), len(model.languages))
        score = np.zeros(len(batch))
        if model.languages:
            word_scores = (
                cache.lookup(words.vocabulary)
                .flatten()
                .to_numpy()
                .reshape(-1, len(model.languages))
            )
            text_ids, has_words = lengths_to_run_ids(words.counts), words.counts > 0
            text_scores = np.column_stack(
                [
                    np.bincount(text_ids, column[words.codes], len(batch))
                    for column in word_scores.T
                ]
            )
            log_joint = text_scores[has_words] + model.log_priors
            predictions[has_words] = log_joint.argmax(axis=1)
            score[has_words] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": score,
            }
        )
