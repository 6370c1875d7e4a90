"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on its full input table."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.llm import production, warc
from journeykit.llm.batches import apply_batch_udf
from journeykit.llm.byte_bpe import ByteBpe
from journeykit.llm.chat import render_perspectives
from journeykit.llm.columns import assign_fold, text_or_empty, valid_text
from journeykit.llm.filter_audit import audit_filter_orders, materialize_failing_ids
from journeykit.llm.jaccard import SimilarityConfig, near_duplicate_groups
from journeykit.llm.language import fit_language_model, identify_languages
from journeykit.llm.lattice import Pieces
from journeykit.llm.mixing import mix
from journeykit.llm.packing import pack
from journeykit.llm.quality_model import score_documents
from journeykit.llm.quality_rules import apply_rules
from journeykit.llm.sharding import longest_sentence_hash, shard_documents
from journeykit.llm.tables import read_corpus_table
from journeykit.llm.top_k import top_inner_products
from journeykit.llm.vectors import quantize
from journeykit.llm.vocabularies import vocabulary_path
from journeykit.sources.scratch import create_scratch_folder


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, co-locating identical texts.

    Placement also favours co-locating texts that share their longest sentence. ``law`` names the balancing metric.
    ``grown_shard`` is null because adding a 25th shard would require a rerun.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text = text_or_empty()
    checksum = F.crc32(text.cast("binary")).alias("text_crc32")
    return shard_documents(
        docs,
        n_shards=24,
        link_by=longest_sentence_hash(text),
        keep=["doc_id", checksum],
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each piece's position and token id checksum."""
    pieces = production.build_token_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack(pieces.drop("ids"), production.SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = production.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(production.QUALITY_FOLDS, production.QUALITY_HELD_OUT),
        "score",
        (F.col("score") >= production.MIN_QUALITY).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantized inner product for every embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale=256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production data mixture, with one row per document for each epoch that includes it."""
    return mix(
        read_corpus_table(spark, data_dir, "documents"), production.MIXTURE_CONFIG
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass the rules."""
    return apply_rules(
        read_corpus_table(spark, data_dir, "documents"), host="source", keep=["doc_id"]
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    n_folds, held_out_fold = 3, 1
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = Pieces.from_sentencepiece(
        vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    model = fit_language_model(
        docs.filter(assign_fold(n_folds) != held_out_fold), pieces
    )
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(n_folds, held_out_fold), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives under ``output``, make them seekable, and read back each record's metadata."""
    output = output or create_scratch_folder(spark, "warc")
    seekable_dir = f"{output}/seekable"
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{output}/whole"
    )
    corrupt_archive = (
        warc.normalize_archives(archives, seekable_dir)
        .filter(F.col("error").isNotNull())
        .first()
    )
    if corrupt_archive:
        raise DataError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")
    records = warc.read_records(
        warc.read_index(spark, seekable_dir), seekable_dir, payloads=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ordering of the five filters for each source.

    Each step reports the documents kept, removed and redundantly flagged, and the labelled documents lost.
    """
    failing_ids = materialize_failing_ids(
        read_corpus_table(spark, data_dir, "documents"),
        production.audited_filters(),
        "source",
    )
    labels = read_corpus_table(spark, data_dir, "labels", "toxic")
    label_subsets = {
        "good_lost": labels.filter("quality = 1"),
        "toxic_lost": labels.filter("toxic = 1"),
    }
    return audit_filter_orders(failing_ids, label_subsets, separator="")


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives, each with three hard negatives, for every embedding whose id is divisible by 50."""
    return production.triplets(
        read_corpus_table(spark, data_dir, "embeddings", "label")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and return digests of the token ids and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    schema = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    digests = apply_batch_udf(
        _compute_digests, schema, bpe.with_decoded(bpe.encode(valid_text()))
    ).alias("digests")
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def _compute_digests(trips: pa.StructArray) -> pa.Array:
    """Hash the token ids and decoded bytes in the worker that produced them, to avoid sending them back to the JVM."""
    digests = {
        f"{name}_sha256": pa.array(
            [sha256(content).hexdigest() for content in trips.field(name).to_pylist()],
            "string",
        )
        for name in ("ids", "decoded")
    }
    return pa.record_batch(
        {"n_tokens": trips.field("n_tokens"), **digests}
    ).to_struct_array()


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    return assign_fold(n_folds).eqNullSafe(held_out_fold).alias("held_out")
