"""Build packed training sequences from raw documents: two quality filters, deduplication, mixing and packing.

Each stage reads the previous stage's output and writes its result as Parquet.

    spark-submit corpus_pipeline.py <input directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from journeykit.llm import production
from journeykit.llm.jaccard import SimilarityConfig, drop_near_duplicates
from journeykit.llm.mixing import resample
from journeykit.llm.packing import pack
from journeykit.llm.quality_model import filter_by_quality
from journeykit.llm.quality_rules import filter_by_rules
from journeykit.llm.tables import read_corpus_table
from journeykit.runtime import get_session
from journeykit.sources.scratch import passing_scratch, create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model on the labels in ``sf_dir`` and filter out low-scoring documents.

    Null and empty texts score 0 and are dropped. Long texts are scored without truncation, and the threshold is
    inclusive. Nulls in other columns have no effect, and duplicate rows are kept or dropped together. All other
    columns are preserved, regardless of name. Empty input returns an empty DataFrame. If there are no labels,
    every text with at least one word is kept.
    """
    model = production.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model, production.MIN_QUALITY)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules.

    Null and empty texts fail the length check. Long texts are evaluated without truncation, and thresholds are
    inclusive. Rows with a null source are evaluated individually. Duplicate rows are each counted and are kept or
    dropped together. All other columns are preserved, regardless of name. Empty input returns an empty DataFrame.
    """
    return filter_by_rules(docs, host="source")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster with the smallest id (nulls last).

    Null and empty texts are never treated as duplicates and are always kept. Long texts are compared without
    truncation, and the similarity threshold is inclusive. Identical rows are reduced to one. All other columns are
    preserved, regardless of name. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and upsample underrepresented ones.

    A document has one row for each epoch it is sampled in. Null and empty texts are never sampled, and long texts
    are never truncated. A null language or source forms its own group. Duplicate rows are sampled together. All
    other columns are preserved, regardless of name. Empty input returns an empty DataFrame.
    """
    return resample(docs, production.MIXTURE_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their ids, ``epoch`` and positions in the packed sequences.

    Rows sharing an id (including null) are numbered as epochs from 0, so ``(doc_id, epoch, piece)`` is unique.
    The mixture's configured epochs are packed into separate sequences. A null or empty text yields one chunk
    containing only the EOS token, and long texts are split into full-length chunks. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    return pack(
        production.build_token_pieces(docs),
        production.SEQUENCE_TOKENS,
        production.MIXTURE_CONFIG.max_epochs,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_rule_abiding),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_to_recipe),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each under ``output_dir`` (default: scratch space)."""
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with passing_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.data, arguments.output)
