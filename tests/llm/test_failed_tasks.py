"""Tests that task retries do not affect results. Each input task fails once after emitting its rows out of order."""

import time
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.llm import warc
from journeykit.llm.batches import prepare_executors
from journeykit.llm.byte_bpe import encode_documents
from journeykit.llm.filter_audit import audit_filter_orders, materialize_failing_ids
from journeykit.llm.jaccard import near_duplicate_groups
from journeykit.llm.mixing import MixtureConfig, mix
from journeykit.llm.packing import pack
from journeykit.llm.production import audited_filters, build_token_pieces, triplets
from journeykit.llm.sharding import shard_documents
from journeykit.llm.vocabularies import vocabulary_path
from journeykit.runtime import get_session, run_together
from journeykit.sources.files import exists
from journeykit.sources.scratch import passing_scratch, create_scratch_folder
from tests.llm.corpus import make_df, make_edge_case_tables

ARCHIVE_BYTES = 200_000

# Synthetic pages that fill four archives in this order, but seven when sorted by their text.
PAGES = [
    (
        n,
        None,
        ("a" * ARCHIVE_BYTES if n % 4 == 3 else "b" * (ARCHIVE_BYTES // 4)) + str(n),
    )
    for n in range(16)
]


def archived(pages: DataFrame) -> DataFrame:
    """Write the pages to WARC archives, normalize the archives, and read the records back."""
    spark = pages.sparkSession
    raw_dir = create_scratch_folder(spark, "whole")
    seekable_dir = create_scratch_folder(spark, "seekable")
    warc.write_archives(pages, raw_dir, max_file_bytes=ARCHIVE_BYTES)
    warc.normalize_archives(warc.list_archives(spark, raw_dir), seekable_dir)
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
        "page_id", "payload_digest"
    )


JOBS = {
    "archives": archived,
    "audit": lambda docs: audit_filter_orders(
        materialize_failing_ids(docs, audited_filters()), orders=["ABCDE"]
    ),
    "duplicates": near_duplicate_groups,
    "mixture": partial(mix, recipe=MixtureConfig(corpus_share=0.5)),
    "sequences": lambda docs: pack(
        build_token_pieces(docs).select("doc_id", "piece", "length"), 4096
    ),
    "shards": partial(shard_documents, n_shards=3),
    "tokens": lambda docs: encode_documents(
        docs, vocabulary_path("byte_bpe_50k.tiktoken")
    ).select(F.md5("ids")),
    "triplets": triplets,
}


def inject_task_failure(df: DataFrame, sort_column: str) -> DataFrame:
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber():
            yield from batches
            return
        yield from pa.Table.from_batches(batches).sort_by(sort_column).to_batches(
            max_chunksize=1
        )
        time.sleep(1)
        raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_all() -> dict[tuple[str, bool], Counter]:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxBytesPerBatch": "50000",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    spark = get_session("local[8, 2]", settings)
    with passing_scratch(spark):
        prepare_executors(spark)
    (library_path,) = spark.sparkContext.listFiles
    assert exists(
        spark, library_path
    ), "an executor that joins later could not fetch the library"

    def run_job(name: str, fail: bool) -> Counter:
        if name == "archives":
            df = make_df(spark, "pages", PAGES).coalesce(1)
            sort_column = "html"
        elif name == "triplets":
            df = make_df(
                spark, "embeddings", make_edge_case_tables()["embeddings"]
            ).coalesce(2)
            sort_column = "label"
        else:
            df = make_df(
                spark, "documents", make_edge_case_tables()["documents"]
            ).coalesce(2)
            sort_column = "text"
        return Counter(
            map(
                tuple,
                JOBS[name](
                    inject_task_failure(df, sort_column) if fail else df
                ).collect(),
            )
        )

    return run_together(
        spark,
        {
            (name, fail): partial(run_job, name, fail)
            for name in JOBS
            for fail in (False, True)
        },
    )


@pytest.fixture(scope="module")
def results():
    """Run the jobs in a separate process, because the shared Spark session does not retry failed tasks."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(run_all).result()


@pytest.mark.parametrize("name", JOBS)
def test_task_retry_does_not_change_results(results, name):
    assert results[name, True] == results[name, False] != Counter()
