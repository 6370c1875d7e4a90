"""Write pages as WARC archives, make whole-file gzip archives seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalize_archives`` decompresses it once and writes each record as a separate gzip member,
with a sidecar offset index. This gives every task random access to the records.

Executors read and write the files directly, so folders must be on shared storage.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from journeykit.errors import DataError, JourneyError
from journeykit.llm.batches import BATCH_BYTES, Batches, map_batches
from journeykit.llm.columns import int_div, text_or_empty
from journeykit.llm.sieve import filter_and_deduplicate
from journeykit.llm.warc_format import (
    BLANK_LINE,
    WarcRecord,
    encode_base32,
    format_record,
    escape_header_url,
    open_temp_file,
    resolve_filesystem,
    parse_records,
    commit_temp_file,
    published,
    parse_int64,
)
from journeykit.operators.skew import salted_join
from journeykit.sources.files import exists, resolve_hadoop_path
from journeykit.sources.scratch import materialize

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, url STRING"

# The WARC profile for a revisit record whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The target URI used for pages without a URL.
_PLACEHOLDER_URL = "about:blank"

_GZIP_WBITS = 16 + zlib.MAX_WBITS

_WRITTEN_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_STAGED_SCHEMA = _WRITTEN_SCHEMA.append(pa.field("draft", pa.string()))
_NORMALIZED_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to whole-file gzip archives and return each archive's ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    ``response`` and the rest become ``revisit`` records. Null ids sort last, and among duplicate rows only one is the
    response. Null HTML is treated as empty, and a null URL becomes ``about:blank``. Other columns are ignored.
    A task rolls over to a new archive after ``max_file_bytes`` of uncompressed records. Pages are never split.
    Empty input produces no archives. The folder must not already contain archives.

    A retried task may receive rows in a different order and produce different archives. Tasks therefore write
    hidden staging files, and only those from attempts that Spark accepted are committed. The rest stay hidden.
    """
    if exists(pages.sparkSession, f"{folder}/*.warc.gz"):
        raise JourneyError(f"{folder} already holds archives")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_staged_archives,
        folder=_qualify_path(pages.sparkSession, folder),
        date=date,
        max_bytes=max_file_bytes,
        level=level,
    )
    staged = map_batches(
        _build_captures(pages, min_revisit_bytes),
        write,
        from_arrow_schema(_STAGED_SCHEMA),
    )
    return materialize(
        map_batches(
            _repartition_per_row(staged),
            _publish_staged_archives,
            from_arrow_schema(_WRITTEN_SCHEMA),
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalize_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder``, with one gzip member per record and an index.

    Records are streamed one at a time, preserving their bytes and order. The index is JSON Lines with schema
    ``INDEX_SCHEMA``. Returns one row per distinct archive: ``source``, ``path``, ``n_records`` and
    ``error``. For a corrupt archive, records before the corruption are kept and ``error`` describes the failure.
    """
    paths = _repartition_per_row(archives.select("path").dropna().distinct())
    rewrite = partial(
        _rewrite_archives,
        folder=_qualify_path(archives.sparkSession, folder),
        level=level,
    )
    return materialize(
        map_batches(paths, rewrite, from_arrow_schema(_NORMALIZED_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries of all normalized archives in a folder."""
    if not exists(spark, f"{folder}/*{INDEX_SUFFIX}"):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return (
        spark.read.schema(INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )


def read_records(
    index: DataFrame, folder: str, payloads: bool = True, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the records for any subset of index entries, with one task per ``split_bytes`` of an archive.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``,
    ``refers_to`` (a page id), ``url``, ``record_id``, ``refers_to_record`` and ``payload``, which is null unless
    ``payloads`` is true. Size and digest are computed from the bytes read. Revisit records store no payload,
    so their size and digest come from their headers.
    """
    members = F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("members")
    splits = index.groupBy(
        "archive", int_div(F.col("offset"), split_bytes).alias("split")
    ).agg(members)
    read = partial(
        _read_splits,
        folder=_qualify_path(index.sparkSession, folder),
        payloads=payloads,
    )
    return map_batches(
        _repartition_per_row(splits), read, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that executors resolve it the same way Spark does."""
    file_system, location = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(location).toString()


def _repartition_per_row(work_items: DataFrame) -> DataFrame:
    """Use as many partitions as rows. Each row refers to a lot of data, so row size must not drive partitioning."""
    materialized = materialize(work_items)
    return materialized.repartition(max(materialized.count(), 1))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per WARC record. Duplicates are detected by digest alone, and only responses have a ``payload``."""
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    hashed_pages = pages.select(
        F.struct(page_id.isNull().alias("unnamed"), page_id.alias("id"), "url").alias(
            "page"
        ),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    is_eligible = F.col("size") >= min_revisit_bytes
    candidates = materialize(
        hashed_pages.drop("payload")
        .where(is_eligible)
        .withColumn("row", F.monotonically_increasing_id())
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.min(F.struct("page", "row")).alias("first"), F.count("*").alias("copies")
    )
    originals = materialize(digest_groups.where("copies > 1").drop("copies"))
    with_originals = salted_join(candidates, originals, ["digest"], "left")
    is_revisit = F.coalesce(F.col("row") != F.col("first.row"), F.lit(False))

    key = F.struct("digest", "page").alias("key")
    keep_flags = with_originals.groupBy(key).agg(
        F.bool_or(~is_revisit).alias("stays"), F.count("*").alias("n_rows")
    )
    keyed_payloads = hashed_pages.where(is_eligible).select(key, "size", "payload")
    responses = filter_and_deduplicate(keyed_payloads, keep_flags).select(
        "key.*", "size", "payload"
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(hashed_pages.where(~is_eligible))
    responses = responses.withColumn("named_by_payload", is_eligible)
    revisits = with_originals.where(is_revisit)
    return responses.unionByName(
        revisits.select(
            "page", "digest", "size", F.col("first.page").alias("original")
        ),
        allowMissingColumns=True,
    )


def _write_staged_archives(
    batches: Batches, folder: str, date: str, max_bytes: int, level: int
) -> Batches:
    captures = _iter_rows(batches)
    partition_id = TaskContext.get().partitionId()
    for file_index, first_capture in enumerate(captures):
        path = f"{folder}/pages-{partition_id:06d}-{file_index:03d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        n_bytes = 0
        temp_path, archive = open_temp_file(path)
        with archive:
            for n_records, capture in enumerate(
                chain([first_capture], captures), start=1
            ):
                record = _format_page_record(
                    capture, folder, f"{path}#{n_records}", date
                )
                archive.write(compressor.compress(record))
                n_bytes += len(record)
                if n_bytes >= max_bytes:
                    break
            archive.write(compressor.flush())
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "n_records": n_records, "draft": temp_path}], _STAGED_SCHEMA
        )


def _publish_staged_archives(batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            commit_temp_file(row["draft"], row["path"])
        yield batch.select(_WRITTEN_SCHEMA.names)


def _format_page_record(
    capture: dict, folder: str, record_uri: str, date: str
) -> bytes:
    """Serialize a capture. Revisitable responses derive their id from the payload digest so any task can reference them."""

    def make_record_id(uri: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, uri)}>"

    page = capture["page"]
    original = capture["original"]
    digest = encode_base32(capture["digest"])
    payload_uri = f"{folder}#{digest}"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(
            payload_uri if capture["named_by_payload"] else record_uri
        ),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_url(page["url"] or _PLACEHOLDER_URL),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(payload_uri),
            "WARC-Refers-To-Target-URI": escape_header_url(
                original["url"] or _PLACEHOLDER_URL
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["id"],
            "WARC-Truncated": "length",
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}\r\n\r\n"
    return format_record(fields, http_header.encode() + (capture["payload"] or b""))


def _rewrite_archives(batches: Batches, folder: str, level: int) -> Batches:
    for row in _iter_rows(batches):
        yield pa.RecordBatch.from_pylist(
            [_rewrite_archive(row["path"], folder, level)], _NORMALIZED_SCHEMA
        )


def _rewrite_archive(source: str, folder: str, level: int) -> dict:
    # Archives in different folders may share a name, so append a hash of the source path.
    stem = (
        posixpath.basename(source)
        .removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("._")[:48]
    )
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {
        "source": source,
        "path": f"{folder}/{name}",
        "n_records": 0,
        "error": None,
    }
    file_system, location = resolve_filesystem(source)
    with (
        published(report["path"] + INDEX_SUFFIX) as index,
        published(report["path"]) as archive,
        file_system.open_input_stream(location, compression=None) as compressed,
    ):
        offset = 0
        try:
            for record in parse_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                member = zlib.compress(bytes(record), level, _GZIP_WBITS)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    **_extract_index_fields(record),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                offset += len(member)
                report["n_records"] += 1
        except (DataError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
    return report


def _extract_index_fields(record: WarcRecord) -> dict:
    get_field = record.fields.get
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "url": get_field("warc-target-uri"),
    }


def _read_splits(batches: Batches, folder: str, payloads: bool) -> Batches:
    for split in _iter_rows(batches):
        first = split["members"][0]
        last = split["members"][-1]
        file_system, location = resolve_filesystem(f"{folder}/{split['archive']}")
        with file_system.open_input_file(location) as archive:
            content = archive.read_at(
                last["offset"] + last["length"] - first["offset"], first["offset"]
            )
        rows, n_bytes = [], 0
        for member in split["members"]:
            start = member["offset"] - first["offset"]
            record = next(
                parse_records(
                    io.BytesIO(
                        zlib.decompress(
                            content[start : start + member["length"]], _GZIP_WBITS
                        )
                    )
                )
            )
            rows.append(_record_to_row(record, payloads))
            n_bytes += len(record.header) + len(record.block)
            if n_bytes >= BATCH_BYTES or member is last:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, n_bytes = [], 0


def _record_to_row(record: WarcRecord, include_payload: bool) -> dict:
    get_field = record.fields.get
    http_header, payload = b"", record.block
    if get_field("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    row = _extract_index_fields(record) | {
        "page_id": parse_int64(get_field("warc-page-id")),
        "refers_to": parse_int64(get_field("warc-refers-to-page-id")),
        "refers_to_record": get_field("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        length_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})", http_header)
        digest = get_field("warc-payload-digest", "").rpartition(":")[2]
        return row | {
            "payload_bytes": length_match and int(length_match[1]),
            "payload_digest": digest or None,
        }
    digest = encode_base32(hashlib.sha1(payload).digest())
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload if include_payload else None,
    }
