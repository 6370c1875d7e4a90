"""Tests that pages round-trip through WARC files and normalization losslessly writes one gzip member per record."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from journeykit.errors import JourneyError
from journeykit.llm import warc
from journeykit.llm.queries import archived_pages
from journeykit.llm.queries_sql import ARCHIVED_PAGES
from journeykit.llm.warc_format import open_temp_file, commit_temp_file
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_sql,
    make_df,
    make_edge_case_tables,
    read_rows,
)

# Synthetic records as a third-party tool might write them. One has a fake record boundary in its content block.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: 14\r\n\r\n\r\n\r\nWARC/1.0\xff\x00\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3000000\r\n\r\n"
    + b"abc" * 1_000_000
    + b"\r\n\r\n",
]


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def members(path: str) -> list[bytes]:
    content = local(path).read_bytes()
    entries = [
        json.loads(line)
        for line in local(path + warc.INDEX_SUFFIX).read_text().splitlines()
    ]
    assert sum(entry["length"] for entry in entries) == len(content)
    return [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ]


def archive_sequentially(pages):
    """Yield the records expected from archiving the pages in ``page_id`` order."""
    first_ids = {}
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, page["page_id"] or 0)
    ):
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_types = ("response", "revisit")
        yield page["page_id"], len(payload), digest, record_types[
            payload in first_ids
        ], first_ids.get(payload)
        first_ids.setdefault(payload, page["page_id"])


def test_archived_pages_match_sql_and_sequential_reference(spark, any_corpus):
    records = archived_pages(spark, any_corpus)
    assert_matches_sql(records, any_corpus, ARCHIVED_PAGES)
    assert_rows(
        records.drop("url"), archive_sequentially(read_rows(any_corpus, "pages"))
    )


def test_pages_round_trip_through_response_and_revisit_records(
    spark, tmp_path, tiny_tasks
):
    pages = make_edge_case_tables()["pages"]
    archive_dir = str(tmp_path / "whole 100%")
    normalized_dir = str(tmp_path / "seekable")
    archives = warc.write_archives(
        make_df(spark, "pages", pages).repartition(2),
        archive_dir,
        1,
        max_file_bytes=4000,
    )
    reports = warc.normalize_archives(archives, normalized_dir).collect()
    assert len(reports) > 2
    for report in reports:
        assert b"".join(members(report.path)) == gzip.decompress(
            local(report.source).read_bytes()
        )

    records = warc.read_records(
        warc.read_index(spark, normalized_dir), normalized_dir, split_bytes=2000
    ).collect()
    payloads = {record.record_id: record.payload for record in records}
    restored = [
        (record.page_id, payloads[record.refers_to_record or record.record_id].decode())
        for record in records
    ]
    assert len(payloads) == len(pages)
    assert sorted(restored, key=repr) == sorted(
        [(page_id, html or "") for page_id, _, html in pages], key=repr
    )
    assert [record.record_type for record in records if not record.payload_bytes] == [
        "response"
    ] * 2
    with pytest.raises(JourneyError, match="already holds archives"):
        warc.write_archives(make_df(spark, "pages", pages), archive_dir)


def test_commit_is_idempotent_but_raises_for_missing_temp_file(tmp_path):
    path = tmp_path / "pages.warc.gz"
    temp_file, stream = open_temp_file(str(path))
    with stream:
        stream.write(b"whole")
    assert not path.exists()
    for _ in range(2):
        commit_temp_file(temp_file, str(path))
    assert path.read_bytes() == b"whole"
    with pytest.raises(FileNotFoundError):
        commit_temp_file(temp_file, str(tmp_path / "other.warc.gz"))


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    pages = make_df(
        spark, "pages", [(1, "http://example.org/\r\nWARC-Type: revisit", "")]
    )
    archives = warc.write_archives(pages, str(tmp_path))
    record = gzip.decompress(local(archives.first().path).read_bytes())
    assert (
        b"WARC-Target-URI: http://example.org/%0D%0AWARC-Type:%20revisit\r\n" in record
    )


def test_normalization_preserves_third_party_records_and_reports_corruption(
    spark, tmp_path
):
    valid_archive = gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    sources = {
        "sound": valid_archive,
        "cut": valid_archive[:-100],
        "plain": THIRD_PARTY_RECORDS[0],
        "junk": gzip.compress(THIRD_PARTY_RECORDS[0] + b"junk\n"),
    }
    for name, content in sources.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        reports = warc.normalize_archives(
            warc.list_archives(spark, str(tmp_path / "in")), output_dir
        ).collect()
    actual = {
        local(report.source).parent.name: members(report.path) for report in reports
    }
    assert actual == {
        "sound": THIRD_PARTY_RECORDS,
        "cut": THIRD_PARTY_RECORDS[:2],
        "plain": [],
        "junk": THIRD_PARTY_RECORDS[:1],
    }
    assert [
        local(report.source).parent.name for report in reports if not report.error
    ] == ["sound"]
    assert len(list(Path(output_dir).iterdir())) == 2 * len(sources)

    resources = warc.read_records(
        warc.read_index(spark, output_dir).filter("record_type = 'resource'"),
        output_dir,
    )
    assert_rows(resources.select("payload"), [(b"\r\n\r\nWARC/1.0\xff\x00",)] * 2)
