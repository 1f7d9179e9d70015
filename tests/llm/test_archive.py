"""Byte-exact round-trip tests for WARC records in archives and files. All records are synthetic."""

from __future__ import annotations

import gzip
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from claimloom.llm.archive import Archive
from claimloom.llm.jobs import pages_archived
from claimloom.llm.warc import read_warc_files, write_warc_files
from tests.llm.corpus import table, write_corpus
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_df,
    collect_rows,
)


def make_record(
    block: bytes, content_type: str = "application/http; msgtype=response"
) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: response\r\ncontent-type:{content_type}\r\ncontent-length:  {len(block)}\r\n"
    return header.encode() + b"X-Note: caf\xe9\r\n\r\n" + block + b"\r\n\r\n"


BINARY = bytes(range(256)) + b"\r\n\r\n\r"
RECORDS = [
    make_record(b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + BINARY),
    make_record(b"HTTP/1.1 404 Gone\r\n\r\n" + BINARY),
    make_record(b"HTTP/1.1 200 OK\r\n\r\n" + make_record(b"nested")),
    make_record(b"HTTP/1.1 200 cut off\r\n"),
    make_record(b""),
    *[make_record(BINARY, "application/octet-stream")] * 2,
]

PAGES = [
    *(
        (n, f"https://example.org/{n}", "é" * 50)
        for n in [7, -2, -2, 9, 9, *range(100, 130)]
    ),
    *((n, "https://example.org/", "x" * 99) for n in (10, 11)),
    (12, None, None),
    (13, "https://example.org/\r\nWARC-Type: revisit\r\n\r\n", ""),
    (
        14,
        "",
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:crawl:c:page:7>\r\n\r\n\0" * 40_000,
    ),
    (None, "https://example.org/", "é" * 50),
]


@pytest.fixture(scope="module")
def page_archive(spark, tmp_path_factory) -> Archive:
    archive = Archive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.store_pages(table(spark, "pages", PAGES), "trial", "2025-01-31T12:00:00Z")
    return archive


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_pages_archived_matches_definition(spark, like_a_cluster, tmp_path, pages):
    source = write_corpus(spark, tmp_path, pages=pages)
    assert_matches_definition(pages_archived(spark, source), source, "pages_archived")


def test_page_records_are_well_formed_and_payloads_deduplicated(spark, page_archive):
    for record, payload, digest in collect_rows(page_archive.records()):
        header, _, body = record.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            len(body) == int(fields["Content-Length"]) + 4
            and sha256(payload).hexdigest() == digest
        )
        assert body[:-4].partition(b"\r\n\r\n")[2] == (
            b"" if fields["WARC-Type"] == "revisit" else payload
        )
    payloads_df = spark.read.parquet(f"{page_archive.folder}/payloads").select(
        "payload"
    )
    assert_same_rows(payloads_df, {((html or "").encode(),) for *_, html in PAGES})


def test_arbitrary_records_round_trip_unchanged(spark, target):
    archive = Archive(spark, target)
    archive.store_records(make_df(spark, "record binary", zip([*RECORDS, None])))
    assert_same_rows(archive.records().select("record"), zip(RECORDS))
    payloads_df = spark.read.parquet(f"{target}/payloads").select("payload")
    assert_same_rows(payloads_df, zip([BINARY, make_record(b"nested"), b""]))


@pytest.mark.parametrize("compressed", [True, False])
def test_archive_round_trips_through_warc_files(
    spark, page_archive, tmp_path, target, compressed
):
    write_warc_files(
        page_archive.records(),
        str(tmp_path / "files"),
        gzip=compressed,
        records_per_file=9,
    )
    Archive(spark, target).store_records(
        read_warc_files(spark, str(tmp_path / "files"), gzip=compressed)
    )
    assert_same_rows(
        Archive(spark, target).records(), collect_rows(page_archive.records())
    )


def test_warc_io_reads_per_record_gzip_and_preserves_bytes(spark, tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    write_warc_files(
        read_warc_files(spark, str(tmp_path / "in.warc.gz")), str(tmp_path / "out")
    )
    assert [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    ] == [b"".join(RECORDS)]


@pytest.mark.parametrize(
    "content",
    [RECORDS[0][:-20], RECORDS[0][:-9] + RECORDS[1], b"junk\r\n\r\n"],
    ids=range(3),
)
def test_corrupt_file_raises_warc_error(spark, tmp_path, content):
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match="WarcError"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("problem", ["damaged", "missing"])
def test_corrupt_or_missing_payload_raises(spark, page_archive, target, problem):
    payloads_df = spark.read.parquet(f"{page_archive.folder}/payloads").withColumn(
        "payload", lit(b"corrupted")
    )
    payloads_df.filter(lit(problem == "damaged")).write.parquet(f"{target}/payloads")
    with pytest.raises(FileNotFoundError):
        Archive(spark, target).records()
    spark.read.parquet(f"{page_archive.folder}/headers").write.parquet(
        f"{target}/headers"
    )
    with pytest.raises(Exception, match=f"a payload is {problem}"):
        Archive(spark, target).records().collect()
