"""Build, parse, read and write WARC records (ISO 28500) as binary columns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    substring,
    substring_index,
    when,
)

from claimloom.llm.tasks import ship_package, slice_by_bytes

# A blank line terminates the WARC header, the HTTP header and the record itself.
BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_HEAD = re.compile(rb"[\r\n]*+(.+?\r\n\r\n)", re.DOTALL)
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)


class WarcError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE))


def build_capture_header(
    record_id: Column,
    url: Column,
    date: Column,
    digest: Column,
    size: Column,
    original_id: Column,
) -> Column:
    """Build the WARC and HTTP headers that precede the payload of a fetched HTML page.

    A non-null `original_id` makes this a revisit of that record, with no payload. Line breaks, tabs and spaces
    in `url` are percent-encoded to prevent header injection. A null `url` falls back to the record ID.
    """
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    is_revisit = original_id.isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": concat(lit("<"), record_id, lit(">")),
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(url, record_id),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": concat(lit("<"), original_id, lit(">")),
        "WARC-Payload-Digest": concat(lit("sha256:"), digest),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(_build_header_block("WARC/1.1", fields), http_header).cast("binary")


def get_header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a full record or just its headers. Returns null if the field is missing."""
    header = substring_index(record.cast("string"), BLANK_LINE, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Add `header` (including any HTTP header) and `body` columns parsed from each binary `record`.

    Concatenating the header, the body and a blank line reproduces the record. Both columns are null for a null record.
    """
    record = col("record")
    size = octet_length("record") - len(BLANK_LINE)

    def find_header_end(num_headers: int) -> Column:
        return octet_length(
            substring_index(record.cast("string"), BLANK_LINE, num_headers)
        ) + len(BLANK_LINE)

    is_http = lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    header_length = least(
        when(is_http, find_header_end(2)).otherwise(find_header_end(1)), size
    )
    with_header = records.withColumn("header", substring(record, 1, header_length))
    return with_header.withColumn(
        "body",
        substring(record, octet_length("header") + 1, size - octet_length("header")),
    )


def _pop_complete_records(buffer: bytearray, file: str) -> list[bytes]:
    """Remove and return the complete records at the start of `buffer`."""
    records, offset = [], 0
    while header_match := _RECORD_HEAD.match(buffer, offset):
        length_match = _CONTENT_LENGTH.search(header_match[1])
        if not length_match or not header_match[1].startswith(b"WARC/"):
            raise WarcError(f"{file} holds something that is no WARC record")
        end = header_match.end() + int(length_match[1]) + len(BLANK_LINE)
        if end > len(buffer):
            break
        if not buffer.endswith(BLANK_LINE.encode(), 0, end):
            raise WarcError(
                f"{file} holds a record that does not end where its length says"
            )
        records.append(bytes(buffer[header_match.start(1) : end]))
        offset = end
    del buffer[:offset]
    return records


def _parse_record_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse consecutive file chunks into records, using only Content-Length to find where each record ends."""
    current_file, buffer = None, bytearray()

    def finalize_file() -> None:
        if buffer.strip():
            raise WarcError(f"{current_file} ends within a record")
        buffer.clear()

    for batch in batches:
        for rows in slice_by_bytes(batch["chunk"]):
            files, records = [], []
            for file, chunk in zip(
                batch["file"][rows].to_pylist(), batch["chunk"][rows].to_pylist()
            ):
                if file != current_file:
                    finalize_file()
                    current_file = file
                buffer.extend(chunk)
                records += _pop_complete_records(buffer, file)
                files += [file] * (len(records) - len(files))
            yield pa.record_batch(
                {
                    "file": pa.array(files, pa.string()),
                    "record": pa.array(records, pa.binary()),
                }
            )
    finalize_file()


def read_warc_files(spark: SparkSession, path: str, *, gzip: bool = True) -> DataFrame:
    """Read the WARC files at `path` into `file` and `record` columns. A corrupt file fails the job.

    With `gzip`, files matching `*.gz` are streamed, whether they use whole-file or per-record compression.
    Otherwise, every file is treated as uncompressed and must fit in a task's memory.
    """
    ship_package(spark)
    if gzip:
        text_chunks = spark.read.text(path, lineSep=BLANK_LINE, pathGlobFilter="*.gz")
        chunks = text_chunks.select(
            "_metadata.file_path", concat("value", lit(BLANK_LINE)).cast("binary")
        )
    else:
        chunks = spark.read.format("binaryFile").load(path).select("path", "content")
    return chunks.toDF("file", "chunk").mapInArrow(
        _parse_record_stream, "file string, record binary"
    )


def write_warc_files(
    records: DataFrame,
    output_dir: str,
    *,
    gzip: bool = True,
    records_per_file: int = 20_000,
) -> None:
    """Write each non-null `record` byte for byte to files in a new directory. `gzip` enables whole-file compression."""
    unterminated = substring("record", 1, octet_length("record") - len(BLANK_LINE))
    lines = records.filter(col("record").isNotNull()).select(
        unterminated.cast("string")
    )
    writer = lines.write.options(maxRecordsPerFile=records_per_file, lineSep=BLANK_LINE)
    writer.text(output_dir, compression="gzip" if gzip else "none")
