"""A content-addressed archive of WARC records.

The `payloads` table stores deduplicated payloads, keyed by SHA-256 digest. The `headers` table stores each
record's exact header bytes and payload digest. Joining the two on the digest reconstructs the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    when,
    xxhash64,
)

from claimloom.llm.warc import (
    BLANK_LINE,
    build_capture_header,
    get_header_field,
    split_records,
)
from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize, release, short_lived_shuffles
from claimloom.sinks.folders import exists, success_marker_writer

# Below this size a reference to another record would be longer than the payload.
MIN_REVISIT_BYTES = 100


def parse_page_id(record_id: Column) -> Column:
    """Extract the `page_id` from a record id generated by `Archive.store_pages`."""
    return regexp_extract(record_id, ":page:(-?[0-9]+)>$", 1).try_cast("long")


def _value_or_raise(value: Column, is_valid: Column, message: str) -> Column:
    return when(is_valid, value).otherwise(
        raise_error(concat(lit(f"{message}: sha256:"), "digest"))
    )


@dataclass(frozen=True)
class Archive:
    """A write-once archive in a folder. The `headers` table is written last and marks the archive as complete."""

    spark: SparkSession
    folder: str

    def store_pages(
        self,
        pages: DataFrame,
        crawl: str,
        date: str,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Archive a record for each row of `page_id`, `url` and `html`, as fetched by `crawl` at the UTC `date`.

        The payload is the UTF-8 HTML, or empty if that is null. Among duplicate payloads of `min_revisit_bytes`
        or more, the lowest id gets a response record and the others get revisit records. Duplicate rows produce
        identical records, and a page with a null id is always a response.
        """
        payload = coalesce("html", lit("")).cast("binary")
        hashed_pages = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            sha2(payload, 256).alias("digest"),
        )
        metadata = materialize(
            hashed_pages.select(
                "page_id", "url", "digest", octet_length("payload").alias("size")
            )
        )
        first_ids = (
            metadata.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first"))
        )

        def build_record_id(page_id: Column) -> Column:
            return concat(lit(f"urn:crawl:{crawl}:page:"), page_id)

        record_id = build_record_id(
            coalesce(col("page_id").cast("string"), lit("unknown"))
        )
        refers_to = when(col("first") != col("page_id"), build_record_id(col("first")))
        header = build_capture_header(
            record_id, col("url"), lit(date), col("digest"), col("size"), refers_to
        )
        headers = join_summary(metadata, first_ids, ["digest"], "left")
        self._store(
            headers.select(
                header.alias("header"), "digest", refers_to.isNull().alias("inline")
            ),
            hashed_pages,
        )
        release(metadata)

    def store_records(self, records: DataFrame) -> None:
        """Archive each non-null binary `record` unchanged, regardless of its WARC type. Duplicates are kept."""
        parsed = split_records(
            records.select("record").filter(col("record").isNotNull())
        )
        header, body = col("header"), col("body")
        header_digest = regexp_extract(
            lower(get_header_field(header, "WARC-Payload-Digest")),
            "^sha256:([0-9a-f]{64})$",
            1,
        )
        is_reference = (
            (get_header_field(header, "WARC-Type") == "revisit")
            & (octet_length(body) == 0)
            & (header_digest != "")
        )
        hashed_records = parsed.select(
            header,
            body.alias("payload"),
            when(is_reference, header_digest)
            .otherwise(sha2(body, 256))
            .alias("digest"),
            (~is_reference.eqNullSafe(True)).alias("inline"),
        )
        self._store(hashed_records.drop("payload"), hashed_records.filter("inline"))

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        # Partial aggregation reduces a hot key's payload to one copy per task before the shuffle.
        checksum = xxhash64("payload")
        verified = _value_or_raise(
            any_value("payload"),
            F.min(checksum) == F.max(checksum),
            "two payloads share a digest",
        )
        deduped_payloads = payloads.groupBy("digest").agg(verified.alias("payload"))
        with short_lived_shuffles(self.spark):
            success_marker_writer(deduped_payloads).parquet(
                f"{self.folder}/payloads", compression="zstd"
            )
            success_marker_writer(headers).parquet(
                f"{self.folder}/headers", compression="zstd"
            )

    def records(self) -> DataFrame:
        """Return every stored `record`, byte for byte, with its full `payload` and that payload's `digest`.

        For a revisit record, `payload` is the referenced payload, or null if it is stored in another archive.
        Each payload is verified against its digest. A corrupt payload or a missing inline payload fails the job.
        """
        if not exists(self.spark, f"{self.folder}/headers/_SUCCESS"):
            raise FileNotFoundError(f"{self.folder} holds no complete archive")
        headers, payloads = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("headers", "payloads")
        )
        payload = col("payload")
        is_inline = col("inline")
        verified = _value_or_raise(
            payload, sha2(payload, 256) == col("digest"), "a payload is damaged"
        )
        joined = headers.join(
            payloads.select("digest", verified.alias("payload")), "digest", "left"
        )
        body = when(
            is_inline,
            _value_or_raise(payload, payload.isNotNull(), "a payload is missing"),
        ).otherwise(lit(b""))
        return joined.select(
            concat("header", body, lit(BLANK_LINE.encode())).alias("record"),
            payload,
            "digest",
        )
