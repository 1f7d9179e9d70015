"""Keyset pagination over a document collection. Keys are compared by code point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from claimloom.functions.documents import SKIP_KEY, skip_reason
from claimloom.operators.ordered import running_sum, scan, with_row_number
from claimloom.scratch import materialize
from claimloom.sources.documents import read_documents, with_fields
from claimloom.sources.stores import Location

PAGE_SIZE = 50_000

# Expected number of sampled keys within a range of documents when estimating that range's upper bound.
_PROBES = 100


def validate_page_size(page_size: int) -> None:
    """Raise ValueError if `page_size` is not a positive integer."""
    if isinstance(page_size, bool) or not isinstance(page_size, int) or page_size < 1:
        raise ValueError(f"the page size must be a positive integer, not {page_size!r}")


def filter_after_cursor(documents: DataFrame, cursor: str | None) -> DataFrame:
    """Return documents whose key is strictly greater than `cursor`, or all documents if it is None."""
    return documents if cursor is None else documents.filter(col("doc_id") > cursor)


def _find_leading_range(documents: DataFrame, min_count: int) -> DataFrame | None:
    """Filter to a key range covering the first `min_count` documents (usually twice that), or return None.

    A plain sort with a limit would send that many documents from every partition to a single task. Instead,
    the upper bound is estimated from a sample of keys and used only if a count confirms it.
    """
    sampled_keys = (
        documents.select("doc_id")
        .sample(min(1.0, _PROBES / min_count), seed=1)
        .orderBy("doc_id")
        .take(2 * _PROBES)
    )
    if len(sampled_keys) < 2 * _PROBES:
        return None
    candidates = documents.filter(col("doc_id") <= sampled_keys[-1].doc_id)
    return candidates if candidates.count() >= min_count else None


def get_next_page(
    documents: DataFrame, cursor: str | None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return up to `page_size` documents after `cursor`, with a 1-based `position`."""
    validate_page_size(page_size)
    remaining = filter_after_cursor(documents, cursor)
    numbered = with_row_number(
        _find_leading_range(remaining, page_size) or remaining, ["doc_id"], "position"
    )
    return numbered.filter(col("position") <= page_size).withColumn(
        "position", col("position").cast("int")
    )


def beneficiaries_page_after_cursor(
    spark: SparkSession,
    source: Location,
    *,
    cursor: str | None = "M",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page after `cursor`, or the first page if it is None. A page's last key is the next cursor."""
    return get_next_page(read_documents(spark, source), cursor, page_size)


def _compute_skip_reasons(documents: DataFrame) -> DataFrame:
    """Return each `doc_id` with its skip reason, if any, in `skipped`; materialized so sorting does not reparse.

    Only documents containing the skip key, or a Unicode escape that could encode part of it, are parsed.
    """
    prefiltered = documents.withColumn(
        "doc", when(col("doc").rlike(rf"{SKIP_KEY}|\\u00[45]"), col("doc"))
    )
    return materialize(
        with_fields(prefiltered).select(
            "doc_id", skip_reason(col("fields")).alias("skipped")
        )
    )


def summarize_pages(documents: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per page with its key range and counts of fetched, written and skipped documents."""
    validate_page_size(page_size)
    page_no = expr(f"(position - 1) div {page_size}").alias("page_no")
    page_stats = (
        with_row_number(_compute_skip_reasons(documents), ["doc_id"], "position")
        .groupBy(page_no)
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("fetched"),
            count_if(col("skipped").isNull()).alias("written"),
            count_if(col("skipped") == "null").alias("skipped_null"),
            count_if(col("skipped") == "value").alias("skipped_value"),
        )
    )
    return scan(page_stats, [], ["page_no"], written_so_far=running_sum(col("written")))


def beneficiaries_page_audit(
    spark: SparkSession, source: Location, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Audit an extract by page: key range, fetched and written counts, and the running total."""
    return summarize_pages(read_documents(spark, source), page_size)


def take_pages_up_to_limit(
    documents: DataFrame, limit: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Take whole pages until they contain `limit` non-skipped documents. A negative limit returns all documents.

    The limit is only checked at page boundaries, so the result may exceed it. The leading key range is tried
    first; the fallback parses and ranks all documents if too many in that range are skipped.
    """
    if limit < 0:
        return documents
    count_exprs = {
        "fetched": running_sum(lit(1)),
        "written": running_sum(col("skipped").isNull().cast("int")),
    }
    limit_reached = (col("fetched") % page_size == 0) & (col("written") >= limit)
    for candidates in filter(
        None, [_find_leading_range(documents, limit + page_size), documents]
    ):
        running_counts = scan(
            _compute_skip_reasons(candidates), [], ["doc_id"], **count_exprs
        )
        last_key = running_counts.filter(limit_reached).agg(F.min("doc_id")).first()[0]
        if last_key is not None:
            return documents.filter(col("doc_id") <= last_key)
    return documents
