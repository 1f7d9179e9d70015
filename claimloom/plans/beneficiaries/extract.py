"""CSV extracts of selected document fields, ordered by document key.

Documents with the skip flag are excluded. A missing field is written as `Null` and a JSON null as an
empty field. Spark reads all pages at once; page boundaries only determine where a limited extract ends.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from claimloom.functions.documents import (
    DATE_KEY_MARKER,
    STANDARD_FIELDS,
    format_extract_field,
    parse_timestamp,
    format_local_time,
)
from claimloom.operators.frames import create_literal_df, require_columns, union_by_name
from claimloom.plans.beneficiaries.paging import (
    PAGE_SIZE,
    filter_after_cursor,
    validate_page_size,
    take_pages_up_to_limit,
)
from claimloom.sinks.csv import read_extract, read_numbered_extract, write_extract
from claimloom.sinks.versioned import VersionedTable
from claimloom.sources.documents import (
    filter_skipped_documents,
    read_documents,
    with_typed_fields,
)
from claimloom.sources.schemas import ID, TEXT, schema_of
from claimloom.sources.stores import Location, open_target_folder

log = logging.getLogger(__name__)

LOCAL_ZONE = "Europe/Berlin"
KEYED_FIELDS = ("doc_id", *STANDARD_FIELDS)


def validate_time_zone(zone: str) -> None:
    """Raise ValueError if `zone` is not a valid time zone name."""
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, TypeError, ValueError) as error:
        raise ValueError(f"unknown time zone {zone!r}") from error


@dataclass(frozen=True)
class ExtractLayout:
    """Output fields and format options for an extract. The `doc_id` field refers to the document key.

    Timestamps in fields whose name contains DATE are written as local time in `zone`.
    """

    fields: Sequence[str] = STANDARD_FIELDS
    header: bool = True
    zone: str = LOCAL_ZONE

    def __post_init__(self):
        fields = self.fields
        if (
            not isinstance(fields, (list, tuple))
            or not fields
            or not all(isinstance(name, str) for name in fields)
        ):
            raise ValueError(
                f"the fields must be a list of one or more names, not {fields!r}"
            )
        if len(set(fields)) < len(fields):
            raise ValueError(f"a field is listed twice in {fields!r}")
        if not isinstance(self.header, bool):
            raise ValueError(
                f"the header switch must be True or False, not {self.header!r}"
            )
        validate_time_zone(self.zone)

    def text_of(self, field: str) -> Column:
        """Return an expression that formats `field` for CSV output."""
        if field == "doc_id":
            return col("doc_id")
        formatted = format_extract_field(col("fields"), field)
        if DATE_KEY_MARKER not in field:
            return formatted
        return coalesce(
            format_local_time(parse_timestamp(col("typed_fields")[field]), self.zone),
            formatted,
        )


def extract_collection(
    documents: DataFrame,
    folder: str,
    layout: ExtractLayout = ExtractLayout(),
    *,
    limit: int = -1,
    page_size: int = PAGE_SIZE,
) -> int:
    """Overwrite `folder` with an extract of `documents` and return the number of records written.

    With a non-negative `limit`, the extract stops at the end of the page in which the limit is reached.
    """
    require_columns(documents, ["doc_id", "doc"], "the collection")
    validate_page_size(page_size)
    if not isinstance(folder, str) or not folder:
        raise ValueError(f"the target must be a path, not {folder!r}")
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"the limit must be an integer, not {limit!r}")

    extract_df = filter_skipped_documents(
        take_pages_up_to_limit(documents, limit, page_size)
    )
    if any(DATE_KEY_MARKER in field for field in layout.fields):
        extract_df = with_typed_fields(extract_df)
    output_columns = {field: layout.text_of(field) for field in layout.fields}
    record_count = write_extract(
        extract_df, "doc_id", output_columns, folder, layout.header
    )
    log.info("Wrote %d records to %s.", record_count, folder)
    return record_count


def beneficiaries_csv_extract(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    collection: str = "beneficiaries",
    fields: Sequence[str] = STANDARD_FIELDS,
    header: bool = True,
    zone: str = LOCAL_ZONE,
    limit: int = -1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Overwrite the `<collection>_csv` folder with the selected fields in key order and read the records back."""
    layout = ExtractLayout(fields, header, zone)
    folder = open_target_folder(spark, target, source).path(f"{collection}_csv")
    extract_collection(
        read_documents(spark, source, collection),
        folder,
        layout,
        limit=limit,
        page_size=page_size,
    )
    return read_numbered_extract(spark, folder, fields, header)


def beneficiaries_csv_extract_capped(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    limit: int = 40_000,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Extract keys and standard fields up to the end of the page in which `limit` records are reached."""
    return beneficiaries_csv_extract(
        spark, source, target, fields=KEYED_FIELDS, limit=limit, page_size=page_size
    )


class ResumableExtract:
    """A checkpointed extract in which each run resumes after the previous run's last key.

    Run n writes `run=n` under `folder` and then checkpoints its cursor. Output without a checkpoint
    comes from an interrupted run: readers ignore it, and the next run overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: ExtractLayout = ExtractLayout(KEYED_FIELDS),
    ):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self._progress = VersionedTable(
            spark, f"{folder}/progress", schema_of(runs=ID, cursor=TEXT), key=[]
        )

    def progress(self) -> tuple[int, str | None]:
        """Return the number of completed runs and the last processed key."""
        checkpoint = self._progress.read().first()
        return tuple(checkpoint) if checkpoint else (0, None)

    def run(self, documents: DataFrame, stop_before: str | None = None) -> int:
        """Extract documents after the saved cursor and below `stop_before`, if set; return the record count."""
        completed_runs, cursor = self.progress()
        pending = filter_after_cursor(documents, cursor)
        if stop_before is not None:
            pending = pending.filter(col("doc_id") < stop_before)
        last_key = pending.agg(F.max("doc_id")).first()[0]
        if last_key is None and completed_runs > 0:
            return 0
        record_count = extract_collection(
            pending, self._run_folder(completed_runs + 1), self.layout
        )
        self._progress.replace(
            create_literal_df(
                self.spark,
                "runs bigint, cursor string",
                [(completed_runs + 1, last_key)],
            )
        )
        return record_count

    def read(self) -> DataFrame:
        """Read the records of all completed runs, tagged with their `run_no`."""
        completed_runs, _ = self.progress()
        if completed_runs == 0:
            raise FileNotFoundError(f"no run has finished in {self.folder}")
        return union_by_name(
            read_extract(
                self.spark,
                self._run_folder(run_no),
                self.layout.fields,
                self.layout.header,
            ).withColumn("run_no", lit(run_no))
            for run_no in range(1, completed_runs + 1)
        )

    def _run_folder(self, run_no: int) -> str:
        return f"{self.folder}/run={run_no:06d}"


def beneficiaries_extract_resume(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    pause_before: str | None = "U",
) -> DataFrame:
    """Run the resumable extract in `beneficiaries_runs` to completion and read it back.

    If `pause_before` is set, the first run stops before that key and a second resumes from the saved cursor.
    """
    documents = read_documents(spark, source)
    folder = open_target_folder(spark, target, source).path("beneficiaries_runs")
    if pause_before is not None:
        ResumableExtract(spark, folder).run(documents, stop_before=pause_before)
    resumed_extract = ResumableExtract(spark, folder)
    resumed_extract.run(documents)
    return resumed_extract.read().select("doc_id", "run_no", *STANDARD_FIELDS)
