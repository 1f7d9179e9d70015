"""Build the claims table by joining each invoice line to its invoice, encounter, member cards and provider.

The joins are inner and nothing is deduplicated, so a line fans out to one row per combination of member
card and provider board entry. Summing claims rows therefore overstates amounts; reports use
`claimed_invoices`, which counts the duplicates without generating them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from claimloom.operators.joins import join_summary
from claimloom.operators.keys import KeyFilter
from claimloom.plans.invoices import line_totals
from claimloom.scratch import materialize
from claimloom.session import run_concurrently
from claimloom.sources.board import broadcast_provider_lookup_if_small
from claimloom.sources.stores import Location, open_store, open_target

# Claims columns in output order, grouped by source table and mapped to their source column names.
INVOICE_COLUMNS = {
    "invoiceid": "id",
    "invoiceprovider": "provider",
    "service_type": "service_type",
    "diagnosed_date": "diagnosed_date",
    "invoice_date": "invoice_date",
    "encounter_id": "encounter_id",
    "invoiced_amount": "invoiced_amount",
}
LINE_COLUMNS = {
    "invoice_linesid": "id",
    "invoice_linesprovider": "provider",
    "invoice_linesname": "name",
    "quantity": "quantity",
    "price": "price",
}
ENCOUNTER_COLUMNS = {
    "encountersid": "id",
    "encountersprovider": "provider",
    "encounter_code": "encounter_code",
    "started_on": "started_on",
    "member_id": "member_id",
}
CARD_COLUMNS = {"parquetsid": "id", "status": "status", "card_type": "card_type"}
PROVIDER_COLUMNS = {"mondayapi_id": "mondayapi_id", "mondayapi_name": "mondayapi_name"}

CLAIM_COLUMNS = [
    *INVOICE_COLUMNS,
    *LINE_COLUMNS,
    *ENCOUNTER_COLUMNS,
    *CARD_COLUMNS,
    *PROVIDER_COLUMNS,
]


def _select_and_rename(
    df: DataFrame, column_mapping: dict[str, str], **join_key: str
) -> DataFrame:
    return df.select(
        [
            col(source).alias(name)
            for name, source in (join_key | column_mapping).items()
        ]
    )


@dataclass(frozen=True)
class ClaimInputs:
    """Input tables for claims, with source column names. The board join is skipped if `providers` is None."""

    invoices: DataFrame
    lines: DataFrame
    encounters: DataFrame
    cards: DataFrame
    providers: DataFrame | None

    @classmethod
    def read(
        cls, spark: SparkSession, source: Location, **overrides: DataFrame | None
    ) -> ClaimInputs:
        """Read the inputs not supplied in `overrides`, validating each against its schema."""
        store = open_store(spark, source)
        readers = {
            "invoices": lambda: store.read("invoices"),
            "lines": lambda: store.read("invoice_lines"),
            "encounters": lambda: store.read("encounters"),
            "cards": lambda: store.read("cards"),
            "providers": lambda: broadcast_provider_lookup_if_small(
                store.read("board_responses")
            ),
        }
        missing = [name for name in readers if name not in overrides]
        return cls(
            **overrides,
            **dict(
                zip(
                    missing,
                    run_concurrently(spark, [readers[name] for name in missing]),
                )
            ),
        )

    @property
    def invoice_rows(self) -> DataFrame:
        """Invoices with claims column names."""
        return _select_and_rename(self.invoices, INVOICE_COLUMNS)

    @property
    def line_rows(self) -> DataFrame:
        """Invoice lines with claims column names and the join key `invoiceid`."""
        return _select_and_rename(self.lines, LINE_COLUMNS, invoiceid="invoice_id")

    @property
    def encounter_rows(self) -> DataFrame:
        """Encounters with claims column names and the join key `encounter_id`."""
        return _select_and_rename(self.encounters, ENCOUNTER_COLUMNS, encounter_id="id")

    @property
    def card_rows(self) -> DataFrame:
        """Cards with claims column names and the join key `member_id`."""
        return _select_and_rename(self.cards, CARD_COLUMNS, member_id="beneficiary_id")

    @property
    def provider_rows(self) -> DataFrame:
        """The provider lookup with claims column names and the join key `invoiceprovider`."""
        return _select_and_rename(
            self.providers, PROVIDER_COLUMNS, invoiceprovider="mondayapi_code"
        )

    @property
    def line_counts(self) -> DataFrame:
        """The line count (`lines`) for each `invoiceid` with at least one line."""
        return line_totals(self.lines, "invoiceid").drop("line_total")


def build_claim_headers(inputs: ClaimInputs) -> DataFrame:
    """Join all inputs except the lines, returning one row per invoice, card and board entry."""
    invoices = inputs.invoice_rows
    if inputs.providers is not None:
        invoices = invoices.join(inputs.provider_rows, "invoiceprovider")
    return invoices.join(inputs.encounter_rows, "encounter_id").join(
        inputs.card_rows, "member_id"
    )


def _reorder_claim_columns(claims: DataFrame) -> DataFrame:
    columns = claims.columns
    return claims.select(
        [name for name in dict.fromkeys([*CLAIM_COLUMNS, *columns]) if name in columns]
    )


def attach_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join source-schema `lines` to `headers` to produce claims rows, with extra header columns last.

    If either side is small (e.g. a few changed invoices or a batch of new lines), the other is not shuffled.
    """
    return _reorder_claim_columns(
        _select_and_rename(lines, LINE_COLUMNS, invoiceid="invoice_id").join(
            headers, "invoiceid"
        )
    )


def join_lines(line_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Join all lines to all invoice headers. The lines, by far the largest input, are shuffled once.

    A sort-merge join spills instead of failing on a huge invoice, and leaves each file sorted by invoice,
    which compresses the repeated header values well.
    """
    return line_rows.join(headers.hint("merge"), "invoiceid")


def attach_all_lines(inputs: ClaimInputs, headers: DataFrame) -> DataFrame:
    """Join all lines to the full set of headers to produce claims rows, with extra header columns last."""
    return _reorder_claim_columns(join_lines(inputs.line_rows, headers))


def build_claims(inputs: ClaimInputs) -> DataFrame:
    """Build the full claims table."""
    return attach_all_lines(inputs, build_claim_headers(inputs))


def claims_of(invoices: DataFrame, inputs: ClaimInputs) -> DataFrame:
    """Build claims for `invoices` instead of `inputs.invoices`, pruning most unrelated lines before the join."""
    headers = materialize(build_claim_headers(replace(inputs, invoices=invoices)))
    return attach_lines(
        KeyFilter.of(headers, "invoiceid").narrow(inputs.lines, "invoice_id"), headers
    )


def build_unique_headers(
    inputs: ClaimInputs, providers: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per invoice whose lines would appear in claims, with its encounter and join fan-out.

    The fan-out (`copies`) is the provider's board entry count (`listings`) times the member's card count
    (`holdings`). `providers` must have one row per provider code, and `members` one row per member.
    """
    with_providers = join_summary(inputs.invoice_rows, providers, ["invoiceprovider"])
    invoices = join_summary(
        with_providers.join(inputs.encounter_rows, "encounter_id"),
        members,
        ["member_id"],
    )
    return invoices.withColumn("copies", col("listings") * col("holdings"))


def claimed_invoices(inputs: ClaimInputs) -> DataFrame:
    """Return one row per invoice in claims, with its line count (`lines`), `line_total` and fan-out (`copies`)."""
    listing_counts = inputs.provider_rows.groupBy("invoiceprovider").agg(
        count("*").alias("listings")
    )
    card_counts = inputs.card_rows.groupBy("member_id").agg(
        count("*").alias("holdings")
    )
    return build_unique_headers(inputs, listing_counts, card_counts).join(
        line_totals(inputs.lines, "invoiceid"), "invoiceid"
    )


def weighted_claim_parts(
    inputs: ClaimInputs, headers: DataFrame, columns: Sequence[str]
) -> list[tuple[DataFrame, list]]:
    """Return the materialized `headers` and the lines, each weighted and paired with its subset of `columns`.

    `weight` is the number of claims rows a row appears in, so values can be counted without the full join.
    """
    header_counts = headers.groupBy("invoiceid").agg(count("*").alias("weight"))
    line_counts = inputs.line_counts.withColumnRenamed("lines", "weight")
    return [
        (
            join_summary(headers, line_counts, ["invoiceid"]),
            [name for name in columns if name not in LINE_COLUMNS],
        ),
        (
            join_summary(inputs.line_rows, header_counts, ["invoiceid"]),
            [name for name in columns if name in LINE_COLUMNS],
        ),
    ]


def read_claims(spark: SparkSession, source: Location) -> DataFrame:
    """Build the claims table directly from the source tables without persisting it."""
    return build_claims(ClaimInputs.read(spark, source))


def load_or_refresh_claims(
    spark: SparkSession, source: Location, target: Location | None, refresh: bool = True
) -> DataFrame:
    """Return the target's `claims` table, rebuilding it from the source first if `refresh` is True."""
    store = open_target(spark, target, source)
    return (
        store.replace("claims", read_claims(spark, source))
        if refresh
        else store.load("claims")
    )
