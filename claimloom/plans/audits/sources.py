"""Data quality checks to run on the source tables before a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from claimloom.functions.money import is_finite, total
from claimloom.operators.frames import union_by_name
from claimloom.operators.joins import join_summary
from claimloom.operators.rules import matching_rule_names
from claimloom.plans.claims import ClaimInputs
from claimloom.sources.documents import document_members, read_documents
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.stores import Location, open_store, open_target


def _build_quality_rules() -> dict[str, dict[str, Column]]:
    """Return each table's rules as predicates that are true for failing rows. Apply them after `_join_lookups`."""
    return {
        "invoices": {
            "invoices_no_encounter": col("has_encounter").isNull(),
            "invoices_no_lines": col("has_lines").isNull(),
            "invoices_no_date": col("invoice_date").isNull(),
            "invoices_before_encounter": col("invoice_date") < col("started_on"),
        },
        "invoice_lines": {
            "invoice_lines_no_invoice": col("has_invoice").isNull(),
            "invoice_lines_bad_price": ~is_finite("price") | (col("price") < 0),
            "invoice_lines_bad_quantity": ~is_finite("quantity")
            | (col("quantity") <= 0),
        },
        "encounters": {"encounters_no_card": col("has_card").isNull()},
        "cards": {
            "cards_no_key": col("id").isNull() | col("beneficiary_id").isNull(),
            "cards_repeated": col("copies") > 1,
        },
    }


def _join_lookups(inputs: ClaimInputs) -> dict[str, DataFrame]:
    def build_lookup(
        df: DataFrame, source_col: str, join_key: str, flag_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            col(source_col).alias(join_key), lit(True).alias(flag_col), *extra_cols
        )

    encounter_lookup = build_lookup(
        inputs.encounters, "id", "encounter_id", "has_encounter", "started_on"
    )
    invoice_lookup = build_lookup(inputs.invoices, "id", "invoice_id", "has_invoice")
    line_lookup = build_lookup(inputs.lines, "invoice_id", "id", "has_lines").distinct()
    card_lookup = build_lookup(
        inputs.cards, "beneficiary_id", "member_id", "has_card"
    ).distinct()
    return {
        "invoices": inputs.invoices.join(line_lookup, "id", "left").join(
            encounter_lookup, "encounter_id", "left"
        ),
        "invoice_lines": inputs.lines.join(invoice_lookup, "invoice_id", "left"),
        "encounters": join_summary(
            inputs.encounters, card_lookup, ["member_id"], "left"
        ),
        "cards": inputs.cards.groupBy(inputs.cards.columns).agg(
            count("*").alias("copies")
        ),
    }


def find_failing_rows(inputs: ClaimInputs) -> DataFrame:
    """Return one row per source row and failed `rule`, with the source row in a struct named after its table.

    Identical card rows are deduplicated; `failed_rows` is the number of source rows each entry represents.
    """
    enriched_tables = _join_lookups(inputs)

    def find_violations(table: str, rules: dict[str, Column]) -> DataFrame:
        row_count = col("copies") if table == "cards" else lit(1).cast("bigint")
        violations = enriched_tables[table].withColumn(
            "rule", explode(matching_rule_names(rules))
        )
        failed_count = row_count - (col("rule") == "cards_repeated").cast("int")
        return violations.select(
            "rule",
            failed_count.alias("failed_rows"),
            struct(*SCHEMAS[table].names).alias(table),
        )

    return union_by_name(
        find_violations(table, rules) for table, rules in _build_quality_rules().items()
    )


def source_validation(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Validate schemas, referential integrity and values; overwrite `quarantine` with failing rows and count them."""
    inputs = ClaimInputs.read(spark, source, providers=None)
    quarantine = open_target(spark, target, source).replace(
        "quarantine", find_failing_rows(inputs)
    )
    tables = {
        "invoices": inputs.invoices,
        "invoice_lines": inputs.lines,
        "encounters": inputs.encounters,
        "cards": inputs.cards,
    }
    checked_counts = union_by_name(
        tables[table]
        .agg(count("*").alias("checked_rows"))
        .withColumn("rule", explode(lit(list(rules))))
        for table, rules in _build_quality_rules().items()
    )
    return (
        union_by_name([checked_counts, quarantine.select("rule", "failed_rows")])
        .groupBy("rule")
        .agg(
            total("checked_rows").alias("checked_rows"),
            total("failed_rows").alias("failed_rows"),
        )
    )


def summarize_source_coverage(
    encounters: DataFrame, cards: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count members and their rows, grouped by which of the three sources they appear in."""
    count_to_flag = {
        "encounter_rows": "in_encounters",
        "card_rows": "in_cards",
        "documents": "in_documents",
    }
    member_rows = union_by_name(
        [
            encounters.select("member_id", lit(1).alias("encounter_rows")),
            cards.select(
                col("beneficiary_id").alias("member_id"), lit(1).alias("card_rows")
            ),
            document_members(documents).select("member_id", lit(1).alias("documents")),
        ]
    )
    member_counts = (
        member_rows.dropna(subset="member_id")
        .groupBy("member_id")
        .agg(*[count(c).alias(c) for c in count_to_flag])
    )
    return member_counts.groupBy(
        [(col(c) > 0).alias(flag_col) for c, flag_col in count_to_flag.items()]
    ).agg(count("*").alias("members"), *[F.sum(c).alias(c) for c in count_to_flag])


def member_source_coverage(spark: SparkSession, source: Location) -> DataFrame:
    """Reconcile members across encounters, the card file and the beneficiary collection."""
    return summarize_source_coverage(
        *open_store(spark, source).read_all("encounters", "cards"),
        read_documents(spark, source),
    )
