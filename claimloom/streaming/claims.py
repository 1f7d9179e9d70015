"""Enrich incoming invoice lines into claim rows and predict their prices.

The other tables are treated as static during a run: they are joined once, when the first lines arrive,
and materialized in invoice order. Each micro-batch then reads only the invoice ranges it references.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from claimloom.operators.keys import KeyFilter
from claimloom.plans.claims import (
    ClaimInputs,
    attach_lines,
    build_claims,
    build_claim_headers,
    attach_all_lines,
)
from claimloom.plans.features.encoding import IDENTIFIERS, LINE_ID
from claimloom.plans.models.forest import ForestSettings
from claimloom.plans.models.price import (
    MODEL_FOLDER,
    SCORE_KEYS,
    PriceModel,
    SavedModels,
)
from claimloom.scratch import materialize, release
from claimloom.sources.schemas import ID, NUMBER, schema_of
from claimloom.sources.stores import Location
from claimloom.streaming.runs import FILES_PER_BATCH, StreamRun

_SCORES_SCHEMA = schema_of(
    **dict.fromkeys(SCORE_KEYS, ID), price=NUMBER, predicted_price=NUMBER
)


@dataclass
class LazyClaimHeaders:
    """Claim headers for all invoices, built on first access."""

    inputs: ClaimInputs

    @cached_property
    def stored(self) -> DataFrame:
        """All headers, materialized in invoice order."""
        return materialize(build_claim_headers(self.inputs).orderBy("invoiceid"))

    def claims_of(self, lines: DataFrame) -> DataFrame:
        """Build the claim rows for a cached micro-batch of invoice lines."""
        return attach_lines(
            lines, KeyFilter.of(lines, "invoice_id").narrow(self.stored, "invoiceid")
        )


def stream_claims_enrichment(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append claims for incoming invoice lines to `claims_live` without waiting for the next full refresh."""
    run = StreamRun(spark, source, target, "claims_live", files_per_batch, interval)
    inputs = ClaimInputs.read(spark, source, lines=run.read("invoice_lines"))
    return run.append_batches(
        inputs.lines, LazyClaimHeaders(inputs).claims_of, build_claims(inputs).schema
    )


def _train_initial_model(claims: DataFrame, settings: ForestSettings) -> PriceModel:
    """Train a price model on temporarily materialized claims, excluding identifier columns that no model uses."""
    null_identifiers = {name: lit(None) for name in IDENTIFIERS if name != LINE_ID}
    training_df = materialize(claims.drop(*null_identifiers))
    try:
        return PriceModel.train(training_df.withColumns(null_identifiers), settings)
    finally:
        release(training_df)


def _is_well_distributed(batch_df: DataFrame) -> bool:
    """Return whether a cached micro-batch has enough non-empty partitions to use more than half of the cluster's cores."""
    non_empty_partitions = batch_df.select(spark_partition_id()).distinct().count()
    return (
        2 * non_empty_partitions > batch_df.sparkSession.sparkContext.defaultParallelism
    )


def stream_price_scoring(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score claims for incoming invoice lines with the saved model and append the predictions to `prices_live`.

    The stream never retrains the model. If the target has no model yet, one is trained and saved first.
    """
    run = StreamRun(spark, source, target, "prices_live", files_per_batch, interval)
    inputs = ClaimInputs.read(spark, source)
    models = SavedModels(spark, run.target.path(MODEL_FOLDER))
    headers = LazyClaimHeaders(inputs)
    if not models.versions():
        models.save(
            _train_initial_model(attach_all_lines(inputs, headers.stored), forest)
        )
    model = models.latest()

    def score_batch(lines: DataFrame) -> DataFrame:
        # Repartition batches with few input files so that forest inference isn't concentrated in a few tasks.
        claims = headers.claims_of(lines)
        return model.score(
            claims if _is_well_distributed(lines) else claims.repartition(*SCORE_KEYS)
        )

    return run.append_batches(run.read("invoice_lines"), score_batch, _SCORES_SCHEMA)
