"""Structured Streaming jobs that process the source tables incrementally as new files arrive.

Each job processes the data that has arrived since its last run, checkpoints its progress in the target
and returns its output table. Given a trigger `interval` such as '1 minute', it instead runs until its
query is stopped. No job sets a watermark, because late data must never be dropped.
"""

from claimloom.streaming.beneficiaries import stream_beneficiaries_load
from claimloom.streaming.change_log import (
    stream_change_delay_monitor,
    stream_invoice_upserts,
)
from claimloom.streaming.claims import stream_claims_enrichment, stream_price_scoring
from claimloom.streaming.matching import stream_invoice_encounter_match
from claimloom.streaming.totals import stream_provider_daily_totals

__all__ = [
    "stream_beneficiaries_load",
    "stream_change_delay_monitor",
    "stream_claims_enrichment",
    "stream_invoice_encounter_match",
    "stream_invoice_upserts",
    "stream_price_scoring",
    "stream_provider_daily_totals",
]
