"""Apply change logs and incremental batches to stored tables and track their history."""

from claimloom.plans.changes.cards import cards_upsert
from claimloom.plans.changes.claims import (
    claims_incremental_refresh,
    claims_month_backfill,
    claims_refresh_diff,
)
from claimloom.plans.changes.invoices import (
    invoice_version_history,
    invoices_merge_changes,
)

__all__ = [
    "cards_upsert",
    "claims_incremental_refresh",
    "claims_month_backfill",
    "claims_refresh_diff",
    "invoice_version_history",
    "invoices_merge_changes",
]
