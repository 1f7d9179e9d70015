"""Audits of source data quality, row loss and fan-out in the claims joins, and suspicious billing."""

from claimloom.plans.audits.billing import (
    invoice_line_reconciliation,
    provider_mismatches,
    resubmitted_invoices,
)
from claimloom.plans.audits.claims import (
    claims_column_profile,
    claims_fanout_audit,
    claims_join_losses,
)
from claimloom.plans.audits.duplicates import (
    encounters_registered_twice,
    lines_billed_twice,
)
from claimloom.plans.audits.sources import member_source_coverage, source_validation

__all__ = [
    "claims_column_profile",
    "claims_fanout_audit",
    "claims_join_losses",
    "encounters_registered_twice",
    "invoice_line_reconciliation",
    "lines_billed_twice",
    "member_source_coverage",
    "provider_mismatches",
    "resubmitted_invoices",
    "source_validation",
]
