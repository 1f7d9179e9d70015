"""Jobs that ingest the sources, then rebuild and publish the claims table."""

from claimloom.plans.refresh.derived import (
    claims_csv_export,
    claims_one_row_per_line,
    claims_with_beneficiaries,
)
from claimloom.plans.refresh.full import (
    claims_full_refresh,
    claims_load_audit,
    claims_refresh_four_tables,
)
from claimloom.plans.refresh.preview import claims_preview, stored_table_preview
from claimloom.plans.refresh.staging import (
    cards_stage,
    provider_board_stage,
    relational_sources_ingest,
)

__all__ = [
    "cards_stage",
    "claims_csv_export",
    "claims_full_refresh",
    "claims_load_audit",
    "claims_one_row_per_line",
    "claims_preview",
    "claims_refresh_four_tables",
    "claims_with_beneficiaries",
    "provider_board_stage",
    "relational_sources_ingest",
    "stored_table_preview",
]
