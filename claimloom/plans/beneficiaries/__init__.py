"""Staging, pagination, extraction and inspection jobs for the beneficiary document collection."""

from claimloom.plans.beneficiaries.extract import (
    beneficiaries_csv_extract,
    beneficiaries_csv_extract_capped,
    beneficiaries_extract_resume,
)
from claimloom.plans.beneficiaries.inspection import (
    beneficiaries_enrolled_twice,
    beneficiaries_field_census,
    beneficiaries_local_dates,
)
from claimloom.plans.beneficiaries.paging import (
    beneficiaries_page_after_cursor,
    beneficiaries_page_audit,
)
from claimloom.plans.beneficiaries.staging import (
    beneficiaries_stage,
    beneficiaries_typed_stage,
)

__all__ = [
    "beneficiaries_csv_extract",
    "beneficiaries_csv_extract_capped",
    "beneficiaries_enrolled_twice",
    "beneficiaries_extract_resume",
    "beneficiaries_field_census",
    "beneficiaries_local_dates",
    "beneficiaries_page_after_cursor",
    "beneficiaries_page_audit",
    "beneficiaries_stage",
    "beneficiaries_typed_stage",
]
