"""Estimates from sketches and small aggregates, for cases where exact results are unnecessary or not yet available."""

from claimloom.plans.estimates.items import (
    approx_frequent_items,
    approx_price_percentiles,
)
from claimloom.plans.estimates.members import approx_members_per_provider
from claimloom.plans.estimates.reserve import unbilled_claims_reserve

__all__ = [
    "approx_frequent_items",
    "approx_members_per_provider",
    "approx_price_percentiles",
    "unbilled_claims_reserve",
]
