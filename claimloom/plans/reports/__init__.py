"""Exact reports on spending, providers, billed items and members."""

from claimloom.plans.reports.decisions import (
    open_invoice_aging,
    provider_appeal_outcomes,
)
from claimloom.plans.reports.growth import spend_growth_drivers
from claimloom.plans.reports.items import (
    item_price_distribution,
    items_billed_together,
    overpriced_lines,
    top_items_per_provider,
)
from claimloom.plans.reports.members import (
    encounter_weekday_calendar,
    member_care_episodes,
    member_rolling_year_spend,
    member_spend_deciles,
)
from claimloom.plans.reports.providers import (
    billing_lag_by_provider,
    provider_monthly_trend,
    provider_payment_rates,
)
from claimloom.plans.reports.spending import (
    card_type_spend,
    claims_spend_rollup,
    payer_gender_spend,
    spend_without_active_card,
)

__all__ = [
    "billing_lag_by_provider",
    "card_type_spend",
    "claims_spend_rollup",
    "encounter_weekday_calendar",
    "item_price_distribution",
    "items_billed_together",
    "member_care_episodes",
    "member_rolling_year_spend",
    "member_spend_deciles",
    "open_invoice_aging",
    "overpriced_lines",
    "payer_gender_spend",
    "provider_appeal_outcomes",
    "provider_monthly_trend",
    "provider_payment_rates",
    "spend_growth_drivers",
    "spend_without_active_card",
    "top_items_per_provider",
]
