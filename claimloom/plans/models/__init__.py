"""Models that predict claim line prices, invoice payment likelihood and high-cost members.

The price jobs train on the `claims` table in their target. They rebuild it from the source first,
unless `refresh` is False because a full refresh has just written it.
"""

from claimloom.plans.models.payment import (
    invoice_payment_likelihood,
    payment_model_calibration,
)
from claimloom.plans.models.risk import member_high_cost_risk
from claimloom.plans.models.stacking import price_stacked_model

__all__ = [
    "invoice_payment_likelihood",
    "member_high_cost_risk",
    "payment_model_calibration",
    "price_stacked_model",
]
