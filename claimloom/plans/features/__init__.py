"""Feature engineering and exploratory feature analysis for the claims price model."""

from claimloom.plans.features.drift import claims_feature_drift
from claimloom.plans.features.screening import feature_price_correlations

__all__ = [
    "claims_feature_drift",
    "feature_price_correlations",
]
