"""The claims dashboard: a metrics table and the HTML page that displays it."""

from claimloom.plans.dashboard.figures import claims_dashboard
from claimloom.plans.dashboard.star import claims_star_schema

__all__ = ["claims_dashboard", "claims_star_schema"]
