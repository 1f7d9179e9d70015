"""Provider peer comparisons by service mix and price."""

from claimloom.plans.peers.price_effects import provider_price_effects
from claimloom.plans.peers.segments import provider_service_segments

__all__ = ["provider_price_effects", "provider_service_segments"]
