"""Graph analyses of members who share cards and providers who share members."""

from claimloom.plans.networks.cards import member_card_groups
from claimloom.plans.networks.patient_flow import provider_patient_flow_rank

__all__ = ["member_card_groups", "provider_patient_flow_rank"]
