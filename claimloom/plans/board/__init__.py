"""Contents and change history of the provider board, derived from landed API responses."""

from claimloom.plans.board.contents import provider_board_cells, provider_board_faults
from claimloom.plans.board.history import (
    invoices_provider_as_of,
    provider_name_history,
    unlisted_providers,
)

__all__ = [
    "invoices_provider_as_of",
    "provider_board_cells",
    "provider_board_faults",
    "provider_name_history",
    "unlisted_providers",
]
