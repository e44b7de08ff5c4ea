"""Expressions for the notional, PnL and direction of a fill in the fact table."""

from fillscope.functions.amounts import parse_amount
from fillscope.functions.notionals import Notional

NOTIONAL = Notional.product("px", "sz")
CLOSED_PNL = parse_amount("closed_pnl")
FEE = parse_amount("fee")

# Aggregated notional columns in the daily rollups and per-trader tables.
VOLUME = Notional.column("volume")
TOTAL_VOLUME = Notional.column("total_volume")

IS_MAKER = "(NOT crossed)"

# The exchange's direction labels. Flips such as 'Long > Short' and spot fills match none of them.
OPENS = "startswith(dir, 'Open')"
OPENS_LONG = "startswith(dir, 'Open Long')"
OPENS_SHORT = "startswith(dir, 'Open Short')"
CLOSES = "startswith(dir, 'Close')"
CLOSES_LONG = "startswith(dir, 'Close Long')"
CLOSES_SHORT = "startswith(dir, 'Close Short')"


def sum_volume_if(condition: str) -> Notional:
    """Sum the notional of fills matching ``condition``, returning 0 if none match."""
    return NOTIONAL.where(condition).total()
