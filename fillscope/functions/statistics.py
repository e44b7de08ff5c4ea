"""Statistical expressions for use in grouped aggregations and window functions."""

from fillscope.functions.amounts import safe_divide
from fillscope.functions.expressions import double_literal

# The exchange trades every day of the year.
TRADING_DAYS_PER_YEAR = 365


def sharpe_ratio(
    daily_pnl: str, *, population: bool = False, risk_free: float = 0.0, over: str = ""
) -> str:
    """Compute the annualized Sharpe ratio of daily PnL; 0 for a single day or constant PnL.

    ``risk_free`` is an amount per day. Constant PnL is detected on the exact values because
    floating-point error can produce a nonzero standard deviation.
    """
    stddev_func = "stddev_pop" if population else "stddev_samp"
    mean = safe_divide(f"sum({daily_pnl}) {over}", f"count(*) {over}")
    daily_sharpe = safe_divide(
        f"{mean} - {double_literal(risk_free)}",
        f"{stddev_func}(CAST({daily_pnl} AS DOUBLE)) {over}",
    )
    has_variance = f"min({daily_pnl}) {over} < max({daily_pnl}) {over}"
    return f"coalesce(IF({has_variance}, {daily_sharpe} * sqrt({TRADING_DAYS_PER_YEAR}), NULL), 0D)"


def z_score(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, treating a zero or undefined standard deviation as 1."""
    return f"(({value} - {mean}) / IF({stddev} > 0, {stddev}, 1D))"


def exponential_from_hash(hash_expr: str) -> str:
    """Derive a deterministic sample from the standard exponential distribution using a 64-bit hash.

    For weighted sampling, divide each sample by its weight. Each result is then the minimum with
    probability proportional to that weight.
    """
    return f"-ln((shiftrightunsigned({hash_expr}, 11) + 1) / {2**53})"
