"""Exact sums of squared amounts, for computing variance without catastrophic cancellation.

Subtracting a term from a floating-point sum leaves rounding error, and an exact square needs up to
56 digits. Each amount is therefore split into three base-10^10 digits and treated as a polynomial.
Its square is stored as five coefficients, which are summed separately.
"""

from collections.abc import Sequence

NUM_COEFFICIENTS = 5

_BASE = 10**10
_SCALE_FACTOR = 10**8


def square_coefficients(amount: str) -> list[str]:
    """Return the coefficients of the square of a scale-8 decimal, lowest order first."""
    unscaled = f"CAST({amount} * {_SCALE_FACTOR}BD AS DECIMAL(28, 0))"
    parts = (
        f"{unscaled} % {_BASE}",
        f"({unscaled} DIV {_BASE}) % {_BASE}",
        f"{unscaled} DIV {_BASE**2}BD",
    )
    digits = list(enumerate(f"CAST({part} AS DECIMAL(10, 0))" for part in parts))
    return [
        _to_integer_decimal(
            " + ".join(
                f"{a} * {b}" for i, a in digits for j, b in digits if i + j == power
            )
        )
        for power in range(NUM_COEFFICIENTS)
    ]


def sample_variance(count: str, total: str, sum_of_squares: Sequence[str]) -> str:
    """Compute the sample variance as a double: exactly 0 for equal values, null for a single value.

    Carry propagation normalizes the coefficients of ``count * sum_of_squares - total^2`` into
    non-negative digits, which can then be summed as doubles without cancellation.
    """
    coefficients = (
        _to_integer_decimal(f"{count} * {a} - {b}")
        for a, b in zip(sum_of_squares, square_coefficients(total), strict=True)
    )
    digit = f"pmod(spread + so_far.carry, {_BASE})"
    carry = _to_integer_decimal(f"(spread + so_far.carry - {digit}) / {_BASE}BD")
    numerator = f"""aggregate(
        array({", ".join(coefficients)}),
        struct({_to_integer_decimal("0")} AS carry, 0D AS value, 1D AS unit),
        (so_far, spread) -> struct(
            {carry} AS carry,
            so_far.value + so_far.unit * {digit} AS value,
            so_far.unit * {_BASE} AS unit),
        so_far -> so_far.value + so_far.unit * so_far.carry)"""
    return f"try_divide({numerator}, {_SCALE_FACTOR**2}D * {count} * ({count} - 1))"


def _to_integer_decimal(value: str) -> str:
    return f"CAST({value} AS DECIMAL(38, 0))"
