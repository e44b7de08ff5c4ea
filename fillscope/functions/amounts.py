"""Exact decimal arithmetic on exchange amounts.

An amount is a decimal string with up to 12 integer digits and 8 fractional digits. Spark caps
precision at 38 and silently reduces the scale, to as low as 6, when a result type would exceed it.
These helpers choose operand types that preserve the scale. They accept both numeric expressions
and notionals.
"""

from decimal import Decimal
from fractions import Fraction

from fillscope.functions.notionals import Notional

Number = int | float | Decimal
ExactOperand = str | Notional

AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,8})?\z"
BASIS_POINTS = 10_000


def is_amount(text: str) -> str:
    """Check whether ``text`` is a well-formed amount. Null input yields null."""
    return f"({text} RLIKE r'{AMOUNT_PATTERN}')"


def parse_amount(text: str) -> str:
    """Cast an amount string to an exact decimal."""
    return f"CAST({text} AS DECIMAL(20, 8))"


def money_sum(value: str, over: str = "") -> str:
    """Sum scale-8 decimals, defaulting to 0 and leaving precision headroom for further arithmetic."""
    return f"CAST(coalesce(sum({value}) {over}, 0) AS DECIMAL(28, 8))"


def safe_divide(numerator: ExactOperand, divisor: ExactOperand) -> str:
    """Return the quotient as a double, or null if the divisor is 0 or null."""
    return f"try_divide({_to_double(numerator)}, {_to_double(divisor)})"


def divide_by_notional(amount: str, notional: Notional) -> str:
    """Divide like :func:`safe_divide`, but always produce the same double for equal quotients.

    Uses decimal division to 24 places, falling back to doubles only for quotients beyond 10^14.
    """
    scaled = f"CAST({amount} * {10**8}BD AS DECIMAL(28, 0)) * {10**10}BD"
    fine_quotient, coarse_quotient = (
        f"try_divide({scaled}, {divisor})"
        for divisor in (notional.fine, notional.coarse)
    )
    quotient = f"IF({notional.fine} IS NULL, {coarse_quotient}, {fine_quotient})"
    return (
        f"coalesce(CAST({quotient} AS DOUBLE) / 1e18D, {safe_divide(amount, notional)})"
    )


def compare_ratio(
    numerator: ExactOperand, divisor: ExactOperand, operator: str, threshold: Number
) -> str:
    """Compare an exact quotient with a threshold by cross-multiplying; null if the divisor is 0."""
    bound = Fraction(str(threshold))
    return f"({_ratio_comparison_sign(numerator, divisor, bound.numerator, bound.denominator)} {operator} 0)"


def exceeds_mean(
    value: ExactOperand, total: ExactOperand, count: str, factor: Number
) -> str:
    """Check whether ``value`` strictly exceeds ``factor`` times the exact mean ``total / count``."""
    multiplier = Fraction(str(factor))
    return f"({_product_difference_sign(value, f'{count} * {multiplier.denominator}', total, multiplier.numerator)} > 0)"


def rounded_ratio(
    numerator: ExactOperand, divisor: ExactOperand, places: int, times: int = 1
) -> str:
    """Multiply the exact quotient by ``times`` and round half away from zero, returning a double.

    Floating-point division finds the two candidates, and an exact comparison with their midpoint
    selects one. Beyond 15 digits a double cannot represent the midpoint, so ``rint`` is used.
    """
    scale_factor = times * 10**places
    quotient = f"{safe_divide(numerator, divisor)} * {scale_factor}"
    doubled_midpoint = f"try_cast(2D * floor({quotient}) + 1 AS DECIMAL(15, 0))"
    round_up = f"2 * {_ratio_comparison_sign(numerator, divisor, doubled_midpoint, 2 * scale_factor)} + sign({quotient}) > 0"
    return f"(coalesce(floor({quotient}) + int({round_up}), rint({quotient})) / {10**places})"


def percent(part: ExactOperand, total: ExactOperand, places: int = 1) -> str:
    """Return ``part`` as a rounded percentage of ``total``."""
    return rounded_ratio(part, total, places, times=100)


def rounded_mean(value: ExactOperand, places: int) -> str:
    """Build an aggregate that rounds the exact mean of the non-null values."""
    if isinstance(value, Notional):
        return rounded_ratio(value.total(), f"count({value.rest})", places)
    return rounded_ratio(f"sum({value})", f"count({value})", places)


def to_significant_decimal(value: str) -> str:
    """Convert a computed double to a decimal with 14 significant digits.

    This removes floating-point error, so 28.749999999999996 is treated as 28.75 in threshold
    comparisons and rounding ties.
    """
    return (
        f"try_cast(format_string('%.13e', CAST({value} AS DOUBLE)) AS DECIMAL(38, 14))"
    )


def rounded_double(value: str, places: int) -> str:
    """Round a computed double half away from zero."""
    return f"round({to_significant_decimal(value)}, {places})"


def _to_double(value: ExactOperand) -> str:
    return value.double if isinstance(value, Notional) else f"CAST({value} AS DOUBLE)"


def _ratio_comparison_sign(
    numerator: ExactOperand,
    divisor: ExactOperand,
    bound_num: int | str,
    bound_denom: int,
) -> str:
    """Return the sign of ``numerator / divisor - bound_num / bound_denom``, or null if undefined."""
    return f"{_product_difference_sign(numerator, bound_denom, divisor, bound_num)} * nullif(sign({_to_double(divisor)}), 0)"


def _product_difference_sign(
    left: ExactOperand,
    left_factor: int | str,
    right: ExactOperand,
    right_factor: int | str,
) -> str:
    """Return the exact sign of ``left * left_factor - right * right_factor``.

    Factors must be below 10^17. Integer and fractional parts are multiplied separately. The integer
    difference can be clamped to +/-10^18 because the fractional difference is always smaller.
    """

    def multiply_parts(value: ExactOperand, times: int | str) -> tuple[str, str]:
        is_notional = isinstance(value, Notional)
        integer_part, rest = (
            (value.whole, value.rest) if is_notional else (f"floor({value})", value)
        )
        factor = f"CAST({times} AS DECIMAL(17, 0))"
        return (
            f"{integer_part} * {factor}",
            f"CAST(pmod({rest}, 1) AS DECIMAL(16, 16)) * {factor}",
        )

    product_pairs = zip(
        multiply_parts(left, left_factor), multiply_parts(right, right_factor)
    )
    integer_diff, fractional_diff = map(" - ".join, product_pairs)
    clamped_diff = (
        f"CAST(least(greatest({integer_diff}, -{10**18}), {10**18}) AS DECIMAL(19, 0))"
    )
    return f"sign({clamped_diff} + ({fractional_diff}))"
