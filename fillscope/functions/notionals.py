"""Exact notional arithmetic over the full range of valid amounts.

Price times size has up to 24 integer digits and 16 fractional digits, two more than Spark's maximum
decimal precision. A notional is therefore stored as two additive components: whole ``trillions``
and the ``rest``. ``trillions`` is nonzero only for fills of a trillion or more, so ``rest`` usually
holds the full value. The components are summed separately, which supports totals of 10^30.
"""

from dataclasses import dataclass

NOTIONAL_TYPE = "struct<trillions:bigint,rest:decimal(38,16)>"

_TRILLION = "1000000000000BD"


@dataclass(frozen=True)
class Notional:
    """A notional as a pair of Spark SQL expressions. ``str()`` renders a ``NOTIONAL_TYPE`` struct."""

    trillions: str
    rest: str

    @classmethod
    def column(cls, name: str) -> "Notional":
        """Reference an existing column of type ``NOTIONAL_TYPE``."""
        return cls(f"{name}.trillions", f"{name}.rest")

    @classmethod
    def product(cls, price: str, size: str) -> "Notional":
        """Multiply two amounts, splitting ``size`` into integer and fractional parts on overflow."""
        size_decimal = f"CAST({size} AS DECIMAL(21, 8))"
        price_decimal = f"CAST({price} AS DECIMAL(20, 8))"
        direct_product = f"try_cast(try_cast({price} AS DECIMAL(16, 8)) * {size_decimal} AS DECIMAL(28, 16))"
        integer_product = f"{price_decimal} * floor({size_decimal})"
        fractional_product = f"{price_decimal} * pmod({size_decimal}, 1)"
        return cls(
            f"IF({direct_product} IS NULL, {integer_product} DIV {_TRILLION}, 0)",
            f"coalesce({direct_product}, {integer_product} % {_TRILLION} + {fractional_product})",
        )

    def __str__(self) -> str:
        rest = f"CAST({self.rest} AS DECIMAL(38, 16))"
        return f"named_struct('trillions', bigint({self.trillions}), 'rest', {rest})"

    def __add__(self, other: "Notional") -> "Notional":
        return self._combined("+", other)

    def __sub__(self, other: "Notional") -> "Notional":
        return self._combined("-", other)

    def where(self, condition: str) -> "Notional":
        """Return the value if ``condition`` is true, otherwise null components that sums ignore."""
        return Notional(
            *(f"IF({condition}, {part}, NULL)" for part in (self.trillions, self.rest))
        )

    def total(self, over: str = "") -> "Notional":
        """Build a sum aggregate that defaults to 0. ``over`` is an optional window clause."""
        parts = (self.trillions, self.rest)
        return Notional(*(f"coalesce(sum({part}) {over}, 0)" for part in parts))

    def above(self, threshold: int) -> str:
        """Check whether the exact value is strictly greater than ``threshold``."""
        return f"({self.coarse} > {threshold}BD)"

    def rounded(self, places: int) -> str:
        """Round half away from zero to a decimal. ``places`` must be at most 4."""
        return f"round({self.coarse}, {places})"

    @property
    def double(self) -> str:
        """The value as a double."""
        return f"({self.trillions} * 1e12D + CAST({self.rest} AS DOUBLE))"

    @property
    def whole(self) -> str:
        """The value rounded down to an integer."""
        return f"({self.trillions} * {_TRILLION} + floor({self.rest}))"

    @property
    def order(self) -> str:
        """A sort key that preserves exact numeric order."""
        return f"struct({self.whole}, pmod({self.rest}, 1))"

    @property
    def coarse(self) -> str:
        """A reduced-scale decimal that compares exactly against any number with a scale of up to 5.

        A value with more decimal places maps to the midpoint of its scale-5 floor and ceiling.
        """
        midpoint = f"(floor({self.rest}, 5) + ceil({self.rest}, 5)) * 0.5"
        return f"(CAST({self.trillions} * {_TRILLION} AS DECIMAL(31, 0)) + {midpoint})"

    @property
    def fine(self) -> str:
        """The value as a single decimal at the full scale of 16; null for 10^21 or more."""
        parts = (f"{self.trillions} * {_TRILLION}", self.rest)
        return (
            f"({' + '.join(f'try_cast({part} AS DECIMAL(37, 16))' for part in parts)})"
        )

    def _combined(self, operator: str, other: "Notional") -> "Notional":
        # Use precision 37, since precision-38 operands would make Spark reduce the result's scale.
        rest_exprs = (
            f"CAST({value.rest} AS DECIMAL(37, 16))" for value in (self, other)
        )
        return Notional(
            f"({self.trillions} {operator} {other.trillions})",
            f"({operator.join(rest_exprs)})",
        )
