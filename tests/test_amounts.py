"""Tests for decimal arithmetic, using Python's exact fractions as the reference."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from fillscope.functions import amounts
from fillscope.functions.expressions import case_when, quoted
from fillscope.functions.frames import create_local_dataframe
from fillscope.functions.notionals import Notional
from tests.compare import collect_rows

MAX_AMOUNT = "999999999999.99999999"
PRODUCT = Notional.product("a", "b")


def evaluate(
    spark, expression: str, pairs: list[tuple], dtype: str = "decimal(38, 16)"
) -> list:
    # Coalesce so the optimizer can't evaluate the expression itself and bypass code generation.
    df = create_local_dataframe(spark, pairs, f"a {dtype}, b {dtype}").coalesce(1)
    return [row[0] for row in collect_rows(df.selectExpr(str(expression)))]


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(int(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return magnitude if value >= 0 else -magnitude


def test_is_amount_accepts_only_plain_decimal_strings(spark):
    valid = ["0", "-0.0", "999999999999.99999999", "007.50"]
    invalid = ["", " 1", "1\n", "1.", ".5", "+1", "1e3", "NaN", "1,250.5", "١٢"]
    invalid += ["1" * 13, "0.123456789"]
    actual = evaluate(
        spark,
        amounts.is_amount("a"),
        [(text, "") for text in valid + invalid],
        "string",
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


@pytest.fixture(scope="module")
def factors() -> list[tuple[str, str]]:
    """Return pairs of amounts covering the full range of magnitudes and signs."""
    rng = random.Random(0)

    def generate_amount() -> str:
        bound = 10 ** rng.randint(1, 20) - 1
        return f"{Decimal(rng.randint(-bound, bound)).scaleb(-8):f}"

    pairs = [
        ("0.00000001", "0.00000001"),
        (MAX_AMOUNT, MAX_AMOUNT),
        (MAX_AMOUNT, f"-{MAX_AMOUNT}"),
    ]
    pairs += [
        ("0.005", "1"),
        ("-0.005", "1"),
        ("0.00499999", "1.00000201"),
        (MAX_AMOUNT, "0"),
    ]
    return pairs + [(generate_amount(), generate_amount()) for _ in range(300)]


def exact_products(factors: list[tuple[str, str]]) -> list[Fraction]:
    return [Fraction(a) * Fraction(b) for a, b in factors]


def test_products_and_sums_preserve_sixteen_decimal_places(spark, factors):
    def evaluate_exact(notional: Notional) -> list[Fraction]:
        return list(map(Fraction, evaluate(spark, notional, factors, "string")))

    assert (
        evaluate_exact(PRODUCT)
        == evaluate_exact(PRODUCT + PRODUCT - PRODUCT)
        == exact_products(factors)
    )
    assert evaluate_exact(PRODUCT.total()) == [sum(exact_products(factors))]


def test_notionals_of_any_magnitude_round_and_sort_exactly(spark, factors):
    rounded = evaluate(spark, PRODUCT.rounded(2), factors, "string")
    assert list(map(Fraction, rounded)) == [
        round_half_away_from_zero(value, 2) for value in exact_products(factors)
    ]
    sort_expr = (
        f"sort_array(collect_list(struct({PRODUCT.order}, array(a, b) AS pair))).pair"
    )
    assert exact_products(*evaluate(spark, sort_expr, factors, "string")) == sorted(
        exact_products(factors)
    )


def test_equal_quotients_produce_identical_doubles(spark):
    pairs = [
        (f"{Decimal('10001.1') * multiplier}", "3") for multiplier in range(1, 400)
    ]
    ratio_expr = amounts.divide_by_notional(amounts.parse_amount("a"), PRODUCT)
    (actual,) = set(evaluate(spark, ratio_expr, pairs, "string"))
    assert actual == pytest.approx(1 / 3, rel=1e-15)
    extremes = [(MAX_AMOUNT, MAX_AMOUNT), ("1", "0.00000001"), ("1", "0")]
    assert evaluate(spark, ratio_expr, extremes, "string") == [1e-12, 1e8, None]


def test_compare_ratio_uses_full_decimal_precision(spark):
    volume = Decimal(10_000_000)
    epsilon = Decimal("1e-16")
    pairs = [
        (10_000, volume),
        (10_004, volume),
        (10_000, volume - epsilon),
        (5, 0),
        (5, -1),
    ]
    actual = evaluate(spark, amounts.compare_ratio("a", "b", "<=", 0.001), pairs)
    assert actual == [True, False, False, None, True]


def test_exceeds_mean_uses_strict_inequality(spark):
    pairs = [(2, 3), (2 + Decimal("1e-16"), 3), (0, 0)]
    assert evaluate(spark, amounts.exceeds_mean("a", "b", "3", 2), pairs) == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(("places", "times"), [(0, 1), (2, 1), (1, 100), (4, 10_000)])
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, places, times):
    rng = random.Random(places)
    pairs = [
        (Decimal("2.0049999999999999"), 1),
        (Decimal("-2.005"), 1),
        (23, 80),
        (-5, 2),
        (5, -2),
    ]
    pairs += [
        (Decimal(rng.randint(-(10**15), 10**15)).scaleb(-8), n) for n in range(1, 200)
    ]
    actual = evaluate(
        spark, amounts.rounded_ratio("a", "b", places, times), [*pairs, (1, 0)]
    )
    assert actual.pop() is None
    expected = [
        round_half_away_from_zero(Fraction(a) * times / b, places) for a, b in pairs
    ]
    assert actual == list(map(float, expected))


def test_ratios_of_large_totals_do_not_overflow(spark):
    pairs = [(10**13 - 1, 3 * 10**16), (10**13, 3 * 10**16), (-2 * 10**21, 3 * 10**21)]
    actual = evaluate(spark, amounts.rounded_ratio("a", "b", 4, times=10_000), pairs)
    assert actual == [3.3333, 3.3333, -6666.6667]


def test_least_significant_digit_of_large_total_breaks_rounding_tie(spark):
    perturbation = Notional.product("a", "0.00000001")
    numerator = Notional.product("100500000000", "200000000000") + perturbation
    ratio_expr = amounts.rounded_ratio(
        numerator, Notional.product("b", "200000000000"), 2
    )
    pairs = [(delta, "100000000000") for delta in ("-0.00000001", "0", "0.00000001")]
    assert evaluate(spark, ratio_expr, pairs, "string") == [1.0, 1.01, 1.01]


def test_floating_point_error_does_not_affect_rounding_ties(spark):
    pairs = [(23.0, 80.0), (-23.0, 80.0), (None, 1.0)]
    assert 23 / 80 * 100 < 28.75
    actual = evaluate(spark, amounts.rounded_double("a / b * 100", 1), pairs, "double")
    assert actual == [Decimal("28.8"), Decimal("-28.8"), None]


def test_labels_are_escaped_and_null_conditions_fall_through(spark):
    label = "it's \\ $5"
    assert evaluate(spark, quoted(label), [(1, 1)], "int") == [label]
    case_expr = case_when({"first": "a > 0", label: "b > 0"}, otherwise="last")
    assert evaluate(spark, case_expr, [(1, 1), (None, 1), (0, None)], "int") == [
        "first",
        label,
        "last",
    ]
