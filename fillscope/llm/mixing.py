"""Resample a corpus to target domain weights when documents have soft domain memberships.

A document with ``n`` tokens, membership ``p`` and sampling rate ``r`` contributes an expected
``r * n * p[d]`` tokens to domain ``d``. The rates are fitted by least squares on the domain totals,
using projected gradient descent. Each step runs one aggregation and collects one value per domain
to the driver; the rates stay distributed. Only native DataFrame expressions are used.
"""

import uuid
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import double_literal, aliased_columns, quoted
from fillscope.llm.screening import BitmapFilteredLookup
from fillscope.plans.scratch import checkpoint

STEPS_PER_CHECKPOINT = 4
# Stop early below this relative change in loss, as further steps are not worth the extra scans.
STALL_THRESHOLD = 1e-4
# Soft memberships also add tokens to other domains, so the scarcest domain cannot be fully used.
HEADROOM = 0.98

DomainTotals = dict[str, float]


@dataclass(frozen=True)
class Mix:
    """A fitted data mix, with the target and ``expected`` token counts for each domain.

    ``rates`` has the membership columns plus ``rate`` and ``copies``. ``copies`` is the rate
    stochastically rounded using a hash of the id, so it is unbiased and reproducible across runs.
    """

    rates: DataFrame
    targets: DomainTotals
    expected: DomainTotals

    def resample(self, docs: DataFrame) -> DataFrame:
        """Emit each row ``copies`` times with all its columns. Rows without a rate are kept once.

        If an id has several rates, all of its rows use the rounded mean of their ``copies``.
        """
        copies_col = f"copies_{uuid.uuid4().hex}"
        copies_by_id = self.rates.groupBy("doc_id").agg(
            *aliased_columns(**{copies_col: "int(round(avg(copies)))"})
        )
        overrides = copies_by_id.where(f"{copies_col} != 1")
        explode_expr = F.explode(
            F.array_repeat(F.lit(0), F.coalesce(copies_col, F.lit(1)))
        )
        resampled = (
            BitmapFilteredLookup(overrides, "doc_id")
            .attach(docs)
            .withColumn(copies_col, explode_expr)
        )
        return resampled.select([f"`{name}`" for name in docs.columns])


def fit_mix(
    memberships: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 0,
) -> Mix:
    """Fit sampling rates in ``[0, max_rate]`` that split ``total_tokens`` by domain ``weights``.

    ``memberships`` has ``doc_id``, ``n_tokens`` and ``membership``, a map of fractions that sum to
    1. The total defaults to the corpus's token count, capped by what the scarcest domain allows. A
    domain without a weight has a target of zero, and the weight of a domain without tokens is
    redistributed to the others. If no weight remains, as with empty input, every rate is 1.

    The fit converges once every domain's error is within ``tolerance`` times the total. If it does
    not converge, it warns and returns the closest rates found. Null counts and memberships add no
    tokens, duplicate rows are all counted, and other columns are ignored.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError(
            "Weights must not be negative, and the largest rate must be positive"
        )
    doc_memberships = checkpoint(memberships.select("doc_id", "n_tokens", "membership"))
    available = _count_available_tokens(doc_memberships)
    targets = _compute_token_targets(available, weights, total_tokens, max_rate)
    abs_tolerance = tolerance * sum(targets.values())
    rates, expected = _run_gradient_descent(
        doc_memberships, available, targets, max_rate, abs_tolerance, max_steps
    )
    if _max_absolute_error(expected, targets) > abs_tolerance:
        warnings.warn(f"The mix gives {expected} tokens, not {targets}", stacklevel=2)
    uniform = f"shiftrightunsigned(xxhash64({seed}L, doc_id), 11) / {2**53}"
    with_copies = rates.select(
        *doc_memberships.columns,
        "rate",
        *aliased_columns(copies=f"int(floor(rate + {uniform}))"),
    )
    return Mix(with_copies, targets, expected)


def _count_available_tokens(memberships: DataFrame) -> DomainTotals:
    shares = memberships.selectExpr(
        "n_tokens", "explode(membership) AS (domain, share)"
    )
    totals = shares.groupBy("domain").agg(
        *aliased_columns(tokens="sum(n_tokens * share)")
    )
    return {
        domain: _round_for_determinism(tokens)
        for domain, tokens in sorted(totals.collect())
        if tokens
    }


def _compute_token_targets(
    available: DomainTotals,
    weights: Mapping[str, float],
    total: float | None,
    max_rate: float,
) -> DomainTotals:
    weight_sum = sum(weights.get(domain, 0) for domain in available)
    if not weight_sum:
        return available
    shares = {domain: weights.get(domain, 0) / weight_sum for domain in available}
    if total is None:
        max_single_epoch_tokens = min(
            available[domain] / share for domain, share in shares.items() if share
        )
        total = min(
            sum(available.values()), HEADROOM * max_rate * max_single_epoch_tokens
        )
    return {domain: share * total for domain, share in shares.items()}


def _run_gradient_descent(
    memberships: DataFrame,
    available: DomainTotals,
    targets: DomainTotals,
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, DomainTotals]:
    """Run accelerated projected gradient descent, resetting momentum when the loss increases.

    Rates start out uniform. Each squared residual is divided by its domain's token count, and each
    gradient by its document's token count. The Hessian's rows then sum to 1, so a step size of 1 is
    stable for any corpus and no line search is needed.
    """

    def loss(totals: DomainTotals) -> float:
        return sum((totals[d] - targets[d]) ** 2 / available[d] for d in available)

    init_rate = min(
        sum(targets.values()) / sum(available.values()) if available else 1.0, max_rate
    )
    rates = memberships.select(
        "*",
        *aliased_columns(
            rate=double_literal(init_rate), previous=double_literal(init_rate)
        ),
    )
    expected = prev_expected = {
        domain: init_rate * tokens for domain, tokens in available.items()
    }
    share_exprs = {
        domain: f"coalesce(membership[{quoted(domain)}], 0)" for domain in available
    }
    steps_since_restart = 0
    for step in range(1, max_steps + 1):
        if _max_absolute_error(expected, targets) <= abs_tolerance:
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = {
            d: expected[d] + momentum * (expected[d] - prev_expected[d])
            for d in available
        }
        gradient = " + ".join(
            f"{share_exprs[d]} * {double_literal((lookahead[d] - targets[d]) / available[d])}"
            for d in available
        )
        updated_rate = (
            f"rate + {double_literal(momentum)} * (rate - previous) - ({gradient})"
        )
        projected_rate = (
            f"least(greatest({updated_rate}, 0), {double_literal(max_rate)})"
        )
        rates = rates.select(
            *memberships.columns, *aliased_columns(previous="rate", rate=projected_rate)
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint(rates)
        token_sums = rates.selectExpr(
            *(f"sum(rate * n_tokens * {share_exprs[d]})" for d in available)
        ).first()
        prev_expected, expected = expected, dict(
            zip(available, map(_round_for_determinism, token_sums))
        )
        if abs(loss(prev_expected) - loss(expected)) <= STALL_THRESHOLD * loss(
            prev_expected
        ):
            break
        steps_since_restart = (
            steps_since_restart + 1 if loss(expected) < loss(prev_expected) else 0
        )
    return rates, expected


def _max_absolute_error(expected: DomainTotals, targets: DomainTotals) -> float:
    return max(
        (abs(expected[domain] - targets[domain]) for domain in targets), default=0.0
    )


def _round_for_determinism(total: float) -> float:
    """Round a sum to 9 significant digits, as its last digits depend on task completion order."""
    return float(f"{total:.9g}")
