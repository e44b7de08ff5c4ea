"""Allow or block pages by URL, using explicit rules and falling back to host reputation.

A host's rate of good pages follows a hierarchical beta-binomial model. The host's prior is centred
on its registered domain, the domain's on its public suffix, and the suffix's on the whole corpus.
Prior strength at each level is estimated from the variance between siblings. Hosts with many
labelled pages are therefore scored on their own data, while hosts with few or none shrink towards
their parent's rate. Implemented entirely with DataFrame expressions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import double_literal, aliased_columns, quoted
from fillscope.llm.url_rules import (
    Rule,
    host_suffixes,
    create_rule_table,
    with_longest_rule,
)
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint

# Hierarchy columns from leaf to root. Each functionally determines the ones after it.
LEVELS = ("site", "domain", "suffix", "corpus")
# Bounds on the prior strength, as pseudo-counts of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0
# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "org.au",
    "org.uk",
)


@dataclass(frozen=True)
class ReputationPolicy:
    """A host is blocked if its rate of good pages is below ``min_good`` with ``confidence``."""

    min_good: float = 0.7
    confidence: float = 0.95
    suffixes: Sequence[str] = PUBLIC_SUFFIXES


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``) using rules and ``labels`` (``page_id``, ``good``).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (or null), ``verdict``,
    and the host's posterior mean ``reputation`` with its ``upper_bound``. Ties in rule length go to
    the longer host, then to the blocking rule. Large rule sets are best passed as a DataFrame with
    the fields of :class:`Rule`.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation. URLs
    are never truncated. Duplicate pages are all returned and counted. Labels with a null value or
    null id are ignored, and multiple labels for a page are averaged. Without any labels, only rules
    can block a page. Empty input returns no rows, and other columns are ignored.
    """
    if not isinstance(rules, DataFrame):
        rules = create_rule_table(pages.sparkSession, rules)
    hosts = host_reputation(pages, labels, policy).select(
        "site", "reputation", "upper_bound"
    )
    reputation_verdict = (
        f"IF(upper_bound < {double_literal(policy.min_good)}, 'block', 'allow')"
    )
    return (
        LookupTable(hosts, "site")
        .attach(with_longest_rule(_with_url_parts(pages), rules))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            *aliased_columns(verdict=f"coalesce(rule_verdict, {reputation_verdict})"),
            "reputation",
            "upper_bound",
        )
    )


def label_prose_quality(
    pages: DataFrame, max_symbol_ratio: float = 0.1, min_letters: int = 200
) -> DataFrame:
    """Return ``page_id`` and a heuristic ``good`` label from ``html``, for unlabelled crawls.

    A page is good if its visible text has at least ``min_letters`` alphanumeric characters and the
    ratio of symbols (excluding punctuation) to alphanumerics is at most ``max_symbol_ratio``. Null
    HTML gets a null label.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*+>|&(?!amp;)#?\w++;"
    visible_text = F.replace(
        F.regexp_replace("html", markup_pattern, ""), F.lit("&amp;"), F.lit("&")
    )
    stripped_text = F.regexp_replace(visible_text, r"""[\s.,;:!?'"()-]+""", "")
    char_counts = pages.select("page_id", stripped_text.alias("shown")).select(
        "page_id",
        F.length("shown").alias("signs"),
        F.length(F.regexp_replace("shown", r"[^\p{L}\p{M}\p{N}]+", "")).alias(
            "letters"
        ),
    )
    is_good = (
        f"letters >= {min_letters} AND signs - letters <= {max_symbol_ratio} * letters"
    )
    return char_counts.select("page_id", *aliased_columns(good=is_good))


def host_reputation(
    pages: DataFrame, labels: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute the reputation of each ``site`` (a host without user info, port or trailing dot).

    Each row has the ``domain`` and ``suffix``, the ``good`` and ``labelled`` page counts, and the
    posterior's ``alpha``, ``beta``, mean (``reputation``) and one-sided ``upper_bound``.
    """
    mean_labels = labels.groupBy("page_id").agg(
        *aliased_columns(good="avg(double(good))")
    )
    sites = (
        _with_url_parts(pages)
        .join(mean_labels, "page_id", "left")
        .groupBy("site")
        .agg(
            *aliased_columns(
                good="coalesce(sum(good), 0)", labelled="double(count(good))"
            )
        )
    )
    posterior = _with_beta_posterior(
        checkpoint(_with_domain_levels(sites, policy.suffixes)), LEVELS
    )
    z = NormalDist().inv_cdf(policy.confidence)
    return posterior.drop("corpus").select(
        "*",
        *aliased_columns(
            reputation="alpha / (alpha + beta)",
            upper_bound=f"1 - {_lower_beta_quantile('beta', 'alpha', z)}",
        ),
    )


def _with_url_parts(pages: DataFrame) -> DataFrame:
    part_template = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
    host = f"translate({part_template.format(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return pages.select(
        "page_id", *aliased_columns(host=host, path=part_template.format(2))
    ).withColumn("site", F.regexp_replace("host", r"(?s)\A.*@|\.?(:[0-9]*)?\z", ""))


def _with_domain_levels(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the remaining ``LEVELS`` columns. An IP address is its own domain, with an empty suffix."""
    suffix_literals = ", ".join([*map(quoted, suffixes), "NULL"])
    candidates = host_suffixes(
        "site", max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    )
    suffix = f"element_at(filter({candidates}, (tail, dots) -> dots = 0 OR tail IN ({suffix_literals})), -1)"
    domain = F.expr("substring_index(site, '.', -size(split(ending, '[.]')) - 1)")
    is_ip_address = F.col("site").rlike(r"\A([0-9.]+|\[.*\])\z")
    return sites.withColumn("ending", F.expr(suffix)).select(
        *sites.columns,
        F.when(is_ip_address, sites.site).otherwise(domain).alias("domain"),
        F.when(is_ip_address, "").otherwise(F.col("ending")).alias("suffix"),
        F.lit("").alias("corpus"),
    )


def _with_beta_posterior(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior's ``alpha`` and ``beta`` to counts that have one row per ``levels[0]``."""
    counts = counts.select(*levels, "good", "labelled")
    if len(levels) == 1:
        return counts.select(
            "*", *aliased_columns(alpha="1 + good", beta="1 + labelled - good")
        )
    parent_stats = checkpoint(
        counts.groupBy(*levels[1:]).agg(
            *aliased_columns(
                siblings="count_if(labelled > 0)",
                good_squares="sum(try_divide(good * good, labelled))",
                size_squares="sum(labelled * labelled)",
                good="sum(good)",
                labelled="sum(labelled)",
            )
        )
    )
    strength = double_literal(_estimate_prior_strength(parent_stats))
    priors = _with_beta_posterior(parent_stats, levels[1:]).select(
        levels[1], *aliased_columns(prior="alpha / (alpha + beta)")
    )
    posterior = aliased_columns(
        alpha=f"{strength} * prior + good",
        beta=f"{strength} * (1 - prior) + labelled - good",
    )
    return (
        LookupTable(priors, levels[1])
        .attach(counts)
        .select(*counts.columns, *posterior)
    )


def _estimate_prior_strength(parent_stats: DataFrame) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, by the method of moments.

    The variance between siblings in excess of binomial variance gives the intraclass correlation
    ``rho`` (Kleinman, 1973), and the strength is ``1 / rho - 1``.
    """
    binomial_variance = "good / labelled * (1 - good / labelled)"
    excess_variance = (
        f"good_squares - good * good / labelled - {binomial_variance} * (siblings - 1)"
    )
    max_excess_variance = (
        f"{binomial_variance} * (labelled - size_squares / labelled - (siblings - 1))"
    )
    multi_child_stats = parent_stats.where("siblings > 1")
    rho = multi_child_stats.selectExpr(
        f"try_divide(sum({excess_variance}), sum({max_excess_variance}))"
    ).first()[0]
    if rho is None:
        return WEAKEST_PRIOR
    return round(max(1 / max(rho, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR), 6)


def _lower_beta_quantile(alpha: str, beta: str, z: float) -> str:
    """Build a SQL expression for the beta quantile at z-score ``-z``.

    Uses Paulson's cube-root approximation (1942), which requires shape parameters of at least 0.5,
    so smaller values are clamped.
    """
    a = f"greatest({alpha}, 0.5D)"
    b = f"greatest({beta}, 0.5D)"
    z = double_literal(z)
    u, v = f"(1 / (9 * {a}))", f"(1 / (9 * {b}))"
    margin = f"greatest(pow(1 - {u}, 2) - {z} * {z} * {u}, 0)"
    spread = f"sqrt({margin} * {v} + pow(1 - {v}, 2) * {u})"
    root = f"{margin} / ((1 - {u}) * (1 - {v}) + {z} * {spread})"
    return f"(1 - {b} / ({b} + {a} * pow({root}, 3)))"
