"""Text domain classification on DataFrames using multinomial naive Bayes over hashed words."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import double_literal, aliased_columns, quoted
from fillscope.plans.scratch import checkpoint

# Together these limit the broadcast weights to 34 MB.
WORD_BUCKETS = 65_536
MAX_DOMAINS = 64
SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model with each domain's log prior and per-bucket log-likelihoods (``weights``)."""

    log_priors: dict[str, float]
    weights: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens`` (word count) and ``membership`` (domain posteriors) per ``doc_id``.

        Words are far from independent, so the log-likelihood is scaled to grow with the square root
        of the word count. This keeps memberships soft for short and mixed-domain texts.

        Null and empty texts have no tokens and fall back to the prior. Texts are never truncated.
        Rows with the same id are treated as one document, and rows with a null id are dropped.
        Empty input returns no rows, and other columns are ignored.
        """
        domain_indices = range(len(self.log_priors))
        log_likelihood_exprs = {
            f"evidence_{n}": f"coalesce(sum(weight_{n}), 0)" for n in domain_indices
        }
        log_odds = ", ".join(
            f"{double_literal(log_prior)} + evidence_{n} / sqrt(greatest(n_tokens, 1))"
            for n, log_prior in enumerate(self.log_priors.values())
        )
        domains_expr = (
            f"CAST(array({', '.join(map(quoted, self.log_priors))}) AS ARRAY<STRING>)"
        )
        posteriors_expr = (
            "transform(odds, x -> x / aggregate(odds, 0D, (total, y) -> total + y))"
        )
        return (
            _hash_words(docs.where("doc_id IS NOT NULL"), "doc_id")
            .join(F.broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id")
            .agg(*aliased_columns(n_tokens="count(bucket)", **log_likelihood_exprs))
            .withColumn("log_odds", F.expr(f"CAST(array({log_odds}) AS ARRAY<DOUBLE>)"))
            .withColumn(
                "odds", F.expr("transform(log_odds, x -> exp(x - array_max(log_odds)))")
            )
            .select(
                "doc_id",
                "n_tokens",
                *aliased_columns(
                    membership=f"map_from_arrays({domains_expr}, {posteriors_expr})"
                ),
            )
        )


def fit_domain_classifier(examples: DataFrame) -> DomainClassifier:
    """Fit a classifier on ``text`` labelled with ``domain``. Rows missing either are ignored."""
    labelled = examples.selectExpr("text", "string(domain) AS domain").where(
        "domain IS NOT NULL"
    )
    words = _hash_words(labelled, "domain").where("bucket IS NOT NULL")
    bucket_counts = checkpoint(words.groupBy("domain", "bucket").count())
    domain_totals = dict(
        sorted(bucket_counts.groupBy("domain").sum("count").take(MAX_DOMAINS + 1))
    )
    if len(domain_totals) > MAX_DOMAINS:
        raise ValueError(f"The examples name more than {MAX_DOMAINS} domains")
    log_likelihood_exprs = {
        f"weight_{n}": f"ln((sum(IF(domain = {quoted(domain)}, count, 0)) + {SMOOTHING}D)"
        f" / {double_literal(total + SMOOTHING * WORD_BUCKETS)})"
        for n, (domain, total) in enumerate(domain_totals.items())
    }
    weights = bucket_counts.groupBy("bucket").agg(
        *aliased_columns(words="sum(count)", **log_likelihood_exprs)
    )
    total_words = sum(domain_totals.values())
    log_priors = {
        domain: math.log(total / total_words) for domain, total in domain_totals.items()
    }
    return DomainClassifier(log_priors, weights)


def _hash_words(df: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and a hash ``bucket`` per word. Empty tokens get null so no row is dropped."""
    words = df.selectExpr(
        key, r"explode(split(lower(coalesce(text, '')), '\\s+')) AS word"
    )
    bucket_expr = f"IF(word = '', NULL, pmod(xxhash64(word), {WORD_BUCKETS}))"
    return words.select(key, *aliased_columns(bucket=bucket_expr))
