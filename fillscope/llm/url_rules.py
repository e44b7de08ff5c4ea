"""Find the longest matching rule for each URL, using equi-joins to scale to large rule sets."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import create_local_dataframe
from fillscope.plans.lookup import LookupTable


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, matching the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/news/``."""
        return self.host + self.path


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame of rules with ``verdict``, ``host`` and ``path`` columns."""
    return create_local_dataframe(
        spark, [*map(astuple, rules)], "verdict string, host string, path string"
    )


def host_suffixes(host: str, max_labels: int) -> str:
    """Build a SQL array of the host's suffixes with up to ``max_labels`` labels, shortest first."""
    label_counts = f"sequence(1, {max(max_labels, 1)})"
    return f"array_distinct(transform({label_counts}, count -> substring_index({host}, '.', -count)))"


def with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` for the longest match on ``host`` and ``path``, or null.

    Join keys are generated only where a rule could match: host suffixes up to the rules' maximum
    label count, and path prefixes of the lengths used by that host's rules. Rules with a null field
    are ignored.
    """
    valid_rules = rules.select("verdict", "host", "path").dropna()
    rule_key = aliased_columns(start="struct(lower(host) AS ending, path AS prefix)")
    verdicts = LookupTable(
        valid_rules.groupBy(*rule_key).agg(*aliased_columns(verdict="max(verdict)")),
        "start",
    )
    by_host = verdicts.table.groupBy("start.ending")
    prefix_lengths = LookupTable(
        by_host.agg(*aliased_columns(lengths="collect_set(length(start.prefix))")),
        "ending",
    )
    (max_labels,) = prefix_lengths.table.selectExpr(
        "max(size(split(ending, '[.]')))"
    ).first()

    keyed_urls = urls.select("*", *aliased_columns(address="struct(host, path)"))
    host_suffix = aliased_columns(
        ending=f"explode({host_suffixes('address.host', max_labels or 0)})"
    )
    candidates = (
        prefix_lengths.attach(
            keyed_urls.select("address").distinct().select("*", *host_suffix)
        )
        .selectExpr("*", "explode(lengths) AS length")
        .select(
            "address",
            *aliased_columns(
                start="struct(ending, left(address.path, length) AS prefix)"
            ),
        )
    )
    rule_name = "start.ending || start.prefix"
    longest = f"max(struct(length({rule_name}), length(start.ending), {rule_name} AS rule, verdict))"
    matches_by_url = (
        verdicts.attach(candidates).where("verdict IS NOT NULL").groupBy("address")
    )
    best_matches = matches_by_url.agg(
        *aliased_columns(rule=f"{longest}.rule", rule_verdict=f"{longest}.verdict")
    )
    return LookupTable(best_matches, "address").attach(keyed_urls).drop("address")
