"""Approximate aggregations that use mergeable sketches to avoid shuffling the whole fact table."""

from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns, quoted
from fillscope.functions.times import DAY_MS, truncate_to_day
from fillscope.operators.profiles import RETAIL, is_type
from fillscope.plans.lookup import LookupTable


def approx_coin_traders(fills: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct trader counts per coin.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest address hashes. It is exact up to that
    many traders and has a standard error of about 1.1% above that at the default size. Row order
    and duplicate fills do not affect the result.
    """
    daily_sketches = fills.groupBy("coin", *aliased_columns(day=truncate_to_day())).agg(
        *aliased_columns(
            fill_count="count(*)",
            traders=f"theta_sketch_agg(xxhash64(user_address), {sketch_bits})",
        )
    )

    def estimate_distinct_traders(preceding_days: int | str) -> str:
        window = f"PARTITION BY coin ORDER BY day DIV {DAY_MS} RANGE {preceding_days} PRECEDING"
        return f"theta_sketch_estimate(theta_union_agg(traders, {sketch_bits}) OVER ({window}))"

    estimates = aliased_columns(
        traders_day=estimate_distinct_traders(0),
        traders_7d=estimate_distinct_traders(6),
        traders_to_date=estimate_distinct_traders("UNBOUNDED"),
    )
    return daily_sketches.select("coin", "day", "fill_count", *estimates)


def approx_fill_size_percentiles(
    fills: DataFrame, profiles: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate fill notional percentiles per class and coin, with rank error ``1 / accuracy``."""
    non_retail = profiles.where(f"NOT {is_type(RETAIL)}").select(
        "user_address", "trader_type"
    )
    notional = "CAST(px AS DOUBLE) * CAST(sz AS DOUBLE)"
    percentiles = (
        LookupTable(non_retail, "user_address")
        .attach(fills)
        .groupBy(
            *aliased_columns(trader_type=f"coalesce(trader_type, {quoted(RETAIL)})"),
            "coin",
        )
        .agg(
            *aliased_columns(
                fills="count(*)",
                sizes=f"percentile_approx({notional}, array(0.5, 0.9, 0.99), {accuracy})",
            )
        )
    )
    return percentiles.selectExpr(
        "trader_type",
        "coin",
        "fills",
        "sizes[0] AS p50",
        "sizes[1] AS p90",
        "sizes[2] AS p99",
    )
