"""Trading signals and market stress indicators, per coin and day or hour."""

from functools import reduce

from pyspark.sql import DataFrame

from fillscope.functions.amounts import (
    parse_amount,
    exceeds_mean,
    safe_divide,
    compare_ratio,
    rounded_double,
)
from fillscope.functions.expressions import case_when, aliased_columns
from fillscope.functions.fills import (
    CLOSES,
    NOTIONAL,
    OPENS,
    OPENS_LONG,
    OPENS_SHORT,
    VOLUME,
    sum_volume_if,
)
from fillscope.functions.notionals import Notional
from fillscope.functions.statistics import z_score
from fillscope.functions.times import DAY_MS, truncate_to_day, to_hour_timestamp
from fillscope.operators.profiles import LIQUIDATION_VOLUME, RETAIL, is_type
from fillscope.operators.smart_money import FLOW_TOTALS, LONG, LONG_SHORT_RATIO, SHORT
from fillscope.plans.lookup import LookupTable

ORDER_KEY = ("user_address", "coin", "oid", "direction")
OPENED_NOTIONAL = Notional.column("notional")
WHALE_THRESHOLD = 1_000_000

_COIN_DAY_WINDOW = f"PARTITION BY coin ORDER BY day DIV {DAY_MS}"
_PREVIOUS_WEEK_WINDOW = (
    f"OVER ({_COIN_DAY_WINDOW} RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"
)
_PREVIOUS_DAY_WINDOW = (
    f"OVER ({_COIN_DAY_WINDOW} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
)


def confluence_alerts(
    positions: DataFrame, min_zscore: float = 1.5, min_ratio: float = 2
) -> DataFrame:
    """Aggregate smart money flow per coin and day.

    ``is_alert`` flags unusually high participation combined with a high long/short ratio.
    """
    coin_day_groups = positions.groupBy(
        "coin", *aliased_columns(day=truncate_to_day("unix_millis(hour)"))
    )
    day_window = "OVER (PARTITION BY day)"
    trader_zscore = z_score(
        "trader_hours",
        f"avg(trader_hours) {day_window}",
        f"stddev_samp(trader_hours) {day_window}",
    )
    alert_condition = f"trader_zscore > {min_zscore} AND ls_ratio > {min_ratio}"
    return (
        coin_day_groups.agg(*aliased_columns(**FLOW_TOTALS))
        .select(
            "*",
            *aliased_columns(
                ls_ratio=LONG_SHORT_RATIO,
                trader_zscore=rounded_double(trader_zscore, 2),
            ),
        )
        .selectExpr("*", f"coalesce({alert_condition}, false) AS is_alert")
    )


def opening_fills(fills: DataFrame) -> DataFrame:
    """Return position-opening fills with a non-null order ID, keyed by :data:`ORDER_KEY`."""
    return fills.where(
        f"oid IS NOT NULL AND ({OPENS_LONG} OR {OPENS_SHORT})"
    ).selectExpr(
        "user_address",
        "coin",
        "oid",
        f"IF({OPENS_LONG}, 'LONG', 'SHORT') AS direction",
        "time",
        f"{NOTIONAL} AS notional",
    )


def whale_opens(smart_fills: DataFrame, threshold: int = WHALE_THRESHOLD) -> DataFrame:
    """Return orders whose opening notional across all fills and days exceeds ``threshold``."""
    orders = opening_fills(smart_fills).groupBy(*ORDER_KEY)
    aggregates = aliased_columns(
        fills="count(*)",
        notional=OPENED_NOTIONAL.total(),
        first_time="min(time)",
        last_time="max(time)",
    )
    return orders.agg(*aggregates).where(OPENED_NOTIONAL.above(threshold))


def smart_money_exits(smart_fills: DataFrame, factor: float = 2) -> DataFrame:
    """Return coin-hours where smart money closes over ``factor`` times its opening volume."""
    position_fills = smart_fills.where(f"{OPENS} OR {CLOSES}")
    coin_hours = position_fills.groupBy(
        "coin", *aliased_columns(hour=to_hour_timestamp())
    ).agg(
        *aliased_columns(
            closing_volume=sum_volume_if(CLOSES),
            opening_volume=sum_volume_if(OPENS),
            exiting_traders=f"count(DISTINCT IF({CLOSES}, user_address, NULL))",
        )
    )
    closing_volume, opening_volume = map(
        Notional.column, ("closing_volume", "opening_volume")
    )
    return coin_hours.where(exceeds_mean(closing_volume, opening_volume, "1", factor))


def retail_crowding(
    fills: DataFrame, profiles: DataFrame, min_share: float = 0.8
) -> DataFrame:
    """Return coin-days where more than ``min_share`` of retail opening volume is on one side.

    Retail is the default class, so an anti join on the much smaller non-retail set is enough.
    """
    non_retail = LookupTable(
        profiles.where(f"NOT {is_type(RETAIL)}").select("user_address"), "user_address"
    )
    retail_opens = non_retail.missing(fills.where(f"{OPENS_LONG} OR {OPENS_SHORT}"))
    coin_days = retail_opens.groupBy(
        "coin", *aliased_columns(day=truncate_to_day())
    ).agg(
        *aliased_columns(
            retail_traders="count(DISTINCT user_address)",
            long_volume=sum_volume_if(OPENS_LONG),
            short_volume=sum_volume_if(OPENS_SHORT),
        )
    )
    total_volume = LONG + SHORT
    side = case_when(
        {
            "LONG": compare_ratio(LONG, total_volume, ">", min_share),
            "SHORT": compare_ratio(SHORT, total_volume, ">", min_share),
        }
    )
    labeled_days = coin_days.select(
        "*",
        *aliased_columns(long_share=safe_divide(LONG, total_volume), crowded_side=side),
    )
    return labeled_days.where("crowded_side IS NOT NULL")


def liquidation_spikes(coin_days: DataFrame, factor: float = 2) -> DataFrame:
    """Return coin-days with liquidation volume above ``factor`` times the previous week's mean."""
    return _filter_above_weekly_baseline(
        coin_days, LIQUIDATION_VOLUME, factor
    ).selectExpr(
        "coin",
        "day",
        "liquidation_count",
        "liquidation_volume",
        "baseline",
        f"{safe_divide(LIQUIDATION_VOLUME, 'baseline')} AS spike_ratio",
    )


def volume_anomalies(
    fills: DataFrame, factor: float = 2, max_move_pct: int = 1
) -> DataFrame:
    """Return coin-days with a volume spike but little day-over-day change in mean price."""
    # Scale price sums by 100 so that six decimal places suffice and the products below stay exact.
    coin_days = fills.groupBy("coin", *aliased_columns(day=truncate_to_day())).agg(
        *aliased_columns(
            volume=NOTIONAL.total(),
            fills="count(*)",
            mean_price=safe_divide(f"sum({parse_amount('px')})", "count(*)"),
            price_sum=f"CAST(sum({parse_amount('px')}) * 100 AS DECIMAL(38, 6))",
        )
    )
    # Cross-multiply to put the current and previous day's mean prices over a common denominator.
    with_scaled_prices = coin_days.selectExpr(
        "*",
        f"price_sum * max(fills) {_PREVIOUS_DAY_WINDOW} AS today",
        f"max(price_sum) {_PREVIOUS_DAY_WINDOW} * fills AS yesterday",
    )
    return (
        _filter_above_weekly_baseline(with_scaled_prices, VOLUME, factor)
        .where(f"abs(today - yesterday) * 100 < abs(yesterday) * {max_move_pct}")
        .selectExpr(
            "coin",
            "day",
            "volume",
            "baseline",
            "mean_price",
            f"{safe_divide('today - yesterday', 'yesterday')} AS price_change",
        )
    )


def daily_alerts(
    confluence: DataFrame, fresh_wallets: DataFrame, whale_orders: DataFrame
) -> DataFrame:
    """Union confluence, fresh wallet and whale alerts, with one row per type, coin and day."""
    whale_days = whale_orders.groupBy(
        "coin", *aliased_columns(day=truncate_to_day("first_time"))
    ).agg(*aliased_columns(notional=OPENED_NOTIONAL.total()))
    alert_dfs = [
        confluence.where("is_alert").selectExpr(
            "'CONFLUENCE'", "coin", "day", "long_volume"
        ),
        fresh_wallets.selectExpr("'FRESH_WALLET'", "coin", "day", "fresh_volume"),
        whale_days.selectExpr("'WHALE'", "coin", "day", "notional"),
    ]
    return reduce(DataFrame.union, alert_dfs).toDF(
        "alert_type", "coin", "day", "notional"
    )


def _filter_above_weekly_baseline(
    coin_days: DataFrame, volume: Notional, factor: float
) -> DataFrame:
    """Keep coin-days where ``volume`` exceeds ``factor`` times the ``baseline``.

    The baseline is the mean over the trading days within the previous seven days.
    """
    with_weekly_totals = coin_days.selectExpr(
        "*",
        f"{volume.total(_PREVIOUS_WEEK_WINDOW)} AS week_total",
        f"count(*) {_PREVIOUS_WEEK_WINDOW} AS week_days",
    )
    week_total = Notional.column("week_total")
    spikes = with_weekly_totals.where(
        exceeds_mean(volume, week_total, "week_days", factor)
    )
    return spikes.select(
        "*", *aliased_columns(baseline=safe_divide(week_total, "week_days"))
    )
