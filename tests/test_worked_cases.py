"""Test query thresholds, ties and null handling on small inputs with hand-computed results."""

from math import sqrt
from typing import NamedTuple

import pytest

from fillscope.queries.index import QUERIES
from tests.builders import at, fill, smart_trader_fills, write_folder
from tests.compare import assert_same_rows

LONG, SHORT = "Open Long", "Open Short"


class Case(NamedTuple):
    fills: list[dict]
    expected: list[tuple]
    columns: str = "*"
    others: dict[str, list[dict]] = {}


def daily_fills(user: str, *daily_pnls: float, **overrides) -> list[dict]:
    """Build one fill per day with the given realized PnL values."""
    return [
        fill(user, time=at(day), closed_pnl=str(pnl), **overrides)
        for day, pnl in enumerate(daily_pnls)
    ]


def with_smart_history(*rows: dict) -> list[dict]:
    """Return the rows plus historical fills that qualify their traders as smart money."""
    users = sorted({row["user_address"] for row in rows})
    return [
        *rows,
        *(
            historical_fill
            for user in users
            for historical_fill in smart_trader_fills(user)
        ),
    ]


def make_wallet_history(**times: int) -> dict[str, list[dict]]:
    return {
        "wallet_history": [
            {"user_address": user, "time": t} for user, t in times.items()
        ]
    }


# ann: retail, volume 20,000, realized PnL 20, fees 5, win rate 50%.
# bob: retail, volume exactly 1,000, no realized PnL, maker/taker role unknown.
# cy:  market maker, volume 30,000.5, fee rebate 0.125.
# dee: retail, no volume, realized PnL -4.
FOUR_TRADER_FILLS = [
    fill("ann", sz="100", closed_pnl="30", fee="5", crossed=True, twap_id=1),
    fill("ann", sz="100", closed_pnl="-10", crossed=True),
    fill("bob", sz="10", coin="aaa", time=at(1)),
    fill("cy", sz="300.005", fee="-0.125", crossed=False, time=at(3)),
    fill("dee", sz="0", closed_pnl="-4"),
]
MAKER_FILLS = [
    fill("tied b", sz="3", crossed=False, closed_pnl="0.01"),
    fill("tied a", sz="3", crossed=False),
    fill("liquidated", sz="0.00005", liquidation=""),
]
HALF_CENT_FILLS = [
    *[fill(px="0.0025", closed_pnl="0.0025")] * 2,
    fill("bob", time=at(5), px="0.99", closed_pnl="0.005"),
]
WATCHLIST_FILLS = [
    *daily_fills("tied b", *[9_000, 11_000] * 7, sz="0.10004"),
    *daily_fills("tied a", *[18_000, 22_000] * 7, sz="0.100043"),
    *daily_fills("steady", *[9_999, 10_001] * 7),
    *daily_fills("13 days", *[9_000, 11_000] * 6, 10_000),
]

CASES = {
    "active_trader_summary": Case(
        FOUR_TRADER_FILLS,
        [
            ("RETAIL", 1, 20_000.0, 15.0, 1, 100.0),
            ("HFT", 1, 30_001.0, 0.13, 1, 100.0),
            ("ALL", 2, 50_001.0, 15.13, 2, 100.0),
        ],
    ),
    "dashboard_summary": Case(
        FOUR_TRADER_FILLS,
        [(5, 4, 1, 51_001.0, 16.0, 4.88, 0, 1, 0, 3, 15.13, -4, 2, 2)],
    ),
    "dataset_stats": Case(
        FOUR_TRADER_FILLS, [(5, 4, 2, 51_000.5, 16.0, 4.875, at(0), at(3), 3.0)]
    ),
    "profile_overview": Case(
        FOUR_TRADER_FILLS,
        [(4, 51_000.5, 4.88, 3.0)],
        "unique_traders total_volume total_fees days_of_data",
    ),
    "fee_efficiency": Case(
        FOUR_TRADER_FILLS,
        [("RETAIL", 3, 5.0, 11.0, 45.5, 1.25), ("HFT", 1, -0.13, 0.13, -100.0, -0.04)],
    ),
    "pnl_by_type": Case(
        FOUR_TRADER_FILLS,
        [
            ("RETAIL", 3, 1, 33.3, 3.67, 0.0, -4.0, 15.0),
            ("HFT", 1, 1, 100.0, *[0.13] * 4),
        ],
    ),
    "pnl_percentiles": Case(
        FOUR_TRADER_FILLS, [(-3.88, -2.8, -1.0, 0.06, 3.84, 10.54, 14.55)]
    ),
    "trader_type_stats": Case(
        FOUR_TRADER_FILLS,
        [
            ("RETAIL", 3, 11.0, 21_000.0, 0.0, 0.25, 0.0, 2),
            ("HFT", 1, 0.125, 30_000.5, 0.0, None, 1.0, 1),
        ],
    ),
    "type_breakdown": Case(
        FOUR_TRADER_FILLS,
        [
            ("RETAIL", 3, 1.0, 7_000.0, 21_000.0, 11.0, 3.67, 0.0, 25.0, 5.0, 41.2),
            ("HFT", 1, 1.0, 30_001.0, 30_001.0, 0.13, 0.13, 100.0, None, 0.0, 58.8),
        ],
    ),
    "twap_by_type": Case(FOUR_TRADER_FILLS, [("RETAIL", 1, 1, 2, 50.0, 10_000.0)]),
    "maker_taker_stats": Case(FOUR_TRADER_FILLS, [(1, 2, 5, 20.0, 40.0)]),
    "maker_taker_breakdown": Case(
        FOUR_TRADER_FILLS, [("Taker", 2, 40.0), ("Maker", 1, 20.0)]
    ),
    "win_rate_buckets": Case(
        FOUR_TRADER_FILLS,
        [("50-60%", 1, 1, 100.0, 15.0, 15.0), ("< 40%", 1, 0, 0.0, -4.0, -4.0)],
    ),
    "market_summary": Case(
        FOUR_TRADER_FILLS,
        [
            ("2025-08-01", 3, 1, 20_000.0, 10_000.0, 2, 1, at(0), at(0)),
            ("2025-08-02", 1, 0, 1_000.0, 500.0, 1, 1, at(1), at(1)),
            ("2025-08-04", 1, 0, 30_000.5, 15_000.25, 1, 1, at(3), at(3)),
            ("all", 5, 2, 51_000.5, 25_500.25, 4, 2, at(0), at(3)),
        ],
    ),
    "one_sided_coin_volume": Case(
        [*FOUR_TRADER_FILLS, fill(coin="B", sz="10")],
        [
            ("AAA", 1, 3, 25_000.25, 2.0),
            ("B", 2, 1, 500.0, 0.5),
            ("aaa", 3, 1, 500.0, 0.5),
        ],
    ),
    "maker_buckets": Case(
        [
            fill(f"{maker_count}", crossed=n >= maker_count)
            for maker_count in (2, 3, 9)
            for n in range(10)
        ],
        [("0-30%", 1, 0.0), ("30-50%", 1, 0.0), ("90-100%", 1, 0.0)],
        "maker_bucket traders profitable_pct",
    ),
    "risk_by_type": Case(
        daily_fills("flat", *[1] * 5)
        + daily_fills("rising", 1, 1, 2, 3, 3)
        + daily_fills("4", 1, 2, 3, 4, sz="4"),
        [
            ("sharpe", "RETAIL", 2, 19.1, 19.1, 38.21),
            ("position_size", "RETAIL", 3, 200.0, 100.0, 400.0),
        ],
    ),
    "edge_distribution": Case(
        [
            fill(f"{n}", sz="200", closed_pnl=pnl)
            for n, pnl in enumerate(["-2", "0", "0", "0.01"])
        ]
        + [fill("at the floor", sz="100", closed_pnl="50")],
        [("RETAIL", -1.0, -0.25, 0.0, 0.0, 0.01)],
    ),
    "edge_pnl_points": Case(
        [
            fill("inside", sz="200", closed_pnl="-999"),
            fill("500 bps", sz="200", closed_pnl="-1000"),
            fill("at the floor", sz="100"),
            fill("100,000", sz="1000000", fee="100000"),
        ],
        [("inside", "RETAIL", -499.5, -999.0, 20_000.0, 0.0)],
    ),
    "class_leaderboards": Case(
        MAKER_FILLS,
        [
            ("HFT", 1, "tied a", 0.0, None, 0.0),
            ("HFT", 2, "tied b", 0.3333, 100.0, 0.0),
            ("LIQUIDATOR", 1, "liquidated", 0.0, None, 0.01),
        ],
        "trader_type rank user_address edge_bps win_rate liq_volume",
    ),
    "class_leader_summary": Case(
        MAKER_FILLS,
        [("HFT", 2, 2, 600.0, 0.01, 1.0, 300.0, 0.01, 0.17, 0.0, 100.0, 100.0)],
    ),
    "skill_leaderboards": Case(
        daily_fills("3 of 5", 1, 1, 1, -1, -2, sz="200.01")
        + daily_fills("at the floor", 1, sz="1000")
        + daily_fills("10 days", *[1] * 10, sz="50.01")
        + daily_fills("9 days", *[1] * 9, sz="60"),
        [
            ("high_win_rate", 1, "3 of 5"),
            ("sharpe", 1, "10 days"),
            ("profitable_sharpe", 1, "10 days"),
            ("profitable_sharpe", 2, "9 days"),
        ],
        "board rank user_address",
    ),
    "fill_level_leaderboards": Case(
        daily_fills("b", 1, 0, 0, 0, -1, dir="Close Long", builder_fee="9")
        + [fill("b", crossed=False)] * 5
        + daily_fills("a", 1, 1, 1, 1, dir="Close Short", sz="2.5", fee="1"),
        [
            *((board, 1, "a", 100.0) for board in ("volume", "net_pnl")),
            *((board, 2, "b", 20.0) for board in ("volume", "net_pnl")),
            *((board, 1, "b", 20.0) for board in ("maker_pct", "win_rate")),
        ],
        "board rank user_address win_rate",
    ),
    "fee_destroyed_traders": Case(
        [
            fill("even", sz="101", closed_pnl="6", fee="6"),
            fill("halved", sz="101", closed_pnl="9", fee="6"),
            fill("fees equal the loss", sz="101", fee="6"),
            fill("at the floor", sz="100", closed_pnl="6", fee="6"),
        ],
        [("even", 1, None), ("halved", 2, 200.0)],
        "user_address rank fees_pct_of_pnl",
    ),
    "top_twap_users": Case(
        [
            fill("b", twap_id=0),
            fill("a", twap_id=1),
            *[fill("a", sz="9")] * 15,
            fill("none"),
        ],
        [
            ("a", 1, "RETAIL", 1, 16, 6.3, 100.0, 0.0),
            ("b", 2, "RETAIL", 1, 1, 100.0, 100.0, 0.0),
        ],
    ),
    "top_volume_sharpe": Case(
        daily_fills("b", 1, 3) + daily_fills("a", 5, sz="2"),
        [("a", 1, 1, 200.0, 5.0, 0.0), ("b", 2, 2, 200.0, 4.0, 2 * sqrt(365))],
    ),
    "trader_consistency": Case(
        daily_fills("richer", *[3_000] * 9, 0)
        + daily_fills("poorer", *[2_000] * 9, -1)
        + daily_fills("at the floor", *[1_000] * 10)
        + daily_fills("9 days", *[5_000] * 9),
        [("richer", 1, 9, 90.0), ("poorer", 2, 9, 90.0)],
        "user_address rank profitable_days profitable_day_pct",
    ),
    "trader_ranking": Case(
        daily_fills("b", *[1] * 7)
        + daily_fills("a", *[1] * 7)
        + daily_fills("c", *[0] * 7)
        + daily_fills("6", *[9] * 6),
        [("a", 1, 2, 1.0), ("b", 2, 3, 1.0), ("c", 3, 1, None)],
        "user_address best_rank worst_rank win_rate",
    ),
    "trader_roi": Case(
        [fill(user, closed_pnl="5", fee="1") for user in ("peak", "broke", "unknown")],
        [
            ("peak", 5.0, 20.0, 0.25),
            ("broke", 5.0, 0.0, None),
            ("unknown", 5.0, None, None),
        ],
        others={
            "wallet_equity": [
                *(
                    {"user_address": "peak", "equity": value}
                    for value in (10, 20, None)
                ),
                *({"user_address": "broke", "equity": value} for value in (-3, 0)),
                {"user_address": "no fills", "equity": 7},
            ]
        },
    ),
    "smart_money_watchlist": Case(
        WATCHLIST_FILLS,
        [("steady", 1), ("tied a", 2), ("tied b", 3)],
        "user_address rank",
    ),
    "efficient_new_traders": Case(
        WATCHLIST_FILLS,
        [("tied a", 1, 140.06), ("tied b", 2, 140.06)],
        "address rank volume",
        make_wallet_history(
            **{"tied a": at(0), "tied b": at(1), "steady": at(0, ms=-1)}
        ),
    ),
    "daily_trend": Case(
        HALF_CENT_FILLS,
        [(at(0), 2, 1, 0.01, 0.01, 0.01), (at(5), 1, 1, 0.99, 0.01, 0.02)],
        "day fills traders volume pnl cumulative_pnl",
    ),
    "daily_summary": Case(HALF_CENT_FILLS, [(2.0, 1.0, 1.0, 0.99, 0.02)]),
    "direction_counts": Case(
        [fill(dir=label) for label in (None, "buy", "Buy", "Sell", "Sell")],
        [(1, "Sell", 2), (2, "Buy", 1), (3, "buy", 1), (4, None, 1)],
    ),
    "top_coins": Case(
        [
            fill(coin="b", px="1.005", dir=LONG),
            fill(coin="b", px="1", dir="Close Long", time=at(1)),
            fill(coin="B", px="2.005", dir="Close Short"),
        ],
        [("B", 1, 1, 1, 2.01, 2.01, 0.0, None), ("b", 2, 2, 2, 2.01, 1.01, 1.0, 1.01)],
    ),
    "top_builders": Case(
        [fill(), fill(builder="direct", time=at(1))]
        + [fill(builder="app", sz="2", builder_fee="0.005")],
        [("app", 1, 1, 1, 200.0, 0.01), ("direct", 2, 2, 2, 200.0, 0.0)],
    ),
    "liquidations_by_coin": Case(
        [fill(liquidation=""), fill(sz="31")]
        + [fill(coin="Z", sz="0", liquidation=""), fill(coin="NONE")],
        [("AAA", 1, 1, 100.0, 3_200.0, 3.13), ("Z", 2, 1, 0.0, 0.0, None)],
    ),
    "smart_flow_by_coin": Case(
        with_smart_history(
            fill(dir=LONG, px="1.005"),
            fill("bob", dir=SHORT, px="1"),
            fill(coin="B", dir=LONG),
        ),
        [("AAA", 1, 2, 2.005, 1.01, 1.0, 1.01), ("OLD", 2, 4, 0.0, 0.0, 0.0, None)],
    ),
    "smart_last_hour": Case(
        [
            *with_smart_history(fill(dir=LONG), fill(dir=SHORT, time=at(0, ms=-1))),
            *with_smart_history(fill("bob", dir="Close Long")),
            fill("retail", dir=SHORT, time=at(0, 1)),
        ],
        [("AAA", 100.0, 0.0, None, 2)],
    ),
    "smart_money_exits": Case(
        with_smart_history(
            *(fill(coin=coin, dir=LONG) for coin in ("TWICE", "MORE")),
            fill(coin="TWICE", dir="Close Long", sz="2"),
            fill("bob", coin="MORE", dir="Close Short", sz="2.01"),
            fill(coin="FLIP", dir="Long > Short"),
            fill(coin="ONLY", dir="Close Long"),
        ),
        [("MORE", 201.0, 100.0, 1), ("ONLY", 100.0, 0.0, 1)],
        "coin closing_volume opening_volume exiting_traders",
    ),
    "smart_activity_feeds": Case(
        with_smart_history(
            *(fill(coin="EVEN", dir=side, sz="2500") for side in (LONG, SHORT)),
            fill(coin="BELOW", dir=SHORT, sz="4999.99999"),
        ),
        [
            ("whale", 1, "EVEN", 500_000.0, "NEUTRAL"),
            ("recent", 1, "BELOW", 500_000.0, "NET SHORT"),
            ("recent", 2, "EVEN", 500_000.0, "NEUTRAL"),
            *(("recent", rank, "OLD", 0.0, "NEUTRAL") for rank in (3, 4)),
        ],
        "feed rank coin total_notional direction",
    ),
    # Trader-hour counts of 2, 1, 1, 1 and 1 have a mean of 1.2 and a standard deviation of 0.447.
    "confluence_alerts": Case(
        with_smart_history(
            *(fill(time=at(day), coin=coin) for day in (0, 1) for coin in "WXYZ"),
            *(fill(time=at(day, 1), dir=SHORT) for day in (0, 1)),
            *(
                fill(time=at(day), dir=LONG, sz=size)
                for day, size in enumerate(["2.004", "2.005"])
            ),
        ),
        [("AAA", 2.0, 1.79, False), ("AAA", 2.01, 1.79, True)]
        + [(coin, None, -0.45, False) for coin in "WXYZ" * 2]
        + [("OLD", None, 0.0, False)] * 2,
        "coin ls_ratio trader_zscore is_alert",
    ),
    # The "young" wallet reaches the fresh-wallet age limit at noon on day 0, between its two AAA fills.
    "fresh_wallet_accumulation": Case(
        [
            fill("young", time=at(0, 12, -1), sz="3"),
            fill("young", time=at(0, 12), sz="50"),
            *daily_fills("old", 0, 0, 0),
            *(
                fill(user, coin="TWICE", time=at(day))
                for day, user in enumerate(["young", "old"])
            ),
        ],
        [("AAA", at(0), 1, 300.0, 100.0)],
        others=make_wallet_history(young=at(-7, 12), old=at(-99)),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, side_by_side, name):
    def check_query(query_name: str) -> None:
        case = CASES[query_name]
        input_dir = write_folder(tmp_path / query_name, fills=case.fills, **case.others)
        assert_same_rows(
            QUERIES[query_name](spark, input_dir).select(case.columns.split()),
            case.expected,
        )

    side_by_side(check_query)
