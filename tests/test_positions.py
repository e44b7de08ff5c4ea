"""Tests comparing the partitioned position scan with a sequential reference implementation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fillscope.operators import positions
from fillscope.operators.positions import PositionHistory
from fillscope.sources.tables import read_table
from tests.builders import at, edge_case_fills, fill, table
from tests.by_hand import replay_positions, read_stored_rows
from tests.compare import assert_same_rows

FILL_STRATEGY = st.builds(
    fill,
    st.sampled_from(["hot", "hot", "hot", "cold"]),
    time=st.integers(0, 12),
    tid=st.sampled_from([None, 0, 1]),
    dir=st.sampled_from(
        ["Open Long", "Open Short", "Close Long", "Close Short", "Long > Short"]
    ),
    sz=st.sampled_from(["0", "0.1", "0.2", "0.30", "1"]),
    closed_pnl=st.sampled_from([None, "-1", "2"]),
)


def assert_matches_reference(fills, rows: list[dict]) -> None:
    history = PositionHistory(fills)
    expected_trades, expected_positions = replay_positions(rows)
    assert_same_rows(history.closed_trades(), expected_trades)
    assert_same_rows(history.open_positions(), expected_positions)


def test_holding_period_starts_at_entry_and_unmatched_closes_are_ignored(spark):
    events = [(1, "Open Long", "2"), (2, "Close Long", "1"), (4, "Close Long", "5")]
    events += [(5, "Close Long", "1"), (6, "Open Short", "0"), (9, "Close Short", "0")]
    fills = table(
        spark,
        "fills",
        [fill(time=t, dir=direction, sz=sz) for t, direction, sz in events],
    )
    actual = positions.closed_trades(fills).select("exit_time", "holding_period_ms")
    assert_same_rows(actual, [(2, 1), (4, 3), (9, 3)])


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(FILL_STRATEGY, min_size=25, max_size=80))
def test_random_fills_match_reference(spark, as_if_large, rows):
    assert_matches_reference(table(spark, "fills", rows), rows)


def test_fills_skewed_by_duplicate_closes_match_reference(spark, as_if_large):
    opening = fill("wallet-0", time=at(3), dir="Open Long", sz="300")
    closing = fill(
        "wallet-0", time=at(3, 1), dir="Close Long", sz="0.5", closed_pnl="1"
    )
    rows = [*edge_case_fills(1_500), opening, *[closing] * 800]
    assert_matches_reference(table(spark, "fills", rows).repartition(6), rows)


def test_sample_table_matches_reference(spark, as_if_large, data_dir):
    assert_matches_reference(
        read_table(spark, data_dir, "fills"), read_stored_rows(data_dir, "fills")
    )


def test_resuming_from_open_positions_matches_full_run(spark, as_if_large):
    rows = edge_case_fills(800)
    fills = table(spark, "fills", rows)
    initial = PositionHistory(fills.where(f"time < {at(10)}"))
    resumed = PositionHistory(
        fills.where(f"time >= {at(10)}"), initial.open_positions()
    )
    expected_trades, expected_positions = replay_positions(rows)
    assert_same_rows(
        initial.closed_trades().union(resumed.closed_trades()), expected_trades
    )
    assert_same_rows(resumed.open_positions(), expected_positions)


def test_profit_factor_is_infinite_without_losses(spark):
    rows = [fill(dir="Open Long"), fill(time=at(0, 3), dir="Close Long")]
    metrics = positions.closed_trade_metrics(
        positions.closed_trades(table(spark, "fills", rows))
    )
    expected = [(user, 1, 0.0, 3.0, 0.0, 0.0, float("inf")) for user in ("ann", "ALL")]
    assert_same_rows(metrics, expected)


def test_net_exposure_uses_latest_fill_with_non_null_position(spark):
    rows = [
        fill(tid=None, start_position="50"),
        fill(tid=1, start_position="-2", side="A", sz="3", px="10"),
        fill(time=at(0, 5), start_position=None),
    ]
    actual = positions.net_exposure(table(spark, "fills", rows))
    assert_same_rows(actual, [("ann", "AAA", at(0), -5.0, -50.0)])
