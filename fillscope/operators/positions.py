"""Position reconstruction from fills.

For each trader and coin, opens increase a single position size and closes reduce it, floored at 0.
A position starts with an open at size 0 and ends when a close returns it to 0. Every close against
it is a *closed trade*, with a holding period measured from the entry.

This is computed as a parallel prefix scan. ``level`` is the running sum of opens minus closes, with
no floor, so the size is 0 exactly when the level equals its running minimum. Each fill gets a
``mark``, a candidate for that minimum: an open records the level before it and its own time, and a
close records the level after it and a null time. The current entry time comes from the lowest
preceding mark, with ties going to the latest. Sums and minima can be computed per range partition
(``slice``) and combined afterwards, which avoids skew: a wallet with a third of all fills is spread
over a third of the tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import parse_amount, money_sum, safe_divide
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import CLOSED_PNL, CLOSES, OPENS
from fillscope.functions.notionals import Notional
from fillscope.functions.times import HOUR_MS, truncate_to_day
from fillscope.plans.ordering import PRECEDING_ROWS_FRAME
from fillscope.plans.parallel import range_partition
from fillscope.plans.scratch import checkpoint

_POSITION_KEY = ("user_address", "coin")
# Break timestamp ties by trade ID (nulls last), then opens before closes.
_STEP_ORDER = ("time", "lacks_tid", "tid", "is_close", "size", "closed_pnl")
_SIZE_TYPE = "DECIMAL(30, 8)"


class PositionHistory:
    """Closed trades and remaining open positions reconstructed from a set of fills.

    To resume from an earlier batch, pass its :meth:`open_positions` as ``initial_positions``.
    """

    def __init__(self, fills: DataFrame, initial_positions: DataFrame | None = None):
        steps = _fills_to_steps(fills)
        if initial_positions is not None:
            steps = steps.unionByName(_positions_to_steps(initial_positions))
        self._scanned = checkpoint(_scan_slices(steps))
        self._slices = _slice_totals(self._scanned)

    def closed_trades(self) -> DataFrame:
        """Return one row per close against an open position, with its holding period and PnL."""
        prior_slices_window = (
            f"PARTITION BY user_address, coin ORDER BY slice {PRECEDING_ROWS_FRAME}"
        )
        # Safe to broadcast: only a slice's first position can carry over from an earlier slice, so
        # this has fewer rows than there are shuffle partitions.
        carryover_state = (
            self._slices.selectExpr(
                "*", f"min(low) OVER ({prior_slices_window}) AS carried"
            )
            .where("carried IS NOT NULL")
            .selectExpr(
                *_POSITION_KEY,
                "slice",
                "carried.level - start_level AS carried_level",
                "carried.entry_time AS carried_entry",
            )
        )
        entry_time = (
            "IF(low_before IS NULL OR carried_level < low_before.level,"
            " carried_entry, low_before.entry_time)"
        )
        return (
            self._scanned.where("is_close")
            .join(F.broadcast(carryover_state), [*_POSITION_KEY, "slice"], "left")
            .where(f"{entry_time} IS NOT NULL")
            .selectExpr(
                *_POSITION_KEY,
                "time AS exit_time",
                f"try_subtract(time, {entry_time}) AS holding_period_ms",
                "closed_pnl",
            )
        )

    def open_positions(self) -> DataFrame:
        """Return the ``size`` and ``entry_time`` of every position still open after the fills."""
        return self.final_positions().where("entry_time IS NOT NULL")

    def final_positions(self) -> DataFrame:
        """Return the final state of every position. Closed positions have a null ``entry_time``."""
        return self._slices.groupBy(*_POSITION_KEY).agg(
            *aliased_columns(
                size=f"CAST(CAST(sum(change) AS {_SIZE_TYPE}) - min(low).level AS {_SIZE_TYPE})",
                entry_time="min(low).entry_time",
            )
        )


def closed_trades(fills: DataFrame) -> DataFrame:
    """Return every close against an open position, assuming no initial positions."""
    return PositionHistory(fills).closed_trades()


def closed_trade_metrics(trades: DataFrame, overall: bool = True) -> DataFrame:
    """Compute win rate, average holding period and profit factor per trader.

    ``overall`` adds a grand total row, 'ALL'. The profit factor is infinite if there are no losses.
    """
    grouped = (
        trades.rollup("user_address") if overall else trades.groupBy("user_address")
    )
    totals = grouped.agg(
        *aliased_columns(
            trades="count(*)",
            win_rate=safe_divide("count_if(closed_pnl > 0)", "count(*)"),
            avg_hold_hours=safe_divide(
                "sum(CAST(holding_period_ms AS DECIMAL(19, 0)))",
                f"count(*) * {HOUR_MS}D",
            ),
            gross_wins=money_sum("greatest(closed_pnl, 0)"),
            gross_losses=money_sum("greatest(-closed_pnl, 0)"),
        )
    )
    profit_factor = (
        f"coalesce({safe_divide('gross_wins', 'gross_losses')}, double('Infinity'))"
    )
    return totals.fillna({"user_address": "ALL"}).select(
        "*", *aliased_columns(profit_factor=profit_factor)
    )


def net_exposure(fills: DataFrame) -> DataFrame:
    """Return the signed position and its notional after the last fill per trader, coin and day.

    Relies on the exchange's ``start_position``, so it includes positions that predate the table.
    """
    end_position = f"{parse_amount('start_position')} + IF(side = 'B', {parse_amount('sz')}, -{parse_amount('sz')})"
    daily_positions = (
        fills.where("start_position IS NOT NULL")
        .groupBy(*_POSITION_KEY, *aliased_columns(day=truncate_to_day()))
        .agg(
            *aliased_columns(
                latest=f"max(struct(time, tid, {end_position} AS position, {parse_amount('px')} AS price))"
            )
        )
    )
    return daily_positions.selectExpr(
        *_POSITION_KEY,
        "day",
        "latest.position AS position",
        f"{Notional.product('latest.price', 'latest.position')} AS exposure",
    )


def _fills_to_steps(fills: DataFrame) -> DataFrame:
    return fills.where(f"{OPENS} OR {CLOSES}").selectExpr(
        *_POSITION_KEY,
        "time",
        "tid IS NULL AS lacks_tid",
        "tid",
        f"{CLOSES} AS is_close",
        f"CAST(sz AS {_SIZE_TYPE}) AS size",
        f"coalesce({CLOSED_PNL}, 0) AS closed_pnl",
    )


def _positions_to_steps(positions: DataFrame) -> DataFrame:
    """Convert each open position to a single opening step of its full size at its entry time."""
    return positions.selectExpr(
        *_POSITION_KEY,
        "entry_time AS time",
        "false AS lacks_tid",
        "CAST(NULL AS BIGINT) AS tid",
        "false AS is_close",
        "size",
        f"{parse_amount('0')} AS closed_pnl",
    )


def _low_water_mark(level: str, sequence_number: str, entry_time: str) -> str:
    """Build a struct that sorts by level ascending, then by sequence number descending."""
    return (
        f"struct(CAST({level} AS {_SIZE_TYPE}) AS level, -{sequence_number} AS recency,"
        f" {entry_time} AS entry_time)"
    )


def _scan_slices(steps: DataFrame) -> DataFrame:
    """Return the closes and each position's last step per slice, with slice-relative levels."""
    slice_window = (
        f"PARTITION BY user_address, coin, slice ORDER BY {', '.join(_STEP_ORDER)}"
    )
    running_window = f"OVER ({slice_window} ROWS UNBOUNDED PRECEDING)"
    mark = _low_water_mark(
        "IF(is_close, level, level - size)", "place", "IF(is_close, NULL, time)"
    )
    slice_total = "struct(level AS change, least(low_before, mark) AS low)"
    return (
        range_partition(steps, *_POSITION_KEY, *_STEP_ORDER)
        .selectExpr(
            "*",
            f"CAST(sum(IF(is_close, -size, size)) {running_window} AS {_SIZE_TYPE}) AS level",
            f"count(*) {running_window} AS place",
            f"lead(time) OVER ({slice_window}) IS NULL AS ends_slice",
        )
        .selectExpr("*", f"{mark} AS mark")
        .selectExpr(
            "*", f"min(mark) OVER ({slice_window} {PRECEDING_ROWS_FRAME}) AS low_before"
        )
        .where("is_close OR ends_slice")
        .selectExpr(
            *_POSITION_KEY,
            "slice",
            "time",
            "is_close",
            "closed_pnl",
            "low_before",
            f"IF(ends_slice, {slice_total}, NULL) AS total",
        )
    )


def _slice_totals(scanned_steps: DataFrame) -> DataFrame:
    """Return the starting level, net change and lowest mark for each position and slice."""
    prior_slices_window = (
        f"OVER (PARTITION BY user_address, coin ORDER BY slice {PRECEDING_ROWS_FRAME})"
    )
    start_level = (
        f"CAST(coalesce(sum(change) {prior_slices_window}, 0) AS {_SIZE_TYPE})"
    )
    return (
        scanned_steps.where("total IS NOT NULL")
        .select(*_POSITION_KEY, "slice", "total.*")
        .withColumn("start_level", F.expr(start_level))
        .withColumn(
            "low",
            F.expr(
                _low_water_mark("start_level + low.level", "slice", "low.entry_time")
            ),
        )
    )
