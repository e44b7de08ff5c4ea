"""Ad hoc SQL over the fact table, rollups, snapshots and views."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.frames import cast_to_doubles
from fillscope.jobs.refresh import SNAPSHOTS
from fillscope.market import Market
from fillscope.operators.leaderboards import smart_money_watchlist, trader_ranking
from fillscope.operators.liquidations import liquidation_fills
from fillscope.operators.rollups import trader_daily_stats
from fillscope.storage.catalog import TRADER_TYPE_STATS
from fillscope.storage.store import Table


def _snapshot(table: Table) -> Callable[[Market], DataFrame]:
    return lambda market: market.table(table, lambda: SNAPSHOTS[table](market))


VIEWS: dict[str, Callable[[Market], DataFrame]] = {
    "fills": lambda market: market.fills,
    "trader_daily": lambda market: market.trader_daily,
    "coin_daily": lambda market: market.coin_daily,
    "builder_daily": lambda market: market.builder_daily,
    **{table.name: _snapshot(table) for table in SNAPSHOTS},
    "trader_daily_stats": lambda market: trader_daily_stats(market.trader_daily),
    "smart_money_positions": lambda market: market.smart_positions,
    "smart_money_watchlist": lambda market: smart_money_watchlist(
        market.profiles
    ).orderBy("rank"),
    "recent_liquidations": lambda market: liquidation_fills(market.fills).orderBy(
        F.desc("time")
    ),
    "top_traders": lambda market: trader_ranking(market.profiles).orderBy("best_rank"),
    "worst_traders": lambda market: trader_ranking(market.profiles).orderBy(
        "worst_rank"
    ),
    "top_traders_by_type": (
        lambda market: _snapshot(TRADER_TYPE_STATS)(market).orderBy("volume_rank")
    ),
}


def register_views(market: Market, names: Iterable[str] = VIEWS) -> None:
    """Register the named tables and views (all by default) as temp views for ``spark.sql``.

    Volumes are cast to doubles so that plain SQL can add and compare them.
    """
    for name in names:
        cast_to_doubles(VIEWS[name](market), decimals=False).createOrReplaceTempView(
            name
        )


def run_sql(
    spark: SparkSession,
    market: Market,
    query: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query, binding ``parameters`` to its ``:name`` markers.

    Creating some views triggers a Spark job, so only those named in the query are registered.
    """
    register_views(market, [name for name in VIEWS if name in query.lower()])
    return spark.sql(query, dict(parameters or {}))
