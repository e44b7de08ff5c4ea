"""Liquidation fills with details parsed from their JSON payload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import parse_amount
from fillscope.functions.documents import with_json_fields
from fillscope.functions.expressions import aliased_columns
from fillscope.functions.fills import NOTIONAL
from fillscope.functions.times import DAY_MS, to_truncated_timestamp
from fillscope.plans.ordering import top_k
from fillscope.schemas import LIQUIDATION_KEYS

# Some loaders stored the JSON as a CSV field: wrapped in quotes, with the inner quotes doubled.
_UNQUOTED_LIQUIDATION = """IF(
    startswith(liquidation, '"'), replace(btrim(liquidation, '"'), '""', '"'), liquidation
)"""


def liquidation_fills(fills: DataFrame) -> DataFrame:
    """Return all fills with liquidation data. Malformed JSON yields null detail columns.

    Both sides of a liquidation carry the data, so ``liquidator`` may be the liquidated wallet.
    """
    return _with_liquidation_details(fills.where("liquidation IS NOT NULL")).selectExpr(
        "time",
        "coin",
        "user_address AS liquidator",
        f"{parse_amount('px')} AS price",
        f"{parse_amount('sz')} AS size",
        f"{NOTIONAL} AS notional",
        "liquidated_user",
        "mark_price",
        "method",
    )


def liquidation_feed(
    fills: DataFrame, now_ms: int, days: int = 7, k: int = 20
) -> DataFrame:
    """Return the latest ``k`` liquidation fills in the last ``days``, parsing only those rows."""
    recent_fills = fills.where(f"liquidation != '' AND time > {now_ms - days * DAY_MS}")
    latest_fills = top_k(
        recent_fills,
        k,
        F.desc("time"),
        "user_address",
        "coin",
        "px",
        "sz",
        "liquidation",
    )
    return _with_liquidation_details(latest_fills).selectExpr(
        "rank",
        f"{to_truncated_timestamp(unit_ms=1000)} AS ts",
        "user_address AS liquidator",
        "coin",
        "px AS price",
        "sz AS size",
        f"{NOTIONAL.rounded(2)} AS notional",
        "liquidated_user",
        "method",
    )


def _with_liquidation_details(fills: DataFrame) -> DataFrame:
    detail_columns = aliased_columns(
        liquidated_user="details.liquidatedUser",
        mark_price="details.markPx",
        method="details.method",
    )
    return with_json_fields(
        fills, _UNQUOTED_LIQUIDATION, "details", LIQUIDATION_KEYS
    ).select("*", *detail_columns)
