"""Data quality checks for the fact table."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fillscope.functions.amounts import parse_amount
from fillscope.functions.expressions import all_of, case_when, aliased_columns
from fillscope.functions.fills import NOTIONAL
from fillscope.functions.statistics import exponential_from_hash
from fillscope.plans.ordering import with_rank
from fillscope.plans.scratch import checkpoint

# Number of hash buckets for two-stage sampling: select a bucket, then a fill within it.
DRAW_BUCKETS = 1_024


def direction_counts(fills: DataFrame) -> DataFrame:
    """Count fills per direction label, including null, ranked by descending frequency."""
    counts = fills.groupBy("dir").agg(*aliased_columns(fills="count(*)"))
    ranked = with_rank(counts, F.desc("fills"), F.asc_nulls_last("dir"))
    return ranked.selectExpr("CAST(rank AS INT) AS rank", "dir", "fills")


def find_invalid_trade_pairs(fills: DataFrame) -> DataFrame:
    """Return trades that are not exactly one buy and one sell matching on time, coin, price and size."""
    match_fields = f"struct(time, coin, {parse_amount('px')}, {parse_amount('sz')})"
    trades = (
        fills.where("tid IS NOT NULL")
        .selectExpr("tid", "side", f"{match_fields} AS terms")
        .groupBy("tid")
        .agg(
            *aliased_columns(
                fills="count(*)",
                buys="count_if(side = 'B')",
                sells="count_if(side = 'A')",
                first_time="min(terms).time",
                agreed="min(terms) = max(terms)",
            )
        )
    )
    failure_reason = case_when(
        {"single": "fills = 1", "excess": "fills > 2"}, otherwise="mismatch"
    )
    return trades.where(
        "NOT (fills = 2 AND buys = 1 AND sells = 1 AND agreed)"
    ).selectExpr(
        "tid", "fills", "buys", "sells", "first_time", f"{failure_reason} AS problem"
    )


def audit_sample(fills: DataFrame, seed: int = 42, min_volume: int = 100) -> DataFrame:
    """Sample one fill verifiable on a block explorer and return all fills with its trade ID.

    Sampling uses seeded hashes, so the result is independent of the table's file layout. It
    selects a hash bucket weighted by fill count, then a hash in that bucket weighted by duplicate
    count. Only the bucket counts and one bucket's hashes are shuffled. ``sampled`` flags a single
    row, even if the sampled fill has duplicates.
    """
    fill_hash = f"xxhash64({seed}L, tid, hash, coin, side, px, sz, user_address, time)"
    is_eligible = all_of(
        "tid IS NOT NULL",
        "startswith(hash, '0x') AND NOT startswith(hash, '0x00000000')",
        NOTIONAL.above(min_volume),
    )
    hashed_fills = fills.where(is_eligible).select(
        *aliased_columns(lot=fill_hash), "tid"
    )
    bucket = F.pmod("lot", F.lit(DRAW_BUCKETS))
    bucket_counts = hashed_fills.groupBy(bucket.alias("bucket")).count()
    sampled_bucket, _ = _fastest(bucket_counts, f"xxhash64({seed}L, bucket)") or (
        None,
        0,
    )
    candidates = (
        hashed_fills.where(bucket == F.lit(sampled_bucket))
        .groupBy("lot", "tid")
        .count()
    )
    sampled_hash, sampled_tid, _ = _fastest(candidates, "lot") or (None, None, 0)

    trade_fills = checkpoint(
        fills.where(F.col("tid") == F.lit(sampled_tid)).select(
            "*", *aliased_columns(lot=fill_hash, copy="monotonically_increasing_id()")
        )
    )
    sampled_row_id = (
        trade_fills.where(F.col("lot") == F.lit(sampled_hash))
        .agg(F.min("copy"))
        .scalar()
    )
    return trade_fills.withColumn(
        "sampled", F.col("copy") == sampled_row_id
    ).selectExpr(
        "tid",
        "sampled",
        "hash",
        "coin",
        "IF(side = 'B', 'Buy', 'Sell') AS side",
        "px",
        "sz",
        "user_address",
        "time",
        f"{NOTIONAL} AS volume",
    )


def _fastest(runners: DataFrame, hashed: str) -> Row | None:
    """Sample one row with probability proportional to its ``count``."""
    return runners.orderBy(
        F.expr(f"{exponential_from_hash(hashed)} / count"), *runners.columns
    ).first()
