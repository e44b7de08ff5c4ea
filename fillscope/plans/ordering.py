"""Ranks, quantiles and running totals that avoid sorting an entire group in one task.

Spark processes each window partition in a single task. This module instead splits rows into
*slices*: range partitions of roughly equal size, regardless of key skew. Each slice is processed
independently, then adjusted by an offset computed from one summary row per preceding slice.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.notionals import Notional
from fillscope.plans.parallel import range_partition
from fillscope.plans.scratch import checkpoint

SortKey = Column | str

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_k(df: DataFrame, k: int, *order_by: SortKey) -> DataFrame:
    """Return the first ``k`` rows in sort order, with a 1-based ``rank``.

    Each task keeps only its local top ``k``, and the window runs on just the final ``k`` rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def with_rank(
    df: DataFrame, *order_by: SortKey, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, along with the ``group_size``.

    ``order_by`` should end in a unique tiebreaker, which also lets equal values span slices.
    ``within`` lists non-null columns of bounded cardinality, such as trader type. The broadcast
    offsets then have fewer rows than the number of shuffle partitions plus groups.
    """
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    offsets = (
        indexed_df.groupBy(*within, "slice")
        .agg(*aliased_columns(size="count(*)", last_serial="max(serial)"))
        .selectExpr(
            *within,
            "slice",
            f"sum(size) OVER ({partition_clause} ORDER BY slice) - last_serial AS serial_to_rank",
            f"sum(size) OVER ({partition_clause}) AS group_size",
        )
    )
    return indexed_df.join(F.broadcast(offsets), [*within, "slice"]).selectExpr(
        *df.columns, "serial + serial_to_rank AS rank", "group_size"
    )


def quantile(value: str, fraction: float) -> str:
    """Build an exact quantile aggregate over rows ranked by ``value`` using :func:`with_rank`.

    Interpolation is linear. ``fraction`` may have up to four decimal places. Decimal inputs
    produce a decimal result.
    """
    distance = f"abs(rank - 1 - {Decimal(str(fraction)):f}BD * (group_size - 1))"
    return f"sum(IF({distance} < 1, {value} * CAST(1 - {distance} AS DECIMAL(5, 4)), NULL))"


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value: Notional
) -> DataFrame:
    """Add ``running_total``, the exact inclusive cumulative sum per key, sorted by ``order_by``.

    Only keys that span a slice boundary need an offset, so the broadcast side has fewer rows
    than there are slices.
    """
    keys_sql = ", ".join(keys)
    running_sum = value.total(
        f"OVER (PARTITION BY {keys_sql}, slice ORDER BY {order_by})"
    )
    partial_sums = checkpoint(
        range_partition(df, *keys, order_by).select(
            "*", *aliased_columns(in_slice=running_sum)
        )
    )
    preceding_window = (
        f"OVER (PARTITION BY {keys_sql} ORDER BY slice {PRECEDING_ROWS_FRAME})"
    )
    total, in_slice, carry = map(Notional.column, ("total", "in_slice", "carry"))
    offsets = (
        partial_sums.groupBy(*keys, "slice")
        .agg(*aliased_columns(total=value.total()))
        .select(
            *keys,
            "slice",
            *aliased_columns(
                carry=total.total(preceding_window),
                before=f"count(*) {preceding_window}",
            ),
        )
        .where("before > 0")
    )
    return partial_sums.join(F.broadcast(offsets), [*keys, "slice"], "left").select(
        *df.columns,
        *aliased_columns(
            running_total=f"IF(carry IS NULL, in_slice, {in_slice + carry})"
        ),
    )
