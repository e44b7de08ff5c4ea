"""Exact distinct counts for wide aggregations.

When an aggregation includes a distinct count, Spark shuffles every partial sum once per distinct
value: a coin's volumes and fees are shuffled once per trader. Computing the counts separately lets
Spark pre-aggregate the sums by key alone and shuffle the distinct values without them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_counts(
    rows: DataFrame, keys: Sequence[str], *, repeats: bool = True, **counted: str
) -> DataFrame:
    """Count distinct non-null values per key. ``counted`` maps output aliases to input columns.

    If values are unique within each key, pass ``repeats=False`` to shuffle only partial counts.
    """
    count_fn = F.count_distinct if repeats else F.count
    return rows.groupBy(*keys).agg(
        *(count_fn(col).alias(alias) for alias, col in counted.items())
    )


def join_counts(
    totals: DataFrame, counts: DataFrame, keys: Sequence[str], after: str
) -> DataFrame:
    """Left-join ``counts`` to ``totals``, inserting the count columns after column ``after``.

    Both inputs are grouped by the non-null ``keys``, so the join adds no shuffle or sort. The
    optimizer eliminates the join and the second scan if the counts are unused.
    """
    columns = totals.columns
    count_columns = [name for name in counts.columns if name not in keys]
    insert_index = columns.index(after) + 1
    joined = totals.join(counts.hint("shuffle_hash"), list(keys), "left")
    return joined.selectExpr(
        *columns[:insert_index], *count_columns, *columns[insert_index:]
    )
