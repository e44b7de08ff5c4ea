"""Broadcast and salted joins between a large, skewed table and a lookup table with unique keys."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.plans.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.fillscope.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64

HOT_KEYS = 1_000
SALTS_PER_HOT_KEY = 1_000
SALTS_PER_STREAMED_KEY = 16


class LookupTable:
    """A checkpointed table with one row per ``key``, whose size determines the join strategy.

    Wallet and file tables grow with the data, so they are broadcast only if their measured size
    is within the limit. Larger tables use a salted sort-merge join, which distributes each hot
    key's rows across many tasks. Both strategies produce the same result.
    """

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self.table = checkpoint(table)
        self.rows, size_bytes = self.table.selectExpr(
            "count(*)",
            f"coalesce(sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}), 0)",
        ).first()
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self._fits_broadcast = size_bytes <= int(limit)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the lookup table (left semi join)."""
        return self._join(df, "left_semi")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the lookup table (left anti join)."""
        return self._join(df, "left_anti")

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the lookup table's columns, with nulls for unmatched keys (left join)."""
        return self._join(df, "left")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._fits_broadcast:
            return df.join(F.broadcast(self.table), self.key, how)
        num_salts = self._salts_of_key(df)
        salt_column = f"salt_{uuid.uuid4().hex}"
        # Salting by input partition also distributes duplicate rows and is stable on task retry.
        salted_df = df.withColumn(salt_column, F.spark_partition_id() % num_salts)
        replicated_lookup = self.table.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [self.key, salt_column], how
        ).drop(salt_column)

    def _salts_of_key(self, df: DataFrame) -> Column:
        """Return the salt count per key. Only hot keys get more than one, to limit replication.

        A stream cannot be sampled in advance, so all of its keys get a small, fixed count.
        """
        if df.isStreaming:
            return F.lit(SALTS_PER_STREAMED_KEY)
        key_hash = f"xxhash64(`{self.key}`)"
        key_counts = (
            df.selectExpr(f"{key_hash} AS key")
            .sample(0.01, seed=0)
            .groupBy("key")
            .count()
        )
        hot_hashes = [
            f"{row.key}L" for row in key_counts.orderBy(F.desc("count")).take(HOT_KEYS)
        ]
        return F.expr(
            f"IF({key_hash} IN ({', '.join(hot_hashes) or 'NULL'}), {SALTS_PER_HOT_KEY}, 1)"
        )
