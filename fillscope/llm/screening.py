"""Bitmap prefiltering for selective joins, to avoid shuffling the text of unmatched documents."""

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint

# Size of the bitmaps built by Spark's bitmap_construct_agg.
BLOCK_BITS = 32_768
# Caps the broadcast at 128 MB.
MAX_BLOCKS = 32_768
# Gives a false positive rate of about 3% until the size cap is reached.
BITS_PER_KEY = 32


class BitmapFilteredLookup(LookupTable):
    """A :class:`LookupTable` for wide rows, most of which have no match.

    If the table is too large to broadcast, a bitmap of its hashed join keys prefilters the rows.
    Rows whose bit is unset cannot match and skip the shuffle. With at least as many keys as bits,
    most rows would pass, so the prefilter is skipped and all rows are shuffled. The result is the
    same in every case. The rows may be scanned more than once, so they should be read directly
    from storage.
    """

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        num_bits = BLOCK_BITS * min(
            math.ceil(self.rows * BITS_PER_KEY / BLOCK_BITS), MAX_BLOCKS
        )
        key_types_match = (
            rows.select(self.key).dtypes == self.table.select(self.key).dtypes
        )
        if self._fits_broadcast or self.rows >= num_bits or not key_types_match:
            return super()._join(rows, how)
        candidates, unmatched = self._screen(rows, num_bits)
        joined = super()._join(candidates, how)
        if how == "left_semi":
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def _screen(self, rows: DataFrame, num_bits: int) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches and definite non-matches."""
        position = f"pmod(xxhash64(`{self.key}`), {num_bits})"
        block = f"{position} DIV {BLOCK_BITS}"
        bit = f"int({position} % {BLOCK_BITS})"
        block_col, bitmap_col = (
            f"{name}_{uuid.uuid4().hex}" for name in ("block", "bitmap")
        )
        # Partial bitmaps would be far larger than the keys, so the keys are shuffled instead.
        bitmaps = checkpoint(
            self.table.select(*aliased_columns(block=block, bit=bit))
            .repartition("block")
            .groupBy("block")
            .agg(F.bitmap_construct_agg("bit"))
            .toDF(block_col, bitmap_col)
        )
        byte = f"int(conv(hex(substring({bitmap_col}, shiftright({bit}, 3) + 1, 1)), 16, 10))"
        is_set = F.expr(f"{block_col} = {block} AND getbit({byte}, {bit} % 8) = 1")
        prefilter = F.broadcast(bitmaps)
        return rows.join(prefilter, is_set, "left_semi"), rows.join(
            prefilter, is_set, "left_anti"
        )
