"""Apply Python functions to a column in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 8 * 1024 * 1024
TEXT_OR_EMPTY = "coalesce(text, '')"

Kernel = Callable[[pa.Array], Sequence[pa.Array]]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``slice_bytes`` each. An oversized row gets its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > (slice_bytes or MAX_BATCH_BYTES):
            midpoint = batch.num_rows // 2
            yield from split_batches_by_size(
                [batch[:midpoint], batch[midpoint:]], slice_bytes
            )
        elif batch.num_rows:
            yield batch


def map_arrow_kernel(
    df: DataFrame,
    input_expr: str,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int | None = None,
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns computed from ``input_expr``.

    ``kernel_factory`` runs once per task, so it can load a model. The kernel it returns maps an
    input array to one array of the same length per new column. A new column replaces a ``keep``
    column of the same name.
    """
    kernel_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        df[f"`{name}`"] for name in keep if name.lower() not in kernel_schema.names
    ]
    input_df = df.select(
        F.struct(*passthrough_cols).alias("carried"), F.expr(input_expr).alias("value")
    )
    output_schema = StructType([input_df.schema["carried"], *kernel_schema])

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in split_batches_by_size(batches, slice_bytes):
            kernel = kernel or kernel_factory()
            yield pa.record_batch(
                [batch["carried"], *kernel(batch["value"])], output_schema.names
            )

    return input_df.mapInArrow(apply_kernel, output_schema).select(
        "carried.*", *kernel_schema.names
    )


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by their non-null ``keys``. Each group's batch must fit in memory."""
    pending = []
    for input_batch in split_batches_by_size(batches):
        batch = pa.concat_batches([*pending, input_batch])
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        group_starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        for start, end in pairwise(group_starts):
            yield batch[start:end]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an array of non-null strings to a list of UTF-8 bytes."""
    return texts.cast(pa.binary()).to_pylist()
