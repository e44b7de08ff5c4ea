"""Exact deduplication, prefiltered with counting quotient filters and then verified byte for byte.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and
the filters are then merged by shard. A text whose fingerprint occurs once is unique. Only the
remaining candidates are grouped by their full text.

Candidates are looked up by ``spelling``, a hash of the original text that Spark computes without a
Python UDF. A hash collision only sends a unique text through verification as well.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.frames import arrow_schema
from fillscope.llm.batches import TEXT_OR_EMPTY, map_arrow_kernel, to_utf8_bytes
from fillscope.llm.quotient_filter import QuotientFilter
from fillscope.llm.screening import BitmapFilteredLookup
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint

FINGERPRINTS_PER_SHARD = 2_000_000
FILTERS_PER_PARTITION = 256
DIGEST_SCHEMA = "text_sha256 string"

_FILTER_SCHEMA = f"shard int, {QuotientFilter.SCHEMA}"


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = 56, copies_per_part: int = 1_000
) -> DataFrame:
    """Group texts that are equal after ASCII lowercasing and mark each group's largest id as kept.

    Returns, for every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the lowercased text. Lowering
    ``fingerprint_bits`` sends more texts to verification, and groups of more than
    ``copies_per_part`` rows are salted to limit skew. Neither setting changes the result.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are all counted,
    and rows that tie on the largest id are all marked as kept. Null ids rank lowest. Empty input
    returns no rows, and other columns are ignored.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("A fingerprint has 1 to 60 bits")
    leading_bits = "CAST(conv(left(text_sha256, 15), 16, 10) AS BIGINT)"
    fingerprint = F.expr(f"shiftright({leading_bits}, {60 - fingerprint_bits})")

    texts = docs.select(
        "doc_id",
        *aliased_columns(text=TEXT_OR_EMPTY, spelling=f"xxhash64({TEXT_OR_EMPTY})"),
    )
    digests = map_arrow_kernel(
        texts, "text", lambda: _compute_digests, DIGEST_SCHEMA, ["doc_id", "spelling"]
    )
    digests = checkpoint(digests.withColumn("fingerprint", fingerprint))
    fingerprint_lookup = LookupTable(
        find_duplicate_fingerprints(digests, fingerprint_bits), "fingerprint"
    )
    by_text_hash = (
        fingerprint_lookup.attach(digests).where("copies > 1").groupBy("spelling")
    )
    candidate_lookup = BitmapFilteredLookup(
        by_text_hash.agg(*aliased_columns(copies="max(copies)")), "spelling"
    )

    unique_docs = candidate_lookup.missing(digests).select(
        "doc_id", "text_sha256", *aliased_columns(keep_id="doc_id", group_size="1L")
    )
    candidates = map_arrow_kernel(
        candidate_lookup.attach(texts).where("copies > 1"),
        "text",
        lambda: _lowercase_and_hash,
        f"{DIGEST_SCHEMA}, text string",
        keep=["doc_id", "copies"],
    ).withColumn("fingerprint", fingerprint)
    return unique_docs.unionByName(
        _verify_duplicates(candidates, copies_per_part)
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def text_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text_sha256``, computed as in :func:`find_exact_duplicates`."""
    return map_arrow_kernel(
        docs, TEXT_OR_EMPTY, lambda: _compute_digests, DIGEST_SCHEMA
    )


def find_duplicate_fingerprints(rows: DataFrame, bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its count as ``copies``."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_coarse_shards, fanout = plan_filter_merge(
        max(4 * parallelism, rows.count() // FINGERPRINTS_PER_SHARD)
    )
    schema = arrow_schema(_FILTER_SCHEMA)

    def build_partition_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = pa.chunked_array(
            (batch["fingerprint"] for batch in batches), pa.int64()
        )
        value_counts = np.unique(
            fingerprints.to_numpy().astype(np.uint64), return_counts=True
        )
        yield pa.RecordBatch.from_pylist(
            _build_shard_filters(*value_counts, bits, num_coarse_shards), schema
        )

    def merge_and_reshard(group: pa.Table) -> pa.Table:
        fine_filters = _build_shard_filters(
            *_merge_filters(group, bits).counts(), bits, num_coarse_shards * fanout
        )
        return pa.Table.from_pylist(fine_filters, schema)

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        values, counts = _merge_filters(shard, bits).counts()
        fingerprint_counts = pa.table(
            {"fingerprint": values.astype(np.int64), "copies": counts}
        )
        return fingerprint_counts.filter(counts > 1)

    filters = rows.select("fingerprint").mapInArrow(
        build_partition_filters, _FILTER_SCHEMA
    )
    if fanout > 1:
        salted_filters = filters.withColumn("relay", F.spark_partition_id() % fanout)
        filters = salted_filters.groupBy("shard", "relay").applyInArrow(
            merge_and_reshard, _FILTER_SCHEMA
        )
    return filters.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint bigint, copies bigint"
    )


def plan_filter_merge(num_shards: int) -> tuple[int, int]:
    """Return the number of coarse shards per partition and the fan-out of each coarse shard.

    If ``num_shards`` is very large, building one filter per shard would leave only one or two
    fingerprints in each of a partition's filters. Instead, each coarse shard gets ``fanout``
    intermediate merges. Each combines the filters from a subset of the partitions and splits the
    result into ``fanout`` fine shards. Groups hold the same amount of data in both merge stages.
    """
    fanout = math.ceil(num_shards / FILTERS_PER_PARTITION)
    return math.ceil(num_shards / fanout), fanout


def _build_shard_filters(
    values: np.ndarray, counts: np.ndarray, bits: int, num_shards: int
) -> list[dict]:
    """Build one filter row per non-empty shard. ``values`` must be sorted in ascending order."""
    order = np.argsort(values % num_shards, kind="stable")
    shard_ids, starts = np.unique(values[order] % num_shards, return_index=True)
    return [
        {
            "shard": shard_id,
            **QuotientFilter.of_counts(
                values[indices], counts[indices], bits
            )._asdict(),
        }
        for shard_id, indices in zip(shard_ids.tolist(), np.split(order, starts[1:]))
    ]


def _merge_filters(filters: pa.Table, bits: int) -> QuotientFilter:
    rows = filters.select(QuotientFilter._fields).to_pylist()
    return QuotientFilter.merged((QuotientFilter(**row) for row in rows), bits)


def _lowercase_and_hash(texts: pa.Array) -> list[pa.Array]:
    lowercased = pc.ascii_lower(texts)
    return [
        pa.array(
            [hashlib.sha256(text).hexdigest() for text in to_utf8_bytes(lowercased)]
        ),
        lowercased,
    ]


def _compute_digests(texts: pa.Array) -> list[pa.Array]:
    return _lowercase_and_hash(texts)[:1]


def _verify_duplicates(candidates: DataFrame, copies_per_part: int) -> DataFrame:
    """Group candidates by their full text using a salted two-stage aggregation.

    The filter's count determines the number of salt buckets per group. Capping that number at the
    square root of the count keeps both the buckets and the final aggregation small. A task puts all
    its copies of a text in the same bucket, so it shuffles the text only once.
    """
    salt = (
        f"spark_partition_id() % ceil(least(copies / {copies_per_part}, sqrt(copies)))"
    )
    partial_groups = checkpoint(
        candidates.withColumn("salt", F.expr(salt))
        .groupBy("fingerprint", "salt", "text_sha256", "text")
        .agg(
            *aliased_columns(
                members="collect_list(struct(doc_id))",
                largest="max(doc_id)",
                size="count(*)",
            )
        )
        .withColumn("part", F.monotonically_increasing_id())
    )
    text_window = "OVER (PARTITION BY fingerprint, text)"
    group_stats = partial_groups.select(
        "part",
        *aliased_columns(
            keep_id=f"max(largest) {text_window}", group_size=f"sum(size) {text_window}"
        ),
    )
    return (
        partial_groups.select("part", "text_sha256", "members")
        .join(group_stats, "part")
        .selectExpr("inline(members)", "text_sha256", "keep_id", "group_size")
    )
