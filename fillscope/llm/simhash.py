"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs by at most one bit. Masking that bit with a wildcard makes the segments equal,
so an equi-join on the single-wildcard variants of each segment finds every candidate pair (Zhang
et al., "HmSearch", 2013). Candidates are then verified on all 64 bits.

The input is deduplicated twice before the join: first by fingerprint, then by segment value. At
most two rows therefore share a signature, regardless of data skew.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fillscope.functions.expressions import aliased_columns
from fillscope.llm.batches import TEXT_OR_EMPTY, map_arrow_kernel, to_utf8_bytes
from fillscope.llm.components import connected_components
from fillscope.plans.lookup import LookupTable
from fillscope.plans.parallel import repartition_for_decoding
from fillscope.plans.scratch import checkpoint

FINGERPRINT_BITS = 64
FINGERPRINT_MASK = 2**FINGERPRINT_BITS - 1
HASH_SEED = 42
# Matches about 1 MB of text, extended to the next word boundary.
_WINDOW = re.compile(rb".{1,1000000}\S*", re.DOTALL)
_AS_HEX = "lower(lpad(hex(bits), 16, '0'))"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    skew_threshold: int = 256,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per row of ``docs`` (``doc_id``, ``text``), with ``doc_id``, ``fingerprint`` (16
    hex digits), ``component_id`` (the smallest id in the cluster) and ``kept`` (true for that id).
    ``skew_threshold`` only affects the query plan; see :func:`find_near_pairs`.

    Null, empty and blank texts have fingerprint zero and are matched normally. Texts are never
    truncated. Duplicate rows produce duplicate results. Rows with a null id are never matched, have
    a null component and are kept. Empty input returns no rows, and extra columns are ignored.
    """
    fingerprints_df = checkpoint(compute_fingerprints(docs, shingle_words))
    distinct_df = checkpoint(
        fingerprints_df.where("doc_id IS NOT NULL")
        .groupBy("bits")
        .agg(*aliased_columns(node="min(doc_id)", copies="count(*)"))
    )
    components_df = connected_components(
        find_near_pairs(distinct_df, max_distance, skew_threshold)
    )
    clusters_df = (
        distinct_df.join(components_df, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("bits", *aliased_columns(component="coalesce(component, node)"))
    )
    component_id = "IF(doc_id IS NULL, NULL, coalesce(component, doc_id))"
    output_columns = aliased_columns(
        fingerprint=_AS_HEX,
        component_id=component_id,
        kept=f"doc_id <=> {component_id}",
    )
    return (
        LookupTable(clusters_df, "bits")
        .attach(fingerprints_df)
        .select("doc_id", *output_columns)
    )


def hex_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the hex ``fingerprint``, as in :func:`find_near_duplicates`."""
    return compute_fingerprints(docs, shingle_words).select(
        "doc_id", *aliased_columns(fingerprint=_AS_HEX)
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and SimHash ``bits``: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle is
    counted. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def kernel(texts: pa.Array) -> list[pa.Array]:
        packed = b"".join(
            _simhash(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return [pa.array(np.frombuffer(packed, "<i8"))]

    return map_arrow_kernel(
        repartition_for_decoding(docs.select("doc_id", "text")),
        TEXT_OR_EMPTY,
        lambda: kernel,
        "bits bigint",
    )


def find_near_pairs(
    distinct_df: DataFrame, max_distance: int, skew_threshold: int = 256
) -> DataFrame:
    """Return all ``node`` pairs whose distinct ``bits`` are within ``max_distance`` of each other.

    Two matching segment values are verified directly if either has at most ``skew_threshold``
    fingerprints. Otherwise their fingerprints are assigned a new *scope*, which is searched
    recursively on the bits outside that segment. This avoids all-pairs comparisons on hot keys
    without missing any pair. A pair may be returned more than once.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be between 0 and {FINGERPRINT_BITS - 1}")
    segment_count = max_distance // 2 + 1
    scoped_df = distinct_df.select(
        "node",
        "bits",
        *aliased_columns(scope="0L", free=_to_signed_long_literal(FINGERPRINT_MASK)),
    )
    free_masks, pair_dfs = {FINGERPRINT_MASK}, []
    while True:
        segments_by_mask = {mask: _cut(mask, segment_count) for mask in free_masks}
        segments_df = _explode_segments(scoped_df, segments_by_mask)
        # Only split a skewed match if enough free bits remain to distinguish its fingerprints.
        should_split = (
            f"smaller > {skew_threshold} AND bit_count(free) >= {2 * segment_count}"
        )
        matches_df = checkpoint(
            _match_segment_values(segments_df).withColumn(
                "crowded", F.expr(should_split)
            )
        )
        pair_dfs.append(
            _verify_candidate_pairs(
                matches_df.where("NOT crowded"), segments_df, max_distance
            )
        )
        if matches_df.where("crowded").isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        scoped_df = checkpoint(
            _rescope_skewed_matches(matches_df.where("crowded"), segments_df)
        )
        free_masks = {
            mask ^ segment
            for mask, segments in segments_by_mask.items()
            for segment in segments
        }


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_windows(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _iter_shingle_windows(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one text window at a time to limit memory use on very large texts."""
    carryover, has_full_shingle = [], False
    for window in _WINDOW.finditer(text):
        words = carryover + window[0].lower().split()
        shingle_count = max(len(words) - shingle_words + 1, 0)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        carryover = words[shingle_count:]
        has_full_shingle = has_full_shingle or shingle_count > 0
    if carryover and not has_full_shingle:
        yield iter([b" ".join(carryover)])


def _cut(mask: int, count: int) -> list[int]:
    """Split the set bits of ``mask`` into ``count`` masks of nearly equal width."""
    bits = [
        1 << position for position in range(FINGERPRINT_BITS) if mask >> position & 1
    ]
    return [
        sum(bits[len(bits) * i // count : len(bits) * (i + 1) // count])
        for i in range(count)
    ]


def _to_signed_long_literal(mask: int) -> str:
    return f"{mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)}L"


def _explode_segments(
    scoped_df: DataFrame, segments_by_mask: dict[int, list[int]]
) -> DataFrame:
    """Explode each fingerprint's ``free`` bits into one row per segment, with its ``value``."""
    map_entries = (
        f"{_to_signed_long_literal(mask)}, array({', '.join(map(_to_signed_long_literal, segments))})"
        for mask, segments in segments_by_mask.items()
    )
    return scoped_df.selectExpr(
        "*", f"explode(map({', '.join(map_entries)})[free]) AS segment"
    ).select(
        "node",
        "bits",
        "segment",
        *aliased_columns(
            scope="xxhash64(scope, segment)",
            free="free ^ segment",
            value="bits & segment",
        ),
    )


def _match_segment_values(segments_df: DataFrame) -> DataFrame:
    """Return pairs of segment values in the same scope that are equal or differ by one bit."""
    value_counts_df = checkpoint(
        segments_df.groupBy("scope", "segment", "free", "value").count()
    )
    single_bit_masks = ", ".join(
        _to_signed_long_literal(1 << position) for position in range(FINGERPRINT_BITS)
    )
    variants_df = (
        value_counts_df.selectExpr(
            "*", f"explode(array({single_bit_masks})) AS wildcard"
        )
        .where("segment & wildcard != 0")
        .withColumn("variant", F.expr("value & ~wildcard"))
    )
    join_keys = ["variant", "wildcard", "scope"]
    bit_unset_df = variants_df.where("value = variant").select(
        *join_keys, "free", "count"
    )
    bit_set_df = variants_df.where("value != variant").selectExpr(
        *join_keys, "count AS other_count"
    )
    one_bit_matches_df = bit_unset_df.join(bit_set_df.hint("merge"), join_keys).select(
        "scope",
        "free",
        *aliased_columns(
            value="variant",
            other="variant | wildcard",
            smaller="least(count, other_count)",
        ),
    )
    exact_matches_df = value_counts_df.where("count > 1").select(
        "scope", "free", "value", "value", "count"
    )
    return one_bit_matches_df.union(exact_matches_df)


def _verify_candidate_pairs(
    matches_df: DataFrame, segments_df: DataFrame, max_distance: int
) -> DataFrame:
    other_df = segments_df.select(
        "scope", *aliased_columns(other="value", other_node="node", other_bits="bits")
    )
    return (
        matches_df.join(
            segments_df.select("scope", "value", "node", "bits"), ["scope", "value"]
        )
        .join(other_df, ["scope", "other"])
        .where("value != other OR bits < other_bits")
        .where(f"bit_count(bits ^ other_bits) <= {max_distance}")
        .select("node", "other_node")
    )


def _rescope_skewed_matches(skewed_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Assign the fingerprints of each skewed match to a new scope."""
    scope_mapping_df = skewed_df.selectExpr(
        "scope",
        "xxhash64(scope, value, other) AS inner_scope",
        "explode(array_distinct(array(value, other))) AS side",
    ).withColumnRenamed("side", "value")
    return segments_df.join(scope_mapping_df, ["scope", "value"]).selectExpr(
        "node", "bits", "inner_scope AS scope", "free"
    )
