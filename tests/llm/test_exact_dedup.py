import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fillscope.llm import exact_dedup, plain_sql, queries
from fillscope.llm.exact_dedup import find_exact_duplicates
from fillscope.llm.quotient_filter import QuotientFilter
from tests.llm.rows import EDGE_CASE_ROWS, LONG_TEXT, to_multiset, documents


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    return expected


@given(st.data(), st.sampled_from([1, 4, 9, 56, 64]))
def test_merging_filters_of_any_size_is_lossless(data, bits):
    partitions = data.draw(
        st.lists(st.lists(st.integers(0, 2**bits - 1), min_size=1), min_size=1)
    )
    filters = [
        QuotientFilter.of(np.array(partition, np.uint64), bits)
        for partition in partitions
    ]
    merged = QuotientFilter.merged(filters, bits)
    all_values = [value for partition in partitions for value in partition]
    assert list(zip(*merged.counts())) == sorted(Counter(all_values).items())
    assert merged == QuotientFilter.of(np.array(all_values, np.uint64), bits)


def test_filter_is_smaller_than_raw_fingerprints_and_counts_duplicates_in_one_slot():
    values = np.random.default_rng(0).integers(2**56, size=60_000, dtype=np.uint64)
    uniform_filter = QuotientFilter.of(values, 56)
    assert len(uniform_filter.slots) + len(uniform_filter.flags) < 7 * len(values)
    assert len(QuotientFilter.of(np.repeat(values[:1], 1_000_000), 56).slots) < 50


@given(st.integers(1, 10**7))
def test_filters_per_partition_are_bounded_for_any_shard_count(shards):
    coarse_shards, fanout = exact_dedup.plan_filter_merge(shards)
    assert coarse_shards <= exact_dedup.FILTERS_PER_PARTITION
    assert shards <= coarse_shards * fanout < shards + fanout


@pytest.mark.parametrize("filters_per_partition", [1, 5, 256])
def test_counts_are_independent_of_merge_fanout(
    spark, monkeypatch, filters_per_partition
):
    monkeypatch.setattr(exact_dedup, "FILTERS_PER_PARTITION", filters_per_partition)
    fingerprint_expr = (
        "shiftrightunsigned(xxhash64(IF(id % 3 = 0, 0, id % 7001)), 8) AS fingerprint"
    )
    df = (
        spark.range(12_000, numPartitions=13)
        .where("id > 2000")
        .selectExpr(fingerprint_expr)
    )
    counts = Counter(row.fingerprint for row in df.collect())
    expected = [(value, count) for value, count in counts.items() if count > 1]
    assert to_multiset(exact_dedup.find_duplicate_fingerprints(df, 56)) == to_multiset(
        expected
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql.sql(plain_sql.EXACT_DUPLICATES_SQL)
    actual = queries.exact_copies(spark, data_dir)
    assert actual.columns == expected.columns
    assert to_multiset(actual) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("fingerprint_bits", [2, 56])
def test_handles_edge_cases_hash_collisions_and_salted_group(
    spark, as_if_large, fingerprint_bits
):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.upper()),
        (21, LONG_TEXT + "!"),
        (22, "É"),
        (23, "é"),
    ]
    rows += [(doc_id, "Same" if doc_id % 2 else "sAME") for doc_id in range(100, 400)]
    actual = find_exact_duplicates(
        documents(spark, rows), fingerprint_bits, copies_per_part=20
    )
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
