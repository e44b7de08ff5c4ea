import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fillscope.functions.frames import create_local_dataframe
from fillscope.llm import queries, simhash
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    to_multiset,
    documents,
    generate_text,
    connected_components,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = [" ".join(words[start : start + width]) for start in starts]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    majority_bits = (
        "1" if 2 * votes.count("1") > len(hashes) else "0" for votes in zip(*hashes)
    )
    return int("0" + "".join(majority_bits), 2)


def brute_force_near_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {doc_id: value for doc_id, value in hashed if doc_id is not None}
    roots = connected_components(fingerprints, brute_force_near_pairs(fingerprints, 2))
    return [
        (i, f"{value:016x}", roots.get(i), roots.get(i) == i) for i, value in hashed
    ]


def collect_near_pairs(
    spark, fingerprints: list[int], max_distance: int, crowd: int
) -> set[tuple[int, int]]:
    rows = [
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    ]
    fingerprints_df = create_local_dataframe(spark, rows, "node bigint, bits bigint")
    return {
        tuple(sorted(pair))
        for pair in simhash.find_near_pairs(
            fingerprints_df, max_distance, crowd
        ).collect()
    }


def test_groups_match_reference_on_sample_corpus(spark, data_dir, corpus_sql):
    expected = brute_force_dedup(
        corpus_sql.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(expected)


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(1, 1_100).split()
    rows = [
        (start * 37 % 100, " ".join(words[start : start + 1_000]))
        for start in range(100)
    ]
    expected = brute_force_dedup(rows)
    assert len({row[1] for row in expected}) > 4 * len({row[2] for row in expected})
    assert to_multiset(
        simhash.find_near_duplicates(documents(spark, rows))
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_large_duplicate_group(spark, as_if_large):
    rows = [*EDGE_CASE_ROWS, (50, LONG_TEXT.upper() + " and more")]
    rows += [(doc_id, "the very same text") for doc_id in range(100, 400)]
    assert to_multiset(
        simhash.find_near_duplicates(documents(spark, rows))
    ) == to_multiset(brute_force_dedup(rows))


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingles_span_window_boundaries_in_long_texts(spark, width):
    texts = [
        "a b" + " " * 2_500_000 + "c d",
        ("w" * 400_000 + " x ") * 6,
        "a" + " " * 1_500_000,
    ]
    actual = dict(
        simhash.compute_fingerprints(
            documents(spark, enumerate(texts)), width
        ).collect()
    )
    assert [actual[i] % 2**64 for i in range(3)] == [
        fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    )
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    expected = brute_force_near_pairs(dict(enumerate(fingerprints)), distance)
    assert collect_near_pairs(spark, fingerprints, distance, crowd=256) == expected


def test_finds_all_pairs_in_oversized_buckets(spark):
    rng = random.Random(7)
    varying_bits = [0, 9, 17, 25, 33, 38, 44, 51, 57, 63]
    fingerprints = sorted(
        {sum(rng.getrandbits(1) << bit for bit in varying_bits) for _ in range(400)}
    )
    assert collect_near_pairs(
        spark, fingerprints, 2, crowd=3
    ) == brute_force_near_pairs(dict(enumerate(fingerprints)), 2)
