import math

import numpy as np
import pytest

from fillscope.llm import embedding_dedup, plain_sql, queries
from fillscope.llm.embedding_dedup import find_embedding_duplicates
from fillscope.llm.stable_hashing import StableHashing
from tests.llm.rows import to_multiset, connected_components, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"
# A recall target that yields enough hash tables to find every pair in these small tests.
NEAR_ONE = 1 - 1e-9


def normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, matrix: np.ndarray, labels: np.ndarray):
    return table(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist()), SCHEMA
    )


def brute_force_dedup(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize(matrix) @ normalize(matrix).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = connected_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [(n, adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()]


@pytest.mark.parametrize("vectors", [100, 10**5, 10**8])
def test_planned_hashing_meets_recall_with_small_buckets(vectors):
    rng = np.random.default_rng(0)
    hashing = StableHashing.planned(vectors, 0.93, recall=0.95)
    points = normalize(rng.normal(size=(2_000, 64)))
    keys = hashing.keys(points)
    assert (keys == hashing.keys(rotate_to_cosine(points, 0.93, rng))).any(
        axis=1
    ).mean() > 0.93
    assert (
        keys == hashing.keys(rotate_to_cosine(points, 0.0, rng))
    ).mean() <= 4 * 128 / vectors + 2e-5
    assert np.array_equal(hashing.keys(points[7:8]), keys[7:8])
    assert np.array_equal(hashing.keys(points, range(1, 3)), keys[:, 1:3])


@pytest.mark.parametrize("vectors", [10**4, 10**6, 10**9])
def test_hash_tables_in_same_route_share_one_shuffle(vectors):
    rng = np.random.default_rng(5)
    hashing = StableHashing.planned(vectors, 0.93, recall=0.999)
    points = normalize(rng.normal(size=(500, 64)))
    neighbors = rotate_to_cosine(points, 0.93, rng)
    routes = range(hashing.routes)
    same_key = hashing.keys(points) == hashing.keys(neighbors)
    same_route = hashing.route_keys(points, routes) == hashing.route_keys(
        neighbors, routes
    )
    assert same_route.repeat(hashing.tables_per_route, axis=1)[same_key].all()
    assert same_key.any(axis=1).mean() >= 0.99 and hashing.routes <= hashing.tables / 4


def test_collision_rate_of_clustered_vectors_decreases_with_scale(spark):
    rng = np.random.default_rng(4)
    points = rotate_to_cosine(
        np.repeat(normalize(rng.normal(size=(1, 64))), 1_500, axis=0),
        math.sqrt(0.7),
        rng,
    )
    vectors_df = make_embeddings_df(spark, points, np.zeros(len(points), int))
    cosines = embedding_dedup._sample_cosines(vectors_df, len(points))
    collision_rates = []
    assert cosines.mean() == pytest.approx(0.7, abs=0.01)
    for num_vectors in (10**4, 10**5, 10**6, 10**7):
        hashing = StableHashing.planned(num_vectors, 0.93, 0.95, cosines)
        keys = hashing.keys(points)
        assert (keys == hashing.keys(rotate_to_cosine(points, 0.93, rng))).any(
            axis=1
        ).mean() > 0.9
        collision_rates.append((keys == np.roll(keys, 1, axis=0)).sum(axis=1).mean())
    assert (
        collision_rates == sorted(collision_rates, reverse=True)
        and collision_rates[-1] < 0.01
    )


def test_sample_vectors_match_reference_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql.sql(plain_sql.EMBEDDING_GROUPS_SQL)
    actual = queries.embedding_groups(spark, data_dir)
    assert actual.columns == expected.columns
    assert to_multiset(actual) == to_multiset(expected.fetchall())


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(1)
    anchors = normalize(rng.normal(size=(2_000, 64)))
    neighbors = np.r_[
        rotate_to_cosine(anchors[:1_000], 0.930001, rng),
        rotate_to_cosine(anchors[1_000:], 0.929999, rng),
    ]
    vectors_df = make_embeddings_df(
        spark, np.r_[anchors, 3 * neighbors], np.zeros(4_000, int)
    )
    link_counts = np.array(
        [row.n_links for row in sorted(find_embedding_duplicates(vectors_df).collect())]
    )
    above, below = link_counts.reshape(2, 2, 1_000).swapaxes(0, 1)
    assert above.mean() >= 0.99 and above.max() == 1 and not below.any()


@pytest.mark.parametrize("task_values", [1, 2**21])
@pytest.mark.parametrize("max_cliques", [0, 1_024])
def test_skewed_buckets_with_and_without_cliques(
    spark, monkeypatch, max_cliques, task_values
):
    monkeypatch.setattr(embedding_dedup, "MAX_CLIQUES", max_cliques)
    rng = np.random.default_rng(2)
    centroid = np.repeat(normalize(rng.normal(size=(1, 16))), 100, axis=0)
    groups = [
        rotate_to_cosine(centroid, cosine, rng)
        for cosine in (1.0, 0.995, 0.98, 0.9, 0.0)
    ]
    matrix = rng.permutation(np.concatenate(groups))
    labels = (rng.random(500) < 0.1).astype(int)
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, matrix, labels),
        recall=NEAR_ONE,
        block_rows=60,
        task_values=task_values,
    )
    assert to_multiset(actual) == to_multiset(brute_force_dedup(matrix, labels))


def test_pair_matched_in_multiple_passes_is_counted_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centroids = np.repeat(normalize(rng.normal(size=(40, 16))), [90] + [4] * 39, axis=0)
    matrix = rotate_to_cosine(centroids, 0.97, rng)
    labels = np.zeros(len(centroids), int)
    hashing = StableHashing.planned(50_000, 0.93, NEAR_ONE, task_rows=1_000)
    assert hashing.routes >= 6 and hashing.tables_per_route > 1 and hashing.shared
    monkeypatch.setattr(StableHashing, "planned", lambda *_: hashing)
    options = {
        "block_rows": 60,
        "task_values": 1,
        "routes_per_pass": math.ceil(hashing.routes / 3),
    }
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, matrix, labels), recall=NEAR_ONE, **options
    )
    assert to_multiset(actual) == to_multiset(brute_force_dedup(matrix, labels))


def test_handles_edge_case_vectors(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    scaled = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300] * 2, 1),
        (32, [1e-300] * 2, 1),
    ]
    high_dim_pair = [(40, [0.5] * 20_000, 1), (41, [2.0] * 20_000, 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    expected += [(vec_id, 2, 30, vec_id == 30) for vec_id, *_ in scaled]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    vectors_df = table(spark, singletons + scaled + high_dim_pair, SCHEMA)
    assert to_multiset(find_embedding_duplicates(vectors_df)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []
