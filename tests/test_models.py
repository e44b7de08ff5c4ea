"""Tests for k-means clustering, PCA, correlations and sketch-based approximations."""

from decimal import Decimal

import numpy as np
import pytest

from fillscope import Market
from fillscope.functions.frames import create_local_dataframe
from fillscope.functions.notionals import NOTIONAL_TYPE
from fillscope.functions.times import DAY_MS
from fillscope.operators import estimates, leaderboards, segments
from fillscope.operators.segments import SCALED_FEATURES, FeatureSpace
from fillscope.plans import kmeans
from fillscope.queries import activity, clusters, populations
from fillscope.queries.plain_sql import build_statement
from tests.builders import fill, notional, table
from tests.compare import assert_same_rows, open_duckdb

# Typical volume, maker share, win rate, edge and net PnL for each archetype.
ARCHETYPES = {
    "MARKET MAKERS": (1e9, 0.95, 0.5, 0.0001, 500),
    "SKILLED DIRECTIONAL": (1e6, 0.1, 0.8, 0.04, 45_000),
    "LOSING TRADERS": (1e5, 0.1, 0.2, -0.04, -30_000),
    "CONSISTENT WINNERS": (5e4, 0.6, 0.9, 0.0005, 200),
}


def make_synthetic_profiles(spark, per_archetype: int, noise: float = 0.02):
    rng = np.random.default_rng(3)
    rows = []
    for name, means in ARCHETYPES.items():
        for i in range(per_archetype):
            volume, *ratios, pnl = (
                means * (1 + noise * rng.standard_normal(5))
            ).tolist()
            rows.append(
                (
                    f"{name}-{i}",
                    name,
                    10,
                    notional(int(volume)),
                    *ratios,
                    Decimal(int(pnl)),
                )
            )
    return create_local_dataframe(
        spark,
        rows,
        "user_address string, trader_type string, total_fills bigint,"
        f" total_volume {NOTIONAL_TYPE}, maker_pct double, win_rate double, mtm_tv double,"
        " net_pnl decimal(30, 8)",
    )


def squared_distances(points: np.ndarray, centres) -> np.ndarray:
    return np.square(points[:, None] - np.array(centres)[None]).sum(axis=2)


def reference_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia from ten seeded runs of standard k-means++."""
    inertias = []
    for rng in map(np.random.default_rng, range(10)):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(60):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        inertias.append(squared_distances(points, centres).min(axis=1).sum())
    return min(inertias)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def features(large_dir):
    features_pdf = open_duckdb(large_dir).sql(build_statement("cluster_features")).df()
    return features_pdf.set_index("user_address").sort_index()


def test_clustering_recovers_and_labels_synthetic_archetypes(spark):
    segmentation = FeatureSpace(make_synthetic_profiles(spark, 30)).segment()
    archetypes = {
        row.cluster: row.archetype for row in segmentation.profiles().collect()
    }
    members = segmentation.members().collect()
    assert all(archetypes[row.cluster] == row.trader_type for row in members)
    assert {(row.cluster_size, row.cluster_share_pct) for row in members} == {
        (30, 25.0)
    }


def test_too_few_traders_return_empty_results_with_schema(spark):
    space = FeatureSpace(make_synthetic_profiles(spark, 4))
    clustering = space.segment()
    results = (
        space.elbow(),
        space.principal_components(),
        clustering.members(),
        clustering.pnl_spread(),
    )
    assert [len(result.columns) for result in results] == [3, 5, 5, 9]
    assert all(result.isEmpty() for result in results)
    assert space.features().count() == 16


def test_identical_traders_have_zero_variance(spark):
    space = FeatureSpace(
        make_synthetic_profiles(spark, 25, noise=0).where("trader_type LIKE 'MARKET%'")
    )
    assert_same_rows(space.features().select(*SCALED_FEATURES).distinct(), [(0.0,) * 5])
    components = space.principal_components().drop("user_address").distinct()
    assert_same_rows(components, [(0.0, 0.0, None, None)])
    assert_same_rows(space.segment().profiles().select("cluster", "traders"), [(0, 25)])


def test_equal_edges_at_different_volumes_tie_and_have_zero_variance(spark):
    prices = {f"u{i:02}": Decimal("10001.1") * i for i in range(1, 26)}
    rows = [
        fill(user, px=str(px), closed_pnl=str(px / 100)) for user, px in prices.items()
    ] * 10
    profiles = Market(table(spark, "fills", rows), reuse=True).profiles
    board = leaderboards.performance_leaderboards(profiles).where("board = 'edge'")
    assert_same_rows(board.select("rank", "user_address"), zip(range(1, 21), prices))
    assert_same_rows(
        FeatureSpace(profiles).features().select("z_edge_bps"), [(0.0,)] * 25
    )
    edge_correlations = segments.metric_correlations(profiles).where(
        "metric_a = 'edge'"
    )
    assert_same_rows(edge_correlations.select("correlation"), [(None,)] * 8)


@pytest.fixture(scope="module")
def heavy_tailed(spark):
    points = np.random.default_rng(5).standard_t(2, size=(10_000, 2))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    rows = [(i, *point) for i, point in enumerate(points.tolist())]
    return (
        points,
        create_local_dataframe(spark, rows, "id int, x double, y double")
        .repartition(3)
        .cache(),
    )


def test_kmeans_matches_reference_inertia_regardless_of_partitioning(heavy_tailed):
    points, points_df = heavy_tailed
    fit, coalesced_fit = (
        kmeans.fit_kmeans(df, "xy", "id", [6])[6]
        for df in (points_df, points_df.coalesce(1))
    )
    assert fit.settled and fit.inertia <= 1.05 * reference_kmeans_inertia(points, 6)
    assert np.array_equal(fit.centres, coalesced_fit.centres)


def test_kmeans_warns_when_not_converged(heavy_tailed, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.warns(UserWarning, match="not settled"):
        assert not kmeans.fit_kmeans(heavy_tailed[1], "xy", "id", [6], starts=1)[
            6
        ].settled


def test_single_outlier_gets_its_own_cluster(spark):
    points = spark.range(2_000).selectExpr("id", "IF(id = 7, 0.5D, 0D) AS x")
    fit = kmeans.fit_kmeans(points, ["x"], "id", [2], starts=1)[2]
    assert (fit.centres.tolist(), fit.inertia) == ([[0.0], [0.5]], 0.0)


def test_elbow_inertia_is_within_tolerance_of_reference(spark, large_dir, features):
    points = features[list(SCALED_FEATURES)].to_numpy()
    rows = clusters.kmeans_elbow(spark, large_dir).collect()
    assert [(row.k, len(row.centres)) for row in rows] == [(k, k) for k in range(2, 10)]
    for k, inertia, centres in rows:
        assert inertia == pytest.approx(
            squared_distances(points, centres).min(axis=1).sum()
        )
        assert inertia <= 1.05 * reference_kmeans_inertia(points, k)


def test_segments_profiles_and_box_plots_are_consistent(
    spark, large_dir, features, as_if_large
):
    points = features[list(SCALED_FEATURES)].to_numpy()
    profiles = sorted(clusters.cluster_profiles(spark, large_dir).collect())
    box_plots = sorted(clusters.cluster_pnl_spread(spark, large_dir).collect())
    labels = np.array(
        [
            row.cluster
            for row in sorted(clusters.trader_segments(spark, large_dir).collect())
        ]
    )
    centres = [row.centre for row in profiles]
    assert centres == [row.centre for row in box_plots]
    assert (labels == squared_distances(points, centres).argmin(axis=1)).all()

    for profile, box_plot in zip(profiles, box_plots, strict=True):
        members = features[labels == profile.cluster]
        assert profile.centre == pytest.approx(
            members[list(SCALED_FEATURES)].mean().tolist(), abs=1e-3
        )
        assert profile.traders == box_plot.traders == len(members)
        assert profile.avg_pnl == pytest.approx(members.net_pnl.mean(), abs=0.005)
        assert profile.avg_win_rate == pytest.approx(
            100 * members.win_rate.mean(), abs=0.05
        )
        values = (members.net_pnl / 1000).clip(-50, 50)
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        expected = (
            whiskers[0],
            q1,
            median,
            q3,
            whiskers[1],
            len(values) - len(inliers),
        )
        assert box_plot[3:] == pytest.approx(expected)


def test_principal_components_match_numpy_svd(spark, large_dir, features):
    points = features[list(SCALED_FEATURES)].to_numpy()
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    actual = np.array(
        [row[1:] for row in sorted(clusters.pca_projection(spark, large_dir).collect())]
    )
    assert np.allclose(actual[:, :2], points @ axes.T, atol=1e-9)
    assert np.allclose(
        actual[:, 2:], (singular_values**2 / (singular_values**2).sum())[:2]
    )


def test_correlations_require_eleven_traders_and_nonzero_variance(spark):
    profiles = make_synthetic_profiles(spark, 3).selectExpr(
        "*", "-net_pnl AS fees_paid", "0.1D AS sharpe_ratio"
    )
    matrix = {
        (a, b): value
        for a, b, value in segments.metric_correlations(profiles).collect()
    }
    assert (len(matrix), matrix["pnl", "pnl"], matrix["pnl", "fees"]) == (
        64,
        1,
        pytest.approx(-1),
    )
    assert matrix["sharpe", "sharpe"] is matrix["pnl", "fills"] is None
    assert segments.metric_correlations(profiles.limit(10)).isEmpty()


def test_trader_estimates_are_exact_at_low_cardinality(spark, data_dir):
    expected = open_duckdb(data_dir).sql(f"""
        WITH seen AS (SELECT coin, time // {DAY_MS} * {DAY_MS} AS day, user_address FROM fills)
        SELECT coin, today.day, any_value(today.fills),
            count(DISTINCT user_address) FILTER (seen.day = today.day),
            count(DISTINCT user_address) FILTER (seen.day > today.day - 7 * {DAY_MS}),
            count(DISTINCT user_address)
        FROM (SELECT coin, day, count(*) AS fills FROM seen GROUP BY ALL) AS today
        JOIN seen USING (coin)
        WHERE seen.day <= today.day
        GROUP BY ALL
    """)
    assert_same_rows(activity.approx_coin_traders(spark, data_dir), expected.fetchall())


def test_trader_estimates_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    fills = spark.range(450_000).selectExpr(
        "'AAA' AS coin",
        f"id DIV 50000 * {DAY_MS} AS time",
        "string(id) AS user_address",
    )
    actual = sorted(estimates.approx_coin_traders(fills).collect())
    for days, row in enumerate(actual, start=1):
        assert row[3:] == pytest.approx(
            (50_000, 50_000 * min(days, 7), 50_000 * days), rel=0.05
        )
    with_duplicates = estimates.approx_coin_traders(fills.union(fills).repartition(7))
    assert [row[3:] for row in sorted(with_duplicates.collect())] == [
        row[3:] for row in actual
    ]


def test_size_percentiles_are_within_rank_error(spark, large_dir):
    fills = open_duckdb(large_dir).sql(build_statement("classed_fills"))
    groups = fills.aggregate("trader_type, coin, list(notional::DOUBLE)").fetchall()
    sizes = {
        (trader_type, coin): np.array(values) for trader_type, coin, values in groups
    }
    actual = populations.approx_fill_size_percentiles(spark, large_dir).collect()
    assert {row[:2]: row.fills for row in actual} == {
        key: len(sizes[key]) for key in sizes
    }
    for row in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            tolerance = 0.001 * row.fills + 1
            assert (
                sizes[row[:2]] < estimate * (1 - 1e-9)
            ).sum() <= quantile * row.fills + tolerance
            assert (
                sizes[row[:2]] <= estimate * (1 + 1e-9)
            ).sum() >= quantile * row.fills - tolerance
