"""K-means segmentation of trader profiles, and correlations between profile metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.amounts import (
    BASIS_POINTS,
    to_significant_decimal,
    compare_ratio,
)
from fillscope.functions.expressions import (
    all_of,
    double_literal,
    case_when,
    aliased_columns,
)
from fillscope.functions.fills import TOTAL_VOLUME
from fillscope.functions.frames import cast_to_doubles, create_local_dataframe
from fillscope.operators.cohorts import group_measures
from fillscope.plans.kmeans import Clustering, fit_kmeans
from fillscope.plans.ordering import quantile, with_rank
from fillscope.plans.scratch import checkpoint

FEATURES = ("log_volume", "maker_pct", "win_rate", "edge_bps", "net_pnl")
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)
# Minimum number of traders needed to fit a model. Below this, the results are empty.
MIN_TRADERS = 20

CORRELATED_METRICS = {
    "fills": "total_fills",
    "volume": "total_volume",
    "pnl": "net_pnl",
    "maker_pct": "maker_pct",
    "win_rate": "win_rate",
    "edge": "mtm_tv",
    "sharpe": "sharpe_ratio",
    "fees": "fees_paid",
}

_HAS_TRACK_RECORD = f"{TOTAL_VOLUME.above(10_000)} AND win_rate IS NOT NULL"


class FeatureSpace:
    """Five standardized features for each trader with sufficient trading history."""

    def __init__(self, profiles: DataFrame):
        eligible_traders = checkpoint(
            profiles.where(f"{_HAS_TRACK_RECORD} AND total_fills >= 10").select(
                *("user_address", "trader_type", "total_volume", "mtm_tv", "net_pnl"),
                *aliased_columns(
                    log_volume=_finite_or_zero(f"ln({TOTAL_VOLUME.double})"),
                    maker_pct=_finite_or_zero("maker_pct"),
                    win_rate=_finite_or_zero("win_rate"),
                    edge_bps=_finite_or_zero(f"mtm_tv * {BASIS_POINTS}"),
                ),
            )
        )
        self._moments = _Moments.of(eligible_traders, FEATURES)
        self._points = eligible_traders.select(
            "*",
            *aliased_columns(**dict(zip(SCALED_FEATURES, self._moments.z_scores()))),
        )
        self._learnable = self._moments.count >= MIN_TRADERS

    def features(self) -> DataFrame:
        """Return each trader's raw and standardized (mean 0, population variance 1) features."""
        return self._points.select("user_address", *FEATURES, *SCALED_FEATURES)

    def elbow(self, max_k: int = 9, seed: int = 42) -> DataFrame:
        """Return inertia and centroids for each k, capped at about one cluster per ten traders."""
        cluster_counts = range(2, min(max_k, self._moments.count // 10 + 1) + 1)
        models = (
            self._fit(cluster_counts, seed=seed, settle=False)
            if self._learnable
            else {}
        )
        return create_local_dataframe(
            self._points.sparkSession,
            [(k, model.inertia, model.centres.tolist()) for k, model in models.items()],
            "k int, inertia double, centres array<array<double>>",
        )

    def segment(self, k: int = 4, seed: int = 42) -> "Segments":
        """Cluster traders into ``k`` segments, keeping the best of ten k-means initializations."""
        if not self._learnable:
            return Segments(
                self._points.limit(0),
                Clustering(np.zeros((k, len(SCALED_FEATURES))), 0.0),
            )
        return Segments(self._points, self._fit([k], seed=seed)[k])

    def principal_components(self) -> DataFrame:
        """Project traders onto the first two principal components, with explained variance ratios.

        Each component's sign is chosen so that its largest-magnitude loading is positive.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.nan_to_num(self._moments.correlations())
        )
        scores, variance_ratios = {}, {}
        for pc_number in (1, 2):
            component = eigenvectors[:, -pc_number]
            component = component * np.sign(
                component[np.abs(component).round(12).argmax()]
            )
            terms = (
                f"{name} * {double_literal(weight)}"
                for name, weight in zip(SCALED_FEATURES, component)
            )
            scores[f"pc{pc_number}"] = " + ".join(terms)
            explained_variance = double_literal(max(eigenvalues[-pc_number], 0))
            total_variance = double_literal(sum(eigenvalues))
            variance_ratios[f"pc{pc_number}_variance_ratio"] = (
                f"try_divide({explained_variance}, {total_variance})"
            )
        projected = self._points.select(
            "user_address", *aliased_columns(**scores, **variance_ratios)
        )
        return projected if self._learnable else projected.limit(0)

    def _fit(self, cluster_counts: Sequence[int], **options) -> dict[int, Clustering]:
        return fit_kmeans(
            self._points, SCALED_FEATURES, "user_address", cluster_counts, **options
        )


class Segments:
    """Traders assigned to their nearest centroid. Cluster 0 is the largest."""

    def __init__(self, points: DataFrame, clustering: Clustering):
        self._members = clustering.label(points, SCALED_FEATURES)
        self._centre = clustering.centre()

    def members(self) -> DataFrame:
        """Return each trader's cluster, with its size and its share of all clustered traders."""
        cluster_sizes = (
            self._members.groupBy("cluster")
            .agg(*aliased_columns(cluster_size="count(*)"))
            .selectExpr(
                "*",
                "100 * cluster_size / sum(cluster_size) OVER () AS cluster_share_pct",
            )
        )
        return self._members.join(F.broadcast(cluster_sizes), "cluster").select(
            "user_address", "trader_type", *cluster_sizes.columns
        )

    def profiles(self) -> DataFrame:
        """Summarize each cluster and assign it an archetype based on the unrounded means."""
        edge_bps = to_significant_decimal("avg(edge_bps)")
        archetype = case_when(
            {
                "MARKET MAKERS": f"{to_significant_decimal('avg(maker_pct)')} > 0.8 AND abs({edge_bps}) < 10",
                "SKILLED DIRECTIONAL": all_of(
                    compare_ratio("sum(net_pnl)", "count(*)", ">", 1_000),
                    f"{edge_bps} > 10",
                ),
                "LOSING TRADERS": compare_ratio("sum(net_pnl)", "count(*)", "<", -500),
                "CONSISTENT WINNERS": all_of(
                    f"{to_significant_decimal('avg(win_rate)')} > 0.55",
                    "2 * count_if(net_pnl > 0) > count(*)",
                ),
            },
            otherwise="MIXED/RETAIL",
        )
        return self._members.groupBy("cluster").agg(
            *aliased_columns(centre=self._centre),
            *group_measures("traders", "avg_volume", "avg_pnl", "total_pnl"),
            *group_measures(
                "avg_maker_pct", "avg_win_rate", "avg_edge_bps", "profitable_pct"
            ),
            *aliased_columns(archetype=archetype),
        )

    def pnl_spread(self, clip: int = 50_000) -> DataFrame:
        """Compute per-cluster box plot stats for net PnL, clipped to +/-``clip``, in thousands."""
        clipped_pnl = (
            f"CAST(least(greatest(net_pnl, -{clip}), {clip}) AS DECIMAL(17, 8)) * 0.001"
        )
        ranked_pnl = with_rank(
            self._members.select(
                "cluster", "user_address", *aliased_columns(value=clipped_pnl)
            ),
            "value",
            "user_address",
            within=["cluster"],
        )
        quartiles = {
            name: f"CAST({quantile('value', fraction)} AS DECIMAL(24, 15))"
            for name, fraction in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
        }
        cluster_quartiles = ranked_pnl.groupBy("cluster").agg(
            *aliased_columns(**quartiles)
        )
        is_low_outlier = "value < q1 - 1.5 * (q3 - q1)"
        is_high_outlier = "value > q3 + 1.5 * (q3 - q1)"
        box_plot_stats = (
            ranked_pnl.join(F.broadcast(cluster_quartiles), "cluster")
            .groupBy("cluster", *quartiles)
            .agg(
                *aliased_columns(
                    centre=self._centre,
                    traders="count(*)",
                    whisker_low=f"least(min(IF({is_low_outlier}, NULL, value)), q1)",
                    whisker_high=f"greatest(max(IF({is_high_outlier}, NULL, value)), q3)",
                    outliers=f"count_if({is_low_outlier} OR {is_high_outlier})",
                )
            )
        )
        return box_plot_stats.select(
            "cluster",
            "centre",
            "traders",
            "whisker_low",
            *quartiles,
            "whisker_high",
            "outliers",
        )


def metric_correlations(profiles: DataFrame, min_traders: int = 11) -> DataFrame:
    """Compute pairwise Pearson correlations of profile metrics; null if either is constant."""
    metrics = list(CORRELATED_METRICS.values())
    moments = _Moments.of(cast_to_doubles(profiles.where(_HAS_TRACK_RECORD)), metrics)
    correlation_rows = [
        (metric_a, metric_b, None if np.isnan(correlation) else correlation)
        for metric_a, row in zip(CORRELATED_METRICS, moments.correlations())
        for metric_b, correlation in zip(CORRELATED_METRICS, row)
    ]
    return create_local_dataframe(
        profiles.sparkSession,
        correlation_rows if moments.count >= min_traders else [],
        "metric_a string, metric_b string, correlation double",
    )


@dataclass(frozen=True)
class _Moments:
    """Means and population covariances of a small set of columns, computed in one aggregation."""

    columns: Sequence[str]
    count: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "_Moments":
        column_pairs = combinations_with_replacement(columns, 2)
        doubles_df = df.selectExpr(
            *(f"CAST({name} AS DOUBLE) AS {name}" for name in columns)
        )
        count, means, has_variance, pair_covariances = doubles_df.selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in columns)})",
            f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in column_pairs)})",
        ).first()
        covariances = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        covariances[upper_indices] = covariances.T[upper_indices] = np.array(
            pair_covariances, dtype=float
        )
        has_variance = np.array(has_variance, dtype=bool)
        covariances[~np.outer(has_variance, has_variance)] = 0.0
        return cls(columns, count, np.array(means, dtype=float), covariances)

    def z_scores(self) -> list[str]:
        """Return a z-score SQL expression for each column. Constant columns evaluate to 0."""
        stddevs = np.sqrt(self.covariances.diagonal())
        return [
            (
                f"({name} - {double_literal(mean)}) / {double_literal(stddev)}"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(self.columns, self.means, stddevs)
        ]

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix, with NaN for any pair involving a constant column."""
        variances = self.covariances.diagonal()
        with np.errstate(invalid="ignore"):
            return np.clip(
                self.covariances / np.sqrt(np.outer(variances, variances)), -1, 1
            )


def _finite_or_zero(expr: str) -> str:
    return f"IF(abs({expr}) < double('Infinity'), {expr}, 0D)"
