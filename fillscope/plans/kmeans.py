"""Batched k-means over multiple cluster counts and initializations.

Comparing eight values of k with ten initializations each would take 80 MLlib fits, each scanning
the points separately. Here each iteration is one grouped aggregation that updates all unconverged
candidates, and only one summary row per candidate and cluster is collected.

Each initialization is seeded independently from all points; see :mod:`fillscope.plans.seeding`.
"""

import json
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from fillscope.functions.expressions import aliased_columns
from fillscope.plans.seeding import WeightedCells, seed_cells

MAX_PASSES = 300
# Threshold on the total squared shift of a candidate's centres in one iteration.
CONVERGENCE_TOLERANCE = 1e-3
# Round centres after each iteration so that they do not depend on task completion order.
CENTRE_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: its centres, sorted by descending cluster size, and its inertia.

    ``settled`` is false if the fit did not converge within ``MAX_PASSES`` iterations.
    """

    centres: np.ndarray
    inertia: float
    settled: bool = True

    def label(self, points: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``cluster``, the index of the nearest centre. Ties go to the lowest index."""
        return _with_nearest_centre(points, columns, [self.centres]).select(
            *points.columns, "cluster"
        )

    def centre(self) -> str:
        """Return a SQL expression for the centre coordinates of a row's ``cluster``."""
        return f"{_nested_array_literal(self.centres)}[cluster]"


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    key: str,
    cluster_counts: Iterable[int],
    starts: int = 10,
    seed: int = 42,
    settle: bool = True,
) -> dict[int, Clustering]:
    """Return the lowest-inertia fit out of ``starts`` initializations for each cluster count.

    ``points`` is scanned once per iteration, so it should be checkpointed. Its ``columns`` should
    be standardized and ``key`` unique. Candidates are compared once they converge within tolerance.
    With ``settle``, the best fits then iterate until every centre is the mean of its cluster.
    """
    k_values = list(cluster_counts)
    cells_per_start, fine_cells = seed_cells(
        points, columns, key, max(k_values), starts, seed
    )
    candidates = [
        _refine_centres(
            _init_kmeans_plus_plus(cells, k, np.random.default_rng([seed, k, start])),
            fine_cells,
        )
        for k in k_values
        for start, cells in enumerate(cells_per_start)
    ]
    features = points.select(*columns)
    best_fits = _iterate_to_convergence(features, candidates, CONVERGENCE_TOLERANCE)
    if settle:
        best_fits = _iterate_to_convergence(
            features, [fit.centres for fit in best_fits.values()], 0.0
        )
    if unconverged := [k for k, fit in best_fits.items() if not fit.settled]:
        warnings.warn(
            f"K-means has not settled in {MAX_PASSES} passes for k in {unconverged}"
        )
    return best_fits


def _iterate_to_convergence(
    features: DataFrame, unconverged: list[np.ndarray], tolerance: float
) -> dict[int, Clustering]:
    """Iterate each candidate until it converges within ``tolerance``; return the best fit per k."""
    best_fits: dict[int, Clustering] = {}
    for passes_left in reversed(range(MAX_PASSES)):
        if not unconverged:
            break
        candidates, unconverged = unconverged, []
        for centres, cluster_stats in zip(
            candidates, _summarize_clusters(features, candidates)
        ):
            new_centres, sizes, inertia = _update_centres(centres, cluster_stats)
            converged = bool(np.square(new_centres - centres).sum() <= tolerance)
            if passes_left and not converged:
                unconverged.append(new_centres)
            elif (
                len(centres) not in best_fits
                or inertia < best_fits[len(centres)].inertia
            ):
                sorted_centres = centres[np.lexsort((*centres.T, -sizes))]
                best_fits[len(centres)] = Clustering(sorted_centres, inertia, converged)
    return dict(sorted(best_fits.items()))


def _summarize_clusters(
    features: DataFrame, candidates: list[np.ndarray]
) -> list[list[Row]]:
    """Collect one summary row per non-empty cluster for each candidate, in a single scan."""
    columns = features.columns
    summaries = (
        _with_nearest_centre(features, columns, candidates)
        .groupBy("candidate", "cluster")
        .agg(
            *aliased_columns(
                size="count(*)",
                inertia="sum(distance)",
                mean=f"array({', '.join(f'avg({name})' for name in columns)})",
                reach="max(distance)",
                farthest=f"array({', '.join(f'max_by({name}, distance)' for name in columns)})",
            )
        )
    )
    stats_by_candidate = [[] for _ in candidates]
    for row in sorted(summaries.collect()):
        stats_by_candidate[row.candidate].append(row)
    return stats_by_candidate


def _update_centres(
    centres: np.ndarray, cluster_stats: list[Row]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the updated centres, along with the current cluster sizes and inertia.

    An empty cluster is reinitialized at the point farthest from its assigned centre.
    """
    new_centres = centres.copy()
    sizes = np.zeros(len(centres))
    for row in cluster_stats:
        new_centres[row.cluster], sizes[row.cluster] = row.mean, row.size
    widest_cluster = max(cluster_stats, key=lambda row: row.reach)
    if widest_cluster.reach > 10 ** -CENTRE_DECIMAL_PLACES and not sizes.all():
        new_centres[sizes.argmin()] = widest_cluster.farthest
    inertia = float(f"{sum(row.inertia for row in cluster_stats):.10g}")
    return new_centres.round(CENTRE_DECIMAL_PLACES), sizes, inertia


def _with_nearest_centre(
    points: DataFrame, columns: Sequence[str], candidates: list[np.ndarray]
) -> DataFrame:
    """Return one row per point and ``candidate``, with its ``cluster`` and squared ``distance``.

    Centres are passed as data rather than inlined, so every iteration reuses the generated code.
    """
    centres_literal = _nested_array_literal([centres.ravel() for centres in candidates])
    distances = (
        " + ".join(
            f"pow({name} - get(centres, {cluster * len(columns) + axis}), 2)"
            for axis, name in enumerate(columns)
        )
        for cluster in range(max(map(len, candidates)))
    )
    return (
        points.selectExpr("*", f"posexplode({centres_literal}) AS (candidate, centres)")
        .selectExpr("*", f"array({', '.join(distances)}) AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster",
        )
    )


def _nested_array_literal(rows: Iterable[np.ndarray]) -> str:
    return f"from_json('{json.dumps([row.tolist() for row in rows])}', 'array<array<double>>')"


def _init_kmeans_plus_plus(
    cells: WeightedCells, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose ``k`` initial centres from the weighted cells using greedy k-means++."""
    points, weights = cells
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    while len(centres) < k:
        min_distances = _squared_distances(centres, points).min(axis=0)
        sampling_weights = (
            weights * min_distances if min_distances @ weights else weights
        )
        trial_centres = points[
            rng.choice(len(points), 3, p=sampling_weights / sampling_weights.sum())
        ]
        costs = (
            np.minimum(_squared_distances(trial_centres, points), min_distances)
            @ weights
        )
        centres = np.vstack([centres, trial_centres[costs.argmin()]])
    return centres


def _refine_centres(centres: np.ndarray, cells: WeightedCells) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted cells to reduce iterations over the full dataset."""
    cluster_ids = np.arange(len(centres))[:, None]
    for _ in range(MAX_PASSES):
        weights = cells.sizes * (
            _squared_distances(centres, cells.places).argmin(axis=0) == cluster_ids
        )
        sizes = weights.sum(axis=1, keepdims=True)
        means = np.divide(
            weights @ cells.places, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres.round(CENTRE_DECIMAL_PLACES)


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return sum(np.square(np.subtract.outer(c, p)) for c, p in zip(centres.T, points.T))
