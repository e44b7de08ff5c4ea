"""Locality-sensitive hashing (LSH) for Euclidean distance (Datar et al., 2004).

Each vector is projected onto random Gaussian directions, and each projection is randomly offset and
floored to a bin. The bins of several projections are combined into the key for one hash table.

Tables are grouped into *routes* that share a key prefix. Vectors that collide in any table of a
route also have the same prefix, so a single shuffle on that prefix serves all of its tables.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np

# Bin width as a multiple of the search radius.
RELATIVE_WIDTH = 4.0
# Coordinates are quantized at this scale so that their products sum exactly in double precision.
# This keeps a vector's keys deterministic across batches and machines.
QUANTIZATION_SCALE = 2.0**20
# Approximate costs of shuffling a vector and of sorting it into one in-memory table, measured in
# cosine comparisons.
COSINES_PER_SHUFFLE = 2_048
COSINES_PER_TABLE = 256

SHARED_PROJECTIONS = range(64)
PER_TABLE_PROJECTIONS = range(2, 17)
TABLES_PER_ROUTE = range(1, 65)

# (tables per route, shared projections, per-table projections)
Shape = tuple[int, int, int]


@dataclass(frozen=True)
class StableHashing:
    """LSH for unit vectors, with ``shared`` projections per route and ``own`` more per table."""

    routes: int
    tables_per_route: int
    shared: int
    own: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def planned(
        cls,
        vector_count: int,
        min_cosine: float,
        recall: float,
        sample_cosines: Sequence[float] = (),
        seed: int = 0,
        task_rows: int = 32_768,
    ) -> "StableHashing":
        """Choose parameters so that a pair at ``min_cosine`` collides with probability ``recall``.

        Longer keys require more tables but produce smaller buckets. Longer prefixes require more
        routes but produce fewer buckets larger than ``task_rows``. Selects the cheapest shape that
        compares no more pairs than independent tables would. Cost is estimated for ``vector_count``
        vectors from the pairwise ``sample_cosines``, or assuming orthogonal vectors if there is no
        sample. Recall does not depend on the sample.
        """
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = RELATIVE_WIDTH * radius
        nonmatching_cosines = np.extract(
            np.less(sample_cosines, min_cosine), sample_cosines
        )
        distances, pair_counts = np.unique(
            np.sqrt(2 - 2 * nonmatching_cosines).round(2), return_counts=True
        )
        if not len(pair_counts):
            distances, pair_counts = [math.sqrt(2)], np.ones(1)
        p_near = _collision_probability(width / radius)
        p_far = np.array(
            [
                _collision_probability(width / max(distance, radius))
                for distance in distances
            ]
        )
        key_lengths = range(SHARED_PROJECTIONS.stop + PER_TABLE_PROJECTIONS.stop)
        false_positives = [
            vector_count * float(np.average(p_far**length, weights=pair_counts))
            for length in key_lengths
        ]

        def count_required_routes(shape: Shape) -> int:
            tables, shared, per_table = shape
            p_miss = (
                1 - p_near**shared + p_near**shared * (1 - p_near**per_table) ** tables
            )
            return math.ceil(math.log(1 - recall, p_miss))

        def estimate_comparisons(shape: Shape) -> float:
            tables, shared, per_table = shape
            return (
                count_required_routes(shape)
                * tables
                * false_positives[shared + per_table]
            )

        def estimate_cost(shape: Shape) -> float:
            tables, shared, _ = shape
            replication_factor = count_required_routes(shape) * (
                1 + false_positives[shared] / task_rows
            )
            return replication_factor * (
                COSINES_PER_SHUFFLE + tables * COSINES_PER_TABLE
            ) + estimate_comparisons(shape)

        baseline_shape = min(
            product([1], SHARED_PROJECTIONS, PER_TABLE_PROJECTIONS[:1]),
            key=lambda shape: count_required_routes(shape) * COSINES_PER_TABLE
            + estimate_comparisons(shape),
        )
        max_comparisons = estimate_comparisons(baseline_shape)
        shapes = product(TABLES_PER_ROUTE, SHARED_PROJECTIONS, PER_TABLE_PROJECTIONS)
        best_shape = min(
            (
                shape
                for shape in shapes
                if estimate_comparisons(shape) <= max_comparisons
            ),
            key=estimate_cost,
        )
        return cls(count_required_routes(best_shape), *best_shape, width, seed)

    @property
    def tables(self) -> int:
        """Total number of hash tables across all routes."""
        return self.routes * self.tables_per_route

    def tables_of(self, route: int) -> range:
        """Return the indices of the tables in ``route``."""
        return range(route * self.tables_per_route, (route + 1) * self.tables_per_route)

    def route_keys(self, unit_vectors: np.ndarray, routes: range) -> np.ndarray:
        """Return each vector's 64-bit key for each of the consecutive ``routes``."""
        return self._cells(unit_vectors, routes, self.shared, first=0)

    def keys(self, unit_vectors: np.ndarray, tables: range | None = None) -> np.ndarray:
        """Return each vector's 64-bit key for each of the consecutive ``tables`` (default: all)."""
        tables = range(self.tables) if tables is None else tables
        routes = np.array(tables) // self.tables_per_route
        prefix_hashes = self.route_keys(unit_vectors, range(routes[0], routes[-1] + 1))
        suffix_hashes = self._cells(
            unit_vectors, tables, self.own, first=self.routes * self.shared
        )
        return prefix_hashes[:, routes - routes[0]] + suffix_hashes

    def _cells(
        self, unit_vectors: np.ndarray, groups: range, group_size: int, first: int
    ) -> np.ndarray:
        """Hash the bins of each group of ``group_size`` projections, from offset ``first``."""
        directions, offsets, multipliers = self._draws(unit_vectors.shape[1])
        projection_slice = slice(
            first + groups.start * group_size, first + groups.stop * group_size
        )
        projected = (
            np.rint(unit_vectors * QUANTIZATION_SCALE)
            @ directions[:, projection_slice]
            / (QUANTIZATION_SCALE**2 * self.width)
        )
        bin_hashes = (
            np.floor(projected + offsets[projection_slice]).astype(np.int64)
            * multipliers[projection_slice]
        )
        return bin_hashes.reshape(len(unit_vectors), len(groups), group_size).sum(
            axis=2
        )

    def _draws(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng(self.seed)
            projection_count = self.routes * self.shared + self.tables * self.own
            self._drawn[dimensions] = (
                np.rint(
                    rng.standard_normal((dimensions, projection_count))
                    * QUANTIZATION_SCALE
                ),
                rng.random(projection_count),
                rng.integers(2**63, size=projection_count),
            )
        return self._drawn[dimensions]


def _collision_probability(relative_width: float) -> float:
    """Return the probability that a single projection maps two points to the same bin."""
    boundary_correction = (
        math.sqrt(2 / math.pi) * -math.expm1(-(relative_width**2) / 2) / relative_width
    )
    return math.erf(relative_width / math.sqrt(2)) - boundary_correction
