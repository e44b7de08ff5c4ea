"""k-means|| initialization over the full dataset (Bahmani et al., "Scalable K-Means++", 2012).

For each restart, a few rounds sample candidate centres, weighted by squared distance to the nearest
existing candidate. Restarts sample independently but share each pass over the data. A final pass
aggregates every point into the Voronoi cell of its nearest candidate across all restarts.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.functions.statistics import exponential_from_hash

# Each round samples far more candidates than there are clusters, so few rounds are needed.
ROUNDS = 2
MIN_SAMPLES_PER_ROUND = 256
DISTANCES_PER_BLOCK = 50_000


class WeightedCells(NamedTuple):
    """A weighted summary of the dataset: the coordinates and point count of each cell."""

    places: np.ndarray
    sizes: np.ndarray


def seed_cells(
    points: DataFrame,
    columns: Sequence[str],
    key: str,
    max_k: int,
    num_starts: int,
    seed: int,
) -> tuple[list[WeightedCells], WeightedCells]:
    """Return each restart's weighted candidates and the cell centroids of all candidates combined.

    ``columns`` should be centred, because the first round measures distances from the origin.
    """
    axes = [f"x{axis}" for axis in range(len(columns))]
    coordinates = [f"double({name}) AS {axis}" for axis, name in zip(axes, columns)]
    candidates = [np.zeros((1, len(axes)))] * num_starts
    for round_index in range(ROUNDS):
        hashes = (
            f"xxhash64({seed}L, {round_index}, {start}, {key})"
            for start in range(num_starts)
        )
        variates = [
            f"{exponential_from_hash(hash_expr)} AS lot{start}"
            for start, hash_expr in enumerate(hashes)
        ]
        sampling_df = points.selectExpr(*coordinates, *variates)
        samples = _sample_candidates(
            sampling_df, axes, candidates, max(MIN_SAMPLES_PER_ROUND, 10 * max_k)
        )
        candidates = [np.vstack(pair) for pair in zip(candidates, samples)]
    cells = _cells(
        points.selectExpr(*coordinates), np.unique(np.vstack(candidates), axis=0)
    )
    weights = (
        np.bincount(
            _nearest_centre_indices(cells.places, centres), cells.sizes, len(centres)
        )
        for centres in candidates
    )
    return list(map(WeightedCells, candidates, weights)), cells


def _sample_candidates(
    points: DataFrame, axes: list[str], candidates: list, sample_size: int
) -> list[np.ndarray]:
    """Sample ``sample_size`` points per restart, weighted by squared distance.

    Selects the points with the smallest ratio of exponential variate to squared distance.
    """
    output_columns = ["start", "finish", *axes]

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch[axis] for axis in axes])
            for start, centres in enumerate(candidates):
                squared_distances = np.square(
                    values - centres[_nearest_centre_indices(values, centres)]
                ).sum(axis=1)
                sort_keys = batch[f"lot{start}"].to_numpy() / np.maximum(
                    squared_distances, 1e-12
                )
                rows = np.column_stack([np.full(len(values), start), sort_keys, values])
                yield pa.record_batch(
                    list(rows[np.argsort(sort_keys)[:sample_size]].T), output_columns
                )

    rank_expr = "row_number() OVER (PARTITION BY start ORDER BY finish) AS place"
    ranked = points.mapInArrow(
        sample_batches, _double_columns_ddl(output_columns)
    ).selectExpr("start", rank_expr, *axes)
    samples = _collect_sorted_rows(ranked.where(f"place <= {sample_size}"))
    return [samples[samples[:, 0] == start, 2:] for start in range(len(candidates))]


def _cells(points: DataFrame, centres: np.ndarray) -> WeightedCells:
    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = _nearest_centre_indices(np.column_stack(batch.columns), centres)
            yield batch.append_column("cell", pa.array(cell_ids, pa.float64()))

    means = {axis: f"round(avg({axis}), 9)" for axis in points.columns}
    assignments = points.mapInArrow(
        assign_cells, _double_columns_ddl([*points.columns, "cell"])
    )
    rows = _collect_sorted_rows(
        assignments.groupBy("cell").agg(*aliased_columns(size="count(*)", **means))
    )
    return WeightedCells(rows[:, 2:], rows[:, 1])


def _nearest_centre_indices(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    block_size = DISTANCES_PER_BLOCK // len(centres) + 1
    blocks = np.split(values, range(block_size, len(values), block_size))
    return np.concatenate(
        [(half_squared_norms - block @ centres.T).argmin(axis=1) for block in blocks]
    )


def _double_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def _collect_sorted_rows(df: DataFrame) -> np.ndarray:
    """Collect sorted, distinct rows to the driver. Expects at most one row per candidate."""
    return np.unique(np.column_stack(df.toArrow().columns), axis=0)
