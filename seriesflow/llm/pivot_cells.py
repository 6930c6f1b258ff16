"""Pivot selection and Voronoi partitioning of unit vectors by nearest pivot.

Neighbouring cells are packed into segments of bounded size, and oversized cells are split across
several. A lower bound on the distance from a query to any vector in a cell lets a search prune
whole segments without missing a neighbour (as in the M-Index of Novak and Batko, 2009).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import sizes_to_offsets, concat_ranges

# Distances are derived from cosines, so small ones are only accurate to about the square root of
# the rounding error.
_EPSILON = 1e-6


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, scaling first so the squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(dimension, row indices, normalized vectors)` for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        yield dim, indices, normalize_vectors(vectors.take(indices))


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so they do not concentrate in one cluster."""
    sample, selected = np.unique(sample, axis=0), []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(n_pivots, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[selected]


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order pivots greedily so that each is followed by its nearest unvisited neighbour."""
    order, unvisited = [0], np.arange(len(pivots)) > 0
    while unvisited.any():
        order.append(np.where(unvisited, pivots @ pivots[order[-1]], -np.inf).argmax())
        unvisited[order[-1]] = False
    return pivots[order]


@dataclass(frozen=True)
class Pivots:
    """Pivots selected from a sample, keyed by vector dimension."""

    sampled: Mapping[int, np.ndarray]

    @classmethod
    def choose(cls, sample: pa.ListArray, n_pivots: int) -> Pivots:
        """Select at most `n_pivots` pivots for each dimension in `sample`."""
        return cls(
            {
                dim: _order_by_nearest_neighbour(
                    _select_farthest_pivots(vectors, n_pivots)
                )
                for dim, _, vectors in group_by_dimension(sample)
            }
        )

    def of(self, dim: int) -> np.ndarray:
        """Return the pivots for `dim`. An unsampled dimension gets one, making its search exact."""
        return self.sampled.get(dim, np.full((1, dim), dim**-0.5))


@dataclass(frozen=True)
class Cells:
    """The cells for one vector dimension: their pivots, radii and global row ranges."""

    pivot: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    n_rows: np.ndarray

    def segments(self, cell_mask: np.ndarray, segment_rows: int) -> np.ndarray:
        """Return the ids of the segments that overlap the selected cells."""
        first = self.start[cell_mask] // segment_rows
        last = (self.start[cell_mask] + self.n_rows[cell_mask] - 1) // segment_rows
        return np.unique(concat_ranges(first, last - first + 1))

    def within(
        self, max_distance: float, pivots: np.ndarray, query: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cells that could contain a vector within `max_distance` of `query`.

        A cell's vectors lie within its radius, and on its side of the bisecting hyperplane between
        its pivot and the query's nearest pivot.
        """
        cosines = pivots @ query
        cell_cosines = cosines[self.pivot]
        nearest = cosines.argmax()
        pivot_distances = distance(pivots @ pivots[nearest])[self.pivot]
        plane_distances = (cosines[nearest] - cell_cosines) / (
            pivot_distances + _EPSILON
        )
        return (
            np.maximum(distance(cell_cosines) - self.radius, plane_distances)
            <= max_distance + _EPSILON
        )


def measure_cells(entries: DataFrame, segment_rows: int) -> dict[int, Cells]:
    """Compute cell statistics, keyed by vector dimension. There is at most one cell per pivot."""
    group_keys = F.size("embedding").alias("length"), F.get("pivots", 0).alias("pivot")
    aggregations = F.min("closeness").alias("closeness"), F.count("*").alias("n_rows")
    stats = entries.groupBy(*group_keys).agg(*aggregations).toArrow().sort_by("pivot")
    dims, pivot, min_similarity, n_rows = (
        column.to_numpy() for column in stats.columns
    )
    cells, n_segments = {}, 0
    for dim in np.unique(dims).tolist():
        mask = dims == dim
        offsets = n_segments * segment_rows + sizes_to_offsets(n_rows[mask])
        cells[dim] = Cells(
            pivot[mask], distance(min_similarity[mask]), offsets[:-1], n_rows[mask]
        )
        n_segments = -(-offsets[-1] // segment_rows)
    return cells
