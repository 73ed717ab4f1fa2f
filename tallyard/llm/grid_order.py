"""Per-task logic for the epsilon grid order join: join two intervals of sorted vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import Ragged

# Added to epsilon squared so that rounding error never prunes a matching pair.
TOLERANCE = 1e-9


def to_scaled_matrix(vectors: pa.Array, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    matrix = Ragged.of_lists(vectors).padded(n_dims)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class Grid:
    """A grid with cells of width epsilon along the orthogonal columns of ``axes``."""

    axes: np.ndarray
    min_cosine: float
    leaf_rows: int

    @property
    def epsilon(self) -> float:
        """The maximum Euclidean distance between matching unit vectors."""
        return sqrt(2 - 2 * self.min_cosine + TOLERANCE)

    @property
    def axis_numbers(self) -> range:
        return range(self.axes.shape[1])

    def project(self, vectors: pa.Array) -> np.ndarray:
        matrix, norms = to_scaled_matrix(vectors, len(self.axes))
        return matrix / norms @ self.axes

    def links_between(self, a: pa.StructArray, b: pa.StructArray) -> pa.RecordBatch:
        """Join two blocks, or self-join one, and return a row for each vector with a match.

        For each ``original``, ``n_others`` counts its matches in this join, including duplicates,
        and ``root`` identifies its connected component.
        """
        members = a if a[0]["rank"] == b[0]["rank"] else pa.concat_arrays([a, b])
        _, ids, n_copies, vectors = members.flatten()
        ids = ids.to_numpy()
        n_copies = n_copies.to_numpy()
        matrix, norms = to_scaled_matrix(vectors, len(self.axes))
        n_matches = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        intervals = slice(0, len(a)), slice(len(ids) - len(b), len(ids))
        for rows, columns in self._links(matrix, norms, *intervals):
            np.add.at(n_matches, rows, n_copies[columns])
            np.add.at(n_matches, columns, n_copies[rows])
            roots = _union_components(roots, rows, columns)
        matched = n_matches > 0
        result = {
            "original": ids[matched],
            "n_others": n_matches[matched],
            "root": ids[roots[matched]],
        }
        return pa.record_batch(result)

    def close_leaves(
        self, points: np.ndarray, a: slice, b: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Recursively bisect two identical or disjoint intervals into candidate leaf pairs.

        Pairs whose bounding boxes are more than epsilon apart are pruned.
        """
        gaps = np.maximum(
            points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)
        )
        if np.linalg.norm(gaps.clip(0)) > self.epsilon:
            return
        child_pairs = [
            (x, y)
            for x in self._halves(a)
            for y in self._halves(b)
            if x.start <= y.start
        ]
        if child_pairs == [(a, b)]:
            yield a, b
        else:
            for x, y in child_pairs:
                yield from self.close_leaves(points, x, y)

    def _links(
        self, matrix: np.ndarray, norms: np.ndarray, a: slice, b: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching row indices for each leaf pair of two intervals, lower index first.

        A float32 prefilter prunes most rows, using a margin above its worst-case rounding error.
        """
        normalized = matrix / norms
        normalized_f32 = normalized.astype(np.float32)
        prefilter_threshold = self.min_cosine - (len(self.axes) + 4) * float(
            np.finfo(np.float32).eps
        )
        for left, right in self.close_leaves(normalized @ self.axes, a, b):
            estimates = normalized_f32[left] @ normalized_f32[right].T
            if estimates.max() >= prefilter_threshold:
                candidates = (estimates.max(axis=1) >= prefilter_threshold).nonzero()[
                    0
                ] + left.start
                cosines = (
                    matrix[candidates]
                    @ matrix[right].T
                    / (norms[candidates] * norms[right].T)
                )
                rows, columns = (cosines >= self.min_cosine).nonzero()
                rows = candidates[rows]
                columns = columns + right.start
                yield rows[rows < columns], columns[rows < columns]

    def _halves(self, interval: slice) -> list[slice]:
        if interval.stop - interval.start <= self.leaf_rows:
            return [interval]
        middle = (interval.start + interval.stop) // 2
        return [slice(interval.start, middle), slice(middle, interval.stop)]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair ``(a[i], b[i])`` and return the lowest index in each element's component."""
    while ((a := roots[a]) != (b := roots[b])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
