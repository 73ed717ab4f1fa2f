"""Geospatial nearest-neighbour search and distance-based clustering without a cross join.

Points have an integer ``id`` and the ``x``, ``y`` and ``z`` coordinates from
:func:`tallyard.functions.geo.to_cartesian`. They are compared only within the same ``layer`` and
in nearby cells of a 3D grid.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.geo import arc_length
from tallyard.operators.components import compute_component_labels, canonicalize_labels
from tallyard.operators.pairs import PAIR_COLUMNS
from tallyard.operators.skew import salted_join
from tallyard.settings import Settings, get_shuffle_partitions
from tallyard.workspace import (
    materialize,
    materialize_with_count,
    materialize_as_parquet,
)

AXES = ("x", "y", "z")
TARGET_AXES = ("to_x", "to_y", "to_z")
CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")

# Points in the same micrometre cell are merged into one site, which bounds the subdivision depth.
SITE_METRES = 1e-6

# Number of subcells per axis when a dense cell is subdivided. Powers of two nest exactly.
SUBDIVISION = 4


def nearest(query_points: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
    """Find the nearest ``target`` within ``radius`` metres for each query ``layer`` and ``id``.

    ``distance`` is rounded to whole metres before any comparison, and ties are broken by the
    smallest target id. Query points with no target in range are omitted.
    """

    def rounded_distance_cost(metres: Column) -> Column:
        rounded = F.floor(metres + 0.5).cast("int")
        return F.when(rounded <= radius, rounded)

    search = _NearestNeighbourSearch(
        radius + 1, rounded_distance_cost, per=("layer", "id")
    )
    return search.best_targets(query_points, targets).withColumnRenamed(
        "cost", "distance"
    )


def cluster_by_distance(points: DataFrame, radius: float) -> DataFrame:
    """Cluster each layer's points into components connected by edges of at most ``radius`` metres.

    Returns ``layer``, ``id``, the cluster's smallest id as ``label``, and ``n_members``. Points in
    a cube whose diagonal is below the radius share a cluster without being compared. It only
    remains to check whether nearby cubes have any pair in range, so dense areas add no quadratic
    work.
    """
    binned, n_points = materialize_with_count(
        points.withColumns(_build_cell_columns(AXES, 0.99 * radius / sqrt(3)))
    )
    cubes = binned.groupBy("layer", *CELL_COLUMNS).agg(F.min("id").alias("cube"))
    binned = materialize(
        salted_join(binned, cubes, ["layer", *CELL_COLUMNS], max_rows=n_points).drop(
            *CELL_COLUMNS
        )
    )

    def within_radius_cost(metres: Column) -> Column:
        return F.when(metres <= radius, 0)

    search = _NearestNeighbourSearch(
        radius + 1, within_radius_cost, per=("layer", "id", "cube", "target")
    )
    neighbours = search.best_targets(
        binned, binned.select("layer", F.col("cube").alias("id"), *AXES)
    )
    edges = neighbours.filter(F.col("cube") < F.col("target")).select(
        "layer", "cube", "target"
    )
    labels = compute_component_labels(
        edges.distinct().toDF("layer", *PAIR_COLUMNS), ["layer"]
    )
    labels = labels.withColumnRenamed("vertex", "cube")
    labelled = salted_join(binned, labels, ["layer", "cube"], "left", n_points).select(
        "layer", F.col("id").alias("vertex"), F.coalesce("label", "cube").alias("label")
    )
    return canonicalize_labels(labelled, ["layer"]).withColumnRenamed("vertex", "id")


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    """Grid search for the minimum ``(cost, target)`` for each value of the ``per`` columns.

    ``cost`` is a non-decreasing function of the distance in metres. It returns null for distances
    that are out of range, which must include ``reach``. A cost and its target form a *candidate*.

    Each query point is exploded into one *probe* per cell in range. While any cell is too dense,
    all cells are subdivided. A probe is then compared only with the smallest target id in each
    subcell, and descends only into subcells that could improve on the best candidate so far.
    """

    reach: float
    cost: Callable[[Column], Column]
    per: tuple[str, ...]

    def best_targets(self, query_points: DataFrame, targets: DataFrame) -> DataFrame:
        sites = targets.select("layer", "id", *AXES).toDF(
            "layer", "target", *TARGET_AXES
        )
        sites = materialize(self._least_per_cell(sites, SITE_METRES).drop("n_sites"))
        cell_size = 2.0 * self.reach
        probes = self._first_probes(query_points, cell_size)
        n_partitions = get_shuffle_partitions(query_points.sparkSession)

        candidate_dfs = []
        while _has_dense_cells(sites, cell_size):
            joined = materialize_as_parquet(self._meet_parts(probes, sites, cell_size))
            candidate_dfs.append(joined.select(*self.per, "offer"))
            cell_size /= SUBDIVISION
            to_refine = joined.filter("promising").withColumns(
                _build_cell_columns(TARGET_AXES, cell_size)
            )
            # Use a fixed partition count, since a few probes can still join to many sites.
            probes = (
                to_refine.select(*probes.columns)
                .repartition(n_partitions, *self.per)
                .distinct()
            )

        joined = salted_join(
            probes,
            sites.withColumns(_build_cell_columns(TARGET_AXES, cell_size)),
            ["layer", *CELL_COLUMNS],
        )
        # Prefilter on chord distance: it never exceeds the arc and is much cheaper to compute.
        prefiltered = joined.filter(
            _is_better_candidate(self._offer(_chord_distance()))
        )
        candidate_dfs.append(
            prefiltered.select(
                *self.per, self._offer(_great_circle_distance()).alias("offer")
            )
        )
        candidates = reduce(DataFrame.unionByName, candidate_dfs).dropna(subset="offer")
        best = candidates.groupBy(*self.per).agg(F.min("offer").alias("best"))
        return best.select(*(name for name in self.per if name != "target"), "best.*")

    def _first_probes(self, query_points: DataFrame, cell_size: float) -> DataFrame:
        probes = query_points.withColumn(
            "best", F.lit(None).cast("struct<cost:int,target:bigint>")
        )
        for cell, axis in zip(CELL_COLUMNS, AXES):
            first_cell = F.floor((F.col(axis) - self.reach) / cell_size)
            last_cell = F.floor((F.col(axis) + self.reach) / cell_size)
            probes = probes.withColumn(
                cell, F.explode(F.sequence(first_cell, last_cell))
            )
        return probes

    def _meet_parts(
        self, probes: DataFrame, sites: DataFrame, cell_size: float
    ) -> DataFrame:
        """Join probes to the subcells that yield the best candidate or could improve on it."""
        subcell_size = cell_size / SUBDIVISION
        subcells = self._least_per_cell(sites, subcell_size).withColumns(
            _build_cell_columns(TARGET_AXES, cell_size)
        )
        # Every site in a subcell is within one diagonal of the subcell's representative site.
        lower_bound = self._offer(
            F.greatest(_chord_distance() - 2 * subcell_size, F.lit(0.0))
        )
        best = F.least("best", F.min("offer").over(Window.partitionBy(*self.per)))
        return (
            salted_join(probes, subcells, ["layer", *CELL_COLUMNS])
            .filter(_is_better_candidate(lower_bound))
            .withColumn("offer", self._offer(_great_circle_distance()))
            .withColumn("best", best)
            .withColumn(
                "promising", (F.col("n_sites") > 1) & _is_better_candidate(lower_bound)
            )
            .filter(F.col("promising") | (F.col("offer") == F.col("best")))
        )

    def _least_per_cell(self, sites: DataFrame, cell_size: float) -> DataFrame:
        """Return one representative site per cell, or per cell and target, with ``n_sites``."""
        group_cols = ["layer", "target"] if "target" in self.per else ["layer"]
        cells = sites.groupBy(
            *group_cols, *_build_cell_columns(TARGET_AXES, cell_size).values()
        ).agg(
            F.min(F.struct("target", *TARGET_AXES)).alias("least"),
            F.count("*").alias("n_sites"),
        )
        return cells.select("layer", "least.*", "n_sites")

    def _offer(self, metres: Column) -> Column:
        cost = self.cost(metres)
        return F.when(cost.isNotNull(), F.struct(cost.alias("cost"), "target"))


def _build_cell_columns(axes: tuple[str, ...], cell_size: float) -> dict[str, Column]:
    return {
        cell: F.floor(F.col(axis) / cell_size) for cell, axis in zip(CELL_COLUMNS, axes)
    }


def _chord_distance() -> Column:
    """Return the Euclidean distance between a query point and a site."""
    deltas = [
        F.col(axis) - F.col(target_axis) for axis, target_axis in zip(AXES, TARGET_AXES)
    ]
    return F.sqrt(sum(delta * delta for delta in deltas))


def _great_circle_distance() -> Column:
    return arc_length(_chord_distance())


def _is_better_candidate(candidate: Column) -> Column:
    return F.when(F.col("best").isNull(), candidate.isNotNull()).otherwise(
        candidate < F.col("best")
    )


def _has_dense_cells(sites: DataFrame, cell_size: float) -> bool:
    cell_counts = sites.groupBy(
        "layer", *_build_cell_columns(TARGET_AXES, cell_size).values()
    ).count()
    limit = Settings.of(sites.sparkSession).cell_points
    return not cell_counts.filter(F.col("count") > limit).isEmpty()
