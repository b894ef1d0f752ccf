"""Fit k-means cluster centres and assign points to them."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    explode,
    get,
    lit,
    sqrt,
    struct,
)

from scholarloom.functions.columns import sum_columns, all_of
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import AXES, INPUT_SCHEMAS

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
# Centres are embedded in the query plan, so the size of a centres table is capped.
MAX_CENTRES = 256


@dataclass(frozen=True)
class Centres:
    """Cluster centres in ascending id order. ``places`` is the coordinate matrix, with columns named by ``axes``."""

    ids: Sequence[int]
    places: np.ndarray
    axes: Sequence[str] = AXES

    @staticmethod
    def checked_rows(table: DataFrame) -> list[Row]:
        """Collect ``centre_id`` and ``centre`` rows in id order, validating their count and dimensions."""
        rows = table.take(MAX_CENTRES + 1)
        if len(rows) > MAX_CENTRES or any(len(row.centre) != len(AXES) for row in rows):
            raise ValueError(
                f"expected at most {MAX_CENTRES} centres of {len(AXES)} coordinates each"
            )
        return sorted(rows, key=lambda row: row.centre_id)

    @classmethod
    def from_rows(cls, rows: Sequence[Row], axes: Sequence[str] = AXES) -> Self:
        return cls(
            [row.centre_id for row in rows],
            np.reshape([row.centre for row in rows], (-1, len(axes))),
            axes,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls.from_rows(cls.checked_rows(table))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, INPUT_SCHEMAS["saved_centres"], list(self.ids), self.places.tolist()
        )

    def id_at(self, index: Column) -> Column:
        """Return the id of the centre at the given zero-based index."""
        return get(lit(np.array(self.ids, np.int64)), index)

    def with_costs(self, points: DataFrame) -> DataFrame:
        """Add each point's squared distances to all centres as ``_costs``, and the flattened centres as ``_places``.

        The coordinates enter the plan as data rather than as inlined literals, so the generated code is compiled
        once and reused as the centres change.
        """
        with_centres = points.withColumn(
            "_places", explode(array(lit(self.places.astype(float).ravel())))
        )
        return with_centres.withColumn(
            "_costs", _squared_distances_to_centres(tuple(self.axes), len(self.ids))
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest ``centre_id`` and ``centre``, its ``distance`` and ``cost`` (squared distance).

        Ties are broken by the lowest id.
        """
        num_dims = len(self.axes)
        nearest_index = array_position("_costs", col("cost")).cast("int") - 1
        return (
            self.with_costs(points)
            .withColumn("cost", array_min("_costs"))
            .select(
                *points.columns,
                self.id_at(nearest_index).alias("centre_id"),
                F.slice("_places", nearest_index * num_dims + 1, num_dims).alias(
                    "centre"
                ),
                sqrt("cost").alias("distance"),
                "cost",
            )
        )


@cache
def _squared_distances_to_centres(axes: tuple[str, ...], count: int) -> Column:
    """Return a point's squared distances to the ``count`` centres whose coordinates are flattened in ``_places``."""
    centre_coords = (
        [
            get("_places", centre_index * len(axes) + axis_index)
            for axis_index in range(len(axes))
        ]
        for centre_index in range(count)
    )
    return array(*(squared_distance(axes, coords) for coords in centre_coords)).cast(
        "array<double>"
    )


def squared_distance(axes: Iterable[str], coords: Iterable[Column | float]) -> Column:
    """Return the squared Euclidean distance between the point in the ``axes`` columns and ``coords``."""
    return sum_columns(
        F.pow(col(axis) - coordinate, 2) for axis, coordinate in zip(axes, coords)
    )


def extract_coordinates(array_column: str, axes: Sequence[str] = AXES) -> list[Column]:
    """Split an array column into one column per axis."""
    return [get(array_column, index).alias(axis) for index, axis in enumerate(axes)]


def select_valid_points(points: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``point_id``, ``x``, ``y``, ``z`` and ``keep_columns`` where ``pca_features`` is three finite values."""
    return (
        points.filter(F.size("pca_features") == len(AXES)).select(
            "point_id", *keep_columns, *extract_coordinates("pca_features")
        )
        # Spark orders NaN above infinity, so this also filters out NaN.
        .filter(all_of(F.abs(axis) < math.inf for axis in AXES))
    )


def build_scatter_rows(points: DataFrame, centres: Centres) -> DataFrame:
    """Union the points, labelled with their ``centre_id``, with the centres. ``kind`` identifies the row type."""
    assigned = centres.assign(points).select(
        *points.columns, "centre_id", lit("point").alias("kind")
    )
    centre_rows = centres.to_table(points.sparkSession).select(
        "centre_id", *extract_coordinates("centre", centres.axes)
    )
    return assigned.unionByName(
        centre_rows.withColumn("kind", lit("centre")), allowMissingColumns=True
    )


def refine_centres(
    points: DataFrame,
    initial_centres: Centres,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> tuple[Centres, int]:
    """Run Lloyd's algorithm from given centres, which Spark ML does not support. Return the centres and iteration count.

    The centre of an empty cluster is left unchanged. ``points`` should be cached.
    """
    centres, iterations = initial_centres, 0
    mean = array(*map(avg, initial_centres.axes))
    while iterations < max_iterations:
        means = dict(centres.assign(points).groupBy("centre_id").agg(mean).collect())
        new_coords = np.array(
            [
                means.get(centre_id, coords)
                for centre_id, coords in zip(centres.ids, centres.places)
            ]
        )
        converged = all(
            math.dist(new, old) <= tolerance
            for new, old in zip(new_coords, centres.places)
        )
        centres, iterations = (
            replace(centres, places=new_coords.reshape(initial_centres.places.shape)),
            iterations + 1,
        )
        if converged:
            break
    return centres, iterations


def fit_centres(
    points: DataFrame,
    k: int,
    *,
    seed: int = 1,
    axes: Sequence[str] = AXES,
    tolerance: float = TOLERANCE,
) -> Centres:
    """Fit k-means from scratch, producing ``k`` non-empty clusters, or one per distinct point if there are fewer.

    Centres are numbered from 0 in coordinate order, so identical fits get identical ids.
    """
    if points.isEmpty():
        return _build_sorted_centres([], axes)
    features = points.select(array_to_vector(array(*axes)).alias("features"))
    # The block solver fails when initialisation finds fewer than k centres.
    model = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=tolerance, solver="row"
    ).fit(features)
    summary = model.summary
    centres = _build_sorted_centres(
        [
            coords
            for coords, size in zip(model.clusterCenters(), summary.clusterSizes)
            if size
        ],
        axes,
    )
    if len(centres.ids) == k:
        return centres
    return refine_centres(
        points,
        _fill_missing_centres(points, centres, k),
        MAX_ITERATIONS - summary.numIter,
        tolerance,
    )[0]


def _build_sorted_centres(
    centre_coords: Sequence[Sequence[float]], axes: Sequence[str]
) -> Centres:
    return Centres(
        range(len(centre_coords)),
        np.reshape(sorted(map(tuple, centre_coords)), (-1, len(axes))),
        axes,
    )


def _fill_missing_centres(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Add centres until there are ``k``, each at the farthest point of a cluster with several distinct points.

    This is needed because Spark ML's random initialisation can miss rare points.
    """
    point = array(*centres.axes)
    aggregates = (F.min(point) != F.max(point)).alias("mixed"), F.max(
        struct("cost", point)
    ).alias("farthest")
    while len(centres.ids) < k:
        clusters = (
            centres.assign(points).groupBy("centre_id").agg(*aggregates).collect()
        )
        candidates = [tuple(cluster.farthest) for cluster in clusters if cluster.mixed]
        if not candidates:
            break
        centres = _build_sorted_centres(
            [*centres.places, max(candidates)[1]], centres.axes
        )
    return centres
