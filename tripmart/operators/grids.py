"""Grid cells and bounding boxes that provide the spatial join keys for ``operators.proximity``."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column
from tripmart.functions.geo import to_cartesian, position_struct
from tripmart.operators.groups import aggregate_by_key
from tripmart.workspace import materialize

AXES = ("x", "y", "z")
# Well above a coordinate's floating-point error, and well below any real distance.
TOLERANCE_KM = 1e-9
MAX_LEAF_POINTS = 32
SPLITS_PER_AXIS = 4


def with_spatial_coordinates(df: DataFrame) -> DataFrame:
    """Add ``position`` and Cartesian ``spot`` columns from ``latitude`` and ``longitude``."""
    cartesian = F.struct(*(value.alias(axis) for axis, value in to_cartesian().items()))
    return df.withColumns({"position": position_struct(), "spot": cartesian})


def grid_cell(cell_size_km: Column | float) -> Column:
    """Return the cubic grid cell that contains ``spot``."""
    return F.struct(
        *(F.floor(F.col("spot")[axis] / cell_size_km).alias(axis) for axis in AXES)
    )


def explode_cells_in_range(
    df: DataFrame, radius_km: Column | float, cell_size_km: Column | float
) -> DataFrame:
    """Explode each row into one row per ``cell`` within ``radius_km`` of its ``spot``.

    With a cell size of at least twice the radius, this is about four cells, and rarely over eight.
    """
    radius = F.lit(radius_km) + TOLERANCE_KM
    for axis in AXES:
        centre = F.col("spot")[axis]
        cell_range = F.sequence(
            F.floor((centre - radius) / cell_size_km),
            F.floor((centre + radius) / cell_size_km),
        )
        df = df.withColumn(f"_{axis}", F.explode(cell_range))
    cell = F.struct(*(F.col(f"_{axis}").alias(axis) for axis in AXES))
    return df.withColumn("cell", cell).drop(*(f"_{axis}" for axis in AXES))


def point_bounding_box(point: ColumnOrName) -> Column:
    return F.struct(as_column(point).alias("low"), as_column(point).alias("high"))


def min_box_distance_km(box: ColumnOrName, other: ColumnOrName) -> Column:
    """Return a lower bound on the distance between any point in ``box`` and any in ``other``."""
    box, other = as_column(box), as_column(other)
    gaps = (
        F.greatest(
            box["low"][axis] - other["high"][axis],
            other["low"][axis] - box["high"][axis],
        )
        for axis in AXES
    )
    squared_gaps = (F.greatest(gap, F.lit(0.0)) ** 2 for gap in gaps)
    return F.sqrt(reduce(operator.add, squared_gaps)) - TOLERANCE_KM


class BoxLevel:
    """One level of a bounding box tree, grouped by ``keys`` and ``node``.

    Points must be distinct and have the columns added by ``with_spatial_coordinates``. A node with
    few points is a leaf, whose points are compared directly. A ``crowded`` node is subdivided along
    its own bounding box, so a dense cluster needs few levels regardless of its extent.
    """

    def __init__(self, points: DataFrame, keys: Sequence[str]):
        self.points = points
        self._keys = list(keys)
        self._node = [*keys, "node"]
        low, high = (
            F.struct(*(agg_func(F.col("spot")[axis]).alias(axis) for axis in AXES))
            for agg_func in (F.min, F.max)
        )
        extent = F.greatest(*(high[axis] - low[axis] for axis in AXES))
        self.boxes = aggregate_by_key(
            points,
            self._node,
            box=F.struct(low.alias("low"), high.alias("high")),
            extent=extent,
            sample=F.min_by("position", F.xxhash64("position")),
            crowded=(F.count("*") > MAX_LEAF_POINTS) & (extent > TOLERANCE_KM),
        )
        self.is_last = not self.boxes.where("crowded").count()
        if not self.is_last:
            self.boxes = materialize(self.boxes)

    def leaf_points(self) -> DataFrame:
        if self.is_last:
            return self.points
        return self.points.join(self.boxes.where("crowded"), self._node, "left_anti")

    def below(self, nodes: DataFrame) -> tuple[BoxLevel, DataFrame]:
        """Return the next level under ``nodes``, and the ``node`` to ``child`` mapping.

        A leaf has a single child that contains all of its points.
        """
        offsets = (F.col("spot")[axis] - F.col("box.low")[axis] for axis in AXES)
        bins = (
            F.floor(offset / F.col("extent") * SPLITS_PER_AXIS) for offset in offsets
        )
        child = F.when(F.col("crowded"), F.xxhash64("node", *bins)).otherwise(
            F.col("node")
        )
        boxes = self.boxes.join(
            nodes.select(self._node).distinct(), self._node, "left_semi"
        )
        points = materialize(
            self.points.join(materialize(boxes), self._node).select(
                *self.points.columns, child.alias("child")
            )
        )
        children = materialize(points.select(*self._node, "child").distinct())
        child_points = points.withColumn("node", F.col("child")).drop("child")
        return BoxLevel(child_points, self._keys), children
