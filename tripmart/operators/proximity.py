"""Exact nearest-neighbour search and proximity graph construction.

Inputs must have valid ``latitude`` and ``longitude`` columns. Points are deduplicated by position,
and dense areas are searched at a finer resolution to avoid all-pairs comparisons in dense cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.geo import distance_km, z_order
from tripmart.operators.grids import (
    TOLERANCE_KM,
    BoxLevel,
    point_bounding_box,
    grid_cell,
    min_box_distance_km,
    explode_cells_in_range,
    with_spatial_coordinates,
)
from tripmart.operators.groups import (
    aggregate_by_key,
    top_per_group,
    union_by_name,
    with_group_aggregates,
)
from tripmart.workspace import materialize, materialize_with_metrics

_COORDINATES = ["latitude", "longitude"]
# The cell size shrinks by this factor at each grid level, down to well under a millimetre.
_GRID_STEP = 4.0
_FINEST_GRID = 15


def find_nearest_neighbours(points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Return each ``id``'s ``k`` nearest neighbours within the radius; ties go to the smaller id.

    Columns: ``id``, ``place``, ``other_id``, ``distance_km``. An upper bound on the search radius
    is computed for each position, and determines which grid level is searched.
    """
    locations = (
        top_per_group(points, _COORDINATES, ["id"], k + 1)
        .groupBy(_COORDINATES)
        .agg(F.collect_list("id").alias("ids"))
    )
    grid_level = F.log(_GRID_STEP, radius_km / F.greatest("reach", F.lit(TOLERANCE_KM)))
    locations = _with_search_radius(
        with_spatial_coordinates(locations), k, radius_km
    ).withColumn("grid", F.least(F.floor(grid_level), F.lit(_FINEST_GRID)).cast("int"))
    locations, metrics, _ = materialize_with_metrics(
        locations, grids=F.collect_set("grid")
    )

    cell_size = 2 * radius_km / F.pow(_GRID_STEP, "grid")
    grid_levels = F.lit(sorted(metrics["grids"])).cast("array<int>")
    candidates = locations.withColumn("grid", F.explode(grid_levels)).select(
        "grid",
        grid_cell(cell_size).alias("cell"),
        F.col("position").alias("other"),
        "ids",
    )
    within_radius = (
        explode_cells_in_range(locations.drop("ids"), F.col("reach"), cell_size)
        .join(candidates, ["grid", "cell"])
        .withColumn("distance_km", distance_km("position", "other"))
        .where(
            F.col("distance_km")
            <= F.least(F.col("reach") + TOLERANCE_KM, F.lit(radius_km))
        )
        .select(*_COORDINATES, "distance_km", F.explode("ids").alias("other_id"))
    )
    nearest = aggregate_by_key(
        top_per_group(within_radius, _COORDINATES, ["distance_km", "other_id"], k + 1),
        _COORDINATES,
        closest=F.sort_array(F.collect_list(F.struct("distance_km", "other_id"))),
    )
    without_self = F.slice(
        F.filter("closest", lambda neighbour: neighbour.other_id != F.col("id")), 1, k
    )
    return (
        points.join(nearest, _COORDINATES)
        .select("id", F.posexplode(without_self).alias("at", "near"))
        .select(
            "id", (F.col("at") + 1).alias("place"), "near.other_id", "near.distance_km"
        )
    )


def _with_search_radius(locations: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Add ``reach``, a search radius covering the ``k`` nearest neighbours within ``radius_km``.

    Any ``k`` other locations give an upper bound, and neighbours on a Z-order curve give a tight
    one. The bound holds regardless of where the partition boundaries fall.
    """
    z_order_columns = ["_coarse", "_fine"]
    window = Window.partitionBy("_stretch").orderBy(*z_order_columns)
    offsets = [offset for offset in range(-k, k + 1) if offset]
    curve_neighbours = F.array(
        *(F.lag("position", offset).over(window) for offset in offsets)
    )
    distances = F.transform(
        F.array_compact("_beside"), lambda other: distance_km("position", other)
    )
    search_radius = F.least(F.get(F.sort_array(distances), k - 1), F.lit(radius_km))
    return (
        locations.withColumns(dict(zip(z_order_columns, z_order())))
        .repartitionByRange(*z_order_columns)
        .withColumn("_stretch", F.spark_partition_id())
        .withColumn("_beside", curve_neighbours)
        .select(*locations.columns, search_radius.alias("reach"))
    )


def find_nearest_match(
    probes: DataFrame, targets: DataFrame, on: Sequence[str], radius_km: float
) -> DataFrame:
    """Find the nearest target with equal ``on`` values within the radius; ties go to the smaller id.

    Returns one row per distinct ``on`` values and position in ``probes`` that has a match, with the
    target's ``id`` and ``distance_km``. In dense cells, a probe only descends into bounding boxes
    that could contain a better match than the best found so far.
    """
    location_keys = [*on, *_COORDINATES]
    node_keys = [*on, "node"]
    cell_size = 2 * radius_km
    targets = with_spatial_coordinates(
        targets.groupBy(location_keys).agg(F.min("id").alias("id"))
    )
    level = BoxLevel(targets.withColumn("node", F.xxhash64(grid_cell(cell_size))), on)
    probes = explode_cells_in_range(
        with_spatial_coordinates(probes.select(location_keys).distinct()),
        radius_km,
        cell_size,
    )
    initial_state = {"node": F.xxhash64("cell"), "reach": F.lit(radius_km)}
    probes = probes.withColumns(initial_state).drop("cell")

    def prune_candidates(probes: DataFrame, boxes: DataFrame) -> DataFrame:
        is_box_in_range = min_box_distance_km(
            point_bounding_box("spot"), "box"
        ) <= F.col("reach")
        best_distance = F.min(distance_km("position", "sample")).over(
            Window.partitionBy(location_keys)
        )
        return (
            probes.join(boxes, node_keys)
            .where(is_box_in_range)
            .withColumn("reach", F.least("reach", best_distance + TOLERANCE_KM))
            .where(is_box_in_range)
            .select(*probes.columns, "crowded")
        )

    def match_points(probes: DataFrame, points: DataFrame) -> DataFrame:
        return (
            probes.join(
                points.select(*node_keys, "id", F.col("position").alias("target")),
                node_keys,
            )
            .withColumn("distance_km", distance_km("position", "target"))
            .where(F.col("distance_km") <= F.col("reach"))
            .select(*location_keys, "id", "distance_km")
        )

    matches = []
    if not level.is_last:
        probes = prune_candidates(probes, level.boxes)
    while not level.is_last:
        probes = materialize(probes)
        matches.append(match_points(probes.where(~F.col("crowded")), level.points))
        pending_probes = probes.where("crowded").drop("crowded")
        level, children = level.below(pending_probes)
        pending_probes = pending_probes.join(children, node_keys).withColumn(
            "node", F.col("child")
        )
        probes = prune_candidates(pending_probes.drop("child"), level.boxes)
    matches.append(match_points(probes, level.points))
    nearest = top_per_group(
        union_by_name(matches), location_keys, ["distance_km", "id"], 1
    )
    return materialize(nearest.drop("place"))


def build_proximity_edges(
    points: DataFrame, on: Sequence[str], radius_km: float
) -> DataFrame:
    """Return edges between ids ``a`` and ``b`` of points with equal ``on`` values within the radius.

    The edges give the same connected components as all such pairs would, but are linear in number.
    Cells are small enough that their points are all within the radius of each other, so each links
    to its cell's smallest id, the anchor. Two cells are linked if any pair of points is in range.
    """
    cell_size = radius_km / math.sqrt(3) * 0.999
    binned_points = with_spatial_coordinates(
        points.select("id", *on, *_COORDINATES)
    ).withColumn("cell", grid_cell(cell_size))
    members = materialize(
        with_group_aggregates(binned_points, [*on, "cell"], anchor=F.min("id")).drop(
            "cell"
        )
    )
    is_anchor = F.col("id") == F.col("anchor")

    anchors = members.where(is_anchor)
    search_radius = radius_km + 2 * cell_size
    other_anchors = anchors.select(
        *on, grid_cell(2 * search_radius).alias("cell"), F.col("id").alias("b")
    )
    candidate_pairs = (
        explode_cells_in_range(anchors, search_radius, 2 * search_radius)
        .join(other_anchors, [*on, "cell"])
        .where(F.col("id") < F.col("b"))
        .select(F.col("id").alias("a"), "b")
    )
    intra_cell_edges = members.where(~is_anchor).select(
        F.col("id").alias("a"), F.col("anchor").alias("b")
    )
    locations = members.select("anchor", "position", "spot").distinct()
    return intra_cell_edges.unionByName(
        _filter_cell_pairs_in_radius(candidate_pairs, locations, radius_km)
    )


def _filter_cell_pairs_in_radius(
    pairs: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    """Return the anchor pairs whose cells have locations within the radius of each other.

    A pair of bounding boxes is pruned if they are too far apart, and accepted if their sample points
    are within the radius. Only unresolved pairs are refined at the next level.
    """

    def join_endpoints(
        pairs: DataFrame, node_df: DataFrame, *columns: str
    ) -> DataFrame:
        for endpoint in "ab":
            aliased_columns = (
                F.col(name).alias(f"{name}_{endpoint}") for name in ("node", *columns)
            )
            pairs = pairs.join(
                node_df.select(F.col("anchor").alias(endpoint), *aliased_columns),
                [endpoint, f"node_{endpoint}"],
            )
        return pairs

    def is_within_radius(column: str) -> Column:
        return distance_km(f"{column}_a", f"{column}_b") <= radius_km

    root = F.lit(0).cast("long")
    level = BoxLevel(locations.withColumn("node", root), ["anchor"])
    pairs = pairs.withColumns({"node_a": root, "node_b": root})
    matches = []
    while True:
        matches.append(
            join_endpoints(pairs, level.leaf_points(), "position").where(
                is_within_radius("position")
            )
        )
        if level.is_last:
            return union_by_name(df.select("a", "b") for df in matches).distinct()
        candidate_pairs = materialize(
            join_endpoints(pairs, level.boxes, "box", "sample", "crowded")
            .where(F.col("crowded_a") | F.col("crowded_b"))
            .where(min_box_distance_km("box_a", "box_b") <= radius_km)
            .select(
                "a",
                "b",
                "node_a",
                "node_b",
                is_within_radius("sample").alias("settled"),
            )
        )
        matches.append(candidate_pairs.where("settled"))
        unresolved_pairs = candidate_pairs.join(
            matches[-1].select("a", "b").distinct(), ["a", "b"], "left_anti"
        )
        endpoint_nodes = (
            unresolved_pairs.select(endpoint, f"node_{endpoint}").toDF("anchor", "node")
            for endpoint in "ab"
        )
        level, children = level.below(union_by_name(endpoint_nodes))
        pairs = join_endpoints(unresolved_pairs, children, "child").select(
            "a", "b", F.col("child_a").alias("node_a"), F.col("child_b").alias("node_b")
        )
