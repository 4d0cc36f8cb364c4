"""Graph and co-occurrence analysis of the destinations in routes.

A move is a pair of consecutive route stops at different destinations. Only the stops are read, so
their route and destination ids aren't validated against other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.baskets import find_frequent_triples, find_similar_items
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.operators.groups import with_group_aggregates
from tripmart.plans.route_star import group_stops_in_travel_order
from tripmart.sources import SourceLike, open_source
from tripmart.workspace import materialize


def destination_transitions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count moves and routes per destination pair, with its share of the origin's total moves."""
    pairs = (
        _build_edges(_read_stops(spark, source))
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"), F.count_distinct("route_id").alias("routes"))
    )
    return with_group_aggregates(
        materialize(pairs), ["source"], moves_out=F.sum("moves")
    ).select(
        F.col("source").alias("from_id"),
        F.col("target").alias("to_id"),
        "moves",
        "routes",
        (F.col("moves") / F.col("moves_out")).alias("share"),
    )


def destination_flow_rank(
    spark: SparkSession, source: SourceLike, damping: float = 0.85
) -> DataFrame:
    """Score destination centrality using PageRank, with edges weighted by move count."""
    moves = _build_edges(_read_stops(spark, source))
    edges = moves.groupBy("source", "target").agg(F.count("*").alias("weight"))
    return page_rank(edges, damping).withColumnRenamed("node", "destination_id")


def fastest_travel_from_hub(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the shortest travel time from the hub to each reachable destination.

    Paths follow planned moves. The hub is the destination with the most outgoing moves that have
    a valid duration. Ties in travel time are broken by the fewest ``legs``.
    """
    edges = materialize(
        _build_edges(_read_stops(spark, source))
        .where(F.col("duration") >= 0)
        .groupBy("source", "target")
        .agg(F.min("duration").alias("weight"), F.count("*").alias("moves"))
    )
    out_degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("moves").alias("moves")
    )
    hub = out_degrees.orderBy(F.desc("moves"), "node").limit(1)
    return shortest_paths(edges, hub).toDF("destination_id", "travel_seconds", "legs")


def co_visited_destinations(
    spark: SparkSession, source: SourceLike, top: int = 5, min_routes: int = 2
) -> DataFrame:
    """Find the top co-occurring destinations for each destination, for "also visited" lists.

    Uses Jaccard similarity: routes containing both destinations over routes containing either.
    """
    similar_items = find_similar_items(
        _read_stops(spark, source),
        "route_id",
        "destination_id",
        partners=top,
        min_shared=min_routes,
    )
    return similar_items.toDF(
        "destination_id", "place", "other_id", "shared_routes", "similarity"
    )


def frequent_destination_triples(
    spark: SparkSession, source: SourceLike, min_routes: int = 20
) -> DataFrame:
    """Find destination triples in at least ``min_routes`` routes, as package tour candidates."""
    stops = _read_stops(spark, source)
    triples = find_frequent_triples(
        stops, "route_id", "destination_id", min_shared=min_routes
    )
    id_cols = (F.col("items")[i] for i in range(3))
    return triples.select(*id_cols, "shared").toDF(
        "first_id", "second_id", "third_id", "routes"
    )


def _read_stops(spark: SparkSession, source: SourceLike) -> DataFrame:
    return open_source(spark, source)["route_details"]


def _build_edges(stops: DataFrame) -> DataFrame:
    """Return one edge per move: ``route_id``, ``source``, ``target`` and travel ``duration``."""
    valid_stops = stops.where(
        F.col("route_id").isNotNull() & F.col("destination_id").isNotNull()
    )
    return (
        group_stops_in_travel_order(stops)
        .with_previous(valid_stops, "source", F.col("destination_id"))
        .where(F.col("source") != F.col("destination_id"))
        .select(
            "route_id", "source", F.col("destination_id").alias("target"), "duration"
        )
    )
