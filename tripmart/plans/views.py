"""Denormalized dashboard views that join each published fact table to its dimension labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources import Tables


def labelled_destination_fact(warehouse: Tables) -> DataFrame:
    """Return the destination fact table with dimension labels. Unmatched keys get a null label."""
    fact = warehouse["destination_fact"]
    fact = _join_dimension(
        fact, "destinations_id", warehouse["dim_destinations"], destination="name"
    )
    fact = _join_dimension(
        fact, "categories_id", warehouse["dim_categories"], category="name"
    )
    fact = _join_dimension(
        fact, "medias_id", warehouse["dim_medias"], media_type="type"
    )
    fact = _join_dimension(
        fact, "facilities_id", warehouse["dim_facilities"], facility="name"
    )
    fact = _join_dimension(
        fact, "address_id", warehouse["dim_address"], province="provinces"
    )
    return fact.select(
        "destinations_id",
        "medias_id",
        "facilities_id",
        "address_id",
        "destination",
        "category",
        "media_type",
        "facility",
        "province",
        "total_content_video",
        "total_pendapatan",
    )


def labelled_routes_fact(warehouse: Tables) -> DataFrame:
    """Return the route fact table with dimension labels, stop start times and user sign-up dates.

    Route and user labels are looked up once per route and joined last to avoid shuffling them with
    every stop.
    """
    fact = warehouse["routes_fact"]
    route_keys = ["route_id", "user_id"]
    routes = fact.select(route_keys).distinct()
    routes = _join_dimension(
        routes, "route_id", warehouse["dim_routes"], route_name="name"
    )
    routes = _join_dimension(
        routes, "user_id", warehouse["dim_users"], "username", "tanggallengkap"
    )
    fact = _join_dimension(
        fact, "route_details_id", warehouse["dim_route_details"], "visit_start"
    )
    fact = _join_dimension(
        fact, "destinations_id", warehouse["dim_destinations"], destination="name"
    )
    return fact.join(routes, route_keys, "left").select(
        "route_details_id",
        "route_id",
        "user_id",
        "destinations_id",
        "total_destination",
        "route_name",
        "username",
        "destination",
        "visit_start",
        "tanggallengkap",
    )


def _join_dimension(
    fact: DataFrame,
    join_key: str,
    dimension: DataFrame,
    *columns: str,
    **aliased_columns: str,
) -> DataFrame:
    labels = (F.col(column).alias(alias) for alias, column in aliased_columns.items())
    return fact.join(
        dimension.select(F.col("id").alias(join_key), *columns, *labels),
        join_key,
        "left",
    )
