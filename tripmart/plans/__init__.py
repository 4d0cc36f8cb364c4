"""The warehouse's two star schemas as pure functions from source tables to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.plans import destination_star, route_star
from tripmart.sources import Load, Tables

Builder = Callable[[Tables], DataFrame]

# Rows are sorted by these columns within each file to enable data skipping.
FILE_SORT_COLUMNS = {"destination_fact": ("destinations_id",)}


@dataclass(frozen=True)
class StarSchema:
    """A star schema's source tables and the builder for each table it publishes."""

    sources: tuple[str, ...]
    builders: Mapping[str, Builder]


STAR_SCHEMAS = {
    "destinations": StarSchema(
        sources=(
            "destinations",
            "categories",
            "destination_media",
            "destination_facilities",
            "facilities",
            "destination_addresses",
            "provinces",
            "cities",
            "subdistricts",
            "admins",
        ),
        builders={
            "dim_destinations": destination_star.dim_destinations,
            "dim_categories": destination_star.dim_categories,
            "dim_medias": destination_star.dim_medias,
            "dim_facilities": destination_star.dim_facilities,
            "dim_address": destination_star.dim_address,
            "admins": destination_star.admins,
            "destination_fact": destination_star.destination_fact,
        },
    ),
    "routes": StarSchema(
        sources=("destinations", "users", "routes", "route_details"),
        builders={
            "dim_destinations": destination_star.dim_destinations,
            "dim_users": route_star.dim_users,
            "dim_routes": route_star.dim_routes,
            "dim_route_details": route_star.dim_route_details,
            "routes_fact": route_star.routes_fact,
        },
    ),
}

BUILDERS = {
    name: builder
    for star in STAR_SCHEMAS.values()
    for name, builder in star.builders.items()
}


def as_loads(tables: Tables) -> dict[str, Load]:
    """Return a full load for each built table, with its file sort order."""
    return {
        name: Load(df, sort_by=FILE_SORT_COLUMNS.get(name, ()))
        for name, df in tables.items()
    }
