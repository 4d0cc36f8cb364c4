"""The route star schema: users, routes, stops, and the fact table linking them to destinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName
from tripmart.functions.times import (
    duration_to_text,
    month_key,
    month_label,
    start_of_day,
)
from tripmart.operators.cleaning import normalize_missing
from tripmart.operators.joins import filter_by_foreign_key
from tripmart.operators.sequences import OrderedGroups
from tripmart.sources import Tables

ROUTES_FACT_COLUMNS = (
    "route_id",
    "user_id",
    "route_details_id",
    "destinations_id",
    "user_count",
    "route_count",
    "total_destination",
)
UNKNOWN_MONTH = "unknown"

_USER_ATTRIBUTES = (
    "email",
    "username",
    "fullname",
    "phone_number",
    "gender",
    "city",
    "province",
)


def dim_users(tables: Tables, keep_time: bool = False) -> DataFrame:
    """Return one row per user, with the sign-up year, month label, day and full date.

    The full date is truncated to midnight unless ``keep_time`` is set.
    """
    signup_time = F.col("created_at")
    return tables["users"].select(
        "id",
        *_USER_ATTRIBUTES,
        F.year(signup_time).alias("tahun"),
        month_label(signup_time).alias("bulan"),
        F.dayofmonth(signup_time).alias("tanggal"),
        (signup_time if keep_time else start_of_day(signup_time)).alias(
            "tanggallengkap"
        ),
    )


def dim_routes(tables: Tables) -> DataFrame:
    """Return one row per route, including routes with no stops or no matching user."""
    routes = tables["routes"].select(
        "id", "name", "start_longitude", "start_latitude", "price"
    )
    return normalize_missing(routes)


def dim_route_details(tables: Tables) -> DataFrame:
    """Return one row per stop, with visit times formatted as text such as ``0 days 08:30:00``."""
    return normalize_missing(tables["route_details"]).select(
        "id",
        "longitude",
        "latitude",
        "duration",
        F.col("stop_order").alias("order"),
        duration_to_text("visit_start").alias("visit_start"),
        duration_to_text("visit_end").alias("visit_end"),
    )


def routes_fact(
    tables: Tables, *route_columns: ColumnOrName, stop_count: int | None = None
) -> DataFrame:
    """Build the fact table with one row per stop whose route, user and destination exist.

    Each row includes its route's count of such stops. If the row count of ``route_details`` is
    known, pass it as ``stop_count`` to avoid a scan.
    """
    fact_keys = build_fact_keys(tables, *route_columns)
    return with_measures(
        fact_keys,
        like=_rename_to_fact_keys(tables["route_details"]),
        like_rows=stop_count,
    )


def build_fact_keys(tables: Tables, *route_columns: ColumnOrName) -> DataFrame:
    """Return the fact table's four keys and the given columns of each stop's route."""
    return _rename_to_fact_keys(
        _join_routes_with_user(
            filter_stops_with_destination(tables), tables, *route_columns
        )
    )


def with_measures(
    fact_keys: DataFrame, like: DataFrame, like_rows: int | None = None
) -> DataFrame:
    """Add the measures to the output of ``build_fact_keys``, which must contain complete routes.

    ``like`` is sampled to detect routes with very many stops.
    """
    route_groups = OrderedGroups(like, ["route_id"], ["route_details_id"], like_rows)
    keys_with_counts = route_groups.with_count(
        fact_keys, "total_destination", "destinations_id"
    )
    extra_columns = [
        name for name in fact_keys.columns if name not in ROUTES_FACT_COLUMNS
    ]
    constant_measures = {"user_count": F.lit(1), "route_count": F.lit(1)}
    return keys_with_counts.withColumns(constant_measures).select(
        *ROUTES_FACT_COLUMNS, *extra_columns
    )


def get_stops_with_route_and_user(
    tables: Tables, *route_columns: ColumnOrName
) -> DataFrame:
    """Return the stops whose route and user exist.

    The result has ``id``, ``route_id``, ``destination_id``, ``user_id`` and ``route_columns``.
    Per-destination reports check that the destination exists after aggregating, once a hot key has
    been reduced to a single row.
    """
    return _join_routes_with_user(tables["route_details"], tables, *route_columns)


def filter_stops_with_destination(tables: Tables) -> DataFrame:
    """Return the stops whose destination exists, even if it is soft-deleted."""
    return filter_by_foreign_key(
        tables["route_details"], "destination_id", tables["destinations"]
    )


def route_month() -> Column:
    """Return a route's creation month, the fact table's partition key for partial reloads."""
    return F.coalesce(month_key("created_at"), F.lit(UNKNOWN_MONTH)).alias(
        "route_month"
    )


def stop_sort_key() -> Column:
    """Return a sort key that orders stops by ``stop_order``, with nulls last."""
    return F.coalesce("stop_order", F.lit(2**31))


def group_stops_in_travel_order(stops: DataFrame) -> OrderedGroups:
    """Group stops by route in travel order, breaking ties by id."""
    return OrderedGroups(stops, ["route_id"], [stop_sort_key(), "id"])


def _join_routes_with_user(
    stops: DataFrame, tables: Tables, *route_columns: ColumnOrName
) -> DataFrame:
    routes = filter_by_foreign_key(tables["routes"], "user_id", tables["users"])
    routes = routes.select(F.col("id").alias("route_id"), "user_id", *route_columns)
    return stops.select("id", "route_id", "destination_id").join(routes, "route_id")


def _rename_to_fact_keys(stops: DataFrame) -> DataFrame:
    return stops.withColumnsRenamed(
        {"id": "route_details_id", "destination_id": "destinations_id"}
    )
