"""Registry of all jobs and reports, grouped by subject."""

from __future__ import annotations

from tripmart.analytics import (
    catalogue,
    changes,
    dashboard,
    duplicates,
    estimates,
    itineraries,
    network,
    places,
    travellers,
)
from tripmart.collected import consolidate, handover, resolution, screening
from tripmart.jobs import (
    exports,
    extracts,
    incremental,
    refresh,
    staged,
    tables,
    upkeep,
)
from tripmart.jobs.dashboard import category_traffic, publish_dashboard
from tripmart.learning import categories, prices, recommendations, signups, zones
from tripmart.quality import facts, geography, sources
from tripmart.streaming import collected, destinations, routes, users

JOB_GROUPS = {
    "Full refreshes": [
        refresh.refresh_warehouse,
        refresh.refresh_destination_star,
        refresh.refresh_route_star,
        staged.staged_refresh,
        publish_dashboard,
    ],
    "Single tables": [
        tables.refresh_dim_destinations,
        tables.refresh_dim_categories,
        tables.refresh_dim_medias,
        tables.refresh_dim_facilities,
        tables.refresh_dim_address,
        tables.copy_admins,
        tables.refresh_destination_fact,
        tables.refresh_dim_users,
        tables.refresh_dim_routes,
        tables.refresh_dim_route_details,
        tables.refresh_routes_fact,
    ],
    "Incremental loads": [
        incremental.upsert_dim_destinations,
        incremental.incremental_destination_fact,
        incremental.reload_routes_fact_by_month,
        incremental.destination_history,
    ],
    "Reading and upkeep": [
        upkeep.query_warehouse,
        upkeep.changes_between_loads,
        upkeep.stored_loads,
        upkeep.compact_warehouse,
        upkeep.expired_load_folders,
    ],
    "Extracts and exports": [
        extracts.extract_database_table,
        extracts.extract_source_database,
        extracts.normalize_extract,
        extracts.parse_extract_timestamps,
        exports.write_json_snapshot,
        exports.stops_from_snapshot,
        exports.export_destinations_csv,
        exports.route_stops_wide,
    ],
    "Collected listings": [
        consolidate.merge_csv_files,
        consolidate.merge_collected_csv,
        consolidate.infer_collected_types,
        consolidate.resent_collected_files,
        screening.validate_collected_listings,
        screening.match_collected_listings,
        screening.misspelt_listing_candidates,
        resolution.resolve_collected_places,
        handover.hand_over_new_destinations,
        handover.collection_coverage,
    ],
    "Data quality": [
        facts.fact_quality_report,
        facts.destination_fact_audit,
        facts.rejected_route_stops,
        facts.star_integrity_report,
        sources.source_null_profile,
        sources.source_duplicate_report,
        sources.detect_timestamp_columns,
        sources.orphan_key_report,
        geography.address_hierarchy_conflicts,
        geography.misplaced_route_stops,
        duplicates.duplicate_destination_groups,
        duplicates.duplicate_user_groups,
    ],
    "Dashboard": [
        dashboard.dashboard_totals,
        dashboard.destinations_by_category,
        dashboard.user_routes,
        dashboard.monthly_user_growth,
        category_traffic,
        estimates.approx_destination_travellers,
        estimates.approx_monthly_planners,
        estimates.approx_route_price_quantiles,
    ],
    "Destinations": [
        catalogue.revenue_rollup,
        catalogue.facility_coverage,
        catalogue.live_destination_catalogue,
        changes.daily_revenue_gain,
        changes.extract_change_report,
        places.nearby_destinations,
    ],
    "Travellers and routes": [
        travellers.user_travel_summary,
        travellers.signup_cohort_activity,
        travellers.top_destinations_by_province,
        travellers.province_travel_flows,
        itineraries.route_itineraries,
        itineraries.route_distances,
        itineraries.visits_outside_opening_hours,
        itineraries.destination_busy_hours,
        network.destination_transitions,
        network.destination_flow_rank,
        network.fastest_travel_from_hub,
        network.co_visited_destinations,
        network.frequent_destination_triples,
    ],
    "Streams": [
        collected.stream_collected_files,
        destinations.stream_distinct_extracts,
        destinations.stream_category_totals,
        routes.stream_routes_fact,
        routes.stream_hourly_routes,
        routes.stream_planning_sessions,
        users.stream_monthly_user_growth,
    ],
    "Models": [
        zones.cluster_tourist_zones,
        categories.suggest_destination_category,
        prices.predict_route_price,
        recommendations.recommend_destinations,
        signups.forecast_daily_signups,
    ],
}

JOBS = [job for jobs in JOB_GROUPS.values() for job in jobs]
