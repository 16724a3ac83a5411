"""Registry of built-in queries by name. Each takes a SparkSession and the directory containing the fleet's tables."""

from tripwright.analytics import (
    devices,
    duties,
    fleet,
    fuel,
    meetings,
    queue,
    routes,
    safety,
    stops,
    timetable,
    traces,
    traffic,
    zones,
)
from tripwright.models import (
    anomalies,
    arrival_delay,
    breakdowns,
    gap_filling,
    road_map,
    speed,
    styles,
    trip_fuel,
)
from tripwright.operators import contract, documents, events, motion, trips
from tripwright.plans import (
    archive,
    backfill,
    corrections,
    posting,
    trip_tables,
    trip_updates,
)
from tripwright.sources import messages
from tripwright.streaming import alerts, boards, ingest, running_trips
from tripwright.streaming import trips as live_trips

_QUERIES = (
    messages.typed_pings,
    contract.event_time,
    contract.record_count,
    motion.time_order,
    motion.bus_tracks,
    motion.ping_segments,
    motion.segment_distance,
    motion.segment_speed,
    motion.impute_speed,
    events.hard_brake_events,
    events.speed_samples,
    events.speeding_events,
    events.stop_events,
    events.speeding_count,
    trips.gap_trips,
    trips.trip_identity,
    trips.trip_bounds,
    trips.hard_brake_count,
    trips.fuel_consumed,
    trips.distance_covered,
    trips.speed_series,
    trips.stop_list,
    documents.trips_json,
    trip_tables.contract_check,
    trip_tables.trip_summary,
    trip_tables.trips_table,
    trip_tables.trip_flat_tables,
    posting.post_trips,
    archive.ping_archive_merge,
    trip_updates.trips_upsert,
    backfill.daily_trips_backfill,
    ingest.stream_pings,
    ingest.stream_feed_health,
    live_trips.stream_closed_trips,
    running_trips.stream_running_trips,
    live_trips.queue_to_trips_service,
    corrections.trip_corrections,
    alerts.stream_safety_windows,
    alerts.stream_silence_alerts,
    alerts.stream_speeding_alerts,
    alerts.stream_brake_bursts,
    boards.stream_bus_state,
    boards.stream_stop_arrivals,
    boards.stream_breakdown_context,
    stops.stop_dwells,
    stops.dwell_stop_match,
    stops.stop_clusters,
    stops.frequent_stop_cells,
    timetable.timetable_adherence,
    timetable.stop_travel_times,
    timetable.route_deviation,
    safety.speeding_episodes,
    safety.hard_brake_context,
    safety.driver_scorecard,
    safety.driver_weekly_trend,
    safety.brake_hotspots,
    zones.zone_speeding,
    zones.zone_visits,
    meetings.bus_encounters,
    meetings.driver_overlaps,
    duties.driver_hours,
    duties.bus_blocks,
    fuel.refuel_events,
    fuel.fuel_economy,
    fuel.parked_fuel_loss,
    fuel.fuel_purchase_check,
    fuel.fuel_smoothing,
    fleet.fleet_mileage_report,
    fleet.fleet_peak_demand,
    fleet.fleet_register_check,
    fleet.speed_percentiles,
    fleet.daily_distinct_counts,
    devices.battery_trend,
    devices.gps_spikes,
    devices.odometer_audit,
    devices.imputation_error,
    devices.stuck_fuel_sensors,
    devices.dongle_history,
    queue.delivery_lag_report,
    queue.queue_offset_gaps,
    queue.message_schema_drift,
    traces.track_resample,
    traces.track_simplify,
    traffic.trip_flows,
    traffic.congestion_map,
    traffic.depot_reach_times,
    routes.route_families,
    routes.overlapping_buses,
    speed.speed_model,
    trip_fuel.trip_fuel_model,
    arrival_delay.arrival_delay_model,
    breakdowns.breakdown_risk,
    styles.driver_styles,
    anomalies.trip_anomalies,
    road_map.road_map_inference,
    gap_filling.track_gap_reconstruction,
)

QUERIES = {query.__name__: query for query in _QUERIES}
