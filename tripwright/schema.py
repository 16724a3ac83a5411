"""Ping field definitions and fleet table schemas."""

# Column name -> key in a dongle's JSON message.
TEXT_FIELDS = {
    "event_id": "eventId",
    "dongle_id": "dongleId",
    "driver_id": "driverId",
    "bus_id": "busId",
    "driver_phone_id": "driverPhoneId",
    "event_time": "eventTime",
    "event_type": "eventType",
}
NUMERIC_FIELDS = {
    "lat": "lat",
    "lon": "long",
    "speed": "speed",
    "heading": "heading",
    "fuel": "fuel",
    "mileage": "mileage",
    "battery": "battery",
    "g_force": "gForce",
    "speed_change": "speedChange",
}
MESSAGE_KEYS = TEXT_FIELDS | NUMERIC_FIELDS

REQUIRED_FIELDS = (
    "event_id",
    "dongle_id",
    "driver_id",
    "bus_id",
    "event_time",
    "lat",
    "lon",
    "event_type",
)

# Sort order of a bus's pings: by timestamp, with the event id as tiebreaker.
PING_ORDER = ("event_ts", "event_id")

TABLES = {
    "pings": (
        "event_id string, dongle_id string, driver_id string, bus_id string, driver_phone_id string, "
        "event_time string, lat double, lon double, event_type string, speed double, heading double, "
        "fuel double, mileage double, battery double, g_force double, speed_change double"
    ),
    "ping_messages": "message_id bigint, queue_partition int, queue_offset bigint, queued_at timestamp, body string",
    "buses": "bus_id string, depot_id bigint, bus_model string, tank_litres double, seats int, built_year int",
    "planned_stops": "stop_id bigint, stop_kind string, stop_name string, lat double, lon double",
    "timetable": "call_id bigint, run_id bigint, stop_seq int, stop_id bigint, bus_id string, planned_at timestamp",
    "speed_zones": "zone_id bigint, zone_name string, limit_kph double, corners array<struct<lat:double,lon:double>>",
    "fuel_purchases": (
        "purchase_id bigint, bus_id string, driver_id string, bought_at timestamp, litres double, amount decimal(10,2)"
    ),
    "breakdowns": "ticket_id bigint, bus_id string, reported_at timestamp, fault string, remarks string",
}

PING_FIELDS = tuple(field.split()[0] for field in TABLES["pings"].split(", "))
