"""Explicit schemas for all raw inputs. Schema inference is never used."""

READING_SCHEMA = "vin string, driver_id string, speed int, lat double, long double, event_timestamp string"
MESSAGE_SCHEMA = (
    "log_offset bigint, log_partition bigint, broker_time timestamp, payload string"
)
LANDED_READING_SCHEMA = f"log_partition bigint, log_offset bigint, {READING_SCHEMA}"
CALENDAR_SCHEMA = (
    "date_key bigint, full_date date, is_weekend boolean, is_holiday boolean"
)

# The string columns of each file-based feed.
FEED_COLUMNS = {
    "vehicle_registry": ("vin", "model", "fuel_type", "base_kmpl", "mfg_year"),
    "vehicle_assignment": (
        "vin",
        "driver_id",
        "start_timestamp",
        "end_timestamp",
        "daily_rate",
        "region",
    ),
    "fuel_transactions": (
        "transaction_id",
        "vin",
        "fuel_liters",
        "odometer_reading",
        "timestamp",
    ),
    "maintenance_schedules": ("vin", "service_date", "service_type"),
    "restricted_zones": (
        "zone_name",
        "min_lat",
        "max_lat",
        "min_long",
        "max_long",
        "extra_field",
        "priority",
    ),
}

CSV_FEEDS = (
    "vehicle_registry",
    "vehicle_assignment",
    "fuel_transactions",
    "maintenance_schedules",
)


def feed_schema(feed: str) -> str:
    """Return the DDL schema of a landed feed: position in the feed, source file and the feed's string columns."""
    return ", ".join(
        [
            "line_id bigint",
            "source_file string",
            *(f"`{name}` string" for name in FEED_COLUMNS[feed]),
        ]
    )


RAW_SCHEMAS = {
    "telemetry": READING_SCHEMA,
    "telemetry_messages": MESSAGE_SCHEMA,
    "dim_date": CALENDAR_SCHEMA,
    **{feed: feed_schema(feed) for feed in FEED_COLUMNS},
}
