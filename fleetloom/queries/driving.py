"""Trip, speed and zone queries computed directly from telemetry readings."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import estimates, movement, zones
from fleetloom.queries.lineage import open_fleet
from fleetloom.storage.scratch import materialize


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each vehicle's readings into trips, splitting on gaps of more than 15 minutes."""
    fleet = open_fleet(spark, folder)
    return movement.sessionize_trips(fleet.readings(), fleet.policy)


def speeding_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive speeding readings into episodes."""
    fleet = open_fleet(spark, folder)
    return movement.find_speeding_episodes(fleet.raw("telemetry"), policy=fleet.policy)


def daily_vehicle_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance in km per vehicle and day, excluding impossible position jumps."""
    fleet = open_fleet(spark, folder)
    return movement.compute_daily_distance(fleet.raw("telemetry"), fleet.policy)


def speeding_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous areas with frequent speeding."""
    fleet = open_fleet(spark, folder)
    return movement.find_speeding_hotspots(fleet.raw("telemetry"), policy=fleet.policy)


def zone_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings and vehicles in each restricted zone."""
    fleet = open_fleet(spark, folder)
    return zones.summarize_zone_traffic(fleet.raw("telemetry"), fleet.zones)


def zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's entry and exit times for each restricted zone."""
    fleet = open_fleet(spark, folder)
    return zones.zone_visits(fleet.raw("telemetry"), fleet.zones)


def unseen_zone_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Find legs that cross a restricted zone between two readings outside it."""
    fleet = open_fleet(spark, folder)
    return zones.infer_zone_crossings(fleet.raw("telemetry"), fleet.zones, fleet.policy)


def zone_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group overlapping or touching restricted zones into contiguous areas."""
    return zones.group_overlapping_zones(open_fleet(spark, folder).zones)


def approx_active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct vehicle and driver counts per day, per month and overall.

    `gold.summarise_activity` writes the underlying daily sketches.
    """
    sketches_df = estimates.build_daily_activity_sketches(
        open_fleet(spark, folder).readings()
    )
    return estimates.estimate_activity_by_period(materialize(sketches_df))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 85th and 99th percentiles of speed by model and month."""
    fleet = open_fleet(spark, folder)
    return estimates.compute_speed_percentiles(
        fleet.readings(), fleet.registry, policy=fleet.policy
    )


def approx_chatty_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Find VINs that account for more than 0.1% of all telemetry rows."""
    return estimates.find_high_volume_trackers(
        open_fleet(spark, folder).raw("telemetry")
    )


def drivers_in_two_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a driver id appears in multiple moving vehicles at the same time."""
    fleet = open_fleet(spark, folder)
    return movement.drivers_in_two_vehicles(fleet.readings(), policy=fleet.policy)
