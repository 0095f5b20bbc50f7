"""Queries for model predictions, compared with actual outcomes, and for recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics.refuelling import get_plausible_legs
from fleetloom.analytics.strikes import build_strike_ledger
from fleetloom.analytics.workshop import workshop_visits
from fleetloom.functions.times import month_start
from fleetloom.models import crewing, driving, fuel_use, routes, service_interval
from fleetloom.queries.lineage import open_fleet
from fleetloom.session import run_concurrently

# The fuel and speeding models train on data up to this many months before the run month; later data is held out.
_HELD_OUT_MONTHS = 2


def fuel_use_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual litres for each refuelling in the last two months."""
    fleet = open_fleet(spark, folder)
    legs_df = get_plausible_legs(fleet.raw("fuel_transactions"), fleet.policy)
    return fuel_use.predict_fuel_use(
        legs_df, fleet.registry, month_start(fleet.as_of, _HELD_OUT_MONTHS)
    )


def driver_speeding_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's predicted risk of repeated speeding in the month before last, with the actual outcome."""
    fleet = open_fleet(spark, folder)
    target_month = month_start(fleet.as_of, _HELD_OUT_MONTHS).date()
    predictions_df = driving.predict_speeding_risk(
        fleet.readings(), target_month, fleet.policy
    )
    return predictions_df.withColumnRenamed(
        "sped", f"sped_in_{target_month:%B}".lower()
    )


def next_service_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual days from each vehicle's last service before this year to its next service."""
    fleet = open_fleet(spark, folder)
    return service_interval.predict_next_service(
        workshop_visits(fleet.schedule()), date(fleet.as_of.year, 1, 1)
    )


def driver_behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster drivers into four segments by speed, speeding and night driving."""
    fleet = open_fleet(spark, folder)
    return driving.segment_drivers(fleet.readings(), policy=fleet.policy)


def route_optimisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each past trip with the fastest route between its endpoints that avoids restricted zones."""
    fleet = open_fleet(spark, folder)
    return routes.propose_routes(fleet.raw("telemetry"), fleet.zones, fleet.policy)


def assignment_optimisation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend a driver for each vehicle based on rates, strikes and fuel efficiency."""
    fleet = open_fleet(spark, folder)
    events_df, audit_df = run_concurrently(spark, fleet.events, fleet.audit)
    ledger_df = build_strike_ledger(events_df, fleet.policy)
    return crewing.match_drivers_to_vehicles(
        *crewing.get_candidates(fleet.history, fleet.registry, ledger_df, audit_df)
    )
