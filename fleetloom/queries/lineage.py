"""Upstream datasets shared by the queries, computed from raw tables or read from a lake."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import fleet, fuel_audit, payroll, refuelling, strikes
from fleetloom.cleaning import (
    assignments,
    fuel,
    maintenance,
    registry,
    telemetry,
    zones,
)
from fleetloom.functions.times import utc_time
from fleetloom.operators.geofence import BoxGrid
from fleetloom.plans.intake import read_copied_readings, read_landed_feed
from fleetloom.plans.lake import INGESTION_TIME_COLUMN, Lake, is_lake
from fleetloom.policy import Policy
from fleetloom.session import run_concurrently
from fleetloom.sources.raw_tables import RawTables
from fleetloom.sources.schemas import FEED_COLUMNS
from fleetloom.storage.scratch import materialize

RUN_TIME_SETTING = "spark.fleetloom.runTime"
POLICY_SETTING = "spark.fleetloom.policy"

# Default as-of time for queries, unless overridden in the session config.
RUN_TIME = datetime(2026, 6, 1, tzinfo=UTC)

# Per-feed functions that build the clean table (from validated rows) and the quarantine (from raw and validated rows).
_FEED_SPLITTERS = {
    "telemetry": (
        telemetry.clean_telemetry,
        lambda raw, validated: telemetry.telemetry_quarantine(validated),
    ),
    "vehicle_registry": (registry.clean_registry, registry.registry_quarantine),
    "vehicle_assignment": (
        assignments.assignment_history,
        assignments.assignment_quarantine,
    ),
    "fuel_transactions": (fuel.clean_fuel, fuel.fuel_quarantine),
    "maintenance_schedules": (
        maintenance.clean_maintenance,
        maintenance.maintenance_quarantine,
    ),
    "restricted_zones": (zones.clean_zones, zones.zones_quarantine),
}

FEEDS = tuple(_FEED_SPLITTERS)


class Fleet:
    """Datasets derived from a folder of raw tables, using the session's run time and policy.

    Methods return lazy DataFrames. Properties are computed on first access and materialized in
    scratch space, because downstream steps read them more than once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = RawTables(spark, folder)
        self.as_of = utc_time(spark.conf.get(RUN_TIME_SETTING, RUN_TIME.isoformat()))
        self.policy = Policy.from_json(spark.conf.get(POLICY_SETTING, "{}"))
        self._kept_verdicts: Mapping[str, DataFrame] = {}
        self._registry_lock = Lock()

    def raw(self, table: str) -> DataFrame:
        return self.tables[table]

    def clean(self, feed: str) -> DataFrame:
        build_clean, _ = _FEED_SPLITTERS[feed]
        if feed in ("telemetry", "maintenance_schedules"):
            return build_clean(self._verdicts(feed), self.policy)
        return build_clean(self._verdicts(feed))

    def quarantine(self, feed: str) -> DataFrame:
        _, build_quarantine = _FEED_SPLITTERS[feed]
        return build_quarantine(self.raw(feed), self._verdicts(feed))

    def screen_file_feeds(self) -> None:
        """Validate all file feeds concurrently and materialize the results, for queries that read every feed."""
        validation_tasks = (
            partial(self._kept_verdicts_of, feed) for feed in FEED_COLUMNS
        )
        self._kept_verdicts = dict(
            zip(
                FEED_COLUMNS,
                run_concurrently(self.spark, *validation_tasks),
                strict=True,
            )
        )

    def _kept_verdicts_of(self, feed: str) -> DataFrame:
        return materialize(self._verdicts(feed))

    def _kept_clean(self, feed: str) -> DataFrame:
        return materialize(self.clean(feed))

    def _verdicts(self, feed: str) -> DataFrame:
        if feed in self._kept_verdicts:
            return self._kept_verdicts[feed]
        validators = {
            "telemetry": lambda raw: telemetry.validate_telemetry(
                raw, self.history, self.policy
            ),
            "vehicle_registry": lambda raw: registry.validate_registry(
                raw, self.as_of, self.policy
            ),
            "vehicle_assignment": lambda raw: assignments.validate_assignments(
                raw, self.registry, self.policy
            ),
            "fuel_transactions": lambda raw: fuel.validate_fuel(
                raw, self.registry, self.policy
            ),
            "maintenance_schedules": lambda raw: maintenance.validate_maintenance(
                raw, self.policy
            ),
            "restricted_zones": lambda raw: zones.validate_zones(raw, self.policy),
        }
        return validators[feed](self.raw(feed))

    @property
    def registry(self) -> DataFrame:
        # Concurrent steps all depend on the registry; the lock ensures it is computed only once.
        with self._registry_lock:
            return self._registry

    @cached_property
    def _registry(self) -> DataFrame:
        return self._kept_clean("vehicle_registry")

    @cached_property
    def history(self) -> DataFrame:
        return self._kept_clean("vehicle_assignment")

    @cached_property
    def fuel(self) -> DataFrame:
        return self._kept_clean("fuel_transactions")

    @cached_property
    def maintenance(self) -> DataFrame:
        return self._kept_clean("maintenance_schedules")

    @cached_property
    def zones(self) -> DataFrame:
        return self._kept_clean("restricted_zones")

    @cached_property
    def _enforced_zones(self) -> BoxGrid:
        return strikes.build_enforced_zone_grid(self.zones, self.policy)

    def readings(self) -> DataFrame:
        return telemetry.usable_readings(self.raw("telemetry"))

    def delivered_assignments(self) -> DataFrame:
        return assignments.parse_assignments(self.raw("vehicle_assignment"))

    def fills(self) -> DataFrame:
        return refuelling.get_timestamped_fills(self.raw("fuel_transactions"))

    def schedule(self) -> DataFrame:
        return maintenance.parse_maintenance(self.raw("maintenance_schedules"))

    def events(self) -> DataFrame:
        readings_df, zone_grid = run_concurrently(
            self.spark, lambda: self.clean("telemetry"), lambda: self._enforced_zones
        )
        return strikes.violation_events(readings_df, zone_grid, self.policy)

    def strikes(self) -> DataFrame:
        return strikes.filter_strikes(self.events())

    @cached_property
    def ledger(self) -> DataFrame:
        """The strike ledger, limited to days with at least one strike."""
        return materialize(strikes.build_strike_ledger(self.strikes(), self.policy))

    def pay_periods(self) -> DataFrame:
        return payroll.pay_periods(self.ledger, self.history, self.as_of, self.policy)

    def status(self) -> DataFrame:
        return payroll.compute_safety_status(self.pay_periods())

    def shown_as_suspended(self) -> DataFrame:
        return payroll.find_drivers_paid_in_suspension_month(
            self.ledger, self.history, self.as_of, self.policy
        )

    def assets(self) -> DataFrame:
        suspended_df = self.shown_as_suspended()
        return fleet.asset_history(self.history, suspended_df, self.as_of)

    def audit(self) -> DataFrame:
        receipts_df, visits_df = run_concurrently(
            self.spark, lambda: self.fuel, lambda: self.maintenance
        )
        return fuel_audit.fuel_efficiency_audit(
            receipts_df, self.registry, visits_df, self.raw("dim_date"), self.policy
        )


class StoredFleet(Fleet):
    """A `Fleet` backed by a lake, which reads the tables written by the daily runs instead of recomputing them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lake = Lake(spark, folder)

    def raw(self, table: str) -> DataFrame:
        if table == "telemetry":
            return read_copied_readings(self.lake)
        return (
            self.lake.calendar.read()
            if table == "dim_date"
            else read_landed_feed(self.lake, table).rows
        )

    def clean(self, feed: str) -> DataFrame:
        tables = {
            "telemetry": self.lake.telemetry,
            "vehicle_registry": self.lake.registry,
            "vehicle_assignment": self.lake.history,
            "fuel_transactions": self.lake.fuel,
            "maintenance_schedules": self.lake.maintenance,
            "restricted_zones": self.lake.zones,
        }
        return tables[feed].read().drop(INGESTION_TIME_COLUMN)

    def quarantine(self, feed: str) -> DataFrame:
        return self.lake.quarantine[feed].read().drop("run_date", "rejected_with")

    def screen_file_feeds(self) -> None:
        """No-op: the load jobs have already validated the feeds."""

    def _kept_clean(self, feed: str) -> DataFrame:
        return self.clean(feed)

    def events(self) -> DataFrame:
        return self.lake.violations.read().drop(INGESTION_TIME_COLUMN)

    def status(self) -> DataFrame:
        return self.lake.safety.read()

    def shown_as_suspended(self) -> DataFrame:
        return payroll.shown_as_suspended(self.status())

    def assets(self) -> DataFrame:
        return self.lake.assets.read()

    def audit(self) -> DataFrame:
        return self.lake.fuel_audit.read()


def open_fleet(spark: SparkSession, folder: str) -> Fleet:
    """Return a `StoredFleet` if the folder is a lake, otherwise a `Fleet` over its raw tables."""
    return (
        StoredFleet(spark, folder) if is_lake(spark, folder) else Fleet(spark, folder)
    )
