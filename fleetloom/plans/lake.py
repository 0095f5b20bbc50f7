"""Data lake table definitions and the run context shared by jobs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.rules import REASON_COLUMN
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.session import configure_session
from fleetloom.sources.schemas import FEED_COLUMNS
from fleetloom.storage.files import Folder
from fleetloom.storage.increments import open_dated_table
from fleetloom.storage.tables import Table
from fleetloom.storage.warehouse import Warehouse

INGESTION_TIME_COLUMN = "ingestion_time"


def is_lake(spark: SparkSession, folder: str) -> bool:
    return Folder(spark, str(folder)).has("silver")


class Lake:
    """All tables under one root: `bronze` (raw), `silver` (validated), `gold` (curated) and `quarantine`.

    `results` holds plain Parquet exports of the main results for external tools.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.tables: dict[str, Table] = {}

        def register_table(name: str, *partition_by: str, **options) -> Table:
            return self.tables.setdefault(
                name, Table(spark, f"{self.root}/{name}", partition_by, **options)
            )

        def register_dated_table(name: str, *partition_by: str) -> Table:
            return self.tables.setdefault(
                name, open_dated_table(spark, f"{self.root}/{name}", *partition_by)
            )

        self.landing = {
            feed: register_table(f"bronze/{feed}", replace_by="source_file")
            for feed in FEED_COLUMNS
        }
        self.telemetry_landing = f"{self.root}/bronze/telemetry"
        self.telemetry_copy = f"{self.root}/bronze/telemetry_parquet"

        self.registry = register_table("silver/registry_clean", "mfg_year")
        self.registry_by_file = register_table(
            "silver/registry_by_file", "mfg_year", replace_by="source_file"
        )
        self.history = register_table("silver/assignment_history")
        self.maintenance = register_table(
            "silver/maintenance_clean", "service_type", replace_by="source_file"
        )
        self.fuel = register_table("silver/fuel_clean", replace_by="source_file")
        self.fuel_transactions = register_table("silver/fuel_transactions")
        self.zones = register_table("silver/zones_clean")
        self.telemetry = register_dated_table("silver/telemetry_clean", "speed_flag")
        self.readings = register_dated_table("silver/readings")
        self.calendar = register_table("silver/dim_date")

        self.quarantine = {
            "telemetry": register_table(
                "quarantine/telemetry",
                "run_date",
                REASON_COLUMN,
                replace_by=REASON_COLUMN,
            ),
            "vehicle_registry": register_table("quarantine/vehicle_registry"),
            "vehicle_assignment": register_table(
                "quarantine/vehicle_assignment", replace_by="rejected_with"
            ),
            "fuel_transactions": register_table(
                "quarantine/fuel_transactions", replace_by="source_file"
            ),
            "maintenance_schedules": register_table(
                "quarantine/maintenance_schedules", replace_by="source_file"
            ),
            "restricted_zones": register_table("quarantine/restricted_zones"),
        }

        self.violations = register_table(
            "gold/violation_events",
            "month",
            replace_by="month",
            sort_by=["strike_flag"],
        )
        self.safety = register_table("gold/driver_safety_status", "month")
        self.restatements = register_table(
            "gold/payroll_restatements", replace_by="issued_version"
        )
        self.assets = register_table("gold/asset_history")
        self.snapshots = register_table(
            "gold/active_fleet_snapshot", "snapshot_date", replace_by="snapshot_date"
        )
        self.fuel_audit = register_table("gold/fuel_efficiency_audit")
        self.drivers = register_table("gold/driver_dimension")
        self.rejects = register_table("gold/rejects", "feed")
        self.activity = register_table("gold/daily_activity")
        self.reports = f"{self.root}/gold/driver_monthly_reports"
        self.results = f"{self.root}/results"


@dataclass(frozen=True)
class Run:
    """Context for a run of one or more jobs. All of its writes share the same UTC timestamp."""

    lake: Lake
    as_of: datetime
    policy: Policy = DEFAULT_POLICY
    warehouse: Warehouse | None = None

    def stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(INGESTION_TIME_COLUMN, F.lit(self.as_of))
