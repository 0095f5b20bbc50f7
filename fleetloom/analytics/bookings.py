"""Vehicle assignment analytics: the driver dimension, booking conflicts and history changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.analytics.payroll import MONEY_TYPE
from fleetloom.cleaning.assignments import CONFLICT_KEY, ASSIGNMENT_KEY
from fleetloom.cleaning.telemetry import READING_KEY, TIME_COLUMN
from fleetloom.functions.text import normalize_id
from fleetloom.operators.components import connected_components
from fleetloom.operators.intervals import with_interval
from fleetloom.operators.keyed import last_per_key, lookup_join
from fleetloom.operators.ordered import next_row, last_non_null, running_sum, scan
from fleetloom.operators.rivals import with_rivals
from fleetloom.operators.settlement import settle_claims
from fleetloom.operators.skew import measure_skew
from fleetloom.storage.scratch import materialize


def build_driver_dimension(history: DataFrame) -> DataFrame:
    """Return one row per driver with assignment counts and the attributes of their latest assignment."""
    driver_vehicle_stats = history.groupBy("driver_id", "vin").agg(
        F.min("start_date").alias("first_start"),
        F.count("*").alias("terms"),
        F.expr("count_if(end_date IS NULL) AS open_terms"),
        F.expr("max(struct(start_date, vin, daily_rate, region)) AS latest"),
    )
    drivers = driver_vehicle_stats.groupBy("driver_id").agg(
        F.min("first_start").alias("first_start"),
        F.sum("terms").alias("assignments"),
        F.count("*").alias("vehicles"),
        F.sum("open_terms").alias("open_assignments"),
        F.max("latest").alias("latest"),
    )
    latest_columns = {
        f"latest_{name}": F.col(f"latest.{name}")
        for name in ("vin", "daily_rate", "region")
    }
    return drivers.withColumns(latest_columns).drop("latest")


def get_latest_open_assignments(assignments: DataFrame) -> DataFrame:
    """Return each vehicle's latest open source assignment and its number of open assignments."""
    open_rows = assignments.dropna(subset=ASSIGNMENT_KEY).filter("end_date IS NULL")
    deduplicated = last_per_key(
        open_rows.select(*ASSIGNMENT_KEY, "line_id", "daily_rate"),
        ASSIGNMENT_KEY,
        ["line_id"],
    )
    vehicles = deduplicated.groupBy("vin").agg(
        F.expr("max(struct(start_date, line_id, driver_id, daily_rate)) AS newest"),
        F.count("*").alias("open_terms"),
    )
    return vehicles.select(
        "vin",
        "newest.line_id",
        "newest.driver_id",
        "newest.start_date",
        "newest.daily_rate",
        "open_terms",
    )


def _find_overlapping_assignments(assignments: DataFrame) -> DataFrame:
    candidates = materialize(assignments.drop("region")).dropna(
        subset=[*ASSIGNMENT_KEY, "daily_rate"]
    )
    return (
        with_rivals(candidates, CONFLICT_KEY)
        .filter("rivals > 0")
        .withColumn("loses", F.expr("best_rival_rate > daily_rate"))
    )


def find_overlap_conflicts(assignments: DataFrame) -> DataFrame:
    """Find source assignments that overlap another driver's assignment in the same file.

    `loses` is true when a conflicting assignment has a higher daily rate.
    """
    columns = [
        "line_id",
        "vin",
        "driver_id",
        "daily_rate",
        "rivals",
        "best_rival_rate",
        "loses",
    ]
    return _find_overlapping_assignments(assignments).select(*columns)


def resolve_overlap_conflicts(assignments: DataFrame) -> DataFrame:
    """Resolve each assignment that conflicts with a higher-rate one.

    `stands` is true when all of its higher-rate conflicts were themselves displaced.
    """
    conflicts = materialize(_find_overlapping_assignments(assignments))
    resolved = conflicts.filter("loses").join(
        settle_claims(conflicts, CONFLICT_KEY), "line_id"
    )
    return resolved.selectExpr(
        "line_id", "vin", "displaced_by IS NULL AS stands", "displaced_by"
    )


def match_readings_to_bookings(
    readings: DataFrame, assignments: DataFrame
) -> DataFrame:
    """As-of join each VIN and timestamp to its latest booking and compare the reported and booked drivers."""
    normalized = assignments.dropna(subset=ASSIGNMENT_KEY).selectExpr(
        "vin",
        "start_date",
        "line_id",
        "upper(driver_id) AS driver_id",
        "daily_rate",
        "end_date AS expiry",
    )
    bookings = last_per_key(normalized, ["vin", "start_date"], ["line_id"])
    skew = measure_skew(assignments, ["vin"])
    with_next = scan(
        bookings, ["vin"], ["start_date"], {"_next": next_row("start_date")}, skew
    )
    intervals = materialize(
        with_next.withColumn("end_date", F.col("_next.start_date")).drop(
            "_next", "line_id"
        )
    )
    joined = with_interval(
        readings.select(*READING_KEY, "driver_id"),
        intervals,
        ["vin"],
        TIME_COLUMN,
        "booking",
    )
    per_reading = joined.groupBy(*READING_KEY).agg(
        F.max("booking.driver_id").alias("booked_driver_id"),
        F.max("booking.daily_rate").alias("daily_rate"),
        F.bool_or(F.col("booking.expiry") < F.col(TIME_COLUMN)).alias("expired"),
        F.bool_or(normalize_id("driver_id") == F.col("booking.driver_id")).alias(
            "named"
        ),
    )
    outcome = (
        "CASE WHEN booked_driver_id IS NULL THEN 'NONE' WHEN expired THEN 'EXPIRED'"
        " WHEN named THEN 'MATCH' ELSE 'OTHER_DRIVER' END AS outcome"
    )
    return per_reading.selectExpr(
        *READING_KEY, outcome, "booked_driver_id", "daily_rate"
    )


def find_double_bookings(history: DataFrame, as_of: datetime) -> DataFrame:
    """Find periods in which a driver is assigned two or more vehicles. Open assignments count until `as_of`."""
    intervals = history.withColumn(
        "end_date", F.coalesce("end_date", F.lit(as_of))
    ).filter("end_date > start_date")
    deltas = (
        intervals.selectExpr(
            "driver_id", "stack(2, start_date, 1, end_date, -1) AS (moment, change)"
        )
        .groupBy("driver_id", "moment")
        .agg(F.sum("change").alias("change"))
    )
    skew = measure_skew(history, ["driver_id"])
    running_counts = scan(
        deltas, ["driver_id"], ["moment"], {"held": running_sum("change")}, skew
    )
    overlap_events = running_counts.filter("held >= 2 OR held - change >= 2")
    overlap_start = last_non_null(F.expr("if(held - change < 2, moment, NULL)"))
    return (
        scan(
            overlap_events,
            ["driver_id"],
            ["moment"],
            {"booked_from": overlap_start},
            skew,
        )
        .groupBy("driver_id", "booked_from")
        .agg(
            F.max("moment").alias("booked_until"),
            F.expr("int(max(held)) AS peak_vehicles"),
        )
    )


def build_driver_vehicle_pools(history: DataFrame) -> DataFrame:
    """Group drivers and vehicles into pools (connected components of assignments), identified by minimum VIN."""
    edges = history.selectExpr(
        "concat('DRIVER:', driver_id) AS source", "concat('VEHICLE:', vin) AS target"
    )
    members = connected_components(edges).selectExpr(
        "component",
        "substring_index(node, ':', 1) AS member_type",
        "substring(node, instr(node, ':') + 1) AS member_id",
    )
    pools = members.groupBy("component").agg(
        F.expr("min(if(member_type = 'VEHICLE', member_id, NULL)) AS pool_id"),
        F.expr("count_if(member_type = 'VEHICLE') AS pool_vehicles"),
        F.expr("count_if(member_type = 'DRIVER') AS pool_drivers"),
    )
    return lookup_join(members, pools, ["component"], "inner").drop("component")


def diff_assignment_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the assignments that differ between two history versions, with their change type."""

    def pack_values(history: DataFrame, alias: str) -> DataFrame:
        return history.select(
            *ASSIGNMENT_KEY, F.struct("end_date", "daily_rate", "region").alias(alias)
        )

    changed = (
        pack_values(old, "old")
        .join(pack_values(new, "new"), ASSIGNMENT_KEY, "full")
        .filter("old IS DISTINCT FROM new")
    )
    return changed.selectExpr(
        *ASSIGNMENT_KEY,
        "CASE WHEN old IS NULL THEN 'INSERTED' WHEN new IS NULL THEN 'REMOVED'"
        " WHEN old.end_date IS NULL AND new.end_date IS NOT NULL THEN 'CLOSED' ELSE 'UPDATED' END AS change",
        *(
            f"{side}.{field} AS {side}_{field}"
            for field in ("end_date", "daily_rate")
            for side in ("old", "new")
        ),
    )


def compute_end_date_adjustments(
    history: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return assignments whose end date in the history differs from the source, with the effect on pay.

    An assignment always runs until the vehicle's next one starts, so its driver is also paid for any gap.
    """
    source_end_dates = assignments.select(
        "line_id", F.col("end_date").alias("delivered_end")
    )
    adjusted = history.join(source_end_dates, "line_id").filter(
        "end_date IS DISTINCT FROM delivered_end"
    )
    adjustment = (
        F.when(F.isnull("delivered_end"), "CLOSED")
        .when(F.col("end_date") > F.col("delivered_end"), "EXTENDED")
        .otherwise("SHORTENED")
    )
    days = F.datediff("end_date", "delivered_end")
    return adjusted.select(
        *ASSIGNMENT_KEY,
        "delivered_end",
        "end_date",
        adjustment.alias("adjustment"),
        days.alias("days"),
        (F.col("daily_rate").cast(MONEY_TYPE) * days)
        .cast("double")
        .alias("pay_effect"),
    )
