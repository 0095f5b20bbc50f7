"""Small summary tables for the safety, fuel, assignment and monitoring dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.analytics.fuel_audit import FLAGGED
from fleetloom.analytics.payroll import MONEY_TYPE, SUSPENDED
from fleetloom.analytics.refuelling import deduplicate_transactions
from fleetloom.cleaning.assignments import normalize_region
from fleetloom.cleaning.fuel import LITERS_TYPE
from fleetloom.cleaning.telemetry import READING_KEY
from fleetloom.functions.times import SECONDS_PER_DAY, format_month
from fleetloom.operators.keyed import last_per_key, union_all
from fleetloom.operators.ordered import exact_median, previous_row, scan


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def summarize_safety_penalties(status: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate strikes and deductions by month and the driver's latest region. Null keys mark subtotals."""
    assignments = history.select("driver_id", "start_date", "vin", "region")
    latest = last_per_key(assignments, ["driver_id"], ["start_date", "vin"])
    with_region = status.join(
        latest.select("driver_id", normalize_region()), "driver_id"
    )
    totals = with_region.cube("region", "month").agg(
        F.count_distinct("driver_id").alias("drivers"),
        # Each driver has at most one suspended row, so no distinct count is needed.
        F.count_if(F.col("status") == SUSPENDED).alias("suspended_drivers"),
        F.sum("strike_count").alias("strikes"),
        F.expr(f"double(sum(CAST(base_rate AS {MONEY_TYPE}))) AS base_pay"),
        F.expr(
            f"double(sum(CAST(total_deduction_amount AS {MONEY_TYPE}))) AS deductions"
        ),
    )
    return totals.withColumn("deduction_share", F.try_divide("deductions", "base_pay"))


def summarize_fuel_flags(audit: DataFrame) -> DataFrame:
    """Compute flag rates and median fuel economy by model and month."""
    keys = ["model", "month"]
    daily_audit = audit.withColumns(
        {
            "month": format_month("audit_date"),
            "kmpl": F.col("km_per_liter").cast("double"),
        }
    )
    vehicle_counts = daily_audit.groupBy(*keys, "vin").agg(
        F.count("*").alias("days"),
        F.count_if(F.col("status") == FLAGGED).alias("flags"),
    )
    counts = vehicle_counts.groupBy(*keys).agg(
        F.sum("days").alias("audited_days"),
        F.sum("flags").alias("flagged_days"),
        F.count("*").alias("vehicles"),
        F.expr("count_if(flags > 0) AS flagged_vehicles"),
        F.expr("sum(flags) / sum(days) AS flagged_share"),
    )
    return counts.join(
        exact_median(daily_audit, keys, "kmpl").selectExpr(
            *keys, "median AS median_kmpl"
        ),
        keys,
    )


def summarize_assignment_activity(history: DataFrame) -> DataFrame:
    """Aggregate assignment counts, handovers, durations and rates by region and start month."""
    with_previous = scan(
        history, ["vin"], ["start_date"], {"before": previous_row("driver_id")}
    )
    return with_previous.groupBy(
        normalize_region(), format_month("start_date").alias("month")
    ).agg(
        F.count("*").alias("started"),
        F.expr("count_if(before.driver_id != driver_id) AS handovers"),
        F.expr("count_if(end_date IS NULL) AS still_open"),
        F.expr(
            f"avg(unix_seconds(end_date) - unix_seconds(start_date)) / {SECONDS_PER_DAY} AS mean_days"
        ),
        F.expr(
            f"double(sum(CAST(daily_rate AS {MONEY_TYPE}))) / count(*) AS mean_daily_rate"
        ),
    )


def compute_daily_kpis(events: DataFrame, audit: DataFrame) -> DataFrame:
    """Return one row per day with driving activity, violation and fuel flag counts."""
    group_keys = ["kpi_date", "vin", "driver"]
    readings = (
        events.withColumns(
            {"kpi_date": F.col("violation_date"), "driver": F.upper("driver_id")}
        )
        .groupBy("kpi_date", "driver", *READING_KEY)
        .agg(
            F.max("speed_violation_flag").alias("speeding_readings"),
            F.max("zone_violation_flag").alias("zone_readings"),
            F.sum("strike_flag").alias("strikes"),
        )
    )
    metrics = ["speeding_readings", "zone_readings", "strikes"]
    activity = readings.groupBy(*group_keys).agg(
        F.count("*").alias("readings"), *(F.sum(name).alias(name) for name in metrics)
    )
    audit_counts = audit.groupBy(F.col("audit_date").alias("kpi_date")).agg(
        F.count("*").alias("audited_vehicles"),
        F.count_if(F.col("status") == FLAGGED).alias("flagged_vehicles"),
    )
    return (
        union_all([activity, audit_counts])
        .groupBy("kpi_date")
        .agg(
            _sum_or_zero("readings"),
            F.count_distinct("vin").alias("vehicles"),
            F.count_distinct("driver").alias("drivers"),
            *map(_sum_or_zero, [*metrics, "audited_vehicles", "flagged_vehicles"]),
        )
    )


def summarize_vehicles_by_month(
    events: DataFrame, fuel: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Aggregate days driven, strikes, fuel and service days for each vehicle and month with any activity."""
    days_driven = events.groupBy("vin", "month", "violation_date").agg(
        F.lit(1).alias("days_driven"), F.sum("strike_flag").alias("strikes")
    )
    transactions = deduplicate_transactions(fuel).withColumns(
        {
            "month": format_month("timestamp"),
            "fills": F.lit(1),
            "liters": F.col("fuel_liters").cast(LITERS_TYPE),
        }
    )
    service_visits = maintenance.select("vin", "service_date").distinct()
    service_days = service_visits.withColumns(
        {"month": format_month("service_date"), "workshop_days": F.lit(1)}
    )
    by_vehicle_month = union_all([days_driven, transactions, service_days]).groupBy(
        "vin", "month"
    )
    totals = by_vehicle_month.agg(
        *map(
            _sum_or_zero, ["days_driven", "strikes", "fills", "liters", "workshop_days"]
        )
    )
    return totals.withColumn("liters", F.col("liters").cast("double"))
