"""Audit each vehicle's fuel economy against its model's baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.analytics.calendar import deduplicate_calendar
from fleetloom.cleaning.fuel import LITERS_TYPE
from fleetloom.cleaning.registry import deduplicate_registry
from fleetloom.functions.times import format_month
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.ordered import previous_row, scan
from fleetloom.policy import DEFAULT_POLICY, Policy

FLAGGED = "FLAGGED"

_DISTANCE_TYPE = "decimal(20,6)"


def _calendar_with_skipped_days(
    maintenance: DataFrame, calendar: DataFrame, policy: Policy
) -> DataFrame:
    """Add a `skipped` flag to the calendar for weekends and holidays on which no vehicle is audited."""
    service_days = maintenance.selectExpr(
        "service_date AS full_date", "true AS _workshop_open"
    ).distinct()
    is_skipped = F.expr("is_weekend OR is_holiday")
    if not policy.skip_all_days_off:
        is_skipped &= F.isnull("_workshop_open")
    return (
        deduplicate_calendar(calendar)
        .join(service_days, "full_date", "left")
        .withColumn("skipped", is_skipped)
    )


def build_exclusion_days(
    maintenance: DataFrame, calendar: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List days with unrepresentative fuel use, per vehicle or for `ALL`, and whether the audit excludes them."""
    service_visits = maintenance.selectExpr(
        "vin",
        "service_date AS exc_date",
        "'SERVICE' AS reason",
        "true AS applied_by_audit",
    ).distinct()
    non_working_days = _calendar_with_skipped_days(
        maintenance, calendar, policy
    ).filter("is_weekend OR is_holiday")
    return service_visits.unionByName(
        non_working_days.selectExpr(
            "'ALL' AS vin",
            "full_date AS exc_date",
            "if(is_holiday, 'HOLIDAY', 'WEEKEND') AS reason",
            "skipped AS applied_by_audit",
        )
    )


def fuel_efficiency_audit(
    fuel: DataFrame,
    registry: DataFrame,
    maintenance: DataFrame,
    calendar: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute kilometres per litre by vehicle and day, flagging drops from baseline that exceed the tolerance.

    Distance is measured from the previous fuel transaction, even one on an excluded day. The ratio and
    the threshold are decimals, so a value exactly at the threshold passes.
    """
    transactions = fuel.select(
        "vin", "timestamp", "line_id", "odometer_reading", "fuel_liters"
    )
    with_previous = scan(
        transactions,
        ["vin"],
        ["timestamp", "line_id"],
        {"before": previous_row("odometer_reading")},
    )
    distance = f"CAST(sum(CAST(odometer_reading - before.odometer_reading AS {_DISTANCE_TYPE})) AS {_DISTANCE_TYPE})"
    liters = f"CAST(sum(CAST(fuel_liters AS {LITERS_TYPE})) AS {LITERS_TYPE})"
    daily_kmpl = (
        with_previous.filter("odometer_reading > before.odometer_reading")
        .groupBy("vin", F.to_date("timestamp").alias("audit_date"))
        .agg(F.expr(f"round({distance} / {liters}, 4) AS kmpl"))
    )
    service_visits = maintenance.selectExpr("vin", "service_date AS audit_date")
    audited_days = _calendar_with_skipped_days(maintenance, calendar, policy).filter(
        "NOT skipped"
    )
    audited = daily_kmpl.join(service_visits, ["vin", "audit_date"], "left_anti")
    audited = lookup_join(
        audited,
        audited_days.selectExpr("full_date AS audit_date", "date_key"),
        ["audit_date"],
        "inner",
    )
    is_below_threshold = f"kmpl * 100 < CAST(base_kmpl AS decimal(10,2)) * {100 - policy.tolerated_kmpl_drop_percent}"
    return audited.join(deduplicate_registry(registry), "vin").selectExpr(
        "vin",
        "date_key",
        "model",
        "audit_date",
        "float(double(kmpl)) AS km_per_liter",
        "float(base_kmpl) AS baseline_kmpl",
        f"if({is_below_threshold}, '{FLAGGED}', 'OK') AS status",
    )


def find_flag_streaks(audit: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive flagged audits. Assumes at most one row per vehicle and day."""
    pass_count = F.count_if(F.col("status") != FLAGGED)
    window = Window.partitionBy("vin")
    with_counts = audit.withColumns(
        {
            "_passed": pass_count.over(window.orderBy("audit_date")),
            "_all": pass_count.over(window),
        }
    )
    streaks = (
        with_counts.filter(F.col("status") == FLAGGED)
        .groupBy("vin", "model", "_passed")
        .agg(
            F.min("audit_date").alias("first_date"),
            F.max("audit_date").alias("last_date"),
            F.count("*").alias("flagged_days"),
            F.expr("double(min(km_per_liter)) AS worst_kmpl"),
            F.expr("bool_and(_passed = _all) AS ongoing"),
        )
    )
    columns = [
        "vin",
        "first_date",
        "last_date",
        "model",
        "flagged_days",
        "worst_kmpl",
        "ongoing",
    ]
    return streaks.filter(f"flagged_days >= {min_days}").select(*columns)


def summarize_flags_by_day_type(audit: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute monthly flag rates for audited workdays, weekends and holidays."""
    day_type = (
        F.when(F.col("is_holiday"), "HOLIDAY")
        .when(F.col("is_weekend"), "WEEKEND")
        .otherwise("WORKDAY")
    )
    daily_counts = audit.groupBy(F.col("audit_date").alias("full_date")).agg(
        F.count("*").alias("audited"),
        F.count_if(F.col("status") == FLAGGED).alias("flagged"),
    )
    return (
        daily_counts.join(deduplicate_calendar(calendar), "full_date")
        .groupBy(format_month("full_date").alias("month"), day_type.alias("day_type"))
        .agg(
            F.sum("audited").alias("audited_days"),
            F.sum("flagged").alias("flagged_days"),
        )
        .withColumn("flagged_share", F.col("flagged_days") / F.col("audited_days"))
    )
