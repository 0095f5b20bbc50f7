"""Driver pay, strike deductions and payroll reports.

Monetary amounts are summed as decimals, so results don't depend on row order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.analytics.strikes import get_suspensions
from fleetloom.functions.times import date_range, format_month
from fleetloom.operators.keyed import lookup_join, union_all
from fleetloom.operators.ordered import with_row_number
from fleetloom.policy import DEFAULT_POLICY, Policy

SUSPENDED = "SUSPENDED"
ACTIVE = "ACTIVE"

MONEY_TYPE = "decimal(20,2)"

_COUNT_COLUMNS = ["daily_strikes", "speed_violations", "zone_violations"]


def _build_paid_intervals(
    ledger: DataFrame, history: DataFrame, as_of: datetime, policy: Policy
) -> DataFrame:
    """Return each assignment's paid interval, up to but excluding its end date or the driver's suspension date."""
    assignments = lookup_join(
        history,
        get_suspensions(ledger).select("driver_id", "suspended_on"),
        ["driver_id"],
    )
    intervals = assignments.select(
        "driver_id",
        F.to_date("start_date").alias("first"),
        F.least(
            F.coalesce(F.to_date("end_date"), F.lit(as_of.date())), "suspended_on"
        ).alias("until"),
        F.col("daily_rate").cast(MONEY_TYPE).alias("rate"),
        "suspended_on",
    )
    return intervals.filter(
        f"datediff(until, first) BETWEEN 1 AND {policy.max_paid_days - 1}"
    )


def pay_periods(
    ledger: DataFrame,
    history: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Split each driver's timeline into periods at every pay change or strike.

    A period covers [`first`, `until`) at a constant `day_pay`. Its strikes and `deduction` apply
    to its first day. Pay is computed as a running sum of rate deltas, which avoids exploding
    assignments into daily rows and shuffling them.
    """
    deltas = _build_paid_intervals(ledger, history, as_of, policy).selectExpr(
        "driver_id",
        "stack(2, first, 1, rate, until, -1, -rate) AS (first, assignments, day_pay)",
    )
    strike_days = ledger.filter("counted").selectExpr(
        "driver_id",
        "violation_date AS first",
        *_COUNT_COLUMNS,
        "int(violation_date = suspended_on) AS suspensions",
    )
    sum_columns = ["assignments", "day_pay", *_COUNT_COLUMNS, "suspensions"]
    daily_totals = (
        union_all([deltas, strike_days])
        .groupBy("driver_id", "first")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns))
    )
    window = Window.partitionBy("driver_id").orderBy("first")
    periods = daily_totals.withColumns(
        {
            "assignments": F.sum("assignments").over(window),
            "day_pay": F.sum("day_pay").over(window).cast(MONEY_TYPE),
            "until": F.lead("first").over(window),
        }
    )
    deduction_rate = f"CAST(least(daily_strikes * {policy.deduction_percent}, 100) AS decimal(3,0)) * 0.01"
    return periods.withColumn("deduction", F.expr(f"day_pay * {deduction_rate}"))


def compute_daily_pay(periods: DataFrame) -> DataFrame:
    """Explode pay periods into one row per driver and paid day."""
    paid_days = periods.filter("assignments > 0").withColumn(
        "paid_date", F.explode(date_range("first", "until"))
    )
    deduction = "if(paid_date = first, deduction, 0)"
    return paid_days.selectExpr(
        "driver_id",
        "paid_date",
        "assignments",
        "double(day_pay) AS day_pay",
        "if(paid_date = first, daily_strikes, 0) AS strikes",
        f"double({deduction}) AS deduction",
        f"double(day_pay - {deduction}) AS net_pay",
    )


def compute_safety_status(periods: DataFrame) -> DataFrame:
    """Compute each driver's pay, strikes and status for every month with at least one paid day."""
    last_day = "if(assignments > 0, date_sub(until, 1), first)"
    monthly_periods = periods.withColumn(
        "month_start",
        F.expr(
            f"explode(sequence(trunc(first, 'MM'), trunc({last_day}, 'MM'), INTERVAL 1 MONTH))"
        ),
    )
    days_in_month = "datediff(least(until, add_months(month_start, 1)), greatest(first, month_start))"
    totals = monthly_periods.groupBy("driver_id", "month_start").agg(
        F.expr("bool_or(assignments > 0) AS paid"),
        F.expr(f"sum(day_pay * {days_in_month}) AS pay"),
        *(
            F.expr(f"sum(if(first >= month_start, {name}, 0)) AS {name}")
            for name in (*_COUNT_COLUMNS, "deduction", "suspensions")
        ),
    )
    return totals.filter("paid").select(
        "driver_id",
        format_month("month_start").alias("month"),
        F.expr("double(pay) AS base_rate"),
        F.expr("daily_strikes AS strike_count"),
        "speed_violations",
        "zone_violations",
        F.expr("double(round(deduction, 2)) AS total_deduction_amount"),
        F.expr("double(round(pay - deduction, 2)) AS current_adjusted_rate"),
        F.when(F.col("suspensions") > 0, SUSPENDED).otherwise(ACTIVE).alias("status"),
    )


def shown_as_suspended(status: DataFrame) -> DataFrame:
    """Return drivers marked as suspended in the monthly status, which omits suspensions in months with no paid day."""
    return status.filter(F.col("status") == SUSPENDED).select("driver_id").distinct()


def find_drivers_paid_in_suspension_month(
    ledger: DataFrame,
    history: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the same drivers as `shown_as_suspended` without computing the full payroll."""
    intervals = _build_paid_intervals(ledger, history, as_of, policy)
    return (
        intervals.filter(F.col("until") > F.trunc("suspended_on", "MM"))
        .select("driver_id")
        .distinct()
    )


def build_suspension_register(
    ledger: DataFrame, reported_drivers: DataFrame
) -> DataFrame:
    """Return all suspensions, flagging whether the monthly status reports the driver as suspended."""
    flags = reported_drivers.withColumn("shown_in_status", F.lit(True))
    return (
        get_suspensions(ledger)
        .join(flags, "driver_id", "left")
        .fillna({"shown_in_status": False})
    )


def compute_restatement(issued: DataFrame, restated: DataFrame) -> DataFrame:
    """Diff two status tables by driver and month. A negative `pay_difference` indicates an overpayment."""

    def pack_values(status: DataFrame, alias: str) -> DataFrame:
        values = F.struct(
            "strike_count", "status", F.col("current_adjusted_rate").alias("pay")
        )
        return status.select("driver_id", "month", values.alias(alias))

    joined = pack_values(issued, "old").join(
        pack_values(restated, "new"), ["driver_id", "month"], "full"
    )
    new_pay, old_pay = (
        f"CAST(coalesce({side}.pay, 0) AS {MONEY_TYPE})" for side in ("new", "old")
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        "driver_id",
        "month",
        "CASE WHEN new IS NULL THEN 'WITHDRAWN' WHEN old IS NULL THEN 'ADDED' ELSE 'CHANGED' END AS change",
        *(
            f"{side}.{field} AS {side}_{field}"
            for field in ("strike_count", "status", "pay")
            for side in ("old", "new")
        ),
        f"double({new_pay} - {old_pay}) AS pay_difference",
    )


def build_payroll_export(status: DataFrame) -> DataFrame:
    """Return the status rows with a gapless `line_no`, ordered by driver and month."""
    export_rows = status.select(
        "driver_id", "month", "strike_count", "current_adjusted_rate", "status"
    )
    return with_row_number(export_rows, ["driver_id", "month"], "line_no")


def _format_report_line(label: str, value: Column, default: str) -> Column:
    return F.concat(
        F.lit(f"{label}: "), F.coalesce(value.cast("string"), F.lit(default))
    )


def render_monthly_reports(status: DataFrame) -> DataFrame:
    """Render a four-line text report for each driver and month."""
    amount = F.regexp_replace(
        F.col("current_adjusted_rate").cast(MONEY_TYPE).cast("string"), "0$", ""
    )
    text = F.concat_ws(
        "\n",
        _format_report_line("Driver ID", F.col("driver_id"), "N/A"),
        _format_report_line("Month", F.col("month"), "N/A"),
        _format_report_line("Strike Count", F.col("strike_count"), "0"),
        _format_report_line("Current Adjusted Rate", amount, "0"),
    )
    return status.select("driver_id", "month", text.alias("report_text"))
