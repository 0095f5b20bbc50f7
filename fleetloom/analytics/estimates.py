"""Fleet-wide metrics from sketches and partial aggregates that are built per task and are cheap to merge."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.cleaning.registry import deduplicate_registry
from fleetloom.cleaning.telemetry import TIME_COLUMN, filter_by_min_speed
from fleetloom.functions.text import is_driver_id, normalize_id
from fleetloom.functions.times import format_date, format_month
from fleetloom.operators.keyed import union_all
from fleetloom.operators.skew import skew_aware_join
from fleetloom.policy import DEFAULT_POLICY, Policy

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_LG_CONFIG_K = 14


def build_daily_activity_sketches(readings: DataFrame) -> DataFrame:
    """Build daily reading counts and HyperLogLog sketches of distinct vehicles and drivers."""
    counts = readings.groupBy(
        F.to_date(TIME_COLUMN).alias("day"),
        "vin",
        normalize_id("driver_id").alias("driver_id"),
    ).count()
    return counts.groupBy("day").agg(
        F.sum("count").alias("readings"),
        F.hll_sketch_agg("vin", _HLL_LG_CONFIG_K).alias("vehicles"),
        F.hll_sketch_agg(
            F.when(is_driver_id("driver_id"), F.col("driver_id")), _HLL_LG_CONFIG_K
        ).alias("drivers"),
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(readings), 0) AS readings"),
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in ("vehicles", "drivers")
        ),
    ]


def estimate_activity_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum readings and estimate distinct vehicles and drivers for an inclusive date range from daily sketches."""
    return sketches.filter(F.col("day").between(start_date, end_date)).agg(
        *_activity_aggregates()
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Sum readings and estimate distinct vehicles and drivers per day, per month and overall."""
    levels = {
        "DAY": sketches.groupBy(format_date("day").alias("period")).agg(
            *_activity_aggregates()
        ),
        "MONTH": sketches.groupBy(format_month("day").alias("period")).agg(
            *_activity_aggregates()
        ),
        "ALL": sketches.agg(F.lit("ALL").alias("period"), *_activity_aggregates()),
    }
    return union_all(
        [
            totals.select(F.lit(level).alias("level"), "*")
            for level, totals in levels.items()
        ]
    )


def compute_speed_percentiles(
    readings: DataFrame,
    registry: DataFrame,
    percentiles: Sequence[int] = (50, 85, 99),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute speed percentiles of moving vehicles by model and month.

    Speeds are small integers, so a histogram is as compact as a sketch and has no rank error.
    """
    models = deduplicate_registry(registry).select("vin", "model")
    moving = skew_aware_join(filter_by_min_speed(readings, 1, policy), models, ["vin"])
    histogram = moving.groupBy(
        F.expr("coalesce(model, 'UNREGISTERED') AS model"),
        F.trunc(TIME_COLUMN, "MM").alias("month"),
        "speed",
    ).count()
    window = Window.partitionBy("model", "month")
    cumulative = histogram.withColumns(
        {
            "no_faster": F.sum("count").over(window.orderBy("speed")),
            "readings": F.sum("count").over(window),
        }
    )
    percentile_exprs = (
        f"min(speed) FILTER (WHERE no_faster * 100 >= readings * {p}) AS p{p}"
        for p in percentiles
    )
    summary = cumulative.groupBy("model", "month", "readings").agg(
        *map(F.expr, percentile_exprs)
    )
    return summary.withColumn("month", format_month("month"))


def find_high_volume_trackers(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find VINs, including malformed ones, that account for more than `min_share` of rows with a non-empty VIN.

    Partial aggregation before the shuffle keeps exact counts cheap.
    """
    counts = (
        raw.groupBy(normalize_id("vin").alias("vin"))
        .agg(F.count("*").alias("estimated_rows"))
        .filter("vin != ''")
    )
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("estimated_rows") > F.col("total_rows") * min_share
    )
