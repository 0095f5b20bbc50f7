"""Predict each vehicle's next service visit.

Intervals between visits are modelled as log-logistic with a per-vehicle scale. The prediction is the
median interval conditional on no further visit before the cut-off, which has a closed form.
Per-vehicle operations run over distinct days, so group sizes are bounded by the date range.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.storage.scratch import materialize

# Weight of the fleet-wide prior, as an equivalent number of observed intervals.
_FLEET_WEIGHT = 0.5
# Lower bound on the median absolute deviation of log intervals.
_MIN_DISPERSION = 0.1
_MIN_GAPS_FOR_DISPERSION = 3


def predict_next_service(visits_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the days from last to next service for vehicles with at least two visits before the cut-off.

    Visits on or after the cut-off are used only for `actual_days`.
    """
    is_history = F.col("service_date") < F.lit(cutoff)
    vehicle_window = Window.partitionBy("vin")
    gap_days = F.datediff(
        "service_date",
        F.lag("service_date").over(vehicle_window.orderBy("service_date")),
    )
    gaps_df = visits_df.withColumn("log_gap", F.when(is_history, F.ln(gap_days)))
    vehicle_stats_df = (
        gaps_df.withColumn("pace", F.median("log_gap").over(vehicle_window))
        .groupBy("vin", "pace")
        .agg(
            F.count("log_gap").alias("gaps"),
            F.expr("median(abs(log_gap - pace)) AS scatter"),
            F.max(F.when(is_history, F.col("service_date"))).alias("last_service"),
            F.min(F.when(~is_history, F.col("service_date"))).alias("next_service"),
        )
    )
    vehicle_stats_df = materialize(vehicle_stats_df.filter("gaps > 0"))

    # Round so that the fleet-wide medians only hold a few thousand distinct values in memory.
    fleet_log_gap, dispersion = vehicle_stats_df.selectExpr(
        "median(round(pace, 3))",
        f"median(round(scatter, 3)) FILTER (WHERE gaps >= {_MIN_GAPS_FOR_DISPERSION})",
    ).first()
    shape = math.log(3) / max(dispersion or 0.0, _MIN_DISPERSION)
    weighted_log_gap_sum = (
        F.col("pace") * F.col("gaps") + (fleet_log_gap or 0.0) * _FLEET_WEIGHT
    )
    scale = F.exp(weighted_log_gap_sum / (F.col("gaps") + _FLEET_WEIGHT))
    days_since_service = F.datediff(F.lit(cutoff), "last_service")
    return vehicle_stats_df.select(
        "vin",
        "last_service",
        F.datediff("next_service", "last_service").alias("actual_days"),
        F.pow(
            F.pow(scale, shape) + F.pow(days_since_service, shape) * 2, 1 / shape
        ).alias("predicted_days"),
    )
