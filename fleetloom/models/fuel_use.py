"""Predict the fuel volume, in litres, of each refuelling.

Log fuel economy (km per litre) is modelled as a per-vehicle intercept plus shared annual seasonality.
Sums are computed as decimals, so predictions are deterministic regardless of input partitioning.
"""

import math
from datetime import datetime

import numpy
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.registry import deduplicate_registry
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.ordered import exact_median
from fleetloom.storage.scratch import materialize

# Legs further than this from their vehicle's median log economy are outliers (missed fills or incorrect receipts).
_INLIER_RANGE = 0.2
# Shrinks the seasonal coefficients towards zero until there are enough legs across the year to estimate them.
_SEASONAL_RIDGE_PENALTY = 1.0
_FALLBACK_KMPL = 8.0

_MEAN_COLUMNS = ["economy", "sine", "cosine"]
_CROSS_PRODUCTS = {
    "ss": ("sine", "sine"),
    "sc": ("sine", "cosine"),
    "cc": ("cosine", "cosine"),
    "se": ("sine", "economy"),
    "ce": ("cosine", "economy"),
}


def _exact_sum(expression: str) -> str:
    return f"double(sum(CAST({expression} AS decimal(28,12))))"


def _compute_vehicle_statistics(training: DataFrame) -> DataFrame:
    """Compute per-vehicle means and sums of centred cross products, excluding outlier legs."""
    medians = exact_median(training, ["vin"], "economy")
    inliers = lookup_join(training, medians, ["vin"]).filter(
        f"abs(economy - median) <= {_INLIER_RANGE}"
    )
    mean_exprs = (f"{_exact_sum(name)} / count(*) AS {name}" for name in _MEAN_COLUMNS)
    product_exprs = (
        f"{_exact_sum(f'{a} * {b}')} - {_exact_sum(a)} * {_exact_sum(b)} / count(*) AS {name}"
        for name, (a, b) in _CROSS_PRODUCTS.items()
    )
    return inliers.groupBy("vin").agg(*map(F.expr, (*mean_exprs, *product_exprs)))


def _fit_seasonality(statistics: DataFrame) -> tuple[Column, float]:
    """Return the fitted seasonal term as an expression over `sine` and `cosine`, and the fleet's mean intercept."""
    sum_exprs = (
        f"coalesce({_exact_sum(name)}, 0) AS {name}"
        for name in (*_CROSS_PRODUCTS, *_MEAN_COLUMNS)
    )
    totals = statistics.agg(
        F.count("*").alias("vehicles"), *map(F.expr, sum_exprs)
    ).first()
    normal_matrix = numpy.array(
        [[totals.ss, totals.sc], [totals.sc, totals.cc]]
    ) + _SEASONAL_RIDGE_PENALTY * numpy.eye(2)
    sin_coef, cos_coef = map(
        float, numpy.linalg.solve(normal_matrix, [totals.se, totals.ce])
    )
    intercept = math.log(_FALLBACK_KMPL)
    if totals.vehicles:
        intercept = (
            totals.economy - sin_coef * totals.sine - cos_coef * totals.cosine
        ) / totals.vehicles
    return F.col("sine") * sin_coef + F.col("cosine") * cos_coef, intercept


def predict_fuel_use(
    legs: DataFrame, registry: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on legs before `train_before` and predict fuel use in litres for the remaining legs.

    A vehicle with no inlier training legs falls back to its rated economy, then to the fleet mean.
    """
    angle = F.dayofyear("fill_time") * (2 * math.pi / 365.25)
    features = materialize(legs).withColumns(
        {"sine": F.sin(angle), "cosine": F.cos(angle)}
    )
    is_training = F.col("fill_time") < F.lit(train_before)
    training = features.filter(is_training).withColumn(
        "economy", F.expr("ln(distance_km) - ln(fuel_liters)")
    )
    statistics = materialize(_compute_vehicle_statistics(training))
    seasonality, fleet_intercept = _fit_seasonality(statistics)

    fitted_intercepts = statistics.select(
        "vin", (F.col("economy") - seasonality).alias("level")
    )
    rated_intercepts = deduplicate_registry(registry).select(
        "vin", F.ln("base_kmpl").alias("rated_level")
    )
    scoring_legs = lookup_join(
        lookup_join(features.filter(~is_training), fitted_intercepts, ["vin"]),
        rated_intercepts,
        ["vin"],
    )
    kmpl = F.exp(
        F.coalesce("level", "rated_level", F.lit(fleet_intercept)) + seasonality
    )
    return scoring_legs.select(
        "line_id",
        "vin",
        "distance_km",
        F.col("fuel_liters").alias("actual_liters"),
        (F.col("distance_km") / kmpl).alias("predicted_liters"),
    )
