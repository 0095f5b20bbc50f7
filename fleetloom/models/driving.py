"""Driving style segmentation and speeding risk prediction from per-driver aggregates."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.telemetry import (
    TIME_COLUMN,
    is_speeding,
    filter_valid_driver_ids,
    filter_by_min_speed,
)
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.storage.scratch import materialize

_REPEATED_SPEEDING_THRESHOLD = 5
_RISK_FEATURES = ["log_share", "mean_speed", "log_readings"]

# Prior pseudo-observations as (log_share, label, weight), with a total weight of two drivers: repeated speeding
# is rare at a speeding share of 0.7% and likely at 37%, regardless of mean speed and reading count.
_PRIOR_EXAMPLES = [
    (-5.0, 0.0, 0.98),
    (-5.0, 1.0, 0.02),
    (-1.0, 0.0, 0.1),
    (-1.0, 1.0, 0.9),
]
_PRIOR_KMH, _PRIOR_LOG_READINGS = 60.0, 4.0

_NIGHT_HOURS = (20, 6)
_STYLE_FEATURES = ["mean_speed", "speeding_share", "night_share"]


def _prepare_driver_readings(readings_df: DataFrame, policy: Policy) -> DataFrame:
    return filter_by_min_speed(
        filter_valid_driver_ids(readings_df), 0, policy
    ).withColumn("speeding", is_speeding(policy))


def _build_risk_examples(monthly_df: DataFrame, month: Column) -> DataFrame:
    """Build per-driver features from before `month` and a repeated-speeding label for it (null if they didn't drive)."""
    is_history = F.col("month") < month
    driver_stats_df = monthly_df.groupBy("driver_id").agg(
        *(
            F.sum(F.when(is_history, F.col(name))).alias(name)
            for name in ("readings", "speeding", "speed_sum")
        ),
        F.count_if(is_history).alias("months"),
        F.bool_or(
            F.when(
                F.col("month") == month,
                F.col("speeding") >= _REPEATED_SPEEDING_THRESHOLD,
            )
        ).alias("sped"),
    )
    return driver_stats_df.filter("months > 0").selectExpr(
        "driver_id",
        "readings",
        "sped",
        # Pseudocounts shrink short histories toward a 2.5% speeding share.
        "ln((speeding + 0.5) / (readings + 20)) AS log_share",
        "speed_sum / readings AS mean_speed",
        "ln(readings / months) AS log_readings",
    )


def _fit_risk_model(examples_df: DataFrame) -> Column:
    """Fit a logistic regression and return its risk expression. With little or no data, it stays near the prior."""
    prior_df = examples_df.sparkSession.createDataFrame(
        _PRIOR_EXAMPLES, "log_share double, label double, weight double"
    )
    prior_df = prior_df.withColumns(
        {"mean_speed": F.lit(_PRIOR_KMH), "log_readings": F.lit(_PRIOR_LOG_READINGS)}
    )
    observed_df = examples_df.selectExpr(
        *_RISK_FEATURES, "double(sped) AS label", "1D AS weight"
    )
    training_df = materialize(observed_df.unionByName(prior_df.coalesce(1)))
    features_df = training_df.withColumn(
        "features", array_to_vector(F.array(*_RISK_FEATURES))
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, weightCol="weight").fit(
        features_df
    )
    # Round for determinism: the trailing digits depend on task completion order.
    logit = F.lit(round(model.intercept, 4))
    for name, coefficient in zip(_RISK_FEATURES, model.coefficients, strict=True):
        logit += F.col(name) * round(float(coefficient), 5)
    return 1 / (1 + F.exp(-logit))


def predict_speeding_risk(
    readings_df: DataFrame, month: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict each driver's `risk` of repeated speeding in the month starting on `month`, with the outcome in `sped`.

    The logistic regression is trained on the previous month's labels and the history before that month,
    so no data from the target month or later leaks into the prediction.
    """
    monthly_df = materialize(
        _prepare_driver_readings(readings_df, policy)
        .groupBy("driver_id", F.trunc(TIME_COLUMN, "MM").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("speeding").alias("speeding"),
            F.sum("speed").alias("speed_sum"),
        )
    )
    training_df = _build_risk_examples(
        monthly_df, F.add_months(F.lit(month), -1)
    ).filter("sped IS NOT NULL")
    return _build_risk_examples(monthly_df, F.lit(month)).select(
        "driver_id",
        F.col("readings").alias("history_readings"),
        _fit_risk_model(training_df).alias("risk"),
        "sped",
    )


def segment_drivers(
    readings_df: DataFrame,
    n_segments: int = 4,
    min_readings: int = 20,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster drivers with k-means on mean speed, speeding and night driving. Segments are numbered slowest first."""
    night_start, night_end = _NIGHT_HOURS
    driver_stats_df = (
        _prepare_driver_readings(readings_df, policy)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("speed").alias("mean_speed"),
            F.expr("avg(int(speeding)) AS speeding_share"),
            F.expr(
                f"avg(int(hour({TIME_COLUMN}) >= {night_start} OR hour({TIME_COLUMN}) < {night_end})) AS night_share"
            ),
        )
    )
    driver_stats_df = materialize(
        driver_stats_df.filter(f"readings >= {min_readings}").drop("readings")
    )
    n_drivers, *stddevs = driver_stats_df.agg(
        F.count("*"), *map(F.stddev_pop, _STYLE_FEATURES)
    ).first()
    if n_drivers == 0:
        return driver_stats_df.withColumn("segment", F.lit(1))

    scaled_cols = (
        F.col(name) / (stddev or 1.0)
        for name, stddev in zip(_STYLE_FEATURES, stddevs, strict=True)
    )
    features_df = driver_stats_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(k=n_segments, seed=1, maxIter=100, tol=1e-3).fit(features_df)
    centroid_speeds = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_speed = sorted(
        range(len(centroid_speeds)), key=centroid_speeds.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_speed), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *driver_stats_df.columns, segment.alias("segment")
    )
