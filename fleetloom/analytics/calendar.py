"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.times import is_weekend
from fleetloom.policy import DEFAULT_POLICY, Policy


def build_date_dimension(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the date dimension with one row per day from `start_date` to `end_date`, inclusive."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1).select(
        F.date_format(day, "yyyyMMdd").cast("bigint").alias("date_key"),
        day.alias("full_date"),
        is_weekend(day).alias("is_weekend"),
        F.date_format(day, "MM-dd").isin(*policy.yearly_holidays).alias("is_holiday"),
    )


def find_missing_dates(
    calendar: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find dates missing from the calendar within the valid year range for service dates."""
    first_year, last_year = policy.service_years
    expected = build_date_dimension(
        calendar.sparkSession, date(first_year, 1, 1), date(last_year, 12, 31), policy
    )
    return expected.join(calendar, "full_date", "left_anti").select(*expected.columns)


def deduplicate_calendar(calendar: DataFrame) -> DataFrame:
    """Deduplicate by date to avoid join fan-out, keeping the minimum `date_key` and any flag that is set."""
    return calendar.groupBy("full_date").agg(
        F.min("date_key").alias("date_key"),
        F.bool_or("is_weekend").alias("is_weekend"),
        F.bool_or("is_holiday").alias("is_holiday"),
    )
