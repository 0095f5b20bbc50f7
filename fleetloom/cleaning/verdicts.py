"""Split validation results into accepted and rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.rules import REASON_COLUMN

UNREGISTERED_REASON = "VIN Not Found in Vehicle Registry"


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnotnull(REASON_COLUMN))


def get_rejected_raw_lines(
    raw_df: DataFrame, validated_df: DataFrame, repeat_reason: str | None = None
) -> DataFrame:
    """Return the rejected lines of a file feed in their raw form, with the rejection reason.

    Duplicates are dropped before validation, so they have no result. They are reported with `repeat_reason`
    if it is given, and omitted otherwise. Joining on the unique line ID avoids skew from heavy duplication.
    """
    if repeat_reason is None:
        return raw_df.join(
            filter_rejected(validated_df).select("line_id", REASON_COLUMN), "line_id"
        )
    joined_df = raw_df.join(
        validated_df.select("line_id", REASON_COLUMN, F.lit(True).alias("_judged")),
        "line_id",
        "left",
    )
    reason = F.when(F.col("_judged"), F.col(REASON_COLUMN)).otherwise(repeat_reason)
    return filter_rejected(joined_df.withColumn(REASON_COLUMN, reason).drop("_judged"))
