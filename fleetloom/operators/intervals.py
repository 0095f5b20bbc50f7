"""Point-in-interval joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.keyed import groups_larger_than
from fleetloom.operators.ordered import as_of
from fleetloom.operators.skew import skew_aware_join
from fleetloom.session import Limit
from fleetloom.storage.scratch import materialize

MAX_JOINED_INTERVALS = Limit("spark.fleetloom.maxJoinedIntervals", 512)


def with_interval(
    events_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
    end_included: bool = False,
    moment_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column with the same-key interval that contains each event, or null if there is none.

    Intervals run from `start_date` to `end_date` (null if open-ended) and must not overlap within a
    key. With `end_included`, an event on the boundary of two adjacent intervals may be returned once for each.

    Keys with few intervals use `skew_aware_join`, which receives `moment_keys` as the left side's keys.
    Keys with many use an as-of join, whose cost doesn't scale with the product of events and intervals.
    """
    event_time = F.col(time_column)
    start = F.col(f"{output_column}.start_date")
    end = F.col(f"{output_column}.end_date")
    in_interval = (start <= event_time) & (
        end.isNull() | (event_time <= end if end_included else event_time < end)
    )
    interval_struct = F.struct(
        *(column for column in intervals_df.columns if column not in keys)
    ).alias(output_column)

    def join_intervals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return skew_aware_join(
            left_df,
            right_df.select(*keys, interval_struct),
            keys,
            "left",
            in_interval,
            moment_keys,
        )

    hot_keys_df = groups_larger_than(
        intervals_df, keys, MAX_JOINED_INTERVALS.of(events_df.sparkSession)
    )
    if hot_keys_df.isEmpty():
        return join_intervals(events_df, intervals_df)

    hot_keys_df = materialize(hot_keys_df.select(*keys))
    as_of_joined_df = as_of(
        materialize(skew_aware_join(events_df, hot_keys_df, keys, "left_semi")),
        skew_aware_join(intervals_df, hot_keys_df, keys, "left_semi"),
        keys,
        at=event_time,
        fact_at=F.col("start_date"),
        tiebreak=F.lit(0),
        name=output_column,
    )
    range_joined_df = join_intervals(
        *(
            skew_aware_join(df, hot_keys_df, keys, "left_anti")
            for df in (events_df, intervals_df)
        )
    )
    return range_joined_df.unionByName(
        as_of_joined_df.withColumn(
            output_column, F.when(in_interval, F.col(output_column))
        )
    )
