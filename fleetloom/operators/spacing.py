"""Throttle events by enforcing a minimum time gap since the last accepted event.

The rule is sequential, but an event after a long enough gap is accepted regardless of earlier events.
Within a burst, each event points to the first event at least the minimum gap later, and the accepted
events are those reachable from the start of the burst. Pointer doubling keeps the number of iterations
logarithmic, even when all of a key's events form a single burst.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.rules import is_false_or_null
from fleetloom.functions.times import MICROS_PER_SECOND, time_bucket, seconds_between
from fleetloom.operators.ordered import as_of, next_row, previous_row, scan
from fleetloom.operators.skew import SkewProfile
from fleetloom.storage.scratch import materialize


def _meets_min_gap(earlier_col: str, later_col: str, min_gap_seconds: int) -> Column:
    return is_false_or_null(seconds_between(earlier_col, later_col) < min_gap_seconds)


def _build_pointers(
    bursts: DataFrame, key: str, time_col: str, min_gap_seconds: int
) -> DataFrame:
    """Set each event's `target` to the next eligible event in its burst. Only burst starts are initially `accepted`."""
    # Implement a forward as-of join by reversing the time and line order.
    negated_time = -F.unix_micros(time_col)
    cutoff = negated_time - min_gap_seconds * MICROS_PER_SECOND
    with_next = as_of(
        bursts, bursts, [key], cutoff, negated_time, -F.col("line_id"), "_next"
    )
    return with_next.selectExpr(
        "line_id",
        "_opens AS accepted",
        "if(_next._opens, NULL, _next.line_id) AS target",
    )


def _get_accepted_line_ids(pointers: DataFrame) -> DataFrame:
    pointers = materialize(pointers)
    while not pointers.filter("accepted AND target IS NOT NULL").isEmpty():
        with_target = pointers.filter("target IS NOT NULL")
        next_hops = with_target.selectExpr("line_id AS target", "target AS further")
        doubled = with_target.join(next_hops, "target").selectExpr(
            "line_id", "further AS target"
        )
        # Events that are neither accepted nor pointed to are unreachable. Dropping them shrinks each iteration.
        candidates = pointers.filter("accepted").select("line_id", "accepted")
        candidates = candidates.unionByName(
            with_target.selectExpr("target AS line_id", "accepted")
        )
        candidates = candidates.groupBy("line_id").agg(
            F.bool_or("accepted").alias("accepted")
        )
        pointers = materialize(candidates.join(doubled, "line_id", "left"))
    return pointers.filter("accepted").select("line_id")


def with_blocker(
    events: DataFrame,
    key: str,
    time_col: str,
    min_gap_seconds: int,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add `blocked_by`: the `line_id` of the accepted event less than `min_gap_seconds` earlier, or null."""
    scanned = scan(
        events,
        [key],
        [time_col, "line_id"],
        {"_before": previous_row(time_col), "_after": next_row(time_col)},
        skew,
    )
    starts_burst = _meets_min_gap(f"_before.{time_col}", time_col, min_gap_seconds)
    is_isolated = starts_burst & _meets_min_gap(
        time_col, f"_after.{time_col}", min_gap_seconds
    )
    flagged = materialize(
        scanned.select(
            *events.columns, starts_burst.alias("_opens"), is_isolated.alias("_alone")
        )
    )
    bursts = flagged.filter("NOT _alone")
    accepted_ids = _get_accepted_line_ids(
        _build_pointers(
            bursts.select(key, time_col, "line_id", "_opens"),
            key,
            time_col,
            min_gap_seconds,
        )
    )

    # Accepted events are at least the minimum gap apart, so a bucket that wide has at most two candidate blockers.
    bucket = time_bucket(time_col, min_gap_seconds)
    blockers = bursts.join(accepted_ids, "line_id", "left_semi").select(
        F.col(key).alias("_key"),
        F.col(time_col).alias("_since"),
        F.col("line_id").alias("blocked_by"),
        F.explode(F.array(bucket, bucket + 1)).alias("_period"),
    )
    elapsed = seconds_between("_since", time_col)
    is_blocked = (
        (elapsed >= 0)
        & (elapsed < min_gap_seconds)
        & (F.col("blocked_by") != F.col("line_id"))
    )
    joined = bursts.join(
        blockers,
        F.equal_null(key, "_key") & (bucket == F.col("_period")) & is_blocked,
        "left",
    )
    return joined.unionByName(
        flagged.filter("_alone"), allowMissingColumns=True
    ).select(*events.columns, "blocked_by")
