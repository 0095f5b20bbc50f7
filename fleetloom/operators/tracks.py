"""Time series operators that depend only on nearby rows: sessionization, runs and nearest-in-time lookups.

Each operator partitions by key and time block rather than by key alone, so a high-volume tracker is
spread across many tasks. Rows near a block boundary are replicated to the adjacent block, and data is
pre-aggregated to a few rows per block before any per-key merge. Blocks that are still too large are
split into slices; as in `scan`, `skew` is measured unless it is provided.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.rules import is_false_or_null
from fleetloom.functions.times import time_bucket, seconds_between
from fleetloom.operators.keyed import last_per_key
from fleetloom.operators.ordered import (
    next_row,
    last_non_null,
    previous_row,
    scan,
    next_non_null,
)
from fleetloom.operators.skew import EVEN, SkewProfile, measure_skew, skew_aware_join
from fleetloom.storage.scratch import materialize

# Maps each column to an aggregate function that can be reapplied to partial results: sum, min or max.
Measures = Mapping[str, Callable[[str], Column]]

_GAPS_PER_BLOCK = 8


def _merged(measures: Measures) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in measures.items()]


def _explode_to_time_blocks(
    df: DataFrame, time_col: str, margin_seconds: int
) -> DataFrame:
    """Replicate each row to every `_block` within `margin_seconds`; `_at_home` flags the row's own block."""
    width = _GAPS_PER_BLOCK * margin_seconds
    block_ids = F.sequence(
        time_bucket(time_col, width, -margin_seconds),
        time_bucket(time_col, width, margin_seconds),
    )
    return df.withColumn("_block", F.explode(block_ids)).withColumn(
        "_at_home", F.col("_block") == time_bucket(time_col, width)
    )


def filter_near_anchors(
    df: DataFrame, anchors: DataFrame, key: str, time_col: str, margin_seconds: int
) -> DataFrame:
    """Prefilter to rows within `margin_seconds` of an anchor with the same key, allowing false positives.

    Rows with the same key and timestamp are kept or dropped together. When anchors are sparse, this
    removes most rows before the sort that the other operators require.
    """

    def hash_bucket(offset_seconds: int) -> Column:
        return F.xxhash64(
            key, time_bucket(time_col, 2 * margin_seconds, offset_seconds)
        )

    nearby_bucket = F.explode(
        F.array(hash_bucket(-margin_seconds), hash_bucket(margin_seconds))
    )
    buckets = materialize(anchors.select(nearby_bucket.alias("_stretch")).distinct())
    return skew_aware_join(
        df.withColumn("_stretch", hash_bucket(0)), buckets, ["_stretch"], "left_semi"
    ).drop("_stretch")


def with_neighbours(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    max_gap_seconds: int,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Deduplicate by key and timestamp, and add the key's `previous` and `next` rows as structs.

    Among duplicates, the greatest row ordered by `columns` is kept. Each struct holds the timestamp and
    `columns`, and is null if the neighbour is more than `max_gap_seconds` away.
    """
    block_keys = [key, "_block"]
    bucketed = _explode_to_time_blocks(
        df.select(key, time_col, *columns), time_col, max_gap_seconds
    )
    skew = skew or measure_skew(bucketed, block_keys)
    if skew == EVEN:
        # No block is hot even before deduplication, so the next two steps can share one shuffle and sort.
        bucketed = bucketed.repartition(*block_keys)
    steps = {
        "previous": previous_row(time_col, *columns),
        "next": next_row(time_col, *columns),
    }
    scanned = scan(
        last_per_key(bucketed, [*block_keys, time_col], columns),
        block_keys,
        [time_col],
        steps,
        skew,
    )
    return scanned.filter("_at_home").select(
        key,
        time_col,
        *columns,
        F.when(
            seconds_between(f"previous.{time_col}", time_col) <= max_gap_seconds,
            F.col("previous"),
        ).alias("previous"),
        F.when(
            seconds_between(time_col, f"next.{time_col}") <= max_gap_seconds,
            F.col("next"),
        ).alias("next"),
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Measures,
    skew: SkewProfile | None = None,
    block_seconds: int = 3600,
) -> DataFrame:
    """Aggregate each run into one row with `run_start`, `run_end` and the measures.

    The boolean columns `opens` and `closes` mark each run's first and last row.
    """
    bucketed = df.withColumns(
        {
            "_block": time_bucket(time_col, block_seconds),
            "_follows": is_false_or_null(F.col("opens")),
        }
    )
    run_start = last_non_null(F.when(F.col("opens"), F.col(time_col)))
    partial_runs = (
        scan(
            bucketed,
            [*keys, "_block"],
            [time_col, "_follows"],
            {"run_start": run_start},
            skew,
        )
        .groupBy(*keys, "_block", "run_start")
        .agg(
            F.max(time_col).alias("run_end"),
            F.bool_or("closes").alias("_closed"),
            *_merged(measures),
        )
    )
    # A run contained in one block gets its own window partition. Only partial runs that cross a block
    # boundary, at most two per block, share the key's null `_lane` partition, where they are merged.
    window = Window.partitionBy(*keys, "_lane").orderBy("run_end")
    return (
        partial_runs.withColumn("_lane", F.when(F.col("_closed"), F.col("run_start")))
        .withColumn("run_start", F.max("run_start").over(window))
        .groupBy(*keys, "_lane", "run_start")
        .agg(F.max("run_end").alias("run_end"), *_merged(measures))
        .drop("_lane")
    )


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
    measures: Measures,
) -> DataFrame:
    """Merge intervals that overlap or are at most `max_gap_seconds` apart. The result can be merged again.

    Intervals that start in the same `max_gap_seconds` bucket always share a session, so they are pre-aggregated
    before the shuffle. This limits each key's window partition to one row per time bucket.
    """
    aggregates = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *_merged(measures),
    ]
    buckets = intervals.groupBy(
        *keys, time_bucket(start_col, max_gap_seconds).alias("_period")
    ).agg(*aggregates)
    window = Window.partitionBy(*keys).orderBy("_period")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_pause", seconds_between(previous_max_end, start_col))
        .withColumn(
            "_session", F.count_if(F.col("_pause") > max_gap_seconds).over(window)
        )
        .groupBy(*keys, "_session")
        .agg(*aggregates)
        .drop("_session")
    )


def find_nearest_in_time(
    queries: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    max_gap_seconds: int,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return the `nearest` fact within `max_gap_seconds` as a struct, for each distinct key and time in `queries`.

    Facts must be unique per key and timestamp. Ties are broken in favour of the earlier fact.
    """
    fact = F.struct(
        time_col, *(column for column in facts.columns if column not in (key, time_col))
    ).alias("_fact")
    lookups = queries.select(key, time_col).distinct()
    combined = _explode_to_time_blocks(
        facts.select(key, time_col, fact), time_col, max_gap_seconds
    ).unionByName(
        lookups.withColumn(
            "_block", time_bucket(time_col, _GAPS_PER_BLOCK * max_gap_seconds)
        ),
        allowMissingColumns=True,
    )
    # A fact with the same timestamp as a query sorts first, so it counts as the earlier match.
    flagged = combined.withColumn("_is_moment", F.isnull("_fact"))
    steps = {"_earlier": last_non_null("_fact"), "_later": next_non_null("_fact")}
    scanned = scan(flagged, [key, "_block"], [time_col, "_is_moment"], steps, skew)
    gap_before = seconds_between(f"_earlier.{time_col}", time_col)
    gap_after = seconds_between(time_col, f"_later.{time_col}")
    nearest_fact = F.when(
        gap_before <= F.least(gap_after, F.lit(max_gap_seconds)), F.col("_earlier")
    ).when(gap_after <= max_gap_seconds, F.col("_later"))
    return scanned.filter("_is_moment").select(
        key, time_col, nearest_fact.alias("nearest")
    )
