"""Helpers for appending to tables incrementally without creating duplicates."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.times import (
    MICROS_PER_SECOND,
    format_date,
    format_month,
    time_bucket,
)
from fleetloom.operators.keyed import lookup_join
from fleetloom.session import Limit
from fleetloom.storage.scratch import materialize
from fleetloom.storage.tables import Table

BATCHES_PER_COMPACTION = Limit("spark.fleetloom.batchesPerCompaction", 64)

# Table metadata key recording when each day's keys expire from the stream's state. Cleared on table rebuild.
MEMORY = "memory"

_MAX_TIME_RANGES = 24


def with_date_columns(df: DataFrame, time: str) -> DataFrame:
    """Add the `event_date` and `month` columns used to look up stored rows."""
    return df.withColumns(
        {"event_date": format_date(time), "month": format_month(time)}
    )


def open_dated_table(
    spark: SparkSession, path: str, *partition_by: str, time: str = "event_timestamp"
) -> Table:
    """Open a table for `with_date_columns` output, partitioned by month and sorted by time for data skipping."""
    return Table(
        spark, path, ["month", *partition_by], replace_by="month", sort_by=[time]
    )


def read_matching_time_ranges(
    table: Table, df: DataFrame, time: str, margin_seconds: int = 0
) -> DataFrame:
    """Read a superset of the table rows within `margin_seconds` of the times in `df`, using predicate pushdown.

    Collects one time range per non-empty hour. If there are too many, those with the smallest gaps are merged.
    """
    micros = F.unix_micros(time)
    margin = margin_seconds * MICROS_PER_SECOND
    hourly_bounds = (
        df.groupBy(time_bucket(time, 3600))
        .agg(F.min(micros) - margin, F.max(micros) + margin)
        .collect()
    )
    ranges = sorted(row[1:] for row in hourly_bounds)
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: _MAX_TIME_RANGES - 1]
    predicate = F.lit(False)
    for start_idx, stop_idx in pairwise(sorted({0, *split_indices, len(ranges)})):
        start, end = (
            F.timestamp_micros(F.lit(bound))
            for bound in (ranges[start_idx][0], ranges[stop_idx - 1][1])
        )
        predicate |= F.col("month").between(
            format_month(start), format_month(end)
        ) & F.col(time).between(start, end)
    return table.read().filter(predicate)


def filter_new_rows(
    df: DataFrame, table: Table, key: Sequence[str], time: str
) -> DataFrame:
    """Return the rows whose key is not yet in the table. `df` must be unique by `key`, which must include `time`.

    The table is first semi-joined to the incoming keys, so for a small batch Spark scans it without shuffling it.
    """
    if not table.exists():
        return df
    incoming_df = materialize(df)
    existing_keys_df = lookup_join(
        read_matching_time_ranges(table, incoming_df, time).select(*key),
        incoming_df.select(*key),
        key,
        "left_semi",
    )
    return lookup_join(incoming_df, existing_keys_df, key, "left_anti")


def is_replayed_batch(table: Table, batch: str) -> bool:
    """Return whether the batch is a replay of the last one committed to the table."""
    return table.note("batch", {}).get("name") == batch


def append_idempotently(
    table: Table, batch: str, build_df: Callable[[], DataFrame], **metadata: object
) -> DataFrame:
    """Append a micro-batch unless it is a replay, and return the rows that the batch added.

    Small folders from earlier batches are compacted as needed before appending.
    """
    if not is_replayed_batch(table, batch):
        table.compact(max(2, BATCHES_PER_COMPACTION.of(table.spark)))
        table.append(
            build_df(),
            {"batch": {"name": batch, "version": table.version() + 1}, **metadata},
        )
    return table.added_in(table.note("batch")["version"])
