"""Streaming deduplication whose cost scales with the batch size rather than the table size.

Spark's state store retains the keys from recent weeks. Keys expire by processing time, so neither
late data nor clock skew can drop a row. Commit metadata tracks when the stream first saw each event date.
While that is within the retention period, all of the date's keys are in state, so a first arrival must be new.
Only rows for other dates are looked up in the table, restricted to their event times.
"""

import time as clock
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.times import SECONDS_PER_DAY, format_date
from fleetloom.session import Limit
from fleetloom.storage.increments import (
    MEMORY,
    append_idempotently,
    is_replayed_batch,
    filter_new_rows,
)
from fleetloom.storage.scratch import materialize
from fleetloom.storage.tables import Table

STATE_RETENTION_DAYS = Limit("spark.fleetloom.rememberedDays", 30)

FIRST_ARRIVAL_COLUMN = "is_first_arrival"


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows whose key was already seen within the state retention period."""
    timestamped_df = df.withColumn("_arrival", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark(
        "_arrival", f"{STATE_RETENTION_DAYS.of(df.sparkSession)} days"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(key_cols)).drop("_arrival")


def _get_state_expiry_by_day(table: Table, query_id: str) -> dict[str, int]:
    """Map each stored event date to the Unix time until which the query's state holds all of its keys."""
    state_metadata = table.note(MEMORY) or {}
    if state_metadata.get("stream") == query_id:
        return state_metadata["days"]
    days = (
        table.read().select("event_date").distinct().collect() if table.exists() else []
    )
    return {day: 0 for (day,) in days}


def append_new_rows(
    table: Table,
    batch_id: str,
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Append and return the batch's rows that are not already in the table. Idempotent on replay.

    Rows must have date columns and be unique by key. They count as first arrivals unless FIRST_ARRIVAL_COLUMN is false.
    If some rows arrive now but are only written later, `arrivals` must provide the event times of all arriving rows.
    """
    # Spark only commits a batch's state when its rows are computed, so materialize even on replay.
    batch_df = materialize(
        df
        if FIRST_ARRIVAL_COLUMN in df.columns
        else df.withColumn(FIRST_ARRIVAL_COLUMN, F.lit(True))
    )
    if is_replayed_batch(table, batch_id):
        return table.added_in(table.note("batch")["version"])
    query_id = batch_id.partition("/")[0]
    now = clock.time()
    days = [
        day
        for (day,) in (batch_df if arrivals is None else arrivals)
        .select(format_date(time_col))
        .distinct()
        .collect()
    ]
    new_day_expiry = int(now) + STATE_RETENTION_DAYS.of(table.spark) * SECONDS_PER_DAY
    expiry_by_day = dict.fromkeys(days, new_day_expiry) | _get_state_expiry_by_day(
        table, query_id
    )
    is_known_new = F.col(FIRST_ARRIVAL_COLUMN) & ~F.col("event_date").isin(
        [day for day in days if expiry_by_day[day] <= now]
    )
    new_df, possible_duplicates_df = batch_df.filter(is_known_new), batch_df.filter(
        ~is_known_new
    )
    if not possible_duplicates_df.isEmpty():
        new_df = new_df.unionByName(
            filter_new_rows(possible_duplicates_df, table, key_cols, time_col)
        )
    return append_idempotently(
        table,
        batch_id,
        lambda: new_df.drop(FIRST_ARRIVAL_COLUMN),
        **{MEMORY: {"stream": query_id, "days": expiry_by_day}},
    )
