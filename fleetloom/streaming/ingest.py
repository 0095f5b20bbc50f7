"""Streaming ingestion from the topic to the landing folder and then to the clean telemetry table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetloom.cleaning.telemetry import (
    READING_COLUMNS,
    READING_KEY,
    TIME_COLUMN,
    validate_format,
    clean_telemetry,
    validate_telemetry,
    telemetry_quarantine,
    usable_readings,
)
from fleetloom.cleaning.verdicts import filter_accepted
from fleetloom.functions.text import normalize_id
from fleetloom.operators.keyed import union_all
from fleetloom.operators.skew import MAX_BROADCAST_ROWS, skew_aware_join
from fleetloom.plans.lake import Lake
from fleetloom.plans.readings import READMITTED_FOR, readmit_readings
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.session import Limit
from fleetloom.sources.topic import decode_messages, landed_reading_stream
from fleetloom.storage.increments import (
    append_idempotently,
    is_replayed_batch,
    with_date_columns,
)
from fleetloom.storage.scratch import materialize
from fleetloom.storage.tables import Table
from fleetloom.streaming.repeats import (
    FIRST_ARRIVAL_COLUMN,
    append_new_rows,
    deduplicate_stream,
)
from fleetloom.streaming.runner import StreamRun, await_all

# Caps the batch size when catching up on a backlog of landed files after an outage.
LANDED_FILES_PER_BATCH = Limit("spark.fleetloom.landedFilesPerBatch", 1000)

_ARRIVAL_KEY = [*READING_KEY, "driver"]


def land_messages(
    messages: DataFrame, folder: str, stream: StreamRun
) -> StreamingQuery:
    """Append every message, decoded but not validated, to a folder of gzipped JSON lines exactly once."""
    decoded_df = decode_messages(messages).select(
        "log_partition", "log_offset", *READING_COLUMNS
    )
    return stream.start(
        decoded_df.writeStream.format("json").options(path=folder, compression="gzip")
    )


def _validate_batch(
    batch_df: DataFrame, history_df: DataFrame, policy: Policy
) -> DataFrame:
    """Validate a batch, first filtering a large history to the batch's VINs so it is scanned but not shuffled."""
    if history_df.count() > MAX_BROADCAST_ROWS.of(batch_df.sparkSession):
        batch_df = materialize(batch_df)
        vins_df = materialize(
            batch_df.select(normalize_id("vin").alias("vin")).distinct()
        )
        history_df = materialize(
            skew_aware_join(history_df, vins_df, ["vin"], "left_semi")
        )
    return materialize(validate_telemetry(batch_df, history_df, policy))


def _get_first_arrivals_by_driver(landed_df: DataFrame, policy: Policy) -> DataFrame:
    """Return each well-formed reading's first arrival per driver, plus a null-driver row for its first overall."""
    well_formed_df = filter_accepted(validate_format(landed_df, policy))
    driver = F.explode(F.array(F.upper("driver_id"), F.lit(None))).alias("driver")
    arrivals_df = deduplicate_stream(
        well_formed_df.select("vin", F.col("reading_time").alias(TIME_COLUMN), driver),
        _ARRIVAL_KEY,
    )
    return arrivals_df.select(F.struct(*_ARRIVAL_KEY).alias("sighting"))


def _filter_new_arrivals(readings_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Drop readings already seen with each of their drivers, as those are stored or awaiting readmission."""
    arrival_keys_df = arrivals_df.groupBy(*READING_KEY).agg(
        F.bool_or(F.isnull("driver")).alias(FIRST_ARRIVAL_COLUMN)
    )
    return readings_df.join(arrival_keys_df, READING_KEY).select(
        *readings_df.columns, FIRST_ARRIVAL_COLUMN
    )


def clean_readings(
    landed_df: DataFrame,
    lake: Lake,
    stream: StreamRun,
    policy: Policy = DEFAULT_POLICY,
    run_date: date | None = None,
) -> StreamingQuery:
    """Append new valid readings to the clean table and invalid rows to the quarantine table.

    Each batch is validated against the current history version. When the history changes, quarantined
    readings that were awaiting an assignment are readmitted. Rejected rows are stamped with the
    processing date unless `run_date` is given.
    """
    table = lake.telemetry
    quarantine = lake.quarantine["telemetry"]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        combined_df = materialize(batch_df)
        raw_df = combined_df.filter("sighting IS NULL")
        arrivals_df = combined_df.filter("sighting IS NOT NULL").select("sighting.*")
        # Pin the history version on replay so that the same rows are accepted and rejected as in the first attempt.
        history_version = (
            quarantine.note("history")
            if is_replayed_batch(quarantine, batch_id)
            else lake.history.version()
        )
        validated_df = _validate_batch(
            raw_df, lake.history.read(history_version), policy
        )
        rejected_df = telemetry_quarantine(validated_df).withColumn(
            "run_date", F.lit(run_date or datetime.now(UTC).date())
        )
        readmitted_version = quarantine.note(READMITTED_FOR, history_version)
        append_idempotently(
            quarantine,
            batch_id,
            lambda: rejected_df,
            history=history_version,
            **{READMITTED_FOR: readmitted_version}
        )
        readings_df = _filter_new_arrivals(
            clean_telemetry(validated_df, policy), arrivals_df
        )
        append_new_rows(
            table, batch_id, readings_df, READING_KEY, TIME_COLUMN, arrivals=arrivals_df
        )
        if readmitted_version != lake.history.version():
            readmit_readings(lake, policy)

    return stream.for_each_batch(
        union_all(
            [
                landed_df.select(*READING_COLUMNS),
                _get_first_arrivals_by_driver(landed_df, policy),
            ]
        ),
        write_batch,
    )


def run_telemetry(
    messages: DataFrame,
    lake: Lake,
    stream: StreamRun,
    policy: Policy = DEFAULT_POLICY,
    run_date: date | None = None,
) -> None:
    """Run the landing and cleaning queries until they finish or either one fails."""
    landing_query = land_messages(
        messages, lake.telemetry_landing, stream.stage("landing")
    )
    try:
        if stream.interval is None:
            landing_query.awaitTermination()
        landed_df = landed_reading_stream(
            lake.spark, lake.telemetry_landing, LANDED_FILES_PER_BATCH.of(lake.spark)
        )
        cleaning_query = clean_readings(
            landed_df, lake, stream.stage("cleaning"), policy, run_date
        )
        await_all(
            [landing_query, cleaning_query] if stream.interval else [cleaning_query]
        )
    finally:
        landing_query.stop()


def deduplicate_readings(
    raw: DataFrame, table: Table, stream: StreamRun
) -> StreamingQuery:
    """Write usable readings deduplicated by VIN and timestamp, no matter how late the duplicates arrive."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        append_new_rows(
            table,
            batch_id,
            with_date_columns(batch_df, TIME_COLUMN),
            READING_KEY,
            TIME_COLUMN,
        )

    return stream.for_each_batch(
        deduplicate_stream(usable_readings(raw), READING_KEY), write_batch
    )
