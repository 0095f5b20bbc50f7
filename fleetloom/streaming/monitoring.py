"""Lateness and data quality monitoring for the telemetry topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetloom.cleaning.telemetry import READING_COLUMNS, TIME_COLUMN, validate_format
from fleetloom.cleaning.verdicts import filter_accepted, filter_rejected
from fleetloom.functions.parsing import reading_time
from fleetloom.functions.rules import REASON_COLUMN
from fleetloom.functions.times import SECONDS_PER_DAY, seconds_between
from fleetloom.operators.keyed import with_computed_once
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.sources.topic import decode_messages
from fleetloom.storage.increments import append_idempotently
from fleetloom.storage.scratch import materialize
from fleetloom.storage.tables import Table
from fleetloom.streaming.live_table import LiveTable, keep_latest_version
from fleetloom.streaming.runner import StreamRun

_ON_TIME_SECONDS = 600

_LATENESS_BUCKETS = {
    "unreadable": "delay IS NULL",
    "ahead": "delay < 0",
    "on_time": f"delay BETWEEN 0 AND {_ON_TIME_SECONDS}",
    "late": f"delay > {_ON_TIME_SECONDS} AND delay <= {SECONDS_PER_DAY}",
    "very_late": f"delay > {SECONDS_PER_DAY}",
}


class LatenessMonitor(LiveTable):
    """Counts messages per partition and day, bucketed by the delay between event time and broker time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, keep_latest_version(["log_partition", "broker_date"])
        )

    def start(self, messages: DataFrame, stream: StreamRun) -> StreamingQuery:
        delay = seconds_between(reading_time(TIME_COLUMN), "broker_time")
        delays_df = with_computed_once(decode_messages(messages), "delay", delay)
        daily_counts_df = delays_df.groupBy(
            "log_partition", F.to_date("broker_time").alias("broker_date")
        ).agg(
            F.count("*").alias("messages"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _LATENESS_BUCKETS.items()
            ),
            F.max("log_offset").alias("last_offset"),
        )
        return self.upsert_updates(daily_counts_df, stream)


def _sum_outcome_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("broker_hour", "outcome").agg(
        F.sum("messages").alias("messages")
    )


class QualityFanout(LiveTable):
    """Writes well-formed rows, rejected payloads and hourly counts in a single pass over the topic.

    One query feeds all three sinks, so a failure in any of them stops it, and a replay completes the missing writes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, f"{folder}/hourly_counts", _sum_outcome_counts)
        self.well_formed = Table(spark, f"{folder}/well_formed")
        self.rejects = Table(spark, f"{folder}/rejects")
        self.policy = policy

    def start(self, messages: DataFrame, stream: StreamRun) -> StreamingQuery:
        validated_df = validate_format(decode_messages(messages), self.policy)
        payload_if_rejected = F.when(F.isnotnull(REASON_COLUMN), F.col("payload"))
        output_df = validated_df.withColumns(
            {TIME_COLUMN: F.col("reading_time"), "payload": payload_if_rejected}
        )
        return stream.for_each_batch(output_df, self._store)

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        validated_df = materialize(batch_df)
        metadata_cols = ["log_partition", "log_offset", "broker_time"]
        append_idempotently(
            self.well_formed,
            batch_id,
            lambda: filter_accepted(validated_df).select(
                *metadata_cols, *READING_COLUMNS
            ),
        )
        append_idempotently(
            self.rejects,
            batch_id,
            lambda: filter_rejected(validated_df).select(
                *metadata_cols, "payload", REASON_COLUMN
            ),
        )
        outcomes_df = validated_df.selectExpr(
            "date_trunc('HOUR', broker_time) AS broker_hour",
            f"coalesce({REASON_COLUMN}, 'OK') AS outcome",
            "1 AS messages",
        )
        append_idempotently(
            self.table, batch_id, lambda: _sum_outcome_counts(outcomes_df)
        )
