"""Streaming alerts for vehicles that refuel again too soon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetloom.analytics.refuelling import get_timestamped_fills
from fleetloom.functions.times import time_bucket, seconds_between
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.ordered import previous_row, scan
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.sources.topic import file_stream
from fleetloom.storage.increments import (
    append_idempotently,
    open_dated_table,
    read_matching_time_ranges,
    filter_new_rows,
    with_date_columns,
)
from fleetloom.storage.tables import COMMITS_FOLDER, Table
from fleetloom.streaming.live_table import LiveTable, keep_latest_version
from fleetloom.streaming.runner import StreamRun

_FILL_COLUMNS = ["vin", "transaction_id", "fill_time"]


class RefuelGapAlerts(LiveTable):
    """Emits one alert per fill that follows the vehicle's previous fill too closely, even across source files.

    A late receipt can only shorten the gap to the previous fill, so alerts are inserted or updated, never retracted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, f"{folder}/alerts", keep_latest_version(_FILL_COLUMNS))
        self.fills = open_dated_table(spark, f"{folder}/fills", time="fill_time")
        self.min_gap = policy.min_refuel_gap_seconds

    def start(self, raw: DataFrame, stream: StreamRun) -> StreamingQuery:
        return stream.for_each_batch(raw, self._store)

    def follow(
        self, landing_table: Table, stream: StreamRun, max_commits: int | None = None
    ) -> StreamingQuery:
        """Stream a landing table's commit log, so that uncommitted or overwritten receipts trigger no alerts."""
        commits_df = file_stream(
            landing_table.spark,
            f"{landing_table.path}/{COMMITS_FOLDER}/*.json",
            "value string",
            "text",
            max_commits,
        )
        versions_df = commits_df.selectExpr(
            "bigint(substring_index(_metadata.file_name, '.', 1))"
        )

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            self._store(
                landing_table.left_of([version for (version,) in batch_df.collect()]),
                batch_id,
            )

        return stream.for_each_batch(versions_df, write_batch)

    def _store(self, raw: DataFrame, batch_id: str) -> None:
        is_first_batch = not self.fills.exists()
        fills_df = (
            get_timestamped_fills(raw)
            .filter("transaction_id IS NOT NULL")
            .select(*_FILL_COLUMNS)
        )
        distinct_df = with_date_columns(fills_df.distinct(), "fill_time")
        appended_df = append_idempotently(
            self.fills,
            batch_id,
            lambda: filter_new_rows(
                distinct_df, self.fills, _FILL_COLUMNS, "fill_time"
            ),
        )
        new_df = appended_df.select(*_FILL_COLUMNS, F.lit(True).alias("is_new"))
        append_idempotently(
            self.table,
            batch_id,
            lambda: self._alerts(new_df if is_first_batch else self._around(new_df)),
        )

    def _around(self, new_df: DataFrame) -> DataFrame:
        """Return stored fills close in time to a new fill of the same vehicle, with the new ones flagged `is_new`."""
        offsets_df = new_df.withColumn(
            "step", F.explode(F.lit([-self.min_gap, 0, self.min_gap]))
        )
        shifted_df = offsets_df.select(
            "vin", F.timestamp_add("SECOND", "step", "fill_time").alias("fill_time")
        )
        bucket = time_bucket("fill_time", self.min_gap)
        stored_df = read_matching_time_ranges(
            self.fills, new_df, "fill_time", self.min_gap
        ).withColumn("period", bucket)
        candidates_df = lookup_join(
            stored_df,
            shifted_df.select("vin", bucket.alias("period")),
            ["vin", "period"],
            "left_semi",
        )
        return lookup_join(candidates_df.select(*_FILL_COLUMNS), new_df, _FILL_COLUMNS)

    def _alerts(self, fills_df: DataFrame) -> DataFrame:
        order_cols = ["fill_time", "transaction_id"]
        with_previous_df = scan(
            fills_df,
            ["vin"],
            order_cols,
            {"before": previous_row(*order_cols, "is_new")},
        )
        short_gaps_df = with_previous_df.filter(
            seconds_between("before.fill_time", "fill_time") < self.min_gap
        )
        return short_gaps_df.filter("is_new OR before.is_new").selectExpr(
            *_FILL_COLUMNS,
            "before.transaction_id AS previous_transaction_id",
            "before.fill_time AS previous_time",
        )
