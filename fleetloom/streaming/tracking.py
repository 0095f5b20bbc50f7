"""Streaming vehicle and driver metrics: windowed speeds, latest positions and driving sessions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetloom.cleaning.telemetry import (
    TIME_COLUMN,
    is_speeding,
    usable_readings,
    filter_valid_driver_ids,
    filter_by_min_speed,
)
from fleetloom.functions.geo import has_valid_position
from fleetloom.operators.tracks import merge_sessions
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.streaming.live_table import LiveTable, keep_latest_version
from fleetloom.streaming.runner import StreamRun

_WINDOW = ["vin", "window_start", "window_end"]


def _filter_day_range(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter on the `day` partition column, then drop it. Only partitions in the range are read and merged."""
    return df.filter(
        F.col("day").between(start_date or F.col("day"), end_date or F.col("day"))
    ).drop("day")


class SpeedWindows(LiveTable):
    """Speed metrics per vehicle over sliding time windows. Readings are not deduplicated."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
        length: str = "10 minutes",
        step: str = "5 minutes",
    ):
        super().__init__(spark, folder, self._add_up, ["day"])
        self.policy = policy
        self.length = length
        self.step = step

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("readings", "speeding_readings", "speed_sum")
        )
        return partials.groupBy("day", *_WINDOW).agg(
            *sums, F.max("top_speed").alias("top_speed")
        )

    def start(self, raw: DataFrame, stream: StreamRun) -> StreamingQuery:
        readings = filter_by_min_speed(usable_readings(raw), 0, self.policy)
        windowed = readings.withColumns(
            {
                "window": F.window(TIME_COLUMN, self.length, self.step),
                "speeding": is_speeding(self.policy),
            }
        )
        partials = windowed.selectExpr(
            "vin",
            "date(window.start) AS day",
            "window.start AS window_start",
            "window.end AS window_end",
            "1 AS readings",
            "int(speeding) AS speeding_readings",
            "speed AS speed_sum",
            "speed AS top_speed",
        )
        return self.add_partial_results(partials, stream)

    def current(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return the windows that start within the inclusive date range (all dates by default)."""
        windows = _filter_day_range(super().current(), start_date, end_date).withColumn(
            "mean_speed", F.expr("speed_sum / readings")
        )
        return windows.select(
            *_WINDOW, "readings", "speeding_readings", "mean_speed", "top_speed"
        )


class LastPositions(LiveTable):
    """Latest known position per vehicle. A late-arriving older row never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, keep_latest_version(["vin"]))

    def start(
        self, raw: DataFrame, stream: StreamRun, before: datetime | None = None
    ) -> StreamingQuery:
        """Upsert the latest positions, dropping rows at or after `before` (default: batch time) as clock errors."""
        cutoff = F.current_timestamp() if before is None else F.lit(before)
        valid_readings = usable_readings(raw).filter(
            has_valid_position() & (F.col(TIME_COLUMN) < cutoff)
        )
        position = F.struct(
            F.col(TIME_COLUMN).alias("last_seen"), "lat", "long", "speed", "driver_id"
        )
        latest_positions = valid_readings.groupBy("vin").agg(
            F.max(position).alias("newest")
        )
        return self.upsert_updates(latest_positions.select("vin", "newest.*"), stream)


class DrivingSessions(LiveTable):
    """Driving sessions per driver. A late-arriving reading that closes the gap between two sessions merges them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
        max_gap_seconds: int = 1800,
    ):
        super().__init__(
            spark,
            folder,
            lambda partial_sessions: self._merged(partial_sessions, "day"),
            ["day"],
        )
        self.policy = policy
        self.max_gap_seconds = max_gap_seconds

    def _merged(self, partial_sessions: DataFrame, *extra_keys: str) -> DataFrame:
        keys = ["driver_id", *extra_keys]
        aggregations = {"readings": F.sum, "top_speed": F.max}
        return merge_sessions(
            partial_sessions,
            keys,
            "session_start",
            "session_end",
            self.max_gap_seconds,
            aggregations,
        )

    def current(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return the sessions built from readings within the inclusive date range (all dates by default)."""
        return self._merged(_filter_day_range(super().current(), start_date, end_date))

    def start(self, raw: DataFrame, stream: StreamRun) -> StreamingQuery:
        moving_readings = filter_by_min_speed(
            filter_valid_driver_ids(usable_readings(raw)), 1, self.policy
        )
        partial_sessions = moving_readings.selectExpr(
            "driver_id",
            f"{TIME_COLUMN} AS session_start",
            f"{TIME_COLUMN} AS session_end",
            "1 AS readings",
            "speed AS top_speed",
        )
        return self.add_partial_results(
            partial_sessions.withColumn("day", F.to_date("session_start")), stream
        )
