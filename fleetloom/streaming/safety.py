"""Streaming violation alerts, strike counts and suspensions."""

from collections.abc import Iterator

import pandas
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetloom.cleaning.telemetry import (
    TIME_COLUMN,
    is_speeding,
    usable_readings,
    filter_valid_driver_ids,
)
from fleetloom.functions.times import format_month
from fleetloom.operators.geofence import BoxGrid
from fleetloom.operators.keyed import first_per_key
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.session import pickle_module_by_value
from fleetloom.storage.increments import (
    append_idempotently,
    open_dated_table,
    with_date_columns,
)
from fleetloom.storage.scratch import materialize
from fleetloom.storage.tables import Table
from fleetloom.streaming.repeats import append_new_rows, deduplicate_stream
from fleetloom.streaming.runner import StreamRun

pickle_module_by_value(__name__)

ALERT_COLUMNS = ["driver_id", "vin", TIME_COLUMN, "zone_name", "speeding"]

_DRIVER_MONTH = ["driver_id", "month"]


def _alerts(raw: DataFrame, zones: DataFrame, policy: Policy) -> DataFrame:
    """Return one alert per speeding reading or reading-zone pair, with duplicates. Each distinct alert is a strike."""
    geofenced_df = (
        BoxGrid(zones).locate(raw, "left").withColumn("speeding", is_speeding(policy))
    )
    violations_df = geofenced_df.where("speeding OR zone_name IS NOT NULL")
    return filter_valid_driver_ids(
        usable_readings(violations_df, "zone_name", "speeding")
    ).select(*ALERT_COLUMNS)


class ViolationAlerts:
    """Stores one alert per speeding reading or reading-zone pair. Each alert counts as a strike."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        self.policy = policy
        self.alerts = open_dated_table(spark, f"{folder}/alerts")

    def start(
        self, raw: DataFrame, zones: DataFrame, stream: StreamRun
    ) -> StreamingQuery:
        return stream.for_each_batch(
            deduplicate_stream(_alerts(raw, zones, self.policy), ALERT_COLUMNS),
            self.store,
        )

    def store(self, alerts_df: DataFrame, batch_id: str) -> DataFrame:
        """Append and return the batch's new alerts."""
        return append_new_rows(
            self.alerts,
            batch_id,
            with_date_columns(alerts_df, TIME_COLUMN),
            ALERT_COLUMNS,
            TIME_COLUMN,
        )

    def current(self) -> DataFrame:
        return self.alerts.read().select(*ALERT_COLUMNS)


def _aggregate_strikes(counts_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("strike_count", "speed_violations", "zone_violations")
    )
    return counts_df.groupBy(*_DRIVER_MONTH).agg(
        *sum_exprs, F.max("last_strike_at").alias("last_strike_at")
    )


class MonthlyStrikes(ViolationAlerts):
    """Counts strikes per driver and month. An alert counts towards its event-time month, however late it arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, folder, policy)
        self.table = Table(spark, f"{folder}/counts", fold=_aggregate_strikes)

    def store(self, alerts_df: DataFrame, batch_id: str) -> DataFrame:
        new_strikes_df = (
            super()
            .store(alerts_df, batch_id)
            .selectExpr(
                *_DRIVER_MONTH,
                "1 AS strike_count",
                "int(speeding) AS speed_violations",
                "int(zone_name IS NOT NULL) AS zone_violations",
                f"{TIME_COLUMN} AS last_strike_at",
            )
        )
        return append_idempotently(
            self.table, batch_id, lambda: _aggregate_strikes(new_strikes_df)
        )

    def current(self) -> DataFrame:
        return self.table.read()


def _get_earliest_suspension(suspensions_df: DataFrame) -> DataFrame:
    # Strikes are append-only, so the correct record has the earliest time, with ties broken by the highest count.
    ranked_df = suspensions_df.withColumn("_fewer", -F.col("strikes_at_suspension"))
    return first_per_key(ranked_df, ["driver_id"], ["suspended_at", "_fewer"]).drop(
        "_fewer"
    )


def _get_strikes_up_to_limit(
    strikes_pdf: pandas.DataFrame, limit: int
) -> pandas.DataFrame:
    """Return the earliest `limit` distinct strikes per driver and month, including timestamp ties."""
    distinct_pdf = strikes_pdf.drop_duplicates()
    return distinct_pdf[
        distinct_pdf.groupby(_DRIVER_MONTH)["moment"].rank(method="min") <= limit
    ]


def _update_strike_state(
    key: tuple, batches: Iterator[pandas.DataFrame], state: GroupState, limit: int
) -> Iterator[pandas.DataFrame]:
    """Keep a driver's earliest strikes of the month in state; emit when they reach the limit or change afterwards."""
    current_strikes = previous_strikes = (
        set(zip(*state.get, strict=True)) if state.exists else set()
    )
    for batch in batches:
        strikes = sorted(
            current_strikes.union(
                zip(batch["moment"].tolist(), batch["strike"].tolist(), strict=True)
            )
        )
        cutoff_time = strikes[:limit][-1][0]
        current_strikes = {strike for strike in strikes if strike[0] <= cutoff_time}
    if current_strikes != previous_strikes:
        state.update(tuple(map(list, zip(*current_strikes, strict=True))))
        if len(current_strikes) >= limit:
            yield pandas.DataFrame(
                [(*key, max(current_strikes)[0], len(current_strikes))],
                columns=[*_DRIVER_MONTH, "moment", "strikes"],
            )


class SuspensionAlerts:
    """Emits a suspension in the batch that reaches the strike limit, and again whenever late alerts revise it.

    The table is a versioned changelog of suspensions; `current` returns the latest revision for each driver.
    Only a driver's first few strikes in a month can affect a suspension, so only those are kept in state,
    and each task pre-filters its rows to them before the shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        self.policy = policy
        self.table = Table(
            spark, f"{folder}/suspensions", fold=_get_earliest_suspension
        )

    def start(
        self, raw: DataFrame, zones: DataFrame, stream: StreamRun
    ) -> StreamingQuery:
        limit = self.policy.suspension_strikes
        strikes_df = _alerts(raw, zones, self.policy).select(
            "driver_id",
            format_month(TIME_COLUMN).alias("month"),
            F.unix_micros(TIME_COLUMN).alias("moment"),
            F.xxhash64(*ALERT_COLUMNS).alias("strike"),
        )
        earliest_strikes_df = strikes_df.mapInPandas(
            lambda batches: (
                _get_strikes_up_to_limit(batch, limit) for batch in batches
            ),
            strikes_df.schema,
        )
        limit_reached_df = earliest_strikes_df.groupBy(
            *_DRIVER_MONTH
        ).applyInPandasWithState(
            lambda key, batches, state: _update_strike_state(
                key, batches, state, limit
            ),
            "driver_id string, month string, moment long, strikes long",
            "moments array<long>, strikes array<long>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        suspensions_df = limit_reached_df.selectExpr(
            "driver_id",
            "timestamp_micros(moment) AS suspended_at",
            "month AS suspended_month",
            "strikes AS strikes_at_suspension",
        )
        return stream.for_each_batch(suspensions_df, self._store)

    def current(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        suspensions_df = materialize(batch_df)
        append_idempotently(
            self.table, batch_id, lambda: self._announcements(suspensions_df)
        )

    def _announcements(self, suspensions_df: DataFrame) -> DataFrame:
        if suspensions_df.isEmpty() or not self.table.exists():
            return _get_earliest_suspension(suspensions_df)
        existing_df = self.current()
        return _get_earliest_suspension(suspensions_df.unionByName(existing_df)).join(
            existing_df, existing_df.columns, "left_anti"
        )


ZoneAlertJob = ViolationAlerts | SuspensionAlerts
