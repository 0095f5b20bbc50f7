"""Streaming queries that each process an entire raw table and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.cleaning.telemetry import READING_KEY
from fleetloom.plans.lake import Lake
from fleetloom.queries.lineage import Fleet
from fleetloom.sources.topic import landed_readings
from fleetloom.storage.increments import open_dated_table
from fleetloom.storage.scratch import new_scratch_path
from fleetloom.streaming import ingest, monitoring, refuelling, safety, tracking
from fleetloom.streaming.live_table import LiveTable
from fleetloom.streaming.runner import StreamRun

_VALUE_COLUMNS = ["driver_id", "speed", "lat", "long"]


def _create_one_time_run(spark: SparkSession) -> StreamRun:
    return StreamRun(checkpoint=new_scratch_path(spark))


def _run_to_completion(
    job: LiveTable | safety.ZoneAlertJob, stream_df: DataFrame, **inputs
) -> DataFrame:
    job.start(
        stream_df, stream=_create_one_time_run(stream_df.sparkSession), **inputs
    ).awaitTermination()
    return job.current()


def _run_zone_job(job_class: type[safety.ZoneAlertJob], fleet: Fleet) -> DataFrame:
    job = job_class(fleet.spark, new_scratch_path(fleet.spark), fleet.policy)
    return _run_to_completion(job, fleet.tables.stream("telemetry"), zones=fleet.zones)


def telemetry_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all topic messages, land them as JSON Lines and return the landed readings."""
    messages = Fleet(spark, folder).tables.stream("telemetry_messages")
    landing_path = new_scratch_path(spark)
    ingest.land_messages(
        messages, landing_path, _create_one_time_run(spark)
    ).awaitTermination()
    return landed_readings(spark, landing_path)


def telemetry_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Land and clean the topic messages, then return the clean readings."""
    fleet = Fleet(spark, folder)
    lake = Lake(spark, new_scratch_path(spark))
    lake.history.replace(fleet.clean("vehicle_assignment"))
    messages = fleet.tables.stream("telemetry_messages")
    ingest.run_telemetry(
        messages, lake, _create_one_time_run(spark), fleet.policy, fleet.as_of.date()
    )
    return lake.telemetry.read().select(
        *READING_KEY, *_VALUE_COLUMNS, "speed_flag", "event_date", "month"
    )


def stream_reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid readings, deduplicated."""
    readings = Fleet(spark, folder).tables.stream("telemetry")
    table = open_dated_table(spark, new_scratch_path(spark))
    ingest.deduplicate_readings(
        readings, table, _create_one_time_run(spark)
    ).awaitTermination()
    return table.read().select(*READING_KEY, *_VALUE_COLUMNS)


def stream_violation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per speeding reading and one per matching reading and restricted zone."""
    return _run_zone_job(safety.ViolationAlerts, Fleet(spark, folder))


def stream_monthly_strikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count strikes per driver and month."""
    return _run_zone_job(safety.MonthlyStrikes, Fleet(spark, folder))


def stream_suspension_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time at which each suspended driver reached the strike limit."""
    return _run_zone_job(safety.SuspensionAlerts, Fleet(spark, folder))


def stream_speed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return speed statistics per vehicle over ten-minute windows that slide every five minutes."""
    fleet = Fleet(spark, folder)
    job = tracking.SpeedWindows(spark, new_scratch_path(spark), fleet.policy)
    return _run_to_completion(job, fleet.tables.stream("telemetry"))


def stream_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's last known position before the run time."""
    fleet = Fleet(spark, folder)
    job = tracking.LastPositions(spark, new_scratch_path(spark))
    return _run_to_completion(job, fleet.tables.stream("telemetry"), before=fleet.as_of)


def stream_driving_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driving sessions for each driver."""
    fleet = Fleet(spark, folder)
    job = tracking.DrivingSessions(spark, new_scratch_path(spark), fleet.policy)
    return _run_to_completion(job, fleet.tables.stream("telemetry"))


def stream_refuel_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return fills that occur within an hour of the vehicle's previous fill."""
    fleet = Fleet(spark, folder)
    job = refuelling.RefuelGapAlerts(spark, new_scratch_path(spark), fleet.policy)
    return _run_to_completion(job, fleet.tables.stream("fuel_transactions"))


def stream_lateness_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the arrival delay of readings per topic partition and day."""
    job = monitoring.LatenessMonitor(spark, new_scratch_path(spark))
    return _run_to_completion(
        job, Fleet(spark, folder).tables.stream("telemetry_messages")
    )


def stream_quality_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per hour and outcome. The same stream also writes the valid and rejected rows."""
    fleet = Fleet(spark, folder)
    job = monitoring.QualityFanout(spark, new_scratch_path(spark), fleet.policy)
    return _run_to_completion(job, fleet.tables.stream("telemetry_messages"))
