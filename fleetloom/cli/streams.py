"""CLI commands for streaming jobs."""

from fleetloom.cli.invocation import Invocation, JobRegistry
from fleetloom.storage.increments import open_dated_table
from fleetloom.streaming import ingest, monitoring, refuelling, safety, tracking

jobs = JobRegistry()

_STREAM_OPTIONS = ("checkpoint", "interval", "batch-limit")
_LAKE_STREAM_OPTIONS = ("lake", *_STREAM_OPTIONS)
_KAFKA_STREAM_OPTIONS = (
    "kafka",
    "kafka-options",
    "topic",
    "skip-expired",
    "messages",
    *_STREAM_OPTIONS,
)


@jobs.taking(*_KAFKA_STREAM_OPTIONS, "lake")
def stream_landing(ctx: Invocation) -> None:
    """Decode Kafka messages and write them to the landing directory."""
    ingest.land_messages(
        ctx.message_stream(), ctx.lake.telemetry_landing, ctx.stream
    ).awaitTermination()


@jobs.taking(*_KAFKA_STREAM_OPTIONS, "lake", "policy")
def stream_telemetry(ctx: Invocation) -> None:
    """Land Kafka messages and keep the clean telemetry and quarantine tables up to date."""
    ingest.run_telemetry(
        ctx.message_stream(), ctx.lake, ctx.stream, ctx.arguments.policy
    )


@jobs.taking(*_LAKE_STREAM_OPTIONS, "policy")
def stream_cleaning(ctx: Invocation) -> None:
    """Incrementally clean readings landed by a separate process."""
    ingest.clean_readings(
        ctx.reading_stream(), ctx.lake, ctx.stream, ctx.arguments.policy
    ).awaitTermination()


@jobs.taking(*_LAKE_STREAM_OPTIONS, "out")
def stream_distinct_readings(ctx: Invocation) -> None:
    """Deduplicate and store landed readings."""
    table = open_dated_table(ctx.spark, ctx.arguments.out)
    ingest.deduplicate_readings(
        ctx.reading_stream(), table, ctx.stream
    ).awaitTermination()


def _run_zone_stream(ctx: Invocation, job_type: type[safety.ZoneAlertJob]) -> None:
    job = job_type(ctx.spark, ctx.arguments.out, ctx.arguments.policy)
    job.start(
        ctx.reading_stream(), ctx.lake.zones.read(), ctx.stream
    ).awaitTermination()


@jobs.taking(*_LAKE_STREAM_OPTIONS, "policy", "out")
def stream_violations(ctx: Invocation) -> None:
    """Emit alerts for speeding and restricted zone entries."""
    _run_zone_stream(ctx, safety.ViolationAlerts)


@jobs.taking(*_LAKE_STREAM_OPTIONS, "policy", "out")
def stream_strikes(ctx: Invocation) -> None:
    """Maintain each driver's monthly strike count."""
    _run_zone_stream(ctx, safety.MonthlyStrikes)


@jobs.taking(*_LAKE_STREAM_OPTIONS, "policy", "out")
def stream_suspensions(ctx: Invocation) -> None:
    """Emit suspension alerts and correct them when late readings arrive."""
    _run_zone_stream(ctx, safety.SuspensionAlerts)


@jobs.taking(*_LAKE_STREAM_OPTIONS, "policy", "out")
def stream_speeds(ctx: Invocation) -> None:
    """Maintain rolling speed statistics per vehicle."""
    job = tracking.SpeedWindows(ctx.spark, ctx.arguments.out, ctx.arguments.policy)
    job.start(ctx.reading_stream(), ctx.stream).awaitTermination()


@jobs.taking(*_LAKE_STREAM_OPTIONS, "out")
def stream_positions(ctx: Invocation) -> None:
    """Track each vehicle's latest position."""
    tracking.LastPositions(ctx.spark, ctx.arguments.out).start(
        ctx.reading_stream(), ctx.stream
    ).awaitTermination()


@jobs.taking(*_LAKE_STREAM_OPTIONS, "policy", "out")
def stream_sessions(ctx: Invocation) -> None:
    """Track driving sessions per driver."""
    job = tracking.DrivingSessions(ctx.spark, ctx.arguments.out, ctx.arguments.policy)
    job.start(ctx.reading_stream(), ctx.stream).awaitTermination()


@jobs.taking(*_LAKE_STREAM_OPTIONS, "policy", "out")
def stream_refuel_gaps(ctx: Invocation) -> None:
    """Alert when a landed fuel transaction occurs too soon after the vehicle's previous one."""
    job = refuelling.RefuelGapAlerts(ctx.spark, ctx.arguments.out, ctx.arguments.policy)
    job.follow(
        ctx.lake.landing["fuel_transactions"], ctx.stream, ctx.arguments.batch_limit
    ).awaitTermination()


@jobs.taking(*_KAFKA_STREAM_OPTIONS, "out")
def stream_lateness(ctx: Invocation) -> None:
    """Monitor the arrival delay of readings in the Kafka topic."""
    job = monitoring.LatenessMonitor(ctx.spark, ctx.arguments.out)
    job.start(ctx.message_stream(), ctx.stream).awaitTermination()


@jobs.taking(*_KAFKA_STREAM_OPTIONS, "policy", "out")
def stream_quality(ctx: Invocation) -> None:
    """Fan out Kafka messages into valid rows, rejected payloads and hourly counts."""
    job = monitoring.QualityFanout(ctx.spark, ctx.arguments.out, ctx.arguments.policy)
    job.start(ctx.message_stream(), ctx.stream).awaitTermination()
