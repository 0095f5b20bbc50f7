"""Shared CLI options, the job context built from parsed arguments, and the job registry."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetloom.functions.times import utc_time
from fleetloom.plans.intake import (
    IntakeError,
    copy_new_readings,
    land_files,
    read_landed_feed,
)
from fleetloom.plans.lake import Lake, Run
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.queries.catalog import QUERIES
from fleetloom.session import build_session
from fleetloom.sources import topic
from fleetloom.sources.calendar import read_calendar
from fleetloom.sources.deliveries import Feed
from fleetloom.sources.schemas import FEED_COLUMNS
from fleetloom.storage.warehouse import Warehouse
from fleetloom.streaming.runner import StreamRun


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _policy_file(path: str) -> Policy:
    try:
        return Policy.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


OPTIONS = {
    "lake": {"required": True, "help": "root folder of all stored tables"},
    "run-time": {
        "type": utc_time,
        "help": "the moment that the run stands for, in UTC (default: now)",
    },
    "policy": {
        "type": _policy_file,
        "default": DEFAULT_POLICY,
        "help": "JSON file of the rules to change",
    },
    "inbox": {
        "required": True,
        "help": "folder with one subfolder of delivered files per feed",
    },
    "trust-file-times": {
        "action": "store_true",
        "help": "take a file of unchanged size and time to be unchanged",
    },
    "feed": {"required": True, "choices": list(FEED_COLUMNS)},
    "calendar": {"required": True, "help": "the date dimension as CSV with a header"},
    "warehouse-url": {
        "help": "JDBC URL of the database that gets a copy of the results"
    },
    "warehouse-properties": {
        "type": _json_file,
        "default": {},
        "help": "JSON file with the login and JDBC options",
    },
    "streamed-telemetry": {
        "action": "store_true",
        "help": "a stream keeps the clean telemetry current",
    },
    "first": {"required": True, "type": date.fromisoformat, "help": "first date"},
    "last": {"required": True, "type": date.fromisoformat, "help": "last date"},
    "out": {
        "required": True,
        "help": "folder for the result; a batch job needs a new one",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "time between batches, such as '10 seconds' (default: work off what is there and stop)"
    },
    "batch-limit": {"type": int, "help": "most messages, or files, per batch"},
    "kafka": {"help": "bootstrap servers of the topic"},
    "kafka-options": {
        "type": _json_file,
        "default": {},
        "help": "JSON file with the login and more source options",
    },
    "topic": {"default": "telemetry"},
    "skip-expired": {
        "action": "store_true",
        "help": "go on if messages expired before they were read, and lose them",
    },
    "messages": {
        "help": "folder of messages exported to Parquet, read in place of the topic"
    },
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "as the job `queries` lists it",
    },
    "table": {
        "required": True,
        "help": "as the job `tables` lists it, such as quarantine/fuel_transactions",
    },
    "format": {"default": "parquet", "choices": ["parquet", "csv", "json"]},
    "tables": {"required": True, "help": "a lake, or a folder of raw Parquet tables"},
}


class Invocation:
    """Builds a job's inputs and resources from the parsed CLI arguments."""

    def __init__(self, args: argparse.Namespace):
        self.arguments = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"fleetloom {self.arguments.job}"
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.arguments.lake)

    @cached_property
    def as_of(self) -> datetime:
        return self.arguments.run_time or datetime.now(UTC)

    @cached_property
    def run(self) -> Run:
        url = getattr(self.arguments, "warehouse_url", None)
        warehouse = Warehouse(url, self.arguments.warehouse_properties) if url else None
        return Run(self.lake, self.as_of, self.arguments.policy, warehouse)

    def land(self, feed: str) -> list[str]:
        args = self.arguments
        return land_files(
            self.lake,
            feed,
            f"{args.inbox}/{feed}",
            self.as_of.isoformat(),
            args.trust_file_times,
        )

    def feed(self, name: str) -> Feed:
        """Land the feed's new files and return the full landed feed."""
        self.land(name)
        return read_landed_feed(self.lake, name)

    def load(self, feed: str, load_fn: Callable[[Run, Feed], None]) -> None:
        """Land and load a feed. If a file fails to land, load the remaining files before re-raising the error."""
        try:
            self.land(feed)
        except IntakeError:
            load_fn(self.run, read_landed_feed(self.lake, feed))
            raise
        load_fn(self.run, read_landed_feed(self.lake, feed))

    def calendar(self) -> DataFrame:
        return read_calendar(self.spark, self.arguments.calendar)

    def landed_readings(self) -> DataFrame:
        return copy_new_readings(self.lake)

    def write_out(self, df: DataFrame) -> None:
        df.write.save(
            self.arguments.out, self.arguments.format, header=True, escape='"'
        )

    @property
    def stream(self) -> StreamRun:
        return StreamRun(self.arguments.checkpoint, self.arguments.interval)

    def message_stream(self) -> DataFrame:
        args = self.arguments
        if bool(args.kafka) == bool(args.messages):
            raise SystemExit("give either --kafka or --messages")
        if args.messages:
            return topic.archived_messages(self.spark, args.messages, args.batch_limit)
        options = topic.kafka_options(
            args.kafka, args.topic, args.batch_limit, args.skip_expired
        )
        return topic.kafka_messages(self.spark, options | args.kafka_options)

    def reading_stream(self) -> DataFrame:
        return topic.landed_reading_stream(
            self.spark, self.lake.telemetry_landing, self.arguments.batch_limit
        )


class Job(NamedTuple):
    run: Callable[[Invocation], object]
    options: Sequence[str]


class JobRegistry(dict[str, Job]):
    """Maps CLI command names to jobs."""

    def taking(self, *options: str) -> Callable:
        """Return a decorator that registers a function as a job of the same name, with its docstring as help text."""

        def register(job_fn: Callable[[Invocation], object]) -> Callable:
            self[job_fn.__name__.replace("_", "-")] = Job(job_fn, options)
            return job_fn

        return register
