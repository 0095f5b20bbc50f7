"""Exactly-once ingestion of delivered files into the landing tables.

Each landing table records the processed files and their content fingerprints in its commit metadata.
A file is marked as processed in the same commit that writes its rows, and a changed file replaces
its previous rows.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.plans.lake import Lake
from fleetloom.sources.checksums import compute_content_checksums
from fleetloom.sources.deliveries import (
    BadDeliveryError,
    Feed,
    list_deliveries,
    file_key,
    read_csv_files,
    read_json_files,
)
from fleetloom.sources.schemas import (
    CSV_FEEDS,
    FEED_COLUMNS,
    LANDED_READING_SCHEMA,
    feed_schema,
)
from fleetloom.sources.topic import landed_reading_stream
from fleetloom.storage.files import FileInfo, Folder
from fleetloom.storage.scratch import scratch_scope
from fleetloom.storage.tables import MissingTableError
from fleetloom.streaming.runner import StreamRun

log = logging.getLogger(__name__)

Deliveries = Mapping[str, Sequence[FileInfo]]

# Line ids leave room for 92,000 deliveries of up to 100 TB each.
_LINE_IDS_PER_DELIVERY = 10**14
_FILE_ERRORS = (BadDeliveryError, PySparkException, Py4JJavaError)


class IntakeError(RuntimeError):
    """Some files failed to ingest and will be retried on the next run. All other files were ingested."""


def get_processed_files(lake: Lake, feed: str) -> dict[str, dict]:
    """Map each file name to its `content` fingerprint, the `run` that last ingested it and its number of `loads`."""
    return lake.landing[feed].note("files", {})


def read_landed_feed(lake: Lake, feed: str) -> Feed:
    """Read a feed's landing table, returning an empty feed if nothing has been ingested yet."""
    landing_table = lake.landing[feed]
    df = (
        landing_table.read()
        if landing_table.exists()
        else lake.spark.createDataFrame([], feed_schema(feed))
    )
    return Feed(
        df,
        {
            name: metadata["content"]
            for name, metadata in get_processed_files(lake, feed).items()
        },
    )


def _get_metadata_fingerprints(deliveries: Deliveries) -> dict[str, str]:
    return {
        name: " ".join(f"{file.size}@{file.modified}" for file in files)
        for name, files in deliveries.items()
    }


def _read_with_line_ids(
    spark: SparkSession, feed: str, deliveries: Deliveries, arrival_order: Sequence[str]
) -> DataFrame:
    """Read the deliveries and assign line ids ordered by arrival, part file and line position."""
    file_offsets = []
    for name, files in deliveries.items():
        offsets = accumulate(
            (file.size for file in files),
            initial=arrival_order.index(name) * _LINE_IDS_PER_DELIVERY,
        )
        for file, offset in zip(files, offsets, strict=False):
            file_offsets.append(
                {"file": file_key(file), "source_file": name, "first_line": offset}
            )
    read_files = read_csv_files if feed in CSV_FEEDS else read_json_files
    raw_df = read_files(
        spark,
        [file for files in deliveries.values() for file in files],
        FEED_COLUMNS[feed],
    )
    joined_df = raw_df.join(
        spark.createDataFrame(pyarrow.Table.from_pylist(file_offsets)), "file", "left"
    )
    offset = F.coalesce(
        "first_line",
        F.raise_error(F.concat(F.lit("rows of an unlisted file: "), "file")),
    )
    return joined_df.select(
        (offset + F.col("position")).alias("line_id"),
        "source_file",
        *FEED_COLUMNS[feed],
    )


@scratch_scope()
def _land_deliveries(
    lake: Lake,
    feed: str,
    deliveries: Deliveries,
    tags: Mapping[str, str],
    arrival_order: Sequence[str],
    run_label: str,
) -> list[str]:
    """Write the new or changed deliveries and mark all deliveries as processed in a single commit."""
    df = _read_with_line_ids(lake.spark, feed, deliveries, arrival_order)
    batch = Feed(df, dict.fromkeys(deliveries, "empty") | dict(Feed.of(df).files))
    processed = get_processed_files(lake, feed)
    changed = batch.not_in(
        {name: metadata["content"] for name, metadata in processed.items()}
    )
    for name in changed:
        load_count = processed.get(name, {}).get("loads", 0) + 1
        processed[name] = {
            "content": batch.files[name],
            "run": run_label,
            "loads": load_count,
        }
    for name in deliveries:
        processed[name]["tag"] = tags[name]
    lake.landing[feed].replace_where(
        changed,
        batch.only(changed).rows,
        {"files": processed, "arrivals": arrival_order},
    )
    return changed


def land_files(
    lake: Lake, feed: str, inbox: str, run_label: str, trust_file_times: bool = False
) -> list[str]:
    """Ingest a feed's new and changed files from the inbox and return their names.

    Only files whose checksum differs from the recorded one are parsed, in a single batch. If the batch fails,
    they are retried individually so that a bad file doesn't block the rest. With `trust_file_times`, files
    with an unchanged size and modification time are never opened, which is faster on a store without ETags
    but can miss a correction.
    """
    folder = Folder(lake.spark, inbox)
    processed = get_processed_files(lake, feed)
    if not folder.exists():
        raise FileNotFoundError(f"there is no inbox for {feed} at {inbox}")
    deliveries = list_deliveries(folder, ".csv" if feed in CSV_FEEDS else ".json")
    tags = (
        _get_metadata_fingerprints(deliveries)
        if trust_file_times
        else compute_content_checksums(lake.spark, deliveries)
    )
    candidates = {
        name: files
        for name, files in deliveries.items()
        if processed.get(name, {}).get("tag") != tags[name]
    }
    # A file's index in this list permanently determines its line id range.
    arrival_order = lake.landing[feed].note("arrivals", [])
    arrival_order += sorted(candidates.keys() - set(arrival_order))
    try:
        return (
            _land_deliveries(lake, feed, candidates, tags, arrival_order, run_label)
            if candidates
            else []
        )
    except _FILE_ERRORS as error:
        log.warning("landing %s file by file after: %s", feed, error)

    landed_files, failures = [], {}
    for name, files in candidates.items():
        try:
            landed_files += _land_deliveries(
                lake, feed, {name: files}, tags, arrival_order, run_label
            )
        except _FILE_ERRORS as error:
            failures[name] = error
    if failures:
        raise IntakeError(f"could not land {', '.join(failures)} of {feed}") from next(
            iter(failures.values())
        )
    return landed_files


def read_copied_readings(lake: Lake) -> DataFrame:
    """Read the Parquet copy of the landed readings, as of the last `copy_new_readings` call."""
    return lake.spark.read.schema(LANDED_READING_SCHEMA).parquet(
        f"{lake.telemetry_copy}/rows"
    )


def copy_new_readings(lake: Lake) -> DataFrame:
    """Append newly landed readings to the Parquet copy exactly once and return the full copy.

    Batch jobs and queries read the copy, so each line of JSON is parsed only once however often they run.
    """
    if not Folder(lake.spark, lake.telemetry_landing).exists():
        raise MissingTableError(
            f"no stream has landed readings at {lake.telemetry_landing} yet"
        )
    writer = landed_reading_stream(
        lake.spark, lake.telemetry_landing
    ).writeStream.format("parquet")
    stream_run = StreamRun(checkpoint=f"{lake.telemetry_copy}/progress")
    stream_run.start(
        writer.option("path", f"{lake.telemetry_copy}/rows")
    ).awaitTermination()
    return read_copied_readings(lake)
