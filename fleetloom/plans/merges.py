"""Jobs that incrementally merge new deliveries into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.fuel import parse_fuel
from fleetloom.cleaning.registry import clean_registry, validate_registry
from fleetloom.cleaning.telemetry import (
    READING_KEY,
    TIME_COLUMN,
    deduplicate_readings,
    usable_readings,
)
from fleetloom.operators.keyed import first_per_key, union_all
from fleetloom.plans.lake import Lake, Run
from fleetloom.plans.silver import can_merge, is_current, marking, pending_files
from fleetloom.sources.deliveries import Feed
from fleetloom.storage.increments import filter_new_rows, with_date_columns
from fleetloom.storage.scratch import materialize, scratch_scope


def load_registry_file_by_file(run: Run, feed: Feed) -> None:
    """Append pending registry files in name order, counting vehicles from earlier files toward consensus values.

    Existing rows are never updated. Each file is committed separately, so a restart resumes at the next file.
    """
    table = run.lake.registry_by_file
    if not feed.files and not table.exists():
        table.replace_where(
            [], clean_registry(validate_registry(feed.rows, run.as_of, run.policy))
        )
    for file_name in pending_files(table, feed):
        delivery = feed.only([file_name])
        previous_df = (
            table.read().filter(F.col("source_file") < file_name)
            if table.exists()
            else None
        )
        vehicles_df = clean_registry(
            validate_registry(delivery.rows, run.as_of, run.policy, previous_df)
        )
        table.replace_where([file_name], vehicles_df, marking(table, delivery))


def upsert_fuel_transactions(run: Run, feed: Feed) -> None:
    """Upsert each transaction using its first row in the latest file that contains it, including null values."""
    table = run.lake.fuel_transactions
    if is_current(table, feed):
        return
    is_incremental = can_merge(table, feed)
    batch = feed.only(pending_files(table, feed)) if is_incremental else feed
    receipts_df = parse_fuel(batch.rows).filter("transaction_id IS NOT NULL")
    deduplicated_df = first_per_key(
        receipts_df, ["transaction_id", "source_file"], ["line_id"]
    )
    versions_df = deduplicated_df.withColumn("deliveries", F.lit(1))
    if is_incremental:
        versions_df = union_all([versions_df, table.read()])
    latest_df = versions_df.groupBy("transaction_id").agg(
        F.max(
            F.struct(
                "source_file", "vin", "fuel_liters", "odometer_reading", "timestamp"
            )
        ).alias("latest"),
        F.sum("deliveries").alias("deliveries"),
    )
    table.replace(
        latest_df.select("transaction_id", "latest.*", "deliveries"),
        marking(table, batch),
    )


def distinct_readings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate usable readings by VIN and timestamp, keeping rows intact, and add date columns for pruning."""
    return with_date_columns(
        deduplicate_readings(usable_readings(raw_df), ["speed"]), TIME_COLUMN
    )


@scratch_scope()
def merge_readings(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Insert readings not yet in the table and return monthly row counts before and after the merge.

    Existing files are never rewritten, and only the hours covered by the incoming rows are compared.
    """
    table = lake.readings
    incoming_df = materialize(distinct_readings(raw_df))
    table.append(filter_new_rows(incoming_df, table, READING_KEY, TIME_COLUMN))
    datasets = {
        "incoming": incoming_df,
        "added": table.added_in(table.version()),
        "stored_after": table.read(),
    }
    labeled_df = union_all(
        [
            df.select("month", F.lit(label).alias("side"))
            for label, df in datasets.items()
        ]
    )
    counts_df = labeled_df.groupBy("month").agg(
        *(F.count_if(F.col("side") == label).alias(label) for label in datasets)
    )
    report_df = counts_df.selectExpr(
        "month", "stored_after - added AS stored_before", *datasets
    )
    # Collect the report (only one row per month) so it stays valid after the scratch data is deleted.
    return lake.spark.createDataFrame(report_df.toArrow(), report_df.schema)
