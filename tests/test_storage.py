"""Test table storage, text files, scratch space and the warehouse."""

from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetloom.session import run_concurrently
from fleetloom.storage.increments import BATCHES_PER_COMPACTION, append_idempotently
from fleetloom.storage.scratch import materialize, new_scratch_path, scratch_scope
from fleetloom.storage.tables import MissingTableError, Table
from fleetloom.storage.warehouse import (
    PROPERTY_PREFIX,
    URL_SETTING,
    PublishError,
    Warehouse,
)
from fleetloom.streaming.live_table import keep_latest_version
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    stopped_before_commit,
    utc,
)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "part string, value int")


def test_missing_table_raises_and_empty_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ["part"])
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(pairs(spark))
    assert (
        table.read().dtypes == [("part", "string"), ("value", "int")]
        and table.read().isEmpty()
    )
    table.replace(pairs(spark, ("007", 1)))
    assert collect_sorted_rows(table.read()) == [("007", 1)]


def test_uncommitted_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(pairs(spark, ("a", 1)), {"step": 1})
    snapshot_df = table.read()
    with stopped_before_commit(table.path):
        table.replace(snapshot_df.withColumn("value", F.lit(2)), {"step": 2})
    reopened = Table(spark, table.path)
    assert (
        collect_sorted_rows(reopened.read()) == [("a", 1)]
        and reopened.note("step") == 1
    )
    assert table.superseded_folders() == []
    reopened.replace(snapshot_df.withColumn("value", F.lit(3)))
    assert collect_sorted_rows(table.read()) == [("a", 3)] and collect_sorted_rows(
        snapshot_df
    ) == collect_sorted_rows(table.read(version=1)) == [("a", 1)]
    assert [
        collect_sorted_rows(spark.read.parquet(folder))
        for folder in table.superseded_folders()
    ] == [[("a", 1)], [("a", 2)]]
    assert collect_sorted_rows(spark.read.parquet(*table.current_folders())) == [
        ("a", 3)
    ]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_replace_where_overwrites_only_matching_rows(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "table"), partition_by, replace_by="part")
    table.replace_where(["a", "b", "c"], pairs(spark, ("a", 1), ("b", 1), ("c", 1)))
    table.replace_where(["a", "b"], pairs(spark, ("a", 2)))
    table.replace_where(["a"], pairs(spark, ("a", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("c", 1)]
    first_folder = table.current_folders()[0]
    table.replace_where(["c"], pairs(spark))
    assert collect_sorted_rows(table.read()) == [
        ("a", 3)
    ] and table.superseded_folders() == [first_folder]
    with pytest.raises(ValueError, match="replace_where"):
        table.append(pairs(spark, ("d", 1)))


MERGE_CASES = {
    "appended": (None, [("a", value) for value in range(1, 8)]),
    "summed": (
        lambda rows: rows.groupBy("part").agg(
            F.sum("value").cast("int").alias("value")
        ),
        [("a", 28)],
    ),
    "upserted": (keep_latest_version(["part"]), [("a", 7)]),
}


@pytest.mark.parametrize("kind", MERGE_CASES)
def test_batches_are_compacted_and_replays_are_skipped(spark, tmp_path, settings, kind):
    settings({BATCHES_PER_COMPACTION.setting: "2"})
    merge_fn, expected = MERGE_CASES[kind]
    table = Table(spark, str(tmp_path / "table"), fold=merge_fn)
    for batch_id in (1, 2, 2, 3, 3, 4, 5, 5, 6, 7):
        appended_df = append_idempotently(
            table, str(batch_id), partial(pairs, spark, ("a", batch_id))
        )
        assert collect_sorted_rows(appended_df) == [("a", batch_id)]
    assert (
        collect_sorted_rows(table.read()) == expected
        and len(table.current_folders()) == 3
    )


def test_tracks_changed_partitions_between_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ["part"], replace_by="part")
    table.replace(pairs(spark, ("a", 1), ("b: c", 1), ("d", 1)))
    table.append(pairs(spark, ("a", 2)))
    table.replace_where(["b: c"], pairs(spark, ("e", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("d", 1), ("e", 3)]
    assert [table.changed_between(version, 3) for version in (1, 2, 3)] == [
        ["a", "b: c", "e"],
        ["b: c", "e"],
        [],
    ]
    assert collect_sorted_rows(table.left_of([1, 3])) == [("a", 1), ("d", 1), ("e", 3)]
    table.compact(at_parts=3)
    table.replace_where(["a"], pairs(spark))
    assert collect_sorted_rows(table.read()) == [("d", 1), ("e", 3)]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scoped_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark).startswith(checkpoint_dir)


def read_text_files(folder):
    return {
        path.relative_to(folder).as_posix(): path.read_text(encoding="utf-8")
        for path in folder.glob("*/*")
    }


def test_warehouse_round_trips_nulls_strings_and_timestamps_and_can_be_emptied(spark):
    warehouse = Warehouse.embedded(spark, "storage_test")
    schema = "month string, long double, ratio float, day date, timestamp timestamp, count bigint"
    values = [
        (
            "2026-01 – é ",
            -0.5,
            1.25,
            date(2026, 1, 1),
            utc("2026-03-29 01:30:00.000001"),
            2**40,
        ),
        (None,) * 6,
    ]
    df = spark.createDataFrame(values, schema)
    assert [warehouse.replace("results", df) for _ in range(2)] == [2, 2]
    assert_same_rows(warehouse.read(spark, "results"), df)
    assert warehouse.replace("results", df.limit(0)) == 0


def test_publish_retries_on_duplicate_rows_and_preserves_table_on_failure(spark):
    warehouse = Warehouse.embedded(spark, "storage_test")
    df = spark.range(2)
    with patch.object(Warehouse, "count", side_effect=[4, 2]):
        assert warehouse.replace("retried", df) == 2
    with patch.object(Warehouse, "count", return_value=4), pytest.raises(PublishError):
        warehouse.replace("retried", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError), match="halfway"):
        warehouse.replace(
            "retried",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('halfway')) AS id"),
        )
    assert_same_rows(warehouse.read(spark, "retried"), df)


def test_replace_months_writes_only_specified_months_unless_others_are_missing(spark):
    def make_monthly_df(*rows):
        return pairs(spark, *rows).toDF("month", "value")

    warehouse = Warehouse.embedded(spark, "storage_test")
    assert (
        warehouse.replace_months(
            "monthly",
            ["2026-01"],
            make_monthly_df(("2026-01", 1), ("2026-02", 1), ("2026-03", 1)),
        )
        == 3
    )
    assert (
        warehouse.replace_months(
            "monthly",
            ["2026-02", "2026-03"],
            make_monthly_df(("2026-01", 9), ("2026-02", 2)),
        )
        == 2
    )
    assert collect_sorted_rows(warehouse.read(spark, "monthly")) == [
        ("2026-01", 1),
        ("2026-02", 2),
    ]


def test_warehouse_loads_connection_settings_and_raises_on_failed_write(
    spark, settings
):
    # Dummy password for this test.
    settings(
        {
            URL_SETTING: "jdbc:derby:memory:never_created",
            f"{PROPERTY_PREFIX}password": "not-real",
        }
    )
    warehouse = Warehouse.from_settings(spark)
    assert warehouse.properties == {"password": "not-real"} and "not-real" not in repr(
        warehouse
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.replace("results", spark.range(1))
