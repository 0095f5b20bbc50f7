"""Test helpers for building small tables and comparing results with their SQL definitions."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fleetloom.queries.definitions import build_sql_definition
from fleetloom.sources.schemas import RAW_SCHEMAS
from fleetloom.storage.files import Folder


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            allow_module_level=True,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_feed_df(
    spark: SparkSession, feed: str, rows_by_file: Mapping[str, Sequence[tuple]]
) -> DataFrame:
    """Build a raw feed DataFrame from a mapping of file names to rows."""
    records = [
        (name, *record) for name, rows in rows_by_file.items() for record in rows
    ]
    return spark.createDataFrame(
        [(line_id, *record) for line_id, record in enumerate(records)],
        RAW_SCHEMAS[feed],
    )


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run DuckDB SQL with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pyarrow.Table:
    return run_sql(build_sql_definition(name), data_dir)


def _sort_key(row: Sequence) -> list:
    """Sort by non-float values first, so that floating-point error can't misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [
            round(value, 6) if value == value else math.inf
            for value in row
            if isinstance(value, float)
        ],
    ]


def collect_sorted_rows(
    result: DataFrame | pyarrow.Table, *columns: str
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_columns = (
        (
            column.cast(pyarrow.timestamp("us"))
            if pyarrow.types.is_timestamp(column.type)
            else column
        )
        for column in table.select(list(columns) or table.column_names).columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns), strict=True),
        key=_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pyarrow.Table,
    expected: DataFrame | pyarrow.Table | Iterable[tuple],
) -> None:
    """Assert that rows match in any order, including duplicates. If both are tables, column names must match too."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pyarrow.Table):
        assert table.column_names == expected.column_names
        expected_rows = collect_sorted_rows(expected)
    else:
        expected_rows = sorted(expected, key=_sort_key)
    actual_rows = collect_sorted_rows(table)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list and, on exit, append the number of rows that the block's tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    stages = map(
        jvm_context.statusStore().lastStageAttempt,
        range(first_stage_id, jvm_context.dagScheduler().nextStageId()),
    )
    row_counts.append(sum(stage.inputRecords() for stage in stages))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(table_path: str, after_commits: int = 0) -> Iterator[None]:
    """Simulate a crash after the block writes a table's data but before the commit makes it visible."""
    original_create_text = Folder.create_text
    remaining_commits = [after_commits]

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.startswith(table_path):
            remaining_commits[0] -= 1
            if remaining_commits[0] < 0:
                raise SimulatedCrash(table_path)
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield
    assert remaining_commits[0] < 0
