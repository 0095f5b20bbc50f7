"""Test window functions and joins on skewed keys against plain Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetloom.operators import ordered
from fleetloom.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    mode_per_key,
)
from fleetloom.operators.skew import (
    MAX_BROADCAST_TEXT_BYTES,
    EVEN,
    MIN_SLICE_ROWS,
    fits_broadcast,
    measure_skew,
    skew_aware_join,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_skewed_rows(count=600):
    """Generate rows where about two thirds share a hot key, and about half of those also share a time."""
    choice = random.Random(3).choice
    keys = ["hot"] * 8 + ["a", "b", None, "c"]
    times = [5] * 9 + [None, *range(9)]
    return [
        (choice(keys), choice(times), line, choice([None, *range(-5, 30)]))
        for line in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        groups[row[0]].append(row)
    return groups


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key string, time int, line long, value int")


def test_scan_steps_match_python_reference(spark, either_path):
    rows, expected = make_skewed_rows(), []
    for group in group_by_key(rows).values():
        lines = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group):
            preceding_values = [
                other[3] for other in group[:index] if other[3] is not None
            ]
            running_values = preceding_values + ([] if row[3] is None else [row[3]])
            last_value = running_values[-1] if running_values else None
            sums = sum(lines[1 : index + 2]), sum(lines[1:-1])
            expected.append(
                (
                    row[2],
                    lines[index],
                    lines[index + 2],
                    last_value,
                    max(preceding_values, default=None),
                    *sums,
                )
            )
    steps = {
        "previous": ordered.previous_row("line"),
        "following": ordered.next_row("line"),
        "latest": ordered.last_non_null("value"),
        "highest": ordered.preceding_max("value"),
        "running": ordered.running_sum("line"),
        "total": ordered.group_sum("line"),
    }
    result_df = ordered.scan(make_df(spark, rows), ["key"], ["time", "line"], steps)
    columns = [
        "line",
        "previous.line AS a",
        "following.line AS b",
        "latest",
        "highest",
        "running",
        "total",
    ]
    assert_same_rows(result_df.selectExpr(*columns), expected)


def test_next_non_null_skips_all_null_slices(spark, either_path):
    rows = [("hot", line, line, None if line % 90 else line) for line in range(300)]
    expected = [
        (line, next((row[3] for row in rows[line + 1 :] if row[3] is not None), None))
        for line in range(300)
    ]
    result_df = ordered.scan(
        make_df(spark, rows),
        ["key"],
        ["line"],
        {"next": ordered.next_non_null("value")},
    )
    assert_same_rows(result_df.select("line", "next"), expected)


def test_hot_key_with_duplicate_times_is_split_into_balanced_slices(spark, settings):
    settings({MIN_SLICE_ROWS.setting: "500"})
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, string(id), 'hot') AS key", "7 AS time", "id AS line"
    )
    assert measure_skew(skewed_df, ["key"]) != EVEN
    assert measure_skew(skewed_df, ["line"]) == EVEN
    # This step returns the row number within each slice, so its maximum is the largest slice size.
    slice_row_number = ordered.ScanStep(
        lambda w: F.row_number().over(w), lambda _: F.count("*"), lambda s, w: F.col(s)
    )
    max_slice_size = (
        ordered.scan(skewed_df, ["key"], ["time", "line"], {"place": slice_row_number})
        .agg(F.max("place"))
        .first()[0]
    )
    assert max_slice_size < 1200


def test_as_of_join_matches_latest_fact_and_breaks_ties(spark, either_path):
    rows = [row for row in make_skewed_rows(400) if row[1] is not None]
    probes, facts = rows[::2], rows[1::2]
    expected = [
        (
            line,
            max(
                (
                    (ts, fact_line)
                    for fact_key, ts, fact_line, _ in facts
                    if fact_key == key and ts <= time
                ),
                default=(0, None),
            )[1],
        )
        for key, time, line, _ in probes
    ]
    time_col = F.col("time")
    joined_df = ordered.as_of(
        make_df(spark, probes),
        make_df(spark, facts),
        ["key"],
        time_col,
        time_col,
        F.col("line"),
        "fact",
    )
    assert_same_rows(joined_df.selectExpr("line", "fact.line AS fact"), expected)


def test_exact_median_for_odd_and_even_counts(spark, either_path):
    rows = make_skewed_rows() + [
        ("two", 0, 0, 1),
        ("two", 0, 0, 4),
        ("one", 0, 0, 9),
        ("none", 0, 0, None),
    ]
    rows += [("spread", 0, 0, value * value) for value in range(100)]
    values_by_key = {
        key: [row[3] for row in group if row[3] is not None]
        for key, group in group_by_key(rows).items()
    }
    expected = [
        (key, float(statistics.median(values)), len(values))
        for key, values in values_by_key.items()
        if values
    ]
    assert_same_rows(
        ordered.exact_median(make_df(spark, rows), ["key"], "value"), expected
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [f"DRV_{number}" for number in random.Random(1).sample(range(20_000), 500)]
    numbered_df = ordered.with_row_number(
        spark.createDataFrame([(name,) for name in names], "name string"),
        ["name"],
        "place",
    )
    assert_same_rows(numbered_df, list(enumerate(sorted(names), start=1)))


def test_first_and_last_per_key_keep_null_keys_and_sort_nulls_first(spark):
    rows = make_skewed_rows(100)
    groups = group_by_key(rows).values()
    df = make_df(spark, rows)
    assert_same_rows(
        first_per_key(df, ["key"], ["time", "line"]), [group[0] for group in groups]
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["time", "line"]), [group[-1] for group in groups]
    )


def test_mode_per_key_breaks_ties_by_highest_value(spark):
    rows = make_skewed_rows(100)
    counts_by_key = {
        key: Counter(row[3] for row in group if row[3] is not None)
        for key, group in group_by_key(rows).items()
    }
    expected = [
        (key, *max(counts.items(), key=lambda item: item[::-1]))
        for key, counts in counts_by_key.items()
    ]
    assert_same_rows(mode_per_key(make_df(spark, rows), ["key"], "value"), expected)


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "id", "if(id % 100 = 0, id, NULL) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert Counter(count for (count,) in collect_sorted_rows(joined_df, "count")) == {
        1: 400,
        39_600: 39_600,
    }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, either_path, how):
    skewed_df = make_df(spark, make_skewed_rows())
    lookup_df = spark.createDataFrame(
        [("hot", 3), ("hot", 20), (None, 0), ("a", 9), ("x", 0)],
        "key string, least int",
    )
    condition = F.col("value") >= F.col("least")
    expected_df = skewed_df.join(
        lookup_df, skewed_df.key.eqNullSafe(lookup_df.key) & condition, how
    ).drop(lookup_df.key)
    assert_same_rows(
        skew_aware_join(skewed_df, lookup_df, ["key"], how, condition), expected_df
    )


def test_skew_aware_join_distributes_duplicates_when_lookup_is_too_large_to_broadcast(
    spark, tiny_limits, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(0, 6000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = skew_aware_join(
        skewed_df, spark.range(6000).toDF("key"), ["key"], "inner"
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 600


def test_table_with_few_rows_but_large_strings_is_not_broadcast(spark, settings):
    settings({MAX_BROADCAST_TEXT_BYTES.setting: "1000"})
    dfs = (
        spark.range(2).selectExpr("id", f"struct(repeat('x', {size}) AS name) AS term")
        for size in (500, 501)
    )
    assert list(map(fits_broadcast, dfs)) == [True, False]
