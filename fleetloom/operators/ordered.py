"""Skew-aware window functions that don't require a key's rows to fit in one task.

Non-skewed keys use a regular window. Hot keys are range-partitioned into slices by sort order. The window
runs per slice, and a second window over one-row slice summaries computes the values carried between slices.
Range boundaries follow the data distribution, so runs of duplicates are split across slices too.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.skew import EVEN, SkewProfile, measure_skew
from fleetloom.storage.scratch import materialize


@dataclass(frozen=True)
class ScanStep:
    """One output column of a scan, decomposed so that it can be computed per slice.

    `inside` is the window function applied within a slice. `summary` aggregates a slice to one value,
    given each row's sort key. `outside` computes the carry-over from the other slices' summaries,
    and `combine` merges it with the result of `inside`.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_offset(value: Column, offset: Column) -> Column:
    return value + F.coalesce(offset, F.lit(0))


def previous_row(*columns: str) -> ScanStep:
    """Build a step that returns the previous row's columns as a struct, or null for a key's first row."""
    row = F.struct(*columns)
    return ScanStep(
        lambda w: F.lag(row).over(w),
        lambda sort_key: F.max_by(row, sort_key),
        lambda s, w: F.lag(s).over(w),
    )


def next_row(*columns: str) -> ScanStep:
    """Build a step that returns the next row's columns as a struct, or null for a key's last row."""
    row = F.struct(*columns)
    return ScanStep(
        lambda w: F.lead(row).over(w),
        lambda sort_key: F.min_by(row, sort_key),
        lambda s, w: F.lead(s).over(w),
    )


def last_non_null(value: Column | str) -> ScanStep:
    """Build a step that returns the last non-null value up to and including the current row."""
    return ScanStep(
        lambda w: F.last(value, True).over(_running_frame(w)),
        lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        lambda s, w: F.last(s, True).over(_preceding_frame(w)),
    )


def next_non_null(column: str) -> ScanStep:
    """Build a step that returns the first non-null value after the current row."""
    return ScanStep(
        lambda w: F.expr(f"lead({column}) IGNORE NULLS").over(w),
        lambda sort_key: F.min_by(column, F.when(F.isnotnull(column), sort_key)),
        lambda s, w: F.expr(f"lead({s}) IGNORE NULLS").over(w),
    )


def preceding_max(value: Column | str) -> ScanStep:
    """Build a step that returns the maximum value over all preceding rows."""
    return ScanStep(
        lambda w: F.max(value).over(_preceding_frame(w)),
        lambda sort_key: F.max(value),
        lambda s, w: F.max(s).over(_preceding_frame(w)),
        F.greatest,
    )


def running_sum(value: Column | str) -> ScanStep:
    """Build a step that sums a non-null value up to and including the current row."""
    return ScanStep(
        lambda w: F.sum(value).over(_running_frame(w)),
        lambda sort_key: F.sum(value),
        lambda s, w: F.sum(s).over(_preceding_frame(w)),
        _add_offset,
    )


def group_sum(value: Column | str) -> ScanStep:
    """Build a step that sums a non-null value over all rows with the same key."""
    return ScanStep(
        lambda w: F.sum(value).over(_unbounded_frame(w)),
        lambda sort_key: F.sum(value),
        lambda s, w: F.sum(s).over(_unbounded_frame(w)) - F.col(s),
        _add_offset,
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, ScanStep],
    num_slices: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    carry_columns = {name: f"_carried_{name}" for name in steps}
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            *(
                step.summary(F.struct(*order_by)).alias(carry_columns[name])
                for name, step in steps.items()
            )
        )
        .withColumns(
            {
                carry_columns[name]: step.outside(
                    carry_columns[name], cross_slice_window
                )
                for name, step in steps.items()
            }
        )
        .withColumn(
            "_is_cut", F.count("*").over(_unbounded_frame(cross_slice_window)) > 1
        )
    )
    # Safe to broadcast: each range boundary splits at most one key, leaving at most two carry rows per slice.
    split_key_carry_df = F.broadcast(carry_df.filter("_is_cut").drop("_is_cut"))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        lookup_join(sliced_df, split_key_carry_df, [*keys, "_slice"])
        .withColumns(
            {
                name: step.combine(
                    step.inside(slice_window), F.col(carry_columns[name])
                )
                for name, step in steps.items()
            }
        )
        .drop("_slice", *carry_columns.values())
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, ScanStep],
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add one column per step, computed over each key's rows in ascending order.

    The `order_by` columns must uniquely identify a row within its key. Skew is measured if not provided.
    """
    skew = skew or measure_skew(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {name: step.inside(window) for name, step in steps.items()}
    if skew == EVEN:
        return df.withColumns(window_columns)
    materialized_df = materialize(df)
    hot_rows_df = _scan_in_slices(
        materialized_df.filter(skew.is_hot()), keys, order_by, steps, skew.slices
    )
    return (
        materialized_df.filter(~skew.is_hot())
        .withColumns(window_columns)
        .unionByName(hot_rows_df)
    )


def as_of(
    probes_df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    at: Column,
    fact_at: Column,
    tiebreak: Column,
    name: str,
) -> DataFrame:
    """As-of join each probe row to the latest same-key fact with `fact_at` <= `at`, added as a struct.

    Ties on `fact_at` are resolved by the highest `tiebreak`. To avoid a pairwise join, both inputs are
    unioned and the latest fact is forward-filled.
    """
    fact_struct = F.struct(
        *(column for column in facts_df.columns if column not in keys)
    )
    # The ID only lets duplicate probe rows be distributed across slices; it doesn't affect the result.
    combined_df = probes_df.withColumns(
        {"_when": at, "_is_probe": F.lit(True), "_tie": F.monotonically_increasing_id()}
    )
    combined_df = combined_df.unionByName(
        facts_df.select(
            *keys,
            fact_at.alias("_when"),
            F.lit(False).alias("_is_probe"),
            tiebreak.alias("_tie"),
            fact_struct.alias("_fact"),
        ),
        allowMissingColumns=True,
    )
    filled_df = scan(
        combined_df,
        keys,
        ["_when", "_is_probe", "_tie"],
        {name: last_non_null("_fact")},
    )
    return filled_df.filter("_is_probe").select(*probes_df.columns, name)


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute each key's exact `median` and `observations` count without collecting its values in one task."""
    counts_df = (
        df.filter(F.isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_copies"))
    )
    steps = {"_through": running_sum("_copies"), "observations": group_sum("_copies")}
    middle_values_df = scan(
        counts_df, keys, [value_column], steps, measure_skew(df, keys)
    ).filter(
        "2 * _through >= observations AND 2 * (_through - _copies) <= observations"
    )
    return middle_values_df.groupBy(*keys).agg(
        F.avg(value_column).alias("median"), F.max("observations").alias("observations")
    )


def with_row_number(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number in the given order, collecting only per-partition counts to the driver."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    partition_offsets = list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    offset = F.get(
        F.from_json(F.lit(str(partition_offsets)), "array<bigint>"), "_range"
    )
    return partitioned_df.select((offset + local_row_number).alias(name), *df.columns)
