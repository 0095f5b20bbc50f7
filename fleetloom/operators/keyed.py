"""Deduplication, aggregation and lookup joins by key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null keys form their own group, and nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    # Use an aggregate, not a window: partial aggregation reduces a hot key to one row per task before the shuffle.
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    selected_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return selected_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def mode_per_key(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the most frequent non-null value per key and its `frequency`, breaking ties by highest value."""
    counts_df = (
        df.filter(F.isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("frequency"))
    )
    return last_per_key(counts_df, keys, ["frequency", value_column])


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small. Otherwise the null-safe keys force a separate shuffle
    even if it was just aggregated, which adaptive query execution needs in order to split a skewed partition.
    For input that hasn't been deduplicated yet, see `skew_aware_join`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = reduce(
        and_, (F.equal_null(key, alias) for key, alias in key_aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def groups_larger_than(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than `threshold` rows, along with their `group_size`."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("group_size"))
        .filter(f"group_size > {threshold}")
    )


def with_computed_once(
    df: DataFrame, output_column: str, expression: Column
) -> DataFrame:
    """Add or replace an expensive column so that downstream filters don't re-evaluate it.

    Spark pushes predicates through a projection by inlining its expressions, but not through a generator.
    """
    return df.withColumn(output_column, F.explode(F.array(expression)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
