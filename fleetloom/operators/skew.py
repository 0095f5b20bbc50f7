"""Hot key detection and skew-aware joins."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fleetloom.operators.keyed import lookup_join
from fleetloom.session import Limit

MIN_SLICE_ROWS = Limit("spark.fleetloom.minSliceRows", 25_000)
MAX_BROADCAST_ROWS = Limit("spark.fleetloom.maxBroadcastRows", 500_000)
MAX_BROADCAST_TEXT_BYTES = Limit("spark.fleetloom.maxBroadcastTextBytes", 64 << 20)

_MIN_TASKS = 16
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class SkewProfile:
    """The hot hash buckets for a set of key columns, and the number of slices to split their rows into.

    A profile also applies to a subset of the rows or a superset of the key columns, so it can be
    computed on a DataFrame that is cheap to read and reused downstream.
    """

    keys: Sequence[str] = ()
    buckets: int = 1
    hot_buckets: Sequence[int] = ()
    slices: int = 0

    def is_hot(self) -> Column:
        return _bucket(self.keys, self.buckets).isin(*self.hot_buckets)


EVEN = SkewProfile()


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def measure_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Count rows per key hash bucket. A bucket is hot if it alone exceeds the average row count per task.

    Only the counts are shuffled and collected: a few per shuffle partition, regardless of key cardinality.
    """
    num_tasks = max(
        _MIN_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_buckets = _BUCKETS_PER_TASK * num_tasks
    bucket_sizes = dict(df.groupBy(_bucket(keys, num_buckets)).count().collect())
    half_task_rows = sum(bucket_sizes.values()) // (2 * num_tasks)
    rows_per_slice = max(half_task_rows, MIN_SLICE_ROWS.of(df.sparkSession))
    hot = {
        bucket: size
        for bucket, size in bucket_sizes.items()
        if size > 2 * rows_per_slice
    }
    return (
        SkewProfile(
            tuple(keys), num_buckets, tuple(hot), sum(hot.values()) // rows_per_slice
        )
        if hot
        else EVEN
    )


def _text_lengths(
    schema: StructType, get_field: Callable[[str], Column]
) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _text_lengths(field.dataType, get_field(field.name).getField)
        elif isinstance(field.dataType, (StringType, BinaryType, ArrayType, MapType)):
            yield F.octet_length(get_field(field.name).cast("string"))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's row count and variable-length data size are within the broadcast limits."""
    spark = table.sparkSession
    num_rows, *lengths = table.agg(
        F.count("*"), *map(F.sum, _text_lengths(table.schema, F.col))
    ).first()
    return num_rows <= MAX_BROADCAST_ROWS.of(spark) and sum(
        filter(None, lengths)
    ) <= MAX_BROADCAST_TEXT_BYTES.of(spark)


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` on input that may be heavily duplicated. `table` should be materialized and narrow.

    Adaptive query execution detects skewed partitions by compressed size, so it misses skew from duplicates.
    This join measures `table` and broadcasts it if it is small enough. Otherwise it salts the hot keys: their
    rows stay spread across partitions, and the matching `table` rows are replicated for each salt. `row_keys`
    can supply the join keys of `df` in a DataFrame that is cheaper to count.
    """
    if fits_broadcast(table):
        return lookup_join(df, F.broadcast(table), keys, how, condition)
    skew = measure_skew(df if row_keys is None else row_keys, keys)
    if skew == EVEN:
        return lookup_join(df, table, keys, how, condition)
    num_salts = F.when(skew.is_hot(), skew.slices).otherwise(1)
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )
