"""Corpus readers and Spark helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.session import configure_session
from fleetloom.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the `documents` or `labels` table from `<corpus_dir>/<name>.parquet`."""
    return (
        configure_arrow_batches(spark)
        .read.schema(_SCHEMAS[name])
        .parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")
    )


def configure_arrow_batches(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batches sent to Python by byte size, since row sizes vary widely."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 << 20))
    return configure_session(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_variant() -> Column:
    """Return a hash that distinguishes different texts with the same doc_id."""
    return F.xxhash64(text_or_empty())


def in_fold(n_folds: int, fold: int = 1) -> Column:
    """Return whether the CRC32 of doc_id modulo `n_folds` equals `fold`. Rows with a null doc_id are in no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds, F.lit(fold)
    )


def named(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def wrap_rows(df: DataFrame, **derived: Column) -> DataFrame:
    """Nest all columns in a `row` struct and add the derived columns alongside it, avoiding name collisions."""
    row = F.struct(*map(named, df.columns)).alias("row")
    return df.select(row, *(column.alias(name) for name, column in derived.items()))


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unwrap_and_deduplicate(
    df: DataFrame, key_cols: Sequence[str], is_duplicate: Column
) -> DataFrame:
    """Unwrap `wrap_rows` output, keeping one row per key among flagged duplicates. Only flagged rows are shuffled."""
    deduped_df = (
        df.filter(is_duplicate)
        .groupBy(*key_cols)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return df.filter(~is_duplicate).select("row.*").union(deduped_df.select("row.*"))
