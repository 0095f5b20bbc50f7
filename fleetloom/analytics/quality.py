"""Data quality metrics for the feeds. DataFrame mappings are keyed by feed name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.rules import REASON_COLUMN, REASON_SEPARATOR
from fleetloom.functions.text import is_vin, normalize_id, tidy
from fleetloom.operators.keyed import union_all


def _union_with_label(
    feeds: Mapping[str, DataFrame], label_column: str = "feed"
) -> DataFrame:
    return union_all(
        [df.withColumn(label_column, F.lit(name)) for name, df in feeds.items()]
    )


def union_quarantines(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Union the quarantine tables, adding a `feed` column and filling missing columns with nulls."""
    return _union_with_label(quarantines)


def summarize_rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Count rejected rows per feed and rule, including how many failed only that rule."""
    reason_counts = rejected.groupBy("feed", REASON_COLUMN).count()
    with_rules = reason_counts.withColumns(
        {
            "feed_rows": F.sum("count").over(Window.partitionBy("feed")),
            "rules": F.split(REASON_COLUMN, rf"\Q{REASON_SEPARATOR}\E"),
        }
    )
    return (
        with_rules.withColumn("rule", F.explode("rules"))
        .groupBy("feed", "rule")
        .agg(
            F.sum("count").alias("rejected_rows"),
            F.expr("sum(if(size(rules) = 1, count, 0)) AS sole_reason_rows"),
            F.expr("sum(count) / max(feed_rows) AS share_of_rejects"),
        )
    )


def reconcile_row_counts(
    raw: Mapping[str, DataFrame],
    clean: Mapping[str, DataFrame],
    quarantines: Mapping[str, DataFrame],
) -> DataFrame:
    """Break down each feed's raw row count into clean, quarantined and merged rows."""
    stages = {"rows_in": raw, "rows_clean": clean, "rows_quarantined": quarantines}
    stage_counts = [
        _union_with_label(
            {feed: df.agg(F.count("*").alias(stage)) for feed, df in feeds.items()}
        )
        for stage, feeds in stages.items()
    ]
    totals = (
        union_all(stage_counts)
        .groupBy("feed")
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
    )
    return totals.withColumn(
        "rows_merged", F.expr("rows_in - rows_clean - rows_quarantined")
    )


def profile_nulls(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, null markers, padded values and distinct values per source file and column."""

    def unpivot_columns(df: DataFrame) -> DataFrame:
        return df.drop("line_id").unpivot("source_file", None, "column_name", "value")

    unpivoted = _union_with_label(
        {feed: unpivot_columns(df) for feed, df in feeds.items()}
    )
    group_key = ["feed", "source_file", "column_name"]
    value_counts = unpivoted.groupBy(*group_key, tidy("value").alias("tidied")).agg(
        F.count("*").alias("rows"),
        F.count("value").alias("filled"),
        F.expr("count_if(value != trim(value)) AS padded"),
        F.max(F.length("value")).alias("longest"),
    )
    return value_counts.groupBy(*group_key).agg(
        F.sum("rows").alias("total_rows"),
        F.expr("sum(rows - filled) AS null_values"),
        F.expr("sum(if(tidied IS NULL, filled, 0)) AS marker_values"),
        F.expr("sum(if(tidied IS NULL, 0, padded)) AS padded_values"),
        F.count("tidied").alias("distinct_values"),
        F.max("longest").alias("max_length"),
    )


def find_unregistered_vehicles(
    feeds: Mapping[str, DataFrame], raw_registry: DataFrame
) -> DataFrame:
    """Return well-formed VINs missing from the raw registry, with a `<feed>_rows` count per feed."""
    feed_vins = _union_with_label(
        {
            name: df.select("vin")
            for name, df in {**feeds, "_registry": raw_registry}.items()
        }
    )
    vin_counts = feed_vins.groupBy(normalize_id("vin").alias("vin")).agg(
        *(
            F.count_if(F.col("feed") == name).alias(f"{name}_rows")
            for name in (*feeds, "_registry")
        )
    )
    unregistered = (
        vin_counts.filter("_registry_rows = 0")
        .filter(is_vin("vin"))
        .drop("_registry_rows")
    )
    return unregistered.withColumn(
        "feeds", F.expr(" + ".join(f"int({name}_rows > 0)" for name in feeds))
    )
