"""Validate and deduplicate the vehicle registry, and derive a baseline fuel economy per model and fuel type."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.verdicts import (
    UNREGISTERED_REASON,
    filter_accepted,
    get_rejected_raw_lines,
)
from fleetloom.functions.parsing import parse_integer, number_without_unit
from fleetloom.functions.rules import (
    REASON_COLUMN,
    all_failure_reasons,
    is_false_or_null,
)
from fleetloom.functions.text import VIN_LENGTH, full_match, tidy
from fleetloom.operators.keyed import first_per_key, lookup_join, mode_per_key
from fleetloom.policy import DEFAULT_POLICY, Policy

# In the registry, "None" is an ordinary value rather than a null marker.
_NULL_MARKERS = ("", "null", "n/a", "nan")

_BASELINE_KEY = ["model_key", "fuel_key"]

REGISTRY_COLUMNS = ["line_id", "vin", "model", "mfg_year", "fuel_type", "base_kmpl"]


def _with_baseline_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"model_key": F.lower("model"), "fuel_key": F.lower("fuel_type")}
    )


def _select_baseline_samples(df: DataFrame) -> DataFrame:
    return (
        _with_baseline_key(df)
        .dropna(subset=_BASELINE_KEY)
        .select(*_BASELINE_KEY, "base_kmpl")
    )


def parse_registry(raw: DataFrame) -> DataFrame:
    """Parse the raw registry. VIN case is preserved because the validation rules check the original casing."""
    return raw.withColumns(
        {
            **{
                name: tidy(name, _NULL_MARKERS)
                for name in ("vin", "model", "fuel_type")
            },
            "base_kmpl": number_without_unit("base_kmpl"),
            "mfg_year": parse_integer(F.trim("mfg_year")),
        }
    )


def compute_kmpl_baselines(raw: DataFrame) -> DataFrame:
    """Return the most frequent fuel economy per model and fuel type, with counts of matching, deviating and missing values."""
    kmpl_counts = (
        _select_baseline_samples(parse_registry(raw))
        .groupBy(*_BASELINE_KEY, "base_kmpl")
        .count()
    )
    totals = kmpl_counts.groupBy(*_BASELINE_KEY).agg(
        F.expr(
            "max(struct(count, base_kmpl)) FILTER (WHERE base_kmpl IS NOT NULL) AS winner"
        ),
        F.expr("sum(if(base_kmpl IS NULL, 0, count)) AS stated"),
        F.expr("sum(if(base_kmpl IS NULL, count, 0)) AS missing"),
    )
    return totals.selectExpr(
        "model_key AS model",
        "fuel_key AS fuel_type",
        "winner.base_kmpl AS baseline_kmpl",
        "coalesce(winner.count, 0) AS agreeing",
        "stated - coalesce(winner.count, 0) AS deviating",
        "missing",
    )


def validate_registry(
    raw: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Validate the first row per VIN.

    Each row's fuel economy is replaced by the mode for its model and fuel type, computed over all
    incoming rows plus the vehicles in `existing`, if given.
    """
    parsed = parse_registry(raw)
    samples = (
        _select_baseline_samples(parsed)
        if existing is None
        else _select_baseline_samples(parsed).unionByName(
            _select_baseline_samples(existing)
        )
    )
    baselines = mode_per_key(samples, _BASELINE_KEY, "base_kmpl").select(
        *_BASELINE_KEY, F.col("base_kmpl").alias("baseline")
    )
    vehicles = lookup_join(
        _with_baseline_key(first_per_key(parsed, ["vin"], ["line_id"])),
        baselines,
        _BASELINE_KEY,
    )

    kmpl = F.coalesce("baseline", "base_kmpl")
    is_placeholder_model = F.col("model_key").isin(
        *(name.lower() for name in policy.placeholder_models)
    )
    rules = {
        "VIN missing": F.isnull("vin"),
        "VIN length error": F.length("vin") != VIN_LENGTH,
        "Model missing": F.isnull("model"),
        "KMPL not found in history/file": F.isnull(kmpl),
        "Year range error": is_false_or_null(
            F.col("mfg_year").between(policy.first_mfg_year, as_of.year)
        ),
        "Invalid KMPL range": (kmpl <= 0) | (kmpl > policy.max_kmpl),
        "Unsupported Fuel Type": ~F.col("fuel_key").isin(
            *(name.lower() for name in policy.fuel_types)
        ),
        "Model is numeric": full_match("model", "[0-9]+"),
        "Model contains non-ASCII characters": ~full_match("model", r"\p{ASCII}*"),
        "Model invalid or too long": is_placeholder_model
        | (F.length("model") > policy.max_model_length),
        "VIN all same characters": full_match("vin", rf"(.)\1{{{VIN_LENGTH - 1}}}"),
        "VIN must contain both letters and numbers": F.expr(
            "NOT (vin RLIKE '[A-Z]' AND vin RLIKE '[0-9]')"
        ),
    }
    return vehicles.withColumns(
        {REASON_COLUMN: all_failure_reasons(rules), "base_kmpl": kmpl}
    ).drop(*_BASELINE_KEY, "baseline")


def clean_registry(validated: DataFrame) -> DataFrame:
    """Return accepted vehicles. VINs that differed only in case remain as duplicates; see `deduplicate_registry`."""
    return filter_accepted(validated).selectExpr(
        "line_id",
        "source_file",
        "upper(vin) AS vin",
        "initcap(model) AS model",
        "try_cast(mfg_year AS int) AS mfg_year",
        "initcap(fuel_type) AS fuel_type",
        "round(base_kmpl, 2) AS base_kmpl",
    )


def registry_quarantine(raw: DataFrame, validated: DataFrame) -> DataFrame:
    return get_rejected_raw_lines(raw, validated, repeat_reason="Duplicate VIN in file")


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Keep the earliest registry row per VIN, so that joins on `vin` never fan out."""
    return first_per_key(registry.select(*REGISTRY_COLUMNS), ["vin"], ["line_id"]).drop(
        "line_id"
    )


def reject_unregistered(validated: DataFrame, registry: DataFrame) -> DataFrame:
    """Reject otherwise valid rows from another feed whose VIN is missing from the clean registry."""
    registered_vins = (
        registry.select("vin").distinct().withColumn("_known", F.lit(True))
    )
    reason = F.coalesce(REASON_COLUMN, F.when(F.isnull("_known"), UNREGISTERED_REASON))
    return (
        lookup_join(validated, registered_vins, ["vin"])
        .withColumn(REASON_COLUMN, reason)
        .drop("_known")
    )
