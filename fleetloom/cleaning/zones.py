"""Parse and validate restricted zones, which are uniquely named latitude/longitude bounding boxes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.verdicts import filter_accepted, get_rejected_raw_lines
from fleetloom.functions.geo import MAX_LAT, MAX_LONG
from fleetloom.functions.parsing import number
from fleetloom.functions.rules import REASON_COLUMN, all_failure_reasons
from fleetloom.functions.text import full_match, tidy
from fleetloom.operators.geofence import BOUND_COLUMNS
from fleetloom.operators.keyed import first_per_key
from fleetloom.policy import DEFAULT_POLICY, Policy


def parse_zones(raw: DataFrame) -> DataFrame:
    bounds = (number(F.trim(name)).alias(name) for name in BOUND_COLUMNS)
    return raw.select("line_id", F.trim("zone_name").alias("zone_name"), *bounds)


def validate_zones(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validate the first record per case-insensitive zone name. Later records never replace an invalid first one."""
    keyed_df = parse_zones(raw).withColumn("_name", F.upper("zone_name"))
    deduplicated_df = first_per_key(keyed_df, ["_name"], ["line_id"]).drop("_name")
    height = F.expr("max_lat - min_lat")
    width = F.expr("max_long - min_long")
    global_height, global_width = policy.global_zone_degrees
    rules = {
        "Invalid/Missing Name": F.isnull(tidy("zone_name", markers=("", "null"))),
        "Name too long": F.length("zone_name") > policy.max_zone_name_length,
        "Special characters/Unicode not allowed": ~full_match(
            "zone_name", "[A-Za-z0-9_-]+"
        ),
        "Latitude missing/non-numeric": F.isnull(height),
        "Longitude missing/non-numeric": F.isnull(width),
        "Lat out of bounds": F.expr(f"min_lat < -{MAX_LAT} OR max_lat > {MAX_LAT}"),
        "Long out of bounds": F.expr(
            f"min_long < -{MAX_LONG} OR max_long > {MAX_LONG}"
        ),
        "Lat Inverted/Zero-Area": F.expr("min_lat >= max_lat"),
        "Long Inverted/Zero-Area": F.expr("min_long >= max_long"),
        "Null Island Suspicion": F.expr("min_lat = 0 AND max_lat = 0 AND min_long = 0"),
        "Global-scale zone suspicious": (height > global_height)
        & (width > global_width),
        "Zone too small": F.abs(height * width) < policy.min_zone_area,
    }
    return deduplicated_df.withColumn(REASON_COLUMN, all_failure_reasons(rules))


def clean_zones(validated_df: DataFrame) -> DataFrame:
    return filter_accepted(validated_df).select("zone_name", *BOUND_COLUMNS)


def zones_quarantine(raw: DataFrame, validated_df: DataFrame) -> DataFrame:
    return get_rejected_raw_lines(
        raw, validated_df, repeat_reason="Duplicate Zone Name"
    )
