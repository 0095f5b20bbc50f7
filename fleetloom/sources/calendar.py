"""Read and write the company calendar as CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.sources.schemas import CALENDAR_SCHEMA


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read and cast the four calendar columns by name. Extra columns are ignored; invalid values raise an error."""
    raw_df = spark.read.csv(path, header=True)
    raw_df = raw_df.toDF(*(name.strip().lower() for name in raw_df.columns))
    fields = (field.split() for field in CALENDAR_SCHEMA.split(", "))
    return raw_df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields)
    )


def write_calendar(calendar_df: DataFrame, path: str) -> None:
    """Write the calendar to a new folder, sorted by date."""
    calendar_df.orderBy("full_date").write.csv(path, header=True)
