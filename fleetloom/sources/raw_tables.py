"""Read raw tables stored as `<name>.parquet`, either a single file or a folder of part files."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.session import configure_session
from fleetloom.sources.schemas import RAW_SCHEMAS


class RawTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        # The braces turn the path into a glob; otherwise readStream rejects a single file.
        return self.spark.readStream.schema(RAW_SCHEMAS[name]).parquet(
            f"{self.folder}/{{{name}}}.parquet"
        )
