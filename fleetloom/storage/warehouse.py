"""JDBC access to the relational database that serves the dashboards."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.session import is_local_mode

URL_SETTING = "spark.fleetloom.warehouse.url"
PROPERTY_PREFIX = "spark.fleetloom.warehouse.property."

_DERBY_CLASS = "org.apache.derby.jdbc.EmbeddedDriver"

# Tables load concurrently, but swaps are serialized because transactions on the catalog can deadlock.
_SWAP_LOCK = Lock()

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Raised when the row count in the database does not match the number of rows sent."""


@dataclass(frozen=True)
class Warehouse:
    """A JDBC connection. `properties` holds the credentials and any Spark JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    attempts: int = 3

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """Return a warehouse backed by an in-memory Derby database in Spark's JVM. Requires local mode."""
        if not is_local_mode(spark):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave its log in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:{name};create=true",
            {"driver": _DERBY_CLASS},
            batch_size=500,
        )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Warehouse":
        """Build a warehouse from the Spark config, falling back to the embedded database."""
        settings = spark.conf.getAll
        if URL_SETTING not in settings:
            return cls.embedded(spark)
        properties = {
            name.removeprefix(PROPERTY_PREFIX): value
            for name, value in settings.items()
            if name.startswith(PROPERTY_PREFIX)
        }
        return cls(settings[URL_SETTING], properties)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the query down to the database."""
        return int(
            self.read(
                spark, f"(SELECT COUNT(*) AS stored_rows FROM {table}) counted"
            ).first()[0]
        )

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite the table with `df`, even if it is empty, and return the row count.

        Rows are loaded into a staging table, which is swapped in within a single transaction. A failure
        therefore leaves the old table intact on any database that supports transactional DDL.
        """
        staging_table, row_count = self._staged(table, df)
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction(df.sparkSession, table) as (execute, exists):
            if exists:
                execute(f"DROP TABLE {table}")
            execute(rename_sql.format(staging_table, table))
        return row_count

    def replace_months(self, table: str, months: Collection[str], df: DataFrame) -> int:
        """Like `replace`, but load only the given `month` values. All other months must already match `df`.

        Falls back to a full reload if the table is missing or its row count does not match afterwards.
        """
        spark = df.sparkSession
        dialect = self._dialect(df.sparkSession)
        staging_table, _ = self._staged(table, df.filter(F.col("month").isin(*months)))
        with self._transaction(spark, table) as (execute, exists):
            if exists and months:
                month_literals = ", ".join(map(dialect.compileValue, months))
                execute(
                    f"DELETE FROM {table} WHERE CAST({dialect.quoteIdentifier('month')} AS CHAR(7)) IN ({month_literals})"
                )
                execute(f"INSERT INTO {table} SELECT * FROM {staging_table}")
            execute(f"DROP TABLE {staging_table}")
        expected_count = df.count()
        return (
            expected_count
            if exists and self.count(spark, table) == expected_count
            else self.replace(table, df)
        )

    def _staged(self, table: str, df: DataFrame) -> tuple[str, int]:
        """Load `df` into a staging table and return that table's name and row count.

        Tasks commit independently, so a task whose executor is lost just after committing is retried
        and writes duplicates. A row count check detects this and triggers a reload.
        """
        properties = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
            **self.properties,
        }
        staging_table = f"{table}_staging"
        expected_count = df.count()
        for _ in range(self.attempts):
            df.write.jdbc(
                self.url, staging_table, mode="overwrite", properties=properties
            )
            actual_count = self.count(df.sparkSession, staging_table)
            if actual_count == expected_count:
                return staging_table, actual_count
            log.warning(
                "%s holds %d rows after %d were sent",
                staging_table,
                actual_count,
                expected_count,
            )
        raise PublishError(
            f"{staging_table} didn't hold its {expected_count} rows after any of {self.attempts} attempts"
        )

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _transaction(
        self, spark: SparkSession, table: str
    ) -> Iterator[tuple[Callable[[str], object], bool]]:
        """Yield a function that executes statements in a single transaction, and whether the table exists."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        dialect = self._dialect(spark)
        options = jdbc.JdbcOptionsInWrite(
            self.url, table, spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        )
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            with _SWAP_LOCK:
                exists = jdbc.JdbcUtils.tableExists(connection, options)
                connection.setAutoCommit(False)
                yield connection.createStatement().executeUpdate, exists
                connection.commit()
        finally:
            if not connection.getAutoCommit():
                connection.rollback()
            connection.close()
