"""Publish tables to an external SQL warehouse over JDBC and read them back in parallel."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

SETTING_PREFIX = "spark.reelmart.jdbc."

_SETTINGS = ("url", "user", "password", "driver")
_INSERT_BATCH_SIZE = 10_000
_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class SqlWarehouse:
    """JDBC client for a database that is reachable from every executor.

    Pass credentials in ``properties`` rather than ``url`` so that Spark redacts them in plans and
    logs. ``connections`` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "SqlWarehouse | None":
        """Create a client from ``spark.reelmart.jdbc.*``, or return None if no URL is set."""
        settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None) for name in _SETTINGS
        }
        url = settings.pop("url")
        properties = {name: value for name, value in settings.items() if value}
        return cls(spark, url, properties) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "SqlWarehouse":
        """Create an in-memory Derby database. It is process-local, so Spark must run locally."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {SETTING_PREFIX}url to a database that executors can reach."
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def publish(self, df: DataFrame, table: str) -> None:
        """Atomically overwrite ``table`` with ``df``, creating the table if it does not exist.

        Rows are written to a staging table and then copied to the target in one transaction, so
        readers see either the old or the new data and a failure leaves the old data intact.
        """
        self._write(df.limit(0), table, "ignore")
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        self._write(df.limit(0), staging_table, "error")
        try:
            self._stage(df, staging_table)
            columns = ", ".join(map(self._quoted, df.columns))
            self._transact(
                f"DELETE FROM {table}",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def read(self, table: str, schema: StructType, split_by: str) -> DataFrame:
        """Read ``table``, range-partitioned on the date or numeric column ``split_by``."""
        column = self._quoted(split_by)
        lower_bound, upper_bound = self._ask(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        )
        reader = self._reader().options(dbtable=table, fetchsize=_INSERT_BATCH_SIZE)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return reader.load().to(schema)

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        """Load the staging table, retrying on a row count mismatch.

        A task that is retried after committing inserts duplicate rows.
        """
        expected_count = df.count()
        for _ in range(_MAX_STAGING_ATTEMPTS):
            self._write(df, staging_table, "append")
            if self._ask(f"SELECT COUNT(*) AS staged FROM {staging_table}") == (
                expected_count,
            ):
                return
            self._transact(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows; nothing was published."
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.options(
            numPartitions=self.connections, batchsize=_INSERT_BATCH_SIZE
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _ask(self, query: str) -> tuple:
        return tuple(self._reader().option("query", query).load().collect()[0])

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _transact(self, *statements: str) -> None:
        """Execute statements in a single transaction. Spark's JDBC source has no API for this."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
