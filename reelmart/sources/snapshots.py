"""Date-partitioned CSV snapshots of a chart, for consumers outside the warehouse."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.schemas import TEXT, Fields, raw_fields, struct

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class SnapshotStore:
    """The CSV snapshots of one chart. Headers use the service's field names from ``record``."""

    spark: SparkSession
    path: str
    record: Fields

    def publish(self, df: DataFrame) -> None:
        """Overwrite only the snapshots for the ``load_dt`` values present in ``df``.

        Output is not visible until all files are written. Large partitions span several files.
        """
        columns = [F.col(field.lower()).alias(field) for field in self.record]
        first_column = next(iter(self.record))
        (
            df.select(*columns, F.col("load_dt").alias("snapshot"))
            # Spreadsheets need a BOM to detect UTF-8, and Spark has no option to write one.
            .withColumnRenamed(first_column, _BYTE_ORDER_MARK + first_column)
            .hint("rebalance", "snapshot")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS)
            .partitionBy("snapshot")
            .csv(self.path)
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read all snapshots, or the given ``yyyy-MM-dd`` dates, matching columns by position."""
        fields = raw_fields(self.record)
        df = (
            self.spark.read.schema(struct(**fields, snapshot=TEXT))
            .options(multiLine="true", mode="FAILFAST", **_CSV_OPTIONS)
            .csv(self.path)
        )
        if dates is not None:
            df = df.filter(F.col("snapshot").isin(list(dates)))
        return df.select(*fields)
