"""The warehouse: partitioned Parquet tables in a raw schema and a mart schema.

Every replacement is a dynamic partition overwrite. Spark stages the new files and commits them
only after the whole job succeeds, so a failed job leaves the existing data readable.
Plain Parquet has no transactions: use a single writer per table.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.columns import project
from reelmart.operators.joins import anti_join
from reelmart.runtime import (
    get_materialized_folder,
    materialize,
    release,
    scratch_folder,
)
from reelmart.sources.paths import (
    get_absolute_path,
    make_dirs,
    path_exists,
    read_text_file,
    write_text_file,
)

RAW_SCHEMA = "raw_data"
MART_SCHEMA = "analytics"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition value as a string, such as "2026-02-09", or None for the null partition.
PartitionValue = str | None


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been created."""


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column, with an expression to derive it if the input lacks it.

    Jobs list a table's partitions, so cardinality must be low: dates, or a fixed range.
    """

    column: str
    value: Callable[[], Column] | None = None
    sql_type: str = "date"


# Spark only stages overwrites of partitioned tables, so other tables get a constant partition.
SINGLE_PARTITION = Partitioning("part", lambda: F.lit(0), "int")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning, independent of any warehouse."""

    name: str
    schema: StructType
    partitioning: Partitioning = SINGLE_PARTITION
    is_mart: bool = False

    @property
    def file_schema(self) -> StructType:
        """The schema of the data files, which excludes the partition column."""
        column = self.partitioning.column
        return StructType([field for field in self.schema if field.name != column])


def _parse_partition_value(path: str) -> PartitionValue:
    value = path.rpartition("=")[2].partition("/")[0]
    return None if value == _NULL_PARTITION else value


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _qualify_name(schema_name: str, name: str) -> str:
    return f"{_quote_identifier(schema_name)}.{_quote_identifier(name)}"


def _quote_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


@dataclass(frozen=True)
class Table:
    """A warehouse table. Writes match columns by name and ignore extra columns."""

    spark: SparkSession
    name: str
    spec: TableSpec
    location: str

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.name)
        if partitions is not None:
            value = F.col(self.spec.partitioning.column).cast("string")
            partition_names = [partition or _NULL_PARTITION for partition in partitions]
            df = df.filter(
                F.coalesce(value, F.lit(_NULL_PARTITION)).isin(partition_names)
            )
        return project(df, self.spec.schema)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that a merge of ``df`` must rewrite."""
        return self.read(self.stored_partitions_of(df))

    def partitions(self) -> set[PartitionValue]:
        """Return the partition values registered in the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_value(row.partition) for row in rows}

    def last_partition(self) -> PartitionValue:
        """Return the highest non-null partition value that has rows, without a full table scan."""
        newest_first = sorted(self.partitions() - {None}, reverse=True)
        return next(
            (value for value in newest_first if not self.read([value]).isEmpty()), None
        )

    def stored_partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        """Return the partition values of ``df`` that already exist in the table."""
        existing = self.partitions()
        if not existing:
            return existing
        incoming = df.select(self._partition().cast("string")).distinct().collect()
        return existing & {value for (value,) in incoming}

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, overwrite=False)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append only the rows whose key is not in the table, making the call idempotent."""
        new_df = anti_join(df, self.read(), key) if self.partitions() else df
        # There are usually few new rows, so rebalance to avoid writing a small file per task.
        self.append(new_df.hint("rebalance"))

    def replace_partitions(
        self, df: DataFrame, covering: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, which may itself read from this table.

        Partitions in ``covering`` that receive no rows are truncated; all others are unchanged.
        """
        observation = Observation() if covering else None
        self._write(df, overwrite=True, written=observation)
        overwritten = (
            {row.value for row in observation.get["partitions"]} if covering else set()
        )
        for partition in set(covering) - overwritten:
            self.clear(partition)

    def merge(self, df: DataFrame, covering: Collection[PartitionValue] = ()) -> None:
        """Run a recoverable :meth:`replace_partitions` for data derived from the rows it replaces.

        ``df`` is staged in scratch space until the overwrite commits. If the job is killed during
        the commit, the next job that opens the table for writing replays the overwrite.

        A cached ``df`` is written from its cache, so the staged copy is read only for recovery. If
        it also overwrites nothing, a crash cannot lose existing data and staging is skipped.
        """
        if df.is_cached and not covering and not self.stored_partitions_of(df):
            self.replace_partitions(df)
            return
        staged_df = materialize(project(df, self.spec.schema))
        pending = {
            "rows": get_materialized_folder(staged_df),
            "covering": list(covering),
        }
        write_text_file(self.spark, self._merge_note, json.dumps(pending))
        if df.is_cached:
            self._swap_in(df, covering)
        else:
            self.finish_merge()
        release(staged_df)

    def finish_merge(self) -> None:
        """Commit the staged data of a pending merge, if there is one."""
        if marker_json := read_text_file(self.spark, self._merge_note):
            pending = json.loads(marker_json)
            staged_df = self.spark.read.schema(self.spec.schema).parquet(
                pending["rows"]
            )
            self._swap_in(staged_df, pending["covering"])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, covering=self.partitions())

    def clear(self, partition: PartitionValue) -> None:
        """Truncate one partition. Loads never do this automatically on empty input."""
        column = self.spec.partitioning.column
        null_columns = ", ".join("NULL" for _ in self.spec.file_schema)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({column} = {_quote_literal(partition)}) "
            f"SELECT {null_columns} WHERE false"
        )

    @property
    def _merge_note(self) -> str:
        return f"{self.location}/_pending_merge"

    def _swap_in(self, df: DataFrame, covering: Collection[PartitionValue]) -> None:
        self.replace_partitions(df, covering)
        write_text_file(self.spark, self._merge_note, "")

    def _partition(self) -> Column:
        partitioning = self.spec.partitioning
        return (
            partitioning.value() if partitioning.value else F.col(partitioning.column)
        )

    def _write(
        self, df: DataFrame, overwrite: bool, written: Observation | None = None
    ) -> None:
        column = self.spec.partitioning.column
        partitioned_df = df.withColumn(column, self._partition())
        output_df = partitioned_df.selectExpr(*self.spec.file_schema.names, column)
        if self.spec.partitioning is not SINGLE_PARTITION:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", column)
        if written:
            value = F.struct(F.col(column).cast("string").alias("value"))
            output_df = output_df.observe(
                written, F.collect_set(value).alias("partitions")
            )
        output_df.write.insertInto(self.name, overwrite=overwrite)
        # Streaming writes use a separate session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class Warehouse:
    """Tables, snapshots and streaming checkpoints under a root accessible to all executors."""

    spark: SparkSession
    root: str
    raw_schema: str = RAW_SCHEMA
    mart_schema: str = MART_SCHEMA

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with unique schema names in the session's scratch space."""
        suffix = uuid.uuid4().hex[:12]
        raw_schema = f"{RAW_SCHEMA}_{suffix}"
        mart_schema = f"{MART_SCHEMA}_{suffix}"
        return cls(spark, scratch_folder(spark), raw_schema, mart_schema)

    @cached_property
    def _absolute_root(self) -> str:
        # The catalog would resolve a relative path against its own directory.
        return get_absolute_path(self.spark, self.root)

    def path(self, *parts: str) -> str:
        """Return an absolute path under the warehouse root."""
        return "/".join([self._absolute_root, *parts])

    def raw_name(self, name: str) -> str:
        """Return the qualified name of a table or view in the raw schema."""
        return _qualify_name(self.raw_schema, name)

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating the schema and table if they do not exist."""
        table = self._opened(spec)
        table.finish_merge()
        return table

    def _opened(self, spec: TableSpec) -> Table:
        schema_name = self._schema_of(spec)
        name = _qualify_name(schema_name, spec.name)
        self._create_schema(schema_name)
        if self.spark.catalog.tableExists(name):
            self._require_own(name, self._location(spec))
        else:
            self._create_table(name, spec, self._location(spec))
        return Table(self.spark, name, spec, self._location(spec))

    def existing(self, spec: TableSpec) -> Table:
        """Open a table created by this or an earlier session, or raise ``MissingTableError``."""
        schema_name = self._schema_of(spec)
        in_catalog = self.spark.catalog.tableExists(
            _qualify_name(schema_name, spec.name)
        )
        if not in_catalog and not path_exists(self.spark, self._location(spec)):
            raise MissingTableError(
                f"There is no table {schema_name}.{spec.name} in {self.root}."
            )
        return self._opened(spec)

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet data as a raw table, for reading only."""
        self._create_schema(self.raw_schema)
        self.spark.catalog.createTable(self.raw_name(name), path, "parquet", schema)

    def _schema_of(self, spec: TableSpec) -> str:
        return self.mart_schema if spec.is_mart else self.raw_schema

    def _location(self, spec: TableSpec) -> str:
        # Named like an input dataset, so reports can use the raw schema as their data directory.
        return self.path(self._schema_of(spec), f"{spec.name}.parquet")

    def _create_schema(self, schema_name: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema_name)} "
            f"LOCATION {_quote_literal(self.path(schema_name))}"
        )

    def _create_table(self, name: str, spec: TableSpec, location: str) -> None:
        partitioning = spec.partitioning
        location_existed = path_exists(self.spark, location)
        # The directory lets later sessions discover the table even while it is empty.
        make_dirs(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE {name} ({spec.file_schema.toDDL()}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({partitioning.column} {partitioning.sql_type}) "
            f"LOCATION {_quote_literal(location)}"
        )
        # Without a metastore, each session's catalog starts empty, so recover existing partitions.
        if location_existed:
            self.spark.catalog.recoverPartitions(name)

    def _require_own(self, name: str, location: str) -> None:
        """Raise unless the catalog table uses dynamic overwrite and is stored at ``location``."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        metadata = {row.col_name: row.data_type for row in rows}
        if (
            "partitionoverwritemode=dynamic"
            not in metadata.get("Storage Properties", "").lower()
        ):
            raise ValueError(
                f"{name} lacks the option partitionOverwriteMode 'dynamic', "
                "so replacing one partition would erase the others."
            )
        if get_absolute_path(self.spark, metadata["Location"]) != location:
            raise ValueError(
                f"{name} lies in {metadata['Location']}, outside this warehouse. "
                "Warehouses that share a catalog need schema names of their own."
            )
