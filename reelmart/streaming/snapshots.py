"""Incremental ingestion of daily CSV files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.feeds import landed
from reelmart.feeds.responses import is_accepted
from reelmart.functions.dates import compact_date
from reelmart.operators.joins import semi_join, anti_join
from reelmart.plans.tables import BY_LOAD_DAY
from reelmart.runtime import cached
from reelmart.schemas import BIGINT, DAILY_RECORD, TIMESTAMP, TEXT, raw_fields, struct
from reelmart.sources.warehouse import Table, TableSpec, Warehouse
from reelmart.streaming.runner import run_stream

LANDED_ROWS = TableSpec(
    "daily_boxoffice_landed",
    struct(**raw_fields(DAILY_RECORD), file_id=BIGINT),
    BY_LOAD_DAY,
)

# One row per landed file version. Invalid versions have a rejection reason.
LANDED_VERSIONS = TableSpec(
    "landed_versions",
    struct(
        file_id=BIGINT,
        object_key=TEXT,
        target_dt=TEXT,
        landed_at=TIMESTAMP,
        reason=TEXT,
    ),
)


def _validate_files(files: DataFrame, records: DataFrame) -> DataFrame:
    record_error = landed.first_error_reason()
    invalid_record_no = F.when(record_error.isNotNull(), F.col("record_no"))
    file_stats = records.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.min_by(record_error, invalid_record_no).alias("fault"),
    )
    reason = (
        F.when(compact_date("target_dt").isNull(), "bad_date")
        .when(F.col("records").isNull(), "no_records")
        .otherwise(F.col("fault"))
    )
    return files.join(file_stats, "file_id", "left").withColumn("reason", reason)


def ingest_landed_files(warehouse: Warehouse, file_stream: DataFrame) -> Table:
    """Load the latest valid version of each file. Invalid versions never overwrite existing data."""
    table = warehouse.table(LANDED_ROWS)
    versions = warehouse.table(LANDED_VERSIONS)

    def read_versions(files: DataFrame) -> DataFrame:
        return semi_join(versions.read(), files, "object_key")

    def process_batch(files: DataFrame, _: int) -> None:
        with cached(landed.validate_records(files)) as records:
            new_versions = anti_join(
                _validate_files(files, records), read_versions(files), "file_id"
            )
            versions.append(new_versions.hint("rebalance"))
            with cached(read_versions(files).filter(is_accepted())) as valid_versions:
                latest_versions = landed.get_latest_versions(valid_versions)
                superseded_ids = anti_join(
                    valid_versions, latest_versions, "file_id"
                ).select("file_id")
                # A new version may have a different date, so rewrite the partitions of all valid versions.
                affected_partitions = table.stored_partitions_of(
                    valid_versions.withColumnRenamed("target_dt", "load_dt")
                )
                ids_to_remove = superseded_ids.union(files.select("file_id"))
                unchanged = anti_join(
                    table.read(affected_partitions), ids_to_remove, "file_id"
                )
                incoming = semi_join(records, latest_versions, "file_id").select(
                    *unchanged.columns
                )
                table.merge(
                    unchanged.unionByName(incoming), covering=affected_partitions
                )

    run_stream(warehouse, LANDED_ROWS.name, file_stream, process_batch)
    return table
