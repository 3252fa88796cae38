"""Storage steps. Each writes to a scratch warehouse and reads the result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.feeds import charts, details
from reelmart.feeds.charts import WEEK_MODES, WEEKLY
from reelmart.feeds.responses import is_accepted, is_successful_response
from reelmart.models import queries as models
from reelmart.operators.columns import union_all
from reelmart.plans import chart_loads, detail_loads, refresh, tables
from reelmart.plans.queries import create_staging_warehouse
from reelmart.sources.datasets import DataFolder
from reelmart.sources.documents import DocumentStore
from reelmart.sources.jdbc import SqlWarehouse
from reelmart.sources.snapshots import SnapshotStore
from reelmart.sources.warehouse import TableSpec, Warehouse
from reelmart.streaming import snapshots as landing


def _read_weekly_responses(
    spark: SparkSession, data_dir: str, week_mode: str
) -> DataFrame:
    responses = DataFolder(spark, data_dir).read("weekly_responses")
    return responses.filter(F.col("week_gb") == week_mode)


def _write_weekly_snapshots(
    spark: SparkSession, data_dir: str, week_mode: str
) -> SnapshotStore:
    warehouse = Warehouse.scratch(spark)
    feed = WEEK_MODES[week_mode]
    chart_loads.publish_snapshots(
        warehouse, feed, _read_weekly_responses(spark, data_dir, week_mode)
    )
    return chart_loads.get_snapshot_folder(warehouse, feed)


def _export_documents(spark: SparkSession, data_dir: str) -> DocumentStore:
    warehouse = Warehouse.scratch(spark)
    detail_loads.export_documents(
        warehouse, DataFolder(spark, data_dir).read("detail_responses")
    )
    return detail_loads.get_document_folder(warehouse)


def csv_snapshot_write(
    spark: SparkSession, data_dir: str, week_mode: str = "0"
) -> DataFrame:
    """Write CSV snapshots for a week mode (default: full week) and return their rows."""
    return _write_weekly_snapshots(spark, data_dir, week_mode).read()


def snapshot_publish(
    spark: SparkSession, data_dir: str, week_mode: str = "0"
) -> DataFrame:
    """Publish snapshots for a week mode (default: full week) and count the rows per load date."""
    snapshots = _write_weekly_snapshots(spark, data_dir, week_mode).read()
    return snapshots.groupBy("load_dt").agg(F.count("*").alias("row_count"))


def csv_bulk_load(
    spark: SparkSession, data_dir: str, week_mode: str = "0"
) -> DataFrame:
    """Bulk load the CSV snapshots for a week mode (default: full week) and return its raw table."""
    warehouse = Warehouse.scratch(spark)
    responses = _read_weekly_responses(spark, data_dir, week_mode)
    chart_loads.load_weekly_responses(warehouse, responses, week_mode=week_mode)
    return warehouse.table(tables.raw_chart(WEEK_MODES[week_mode])).read()


def json_document_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the movie documents and return the JSON text of each."""
    return _export_documents(spark, data_dir).read().toDF("document")


def manifest_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and optional files referenced by an export's manifest."""
    documents = _export_documents(spark, data_dir)
    optional_file_count = sum(not entry.mandatory for entry in documents.entries())
    return documents.read().agg(
        F.count("*").alias("documents"),
        F.lit(optional_file_count).alias("optional_files"),
    )


def ensure_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate and reopen the three raw tables, and return their column and row counts."""
    reader = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_and_summarize(spec: TableSpec) -> DataFrame:
        warehouse.table(spec).append(reader.read(spec.name))
        df = warehouse.table(spec).read()
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_all(map(load_and_summarize, tables.RAW_TABLES))


def replace_load_partition(
    spark: SparkSession, data_dir: str, week_mode: str = "0"
) -> DataFrame:
    """Overwrite raw weekly load-date partitions from a week mode's responses (default: full week)."""
    history = DataFolder(spark, data_dir).read("weekly_boxoffice")
    table = chart_loads.import_history(Warehouse.scratch(spark), WEEKLY, history)
    responses = _read_weekly_responses(spark, data_dir, week_mode)
    validated = charts.drop_superseded(
        charts.validate_chart_responses(responses, WEEKLY)
    )
    table.replace_partitions(
        charts.explode_chart_entries(validated.filter(is_accepted()), WEEKLY)
    )
    return table.read()


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the failed requests and return the raw weekly table, which must be unchanged."""
    reader = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = chart_loads.import_history(
        warehouse, WEEKLY, reader.read("weekly_boxoffice")
    )
    failures = reader.read("weekly_responses").filter(~is_successful_response())
    chart_loads.load_weekly_responses(warehouse, failures)
    return table.read()


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed documents to the detail table without deduplicating."""
    reader = DataFolder(spark, data_dir)
    table = Warehouse.scratch(spark).table(tables.MOVIE_DETAILS)
    table.append(reader.read("movie_details"))
    landed = details.to_detail_rows(
        details.parse_detail_documents(reader.read("detail_files"), "file_text")
    )
    table.append(landed.filter(F.col("moviecd").isNotNull()))
    return table.read()


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily staging model as a view and read it back."""
    return refresh.read_staging_view(
        create_staging_warehouse(spark, data_dir), "stg_daily_boxoffice"
    )


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the movie dimension as a table and read it back."""
    table = Warehouse.scratch(spark).table(tables.DIM_MOVIE)
    table.replace(models.dim_movie(spark, data_dir))
    return table.read()


def warehouse_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movie dimension to the SQL warehouse over JDBC and read it back."""
    database = SqlWarehouse.configured(spark) or SqlWarehouse.embedded(spark)
    database.publish(models.dim_movie(spark, data_dir), tables.DIM_MOVIE.name)
    return database.read(
        tables.DIM_MOVIE.name, tables.DIM_MOVIE.schema, split_by="open_dt"
    )


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views, rebuild all marts and return the daily fact table."""
    _, daily_fact, _ = refresh.rebuild_marts(create_staging_warehouse(spark, data_dir))
    return daily_fact.read()


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files as a stream and return each file version with its validation status."""
    warehouse = Warehouse.scratch(spark)
    landing.ingest_landed_files(
        warehouse, DataFolder(spark, data_dir).stream("daily_files")
    )
    versions = warehouse.table(landing.LANDED_VERSIONS).read()
    return versions.select("file_id", "object_key", is_accepted().alias("is_usable"))
