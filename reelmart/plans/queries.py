"""Entry points that run each batch job in a scratch warehouse and return its stored output.

The data directory is read-only. Jobs that modify one of its tables work on a copy.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.feeds import charts, details, landed
from reelmart.feeds.charts import DAILY, WEEKDAY, WEEKEND, WEEKLY, ChartFeed
from reelmart.functions.dates import either_date
from reelmart.models import queries as models
from reelmart.models import staging
from reelmart.operators.columns import union_all
from reelmart.operators.joins import lookup_join
from reelmart.plans import chart_loads, detail_loads, maintenance, refresh, tables
from reelmart.plans.backfill import backfill
from reelmart.runtime import cached, run_concurrently
from reelmart.sources.datasets import SCHEMAS, DataFolder, read_inputs
from reelmart.sources.jdbc import SqlWarehouse
from reelmart.sources.warehouse import TableSpec, Warehouse

# Inclusive load date cutoff of the first batch, for jobs demonstrated over two batches.
FIRST_BATCH_THROUGH = date(2026, 2, 7)


def _open_source_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFolder, Warehouse]:
    return DataFolder(spark, data_dir), Warehouse.scratch(spark)


def loaded_by(cutoff_date: date) -> Column:
    """Return a predicate for raw chart rows with a valid load date on or before ``cutoff_date``."""
    return F.coalesce(either_date("load_dt") <= cutoff_date, F.lit(False))


def daily_chart_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily responses as CSV snapshots and read them back as typed rows.

    The latest accepted response per request is used, and rejected responses are quarantined. A
    snapshot overwrites only its own date, and only once it is fully written.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    chart_loads.publish_snapshots(warehouse, DAILY, reader.read("daily_responses"))
    return chart_loads.get_snapshot_folder(warehouse, DAILY).read()


def daily_snapshots_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into the raw daily table and return its rows.

    The latest file versions for a date are loaded together. One invalid cell or record fails the
    whole date and leaves its existing rows unchanged; ``load_error_report`` lists the errors.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    table = chart_loads.import_history(warehouse, DAILY, reader.read("daily_boxoffice"))
    chart_loads.load_landed_files(warehouse, reader.read("daily_files"))
    return table.read()


def ingest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved responses into the raw daily table and return its rows.

    Each requested date overwrites the rows stored under that load date, so reruns are idempotent.
    A date is left unchanged if a value exceeds its column width or no response was accepted.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    table = chart_loads.import_history(warehouse, DAILY, reader.read("daily_boxoffice"))
    chart_loads.load_daily_responses(warehouse, reader.read("daily_responses"))
    return table.read()


def ingest_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved responses into the raw weekly table via CSV snapshots and return its rows.

    Only full-week responses are loaded. The overwrite rules are the same as in ``ingest_daily``.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    table = chart_loads.import_history(
        warehouse, WEEKLY, reader.read("weekly_boxoffice")
    )
    chart_loads.load_weekly_responses(warehouse, reader.read("weekly_responses"))
    return table.read()


def ingest_weekend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekend and weekday charts into separate tables and return their union.

    All week modes share the same week keys, so in a single table they would be mistaken for
    restatements of each other. ``week_gb`` identifies each row's source table.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)

    def load_feed(feed: ChartFeed) -> DataFrame:
        responses = reader.read("weekly_responses")
        chart_loads.load_weekly_responses(
            warehouse, responses, week_mode=feed.week_mode
        )
        raw_df = warehouse.table(tables.raw_chart(feed)).read()
        return raw_df.select(F.lit(feed.week_mode).alias("week_gb"), "*")

    return union_all(
        run_concurrently(spark, lambda: load_feed(WEEKEND), lambda: load_feed(WEEKDAY))
    )


def chart_response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid daily and weekly responses and return their rejection reasons.

    Each response is validated independently, even if a retry succeeded. The quarantine tables
    retain the response bodies for later debugging.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)

    def quarantine_rejected(feed: ChartFeed) -> DataFrame:
        validated_df = charts.validate_chart_responses(
            reader.read(f"{feed.name}_responses"), feed
        )
        rejected_df = chart_loads.quarantine_responses(
            warehouse, feed, validated_df
        ).read()
        return rejected_df.select(
            F.lit(feed.name).alias("feed"), "response_id", "target_dt", "reason"
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: quarantine_rejected(DAILY),
            lambda: quarantine_rejected(WEEKLY),
        )
    )


def _stored_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    validated_df = landed.validate_records(
        landed.get_latest_versions(reader.read("daily_files"))
    )
    return chart_loads.store_errors(warehouse, validated_df).read()


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every record and cell in the landed CSV files that would fail the daily load.

    Only the latest version of each file is validated. A record with the wrong number of cells
    produces one error, under the column ``*``. Otherwise, there is one error per cell that cannot
    be parsed, overflows its type or exceeds its column width.
    """
    return _stored_load_errors(spark, data_dir).drop("target_dt")


def load_error_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 errors of each failed daily load, with its total error count.

    The sample is intended for attaching to alerts. Errors are ordered by file, record and column
    name.
    """
    return landed.sample_errors(_stored_load_errors(spark, data_dir))


def ingest_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append charted movies missing from the detail table and return the table's rows.

    Each new movie is written as a JSON document, listed in a manifest and loaded from there.
    Existing rows are never updated, and a movie without a valid response does not block the others.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    table = warehouse.table(tables.MOVIE_DETAILS)
    table.append(reader.read("movie_details"))
    responses = read_inputs(spark, data_dir, "daily_responses", "detail_responses")
    detail_loads.add_new_movies(warehouse, *responses)
    return table.read()


def movie_details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest responses into the detail table and return its rows.

    Titles, release dates and casts change after a movie is first stored. A valid response replaces
    all rows for its movie code, which also resolves key conflicts. ``change_kind`` is ``inserted``,
    ``updated`` or ``unchanged``, or ``kept`` for a code without a valid response.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    table = warehouse.table(tables.MOVIE_DETAILS)
    table.append(reader.read("movie_details"))
    changes = detail_loads.refresh_details(warehouse, reader.read("detail_responses"))
    return lookup_join(table.read(), changes, "moviecd").fillna({"change_kind": "kept"})


def detail_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest details of each fetched movie and read them back via the manifest.

    The export is for consumers outside the warehouse, so text is not truncated. Files from earlier
    exports are left in place but omitted from the new manifest.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    detail_loads.export_documents(warehouse, reader.read("detail_responses"))
    documents = details.parse_detail_documents(
        detail_loads.get_document_folder(warehouse).read(), "value"
    )
    return documents.toDF(*schemas.MOVIE_DETAILS.names)


def json_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detail table from the landed manifests and documents and return its rows.

    Each manifest loads atomically. JSON keys match columns case-insensitively, text is truncated to
    the column width, and a movie code found in several files is taken from the smallest URL.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = read_inputs(spark, data_dir, "load_manifests", "detail_files")
    detail_loads.load_manifests(warehouse, *inputs)
    return warehouse.table(tables.MOVIE_DETAILS).read()


def detail_response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid detail responses and return their rejection reasons.

    ``recovered`` means a later response for the movie was accepted, so no action is needed.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    validated_df = details.validate_detail_responses(reader.read("detail_responses"))
    rejected_df = details.with_recovered_flag(
        detail_loads.quarantine(warehouse, validated_df).read(), validated_df
    )
    return rejected_df.select("response_id", "movie_cd", "reason", "recovered")


def create_staging_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse whose staging views read the raw tables in ``data_dir`` in place."""
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    for _, source in refresh.STAGING_VIEWS.values():
        warehouse.attach(source, reader.path(source), SCHEMAS[source])
    refresh.publish_staging(warehouse)
    return warehouse


def refresh_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views over the raw tables and return summary metrics for each.

    The views are not materialized, so they reflect later loads immediately. The metrics are a
    sanity check on the data volume left after each cleaning step.
    """
    return refresh.staging_summary(create_staging_warehouse(spark, data_dir))


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension and both fact tables and return summary metrics for each.

    The dimension is written first and read back by both facts, keeping the three consistent. If a
    table's rebuild fails, its existing rows are preserved.
    """
    return refresh.mart_summary(
        refresh.rebuild_marts(create_staging_warehouse(spark, data_dir))
    )


def backfill_responses_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from all saved responses and return the union of both facts.

    Use a backfill to bootstrap a warehouse or recover one from the response logs. Details are
    looked up only for movies in the daily charts.
    """
    warehouse = Warehouse.scratch(spark)
    response_logs = read_inputs(
        spark, data_dir, "daily_responses", "weekly_responses", "detail_responses"
    )
    backfill(warehouse, *response_logs)
    common_columns = [
        "movie_cd",
        "movie_nm",
        *schemas.MEASURES,
        "genre_nm",
        "nation_nm",
    ]

    def read_fact(grain: str, spec: TableSpec, period_column: str) -> DataFrame:
        period_key = F.col(period_column).cast("string").alias("period_key")
        return (
            warehouse.table(spec)
            .read()
            .select(F.lit(grain).alias("grain"), period_key, *common_columns)
        )

    daily_fact = read_fact("daily", tables.DAILY_FACT, "dt")
    return daily_fact.unionByName(
        read_fact("weekly", tables.WEEKLY_FACT, "year_week_time")
    )


def fact_daily_incremental(
    spark: SparkSession, data_dir: str, first_batch_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Build the daily fact from loads up to a cutoff date, then append the later days.

    An incremental load reads and writes only days after the latest stored day. This is cheap, but
    it misses late-arriving rows and restatements, which ``fact_daily_upsert`` handles.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    raw_df = reader.read("daily_boxoffice")
    dimension = models.dim_movie(spark, data_dir)
    first_batch = raw_df.filter(loaded_by(first_batch_through))
    refresh.extend_daily_fact(
        warehouse, staging.stage_daily_chart(first_batch), dimension
    )
    return refresh.extend_daily_fact(
        warehouse, staging.stage_daily_chart(raw_df), dimension
    ).read()


def fact_weekly_incremental(
    spark: SparkSession, data_dir: str, first_batch_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Build the weekly fact from loads up to a cutoff date, then append the later weeks.

    Week keys are compared as strings. Weeks stored with provisional values are not updated;
    ``fact_weekly_upsert`` handles those.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    raw_df = reader.read("weekly_boxoffice")
    dimension = models.dim_movie(spark, data_dir)
    first_batch = raw_df.filter(loaded_by(first_batch_through))
    refresh.extend_weekly_fact(
        warehouse, staging.stage_weekly_chart(first_batch), dimension
    )
    return refresh.extend_weekly_fact(
        warehouse, staging.stage_weekly_chart(raw_df), dimension
    ).read()


def fact_daily_upsert(
    spark: SparkSession, data_dir: str, first_batch_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Upsert loads up to a cutoff date, then the rest, and return one row per day and movie.

    An older load never overwrites a newer one, so batches can be replayed or arrive out of order.
    Rows with a null day or movie code are dropped, and conflicting details cause no join fan-out.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df, stored_details = read_inputs(
        spark, data_dir, "daily_boxoffice", "movie_details"
    )
    is_first_batch = loaded_by(first_batch_through)
    maintenance.upsert_daily_fact(
        warehouse, raw_df.filter(is_first_batch), stored_details
    )
    table = maintenance.upsert_daily_fact(
        warehouse, raw_df.filter(~is_first_batch), stored_details
    )
    return table.read().drop(*tables.TIE_BREAKERS)


def fact_weekly_upsert(
    spark: SparkSession, data_dir: str, first_batch_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Upsert loads up to a cutoff date, then the rest, and return one row per week and movie.

    The merge rules match ``fact_daily_upsert``, so a week's final values replace its provisional
    ones without a full rebuild.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df, stored_details = read_inputs(
        spark, data_dir, "weekly_boxoffice", "movie_details"
    )
    is_first_batch = loaded_by(first_batch_through)
    maintenance.upsert_weekly_fact(
        warehouse, raw_df.filter(is_first_batch), stored_details
    )
    table = maintenance.upsert_weekly_fact(
        warehouse, raw_df.filter(~is_first_batch), stored_details
    )
    return table.read().select(*schemas.WEEKLY_FACT, "load_dt")


def raw_daily_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw daily table by normalizing load dates and removing exact duplicates.

    ``copies`` is the number of source rows each row represents. All restatements are retained, so
    the staging view returns the same rows from less data.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    return maintenance.compact_daily(warehouse, reader.read("daily_boxoffice")).read()


def late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving movie details into the stored daily fact and return its rows.

    The result matches a full rebuild that includes those movies, but only the partitions for days
    on which they charted are rewritten. ``repaired`` flags their rows.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = read_inputs(spark, data_dir, "movie_details", "detail_responses")
    fact_table = warehouse.table(tables.DAILY_FACT)
    _, late_movies = run_concurrently(
        spark,
        lambda: fact_table.replace(models.fact_daily_movie_stats(spark, data_dir)),
        lambda: maintenance.find_late_arriving_movies(*inputs),
    )
    maintenance.repair_daily_fact(warehouse, late_movies)
    repaired_flags = late_movies.select("movie_cd", F.lit(True).alias("repaired"))
    return lookup_join(fact_table.read(), repaired_flags, "movie_cd").fillna(
        {"repaired": False}
    )


def dim_movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each movie's title, status, release date, genre and nation.

    A version is valid from the response that introduced it until the next one that differs, which
    allows point-in-time reporting. The current version has a null ``valid_to``.
    """
    reader, warehouse = _open_source_and_warehouse(spark, data_dir)
    return maintenance.rebuild_movie_history(
        warehouse, reader.read("detail_responses")
    ).read()


def warehouse_round_trip(
    spark: SparkSession, data_dir: str, database: SqlWarehouse | None = None
) -> DataFrame:
    """Publish the weekly fact to the SQL warehouse and read it back.

    Publishing overwrites the table in a single transaction. If no database is passed or
    configured, an embedded one is used, which works only with Spark in local mode.
    """
    database = (
        database or SqlWarehouse.configured(spark) or SqlWarehouse.embedded(spark)
    )
    spec = tables.WEEKLY_FACT
    with cached(models.fact_weekly_movie_stats(spark, data_dir)) as fact_df:
        database.publish(fact_df, spec.name)
    # Partition the JDBC read by rank to avoid skew when one week holds most of the rows.
    return database.read(spec.name, spec.schema, split_by="rank")
