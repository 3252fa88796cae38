"""Build the staging views and the star schema from the raw tables, in full or incrementally."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.models import marts, staging
from reelmart.operators.columns import union_all
from reelmart.plans import tables
from reelmart.runtime import run_concurrently
from reelmart.sources.warehouse import Table, TableSpec, Warehouse

# Maps each staging view to its SQL builder and raw source table.
STAGING_VIEWS = {
    "stg_daily_boxoffice": (staging.daily_chart_sql, "daily_boxoffice"),
    "stg_weekly_boxoffice": (staging.weekly_chart_sql, "weekly_boxoffice"),
    "stg_movie_info": (staging.movie_info_sql, "movie_details"),
}


def publish_staging(warehouse: Warehouse) -> None:
    """Create or replace the staging views in the raw schema. Fails if a raw table is missing."""
    for view, (build_sql, source) in STAGING_VIEWS.items():
        query = build_sql(warehouse.raw_name(source))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.raw_name(view)} AS {query}"
        )


def read_staging_view(warehouse: Warehouse, view: str) -> DataFrame:
    """Read a staging view as a DataFrame."""
    return warehouse.spark.table(warehouse.raw_name(view))


def _rebuild_dimension(warehouse: Warehouse) -> Table:
    dimension = warehouse.table(tables.DIM_MOVIE)
    dimension.replace(
        marts.build_movie_dimension(read_staging_view(warehouse, "stg_movie_info"))
    )
    return dimension


def rebuild_marts(warehouse: Warehouse) -> list[Table]:
    """Rebuild the dimension, then both facts, from the staging views and return all three tables."""
    dimension = _rebuild_dimension(warehouse)

    def rebuild_fact(
        spec: TableSpec, model: Callable[..., DataFrame], view: str
    ) -> Table:
        fact_table = warehouse.table(spec)
        fact_table.replace(model(read_staging_view(warehouse, view), dimension.read()))
        return fact_table

    fact_tables = run_concurrently(
        warehouse.spark,
        lambda: rebuild_fact(
            tables.DAILY_FACT, marts.daily_fact, "stg_daily_boxoffice"
        ),
        lambda: rebuild_fact(
            tables.WEEKLY_FACT, marts.weekly_fact, "stg_weekly_boxoffice"
        ),
    )
    return [dimension, *fact_tables]


def extend_marts(warehouse: Warehouse) -> list[Table]:
    """Like :func:`rebuild_marts`, but only append newer days and weeks to the facts."""
    dimension = _rebuild_dimension(warehouse)
    return [
        dimension,
        extend_daily_fact(
            warehouse,
            read_staging_view(warehouse, "stg_daily_boxoffice"),
            dimension.read(),
        ),
        extend_weekly_fact(
            warehouse,
            read_staging_view(warehouse, "stg_weekly_boxoffice"),
            dimension.read(),
        ),
    ]


def days_after(daily_chart: DataFrame, watermark: date | None) -> DataFrame:
    """Return staged rows dated after ``watermark``, or all rows if it is None."""
    if watermark is None:
        return daily_chart
    # The dt filter implies this one, but only this one can be pushed down to the Parquet scan.
    pushdown_filter = F.col("show_range") > watermark.isoformat().replace("-", "")
    return daily_chart.filter(pushdown_filter & (F.col("dt") > watermark))


def weeks_after(weekly_chart: DataFrame, watermark: str | None) -> DataFrame:
    """Return staged rows whose week key sorts after ``watermark``, or all rows if it is None."""
    return (
        weekly_chart
        if watermark is None
        else weekly_chart.filter(F.col("year_week_time") > watermark)
    )


def extend_daily_fact(
    warehouse: Warehouse, daily_chart: DataFrame, dimension: DataFrame
) -> Table:
    """Append days after the latest stored day, or all rows if the fact has no days yet.

    Existing rows are never updated, so late-arriving rows and restatements require a full rebuild.
    """
    table = warehouse.table(tables.DAILY_FACT)
    watermark = table.last_partition()
    new_rows = days_after(
        daily_chart, date.fromisoformat(watermark) if watermark else None
    )
    table.append(marts.daily_fact(new_rows, dimension))
    return table


def extend_weekly_fact(
    warehouse: Warehouse, weekly_chart: DataFrame, dimension: DataFrame
) -> Table:
    """Append weeks after the latest stored week, or all rows if the fact has no weeks yet.

    Weeks stored with provisional values are not updated until the next full rebuild.
    """
    table = warehouse.table(tables.WEEKLY_FACT)
    watermark = (
        table.read().agg(F.max("year_week_time")).first()[0]
        if table.partitions()
        else None
    )
    table.append(marts.weekly_fact(weeks_after(weekly_chart, watermark), dimension))
    return table


def staging_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, movie count, date range and total revenue of each staging view."""
    date_columns = dict(zip(STAGING_VIEWS, ("dt", "start_range", "open_dt")))
    return union_all(
        _summarize_relation(
            view,
            read_staging_view(warehouse, view),
            [F.min(date_column).alias("first_dt"), F.max(date_column).alias("last_dt")],
            totals=["sales_amt"],
        )
        for view, date_column in date_columns.items()
    )


def mart_summary(mart_tables: list[Table]) -> DataFrame:
    """Return each mart's row, movie and non-null genre counts, with total revenue and admissions."""
    rows_with_genre = F.count("genre_nm").alias("rows_with_genre")
    return union_all(
        _summarize_relation(
            table.spec.name,
            table.read(),
            [rows_with_genre],
            totals=["sales_amt", "audi_cnt"],
        )
        for table in mart_tables
    )


def _split_codes_from_measures(df: DataFrame) -> DataFrame:
    """Split each row in two: one with only the movie code, and one with all other columns.

    Counting distinct codes makes Spark shuffle the other aggregates once per task and code.
    Without a code, the measures partially aggregate to one row per task, still in a single scan.
    """
    is_measure_row = F.col("has_figures")
    value_columns = [column for column in df.columns if column != "movie_cd"]
    return df.withColumn("has_figures", F.explode(F.lit([False, True]))).select(
        is_measure_row,
        F.when(~is_measure_row, F.col("movie_cd")).alias("movie_cd"),
        *(
            F.when(is_measure_row, F.col(column)).alias(column)
            for column in value_columns
        ),
    )


def _summarize_relation(
    relation_name: str, df: DataFrame, extra_aggs: list[Column], totals: list[str]
) -> DataFrame:
    sum_aggs = [
        (F.sum(column) if column in df.columns else F.lit(None).cast("bigint")).alias(
            column
        )
        for column in totals
    ]
    return _split_codes_from_measures(df).agg(
        F.lit(relation_name).alias("relation_name"),
        F.count_if("has_figures").alias("row_count"),
        F.count_distinct("movie_cd").alias("movies"),
        *extra_aggs,
        *sum_aggs,
    )
