"""Restatement tracking and consistency checks for the daily chart."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import week_key
from reelmart.models.current import DAILY_KEY, daily_versions, precedence_columns
from reelmart.operators.latest import latest_per_key
from reelmart.schemas import DAILY_RECORD

_TRACKED_MEASURES = ("sales_amt", "audi_cnt")


def _measures_equal(left: str, right: str) -> Column:
    sales_equal, audience_equal = (
        F.col(left)[name].eqNullSafe(F.col(right)[name]) for name in _TRACKED_MEASURES
    )
    return sales_equal & audience_equal


def chart_as_of(raw_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the measures known on ``as_of_date`` and their current values, per day and movie."""
    version = F.struct(*precedence_columns(DAILY_RECORD, _TRACKED_MEASURES))
    snapshots_df = (
        daily_versions(raw_df)
        .groupBy(*DAILY_KEY)
        .agg(
            F.max(version).alias("now"),
            F.max(F.when(F.col("load_dt") <= as_of_date, version)).alias("then"),
        )
    )
    status = (
        F.when(F.col("then").isNull(), "not_yet_known")
        .when(_measures_equal("then", "now"), "same")
        .otherwise("restated")
    )
    output_fields = ("load_dt", *_TRACKED_MEASURES)
    return snapshots_df.select(
        "dt",
        "movie_cd",
        *(F.col("then")[name].alias(f"known_{name}") for name in output_fields),
        *(F.col("now")[name].alias(name) for name in output_fields),
        status.alias("standing"),
    )


def changes_between_loads(raw_df: DataFrame) -> DataFrame:
    """Return each load that changed a movie's daily revenue or admissions, with the deltas."""
    versions_df = daily_versions(raw_df).filter(F.col("load_dt").isNotNull())
    # Deduplicate so that each window partition below holds at most one row per load date.
    loads_df = latest_per_key(
        versions_df,
        [*DAILY_KEY, "load_dt"],
        precedence_columns(DAILY_RECORD, _TRACKED_MEASURES),
    )
    previous_version = F.lag("now").over(
        Window.partitionBy(*DAILY_KEY).orderBy("load_dt")
    )
    return (
        loads_df.withColumn("now", F.struct("load_dt", *_TRACKED_MEASURES))
        .withColumn("before", previous_version)
        .filter(F.col("before").isNotNull() & ~_measures_equal("before", "now"))
        .select(
            "dt",
            "movie_cd",
            "load_dt",
            F.col("before.load_dt").alias("previous_load_dt"),
            *_TRACKED_MEASURES,
            F.try_subtract("sales_amt", "before.sales_amt").alias("sales_delta"),
            (F.col("audi_cnt").cast("bigint") - F.col("before.audi_cnt")).alias(
                "audi_delta"
            ),
            F.date_diff("load_dt", "dt").alias("days_late"),
        )
    )


def find_inconsistent_changes(chart: DataFrame) -> DataFrame:
    """Find reported deltas and running totals that are inconsistent with the previous day."""
    movie_window = Window.partitionBy("movie_cd").orderBy("dt")

    def lag_column(name: str) -> Column:
        return F.lag(name).over(movie_window).cast("bigint")

    expected = {
        "sales_inten": F.try_subtract("sales_amt", lag_column("sales_amt")),
        "audi_inten": F.col("audi_cnt") - lag_column("audi_cnt"),
        "rank_inten": lag_column("rank") - F.col("rank"),
        "sales_acc": F.try_add(lag_column("sales_acc"), "sales_amt"),
        "audi_acc": F.try_add(lag_column("audi_acc"), "audi_cnt"),
    }
    checks = [
        F.struct(
            F.lit(name.replace("_", "")).alias("measure_name"),
            F.col(name).cast("bigint").alias("reported"),
            value.alias("expected"),
        )
        for name, value in expected.items()
    ]
    is_consecutive_day = F.date_diff("dt", F.lag("dt").over(movie_window)) == 1
    return (
        chart.withColumn("checks", F.when(is_consecutive_day, F.array(*checks)))
        .select("dt", "movie_cd", F.inline_outer("checks"))
        .filter(F.col("reported") != F.col("expected"))
    )


def reconcile_weekly_with_daily(chart: DataFrame, weekly_chart: DataFrame) -> DataFrame:
    """Compare each movie's weekly measures with its summed daily measures and label the result."""
    daily_totals_df = chart.groupBy(
        "movie_cd", week_key(F.col("dt")).alias("year_week_time")
    ).agg(
        F.count("*").alias("daily_rows"),
        F.struct(*(F.sum(name).alias(name) for name in _TRACKED_MEASURES)).alias(
            "daily"
        ),
    )
    weekly_df = weekly_chart.withColumn("weekly", F.struct(*_TRACKED_MEASURES))
    status = (
        F.when(F.col("weekly").isNull(), "daily_only")
        .when(F.col("daily").isNull(), "weekly_only")
        .when(_measures_equal("daily", "weekly"), "match")
        .otherwise("differs")
    )
    return daily_totals_df.join(
        weekly_df, ["movie_cd", "year_week_time"], "full"
    ).select(
        "year_week_time",
        "movie_cd",
        F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"),
        F.col("daily.sales_amt").alias("daily_sales"),
        F.col("daily.audi_cnt").alias("daily_audi"),
        F.col("weekly.sales_amt").alias("weekly_sales"),
        F.col("weekly.audi_cnt").alias("weekly_audi"),
        status.alias("verdict"),
    )
