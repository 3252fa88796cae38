"""Data quality queries over the raw tables and response logs in a data directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.feeds.charts import DAILY, WEEKLY, ChartFeed
from reelmart.models import queries as models
from reelmart.models.current import read_daily_chart, read_weekly_chart
from reelmart.quality import feed_audits, freshness, integrity, restatements
from reelmart.sources.datasets import read_inputs


def _audit_both_charts(
    audit: Callable[[DataFrame, ChartFeed], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    daily_df, weekly_df = read_inputs(
        spark, data_dir, "daily_responses", "weekly_responses"
    )
    return audit(daily_df, DAILY).unionByName(audit(weekly_df, WEEKLY))


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numbers and release dates that become null when cast, per feed and field.

    Loads drop these values silently. ``blank`` counts empty source values, ``lost`` counts
    values that failed to parse, and ``example`` shows one of the latter.
    """
    return _audit_both_charts(feed_audits.coercion_losses, spark, data_dir)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extra and missing keys in the entries returned by the chart API.

    Loads read a fixed list of keys and would not detect either. Matching is case-sensitive, so a
    key with different casing counts as one missing and one extra.
    """
    return _audit_both_charts(feed_audits.schema_drift, spark, data_dir)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all, some or none of each date's chart requests got a valid response.

    Loading a partially covered date still overwrites all of its stored rows, so refetch such
    dates before loading.
    """
    return _audit_both_charts(feed_audits.coverage, spark, data_dir)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each raw chart's latest load lags behind the schedule.

    ``due_dt`` is the latest date requested by the chart's job. A growing lag means that the job
    is running but its data is not landing.
    """
    inputs = read_inputs(
        spark, data_dir, "job_runs", "daily_boxoffice", "weekly_boxoffice"
    )
    return freshness.chart_freshness(*inputs)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detail job's received codes, new codes and written documents per date.

    Dates are processed in order, each accounting for earlier writes. A persistent gap between new
    codes and documents indicates movies for which the detail API keeps failing.
    """
    inputs = read_inputs(
        spark, data_dir, "daily_responses", "detail_responses", "movie_details"
    )
    return feed_audits.detail_job_counts(*inputs)


def daily_chart_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2026, 2, 7)
) -> DataFrame:
    """Compare a point-in-time snapshot of the daily chart with the current values.

    This explains why a report run on ``as_of_date`` differs from one run now. ``standing`` is same,
    restated or not_yet_known; rows with an unparseable load date are never part of the snapshot.
    """
    return restatements.chart_as_of(
        *read_inputs(spark, data_dir, "daily_boxoffice"), as_of_date
    )


def restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change that a later load made to a movie's daily revenue or admissions.

    Initial loads and unchanged reloads are excluded. ``days_late`` shows how long after the chart
    date the values were restated.
    """
    return restatements.changes_between_loads(
        *read_inputs(spark, data_dir, "daily_boxoffice")
    )


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported deltas and running totals that are inconsistent with the previous day.

    The fact tables store these measures as received from the API. A day is checked only if the
    movie also has a row on the previous calendar day, and only where no operand is null.
    """
    return restatements.find_inconsistent_changes(read_daily_chart(spark, data_dir))


def daily_weekly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each movie's weekly measures with the sum of its daily measures.

    The two charts are fetched separately, so a mismatch suggests a missing day or a provisional
    week. ``verdict`` is match, differs, daily_only or weekly_only.
    """
    daily_df = read_daily_chart(spark, data_dir, "sales_amt", "audi_cnt")
    weekly_df = read_weekly_chart(spark, data_dir, "sales_amt", "audi_cnt")
    return restatements.reconcile_weekly_with_daily(daily_df, weekly_df)


def star_schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema's keys, referential integrity and value ranges.

    All three tables are checked for null and duplicate keys. The fact tables are also checked for
    unknown movies, invalid new-entry flags and negative measures. Each check returns one row,
    whether it passes or fails.
    """
    return integrity.check_star_schema(
        models.dim_movie(spark, data_dir),
        models.fact_daily_movie_stats(spark, data_dir),
        models.fact_weekly_movie_stats(spark, data_dir),
    )


def movies_missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charted movies without stored details, including those seen only in weekly charts.

    Their revenue is not attributed to any genre or nation. The detail job reads only daily charts,
    so it will never pick up a movie marked ``weekly_only``.
    """
    daily_df = read_daily_chart(spark, data_dir, "sales_amt")
    weekly_df = read_weekly_chart(spark, data_dir, "sales_amt")
    return integrity.find_missing_details(
        daily_df, weekly_df, *read_inputs(spark, data_dir, "movie_details")
    )


def detail_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie codes with conflicting details and the resulting fan-out in the daily fact.

    Each extra variant of a code duplicates all of its fact rows, inflating any revenue sum over
    the fact table. ``movie_details_upsert`` resolves these conflicts.
    """
    inputs = read_inputs(spark, data_dir, "movie_details", "daily_boxoffice")
    return integrity.find_key_conflicts(*inputs)
