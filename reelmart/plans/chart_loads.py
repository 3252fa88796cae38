"""Load charts into their raw tables by overwriting whole load date partitions.

Each date is validated before it is written. A valid date overwrites its partition, so reruns are
idempotent. A date that fails validation or has no rows leaves its partition unchanged.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.feeds import charts, landed
from reelmart.feeds.charts import DAILY, WEEK_MODES, ChartFeed
from reelmart.feeds.responses import (
    Dates,
    is_accepted,
    to_iso_dates,
    filter_by_target_date,
)
from reelmart.functions.dates import compact_date, respell_as_iso
from reelmart.operators.columns import conform_to_schema
from reelmart.plans import tables
from reelmart.runtime import cached, run_concurrently
from reelmart.sources.snapshots import SnapshotStore
from reelmart.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load outcome for each date, keyed by ``yyyy-MM-dd``.

    ``loaded`` holds the row counts of valid dates, and ``failed`` the invalid row counts of dates
    that failed validation; rows with an invalid date are counted under None. ``empty`` holds the
    requested dates that returned no rows.
    """

    loaded: dict[str, int]
    failed: dict[str | None, int]
    empty: set[str]

    @property
    def left_out(self) -> list[str]:
        """Sorted list of the dates skipped because they failed validation or were empty."""
        return sorted(map(str, [*self.failed, *self.empty]))


def import_history(warehouse: Warehouse, feed: ChartFeed, raw_df: DataFrame) -> Table:
    """Import externally loaded raw rows, normalizing their load dates to ISO format."""
    table = warehouse.table(tables.raw_chart(feed))
    conformed_df = conform_to_schema(raw_df, feed.raw_schema)
    table.replace_partitions(
        conformed_df.withColumn("load_dt", respell_as_iso("load_dt"))
    )
    return table


def get_snapshot_folder(warehouse: Warehouse, feed: ChartFeed) -> SnapshotStore:
    """Return the store for a feed's CSV snapshots."""
    return SnapshotStore(
        warehouse.spark, warehouse.path("snapshots", feed.name), feed.record
    )


def publish_snapshots(
    warehouse: Warehouse, feed: ChartFeed, responses: DataFrame, dates: Dates = None
) -> LoadReport:
    """Publish a CSV snapshot for each non-empty requested date, without checking column widths."""
    with _extract_rows(warehouse, feed, filter_by_target_date(responses, dates)) as df:
        get_snapshot_folder(warehouse, feed).publish(df.filter(is_accepted()))
        return _validate_load_dates(df, F.when(is_accepted(), False), dates)


def load_snapshots(
    warehouse: Warehouse, feed: ChartFeed, dates: Dates = None
) -> LoadReport:
    """Load a feed's published snapshots into its raw table."""
    with cached(get_snapshot_folder(warehouse, feed).read(to_iso_dates(dates))) as df:
        report = _validate_load_dates(df, charts.exceeds_column_width(feed), dates)
        return _store_dates_and_errors(warehouse, feed, df, report)


def load_daily_responses(
    warehouse: Warehouse, responses: DataFrame, dates: Dates = None
) -> LoadReport:
    """Load saved daily responses directly into the raw daily table."""
    with _extract_rows(warehouse, DAILY, filter_by_target_date(responses, dates)) as df:
        report = _validate_load_dates(
            df, F.when(is_accepted(), charts.exceeds_column_width(DAILY)), dates
        )
        return _store_dates_and_errors(
            warehouse, DAILY, df.filter(is_accepted()), report
        )


def load_weekly_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    dates: Dates = None,
    week_mode: str = "0",
) -> LoadReport:
    """Publish one week mode's responses as snapshots, and load those into that mode's table."""
    feed = WEEK_MODES[week_mode]
    mode_responses = responses.filter(F.col("week_gb") == week_mode)
    published = publish_snapshots(warehouse, feed, mode_responses, dates)
    report = load_snapshots(
        warehouse, feed, [date.fromisoformat(day) for day in published.loaded]
    )
    return replace(report, empty=published.empty)


def load_landed_files(
    warehouse: Warehouse, files: DataFrame, dates: Dates = None
) -> LoadReport:
    """Load the latest version of each landed daily CSV file and record validation errors."""
    latest_files = landed.get_latest_versions(files, dates)
    file_dates = latest_files.select(
        compact_date("target_dt").cast("string").alias("load_dt")
    )
    with cached(landed.validate_records(latest_files)) as records:
        store_errors(warehouse, records)
        records_and_file_dates = records.unionByName(
            file_dates, allowMissingColumns=True
        )
        report = _validate_load_dates(
            records_and_file_dates, F.array_size("errors") > 0, dates
        )
        return _store_dates(warehouse, DAILY, records, report)


def quarantine_responses(
    warehouse: Warehouse, feed: ChartFeed, validated_df: DataFrame
) -> Table:
    """Append rejected responses not already in the quarantine table, and return the table."""
    table = warehouse.table(tables.chart_quarantine(feed))
    table.append_new(validated_df.filter(~is_accepted()), "response_id")
    return table


def store_errors(warehouse: Warehouse, records: DataFrame) -> Table:
    """Append CSV validation errors once per file version, and return the error table."""
    table = warehouse.table(tables.LOAD_ERRORS)
    table.append_new(landed.explode_record_errors(records), "file_id")
    return table


@contextmanager
def _extract_rows(
    warehouse: Warehouse, feed: ChartFeed, responses: DataFrame
) -> Iterator[DataFrame]:
    """Parse responses once, quarantine rejected ones and yield all non-superseded rows."""
    validated_df = charts.drop_superseded(
        charts.validate_chart_responses(responses, feed)
    )
    with cached(charts.explode_chart_entries(validated_df, feed)) as entries_df:
        quarantine_responses(warehouse, feed, entries_df)
        yield entries_df


def _validate_load_dates(df: DataFrame, is_invalid: Column, dates: Dates) -> LoadReport:
    """Classify each ``load_dt`` as loaded, failed or empty.

    A row where ``is_invalid`` is null, such as a rejected response, has no chart data. It only
    marks its date as requested.
    """
    is_invalid = F.when(is_invalid.isNotNull(), is_invalid | F.col("load_dt").isNull())
    date_counts = (
        df.groupBy("load_dt").agg(F.count(is_invalid), F.count_if(is_invalid)).collect()
    )
    requested_dates = {day for day, _, _ in date_counts if day}.union(
        to_iso_dates(dates) or ()
    )
    return LoadReport(
        loaded={
            day: total for day, total, invalid in date_counts if total and not invalid
        },
        failed={day: invalid for day, _, invalid in date_counts if invalid},
        empty=requested_dates - {day for day, total, _ in date_counts if total},
    )


def _store_dates_and_errors(
    warehouse: Warehouse, feed: ChartFeed, df: DataFrame, report: LoadReport
) -> LoadReport:
    """Concurrently write the valid partitions and the column width errors of failed dates."""
    steps = [lambda: _store_dates(warehouse, feed, df, report)]
    if report.failed:
        error_table = warehouse.table(tables.chart_errors(feed))
        log.warning("%s lists the cells that are too wide", error_table.name)
        steps.append(
            lambda: error_table.replace_partitions(charts.find_width_errors(df, feed))
        )
    return run_concurrently(warehouse.spark, *steps)[0]


def _store_dates(
    warehouse: Warehouse, feed: ChartFeed, df: DataFrame, report: LoadReport
) -> LoadReport:
    table = warehouse.table(tables.raw_chart(feed))
    if report.left_out:
        log.warning(
            "%s keeps its rows for these dates: %s", table.name, report.left_out
        )
    if report.loaded:
        table.replace_partitions(df.filter(F.col("load_dt").isin(list(report.loaded))))
    return report
