"""Materialize reports as mart tables for dashboards.

Reports are built from the current fact tables maintained by the upserts, so restatements are
resolved once at load time rather than again for every report.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from reelmart.models.current import DAILY_KEY, WEEKLY_KEY
from reelmart.plans import tables
from reelmart.reports import genres, market, movies, people
from reelmart.schemas import MEASURES, struct
from reelmart.sources.warehouse import Table, TableSpec, Warehouse


def _read_daily_fact(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.existing(tables.CURRENT_DAILY_FACT)
        .read()
        .select(*DAILY_KEY, *MEASURES)
    )


def _read_weekly_fact(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.existing(tables.CURRENT_WEEKLY_FACT)
        .read()
        .select(*WEEKLY_KEY, *MEASURES)
    )


def _read_movie_details(warehouse: Warehouse) -> DataFrame:
    return warehouse.existing(tables.MOVIE_DETAILS).read()


# Table name -> (report function, *input readers). See the query of the same name for details.
REPORTS: dict[str, tuple[Callable[..., DataFrame], ...]] = {
    "daily_market_trend": (market.daily_trend, _read_daily_fact),
    "market_concentration": (market.concentration, _read_daily_fact),
    "number_one_reigns": (market.reigns, _read_daily_fact),
    "chart_rank_rebuild": (market.rebuilt_ranks, _read_daily_fact),
    "rank_transitions": (market.band_transitions, _read_weekly_fact),
    "monthly_top_movies": (genres.monthly_top, _read_daily_fact, _read_movie_details),
    "genre_nation_cube": (
        genres.month_genre_nation_cube,
        _read_daily_fact,
        _read_movie_details,
    ),
    "weekly_genre_share": (
        genres.weekly_shares,
        _read_weekly_fact,
        _read_movie_details,
    ),
    "weekday_seasonality": (
        genres.weekday_profile,
        _read_daily_fact,
        _read_movie_details,
    ),
    "audience_decay_curve": (
        genres.decay_curves,
        _read_daily_fact,
        _read_movie_details,
    ),
    "movie_lifetime_summary": (movies.lifetimes, _read_daily_fact),
    "opening_week_performance": (
        movies.openings,
        _read_daily_fact,
        _read_movie_details,
    ),
    "audience_milestones": (movies.milestones_reached, _read_daily_fact),
    "chart_runs": (movies.runs, _read_daily_fact),
    "movie_daily_series": (movies.daily_series, _read_daily_fact),
    "audience_spikes": (movies.spikes, _read_daily_fact),
    "release_competition": (movies.competition, _read_daily_fact, _read_movie_details),
    "people_box_office": (people.records, _read_daily_fact, _read_movie_details),
}


def store_report(warehouse: Warehouse, name: str) -> Table:
    """Rebuild one report's table. On failure, the table keeps its existing rows."""
    build_report, *readers = REPORTS[name]
    report_df = build_report(*(reader(warehouse) for reader in readers))
    schema = struct(**{field.name: field.dataType for field in report_df.schema})
    table = warehouse.table(TableSpec(name, schema, is_mart=True))
    table.replace(report_df)
    return table


def store_reports(
    warehouse: Warehouse, names: Collection[str] | None = None
) -> list[Table]:
    """Rebuild the tables for the named reports, or for all reports if none are given."""
    return [store_report(warehouse, name) for name in names or REPORTS]
