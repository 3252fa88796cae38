"""Report queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.current import read_daily_chart, read_weekly_chart
from reelmart.reports import estimates, genres, market, movies, people
from reelmart.runtime import materialize
from reelmart.sources.datasets import DataFolder, read_inputs
from reelmart.sources.warehouse import Warehouse


def _read_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("movie_details")


def daily_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, ticket price, a 7-day moving average and week-over-week revenue.

    The average covers the current day and the previous six, excluding dates that were never
    loaded. Comparing against the same weekday removes weekly seasonality from the trend.
    """
    chart = read_daily_chart(spark, data_dir, "sales_amt", "audi_cnt", "show_cnt")
    return market.daily_trend(chart)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily market concentration of revenue and screenings.

    Shares are derived from revenue, treating null and negative values as zero. ``sales_hhi`` is
    the Herfindahl-Hirschman index (sum of squared shares), which is 1 if one movie has all revenue.
    """
    chart = read_daily_chart(spark, data_dir, "sales_amt", "show_cnt")
    return market.concentration(chart)


def number_one_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak at the top of the daily chart and the movie that ended it.

    The top movie has the best reported rank; ties go to the larger audience, then the smaller code.
    Days without a top movie neither count towards a streak nor end it.
    """
    chart = read_daily_chart(spark, data_dir, "rank", "audi_cnt")
    return market.reigns(chart)


def chart_rank_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ranks, shares and new-entry flags, which restatements leave inconsistent.

    Movies are ranked by admissions, and ties share a rank. ``rank_gain`` is relative to the
    previous calendar day, and ``is_new`` flags only a movie's first day.
    """
    chart = read_daily_chart(spark, data_dir, "rank", "sales_amt", "audi_cnt")
    # The report scans the chart three times. Materialize it so that each pass does not re-read and
    # sort the wide raw rows to resolve restatements.
    return market.rebuilt_ranks(materialize(chart))


def weekly_chart_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily rows into a fallback chart for each week that was never loaded.

    This fills gaps in weekly trends until the week is backfilled. Movies are ranked by admissions,
    and ``chart_days`` is the number of days aggregated into each row.
    """
    chart = read_daily_chart(spark, data_dir, "sales_amt", "audi_cnt", "show_cnt")
    return market.roll_up_missing_weeks(
        chart, *read_inputs(spark, data_dir, "weekly_boxoffice")
    )


def rank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank band transitions between consecutive weekly charts.

    ``out`` means not on the chart, so entries and exits also count as transitions. Transitions
    never span a week that was not loaded.
    """
    chart = read_weekly_chart(spark, data_dir, "rank")
    return market.band_transitions(chart)


def weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekend share of each movie's weekly audience.

    Uses the latest entry for each week mode. The ratio can exceed 1 while the full-week data is
    still provisional.
    """
    return market.weekend_audiences(*read_inputs(spark, data_dir, "weekly_responses"))


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by revenue for each month and genre.

    Ties go to the smaller code, and movies with an unknown genre are ranked as a separate group.
    """
    chart = read_daily_chart(spark, data_dir, "sales_amt", "audi_cnt")
    return genres.monthly_top(chart, _read_movie_details(spark, data_dir))


def genre_nation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, admissions and screenings by month, genre and nation.

    Dashboards can filter this table on any combination of the three dimensions. ``rolled_up`` is a
    bitmask of the aggregated dimensions (month = 4, genre = 2, nation = 1), which distinguishes an
    all-genres subtotal from an unknown genre.
    """
    chart = read_daily_chart(spark, data_dir, "sales_amt", "audi_cnt", "show_cnt")
    return genres.month_genre_nation_cube(chart, _read_movie_details(spark, data_dir))


def weekly_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's weekly market share.

    A movie's revenue is split equally across its genres, so each week's shares sum to 1.
    """
    chart = read_weekly_chart(spark, data_dir, "sales_amt")
    return genres.weekly_shares(chart, _read_movie_details(spark, data_dir))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-of-week distribution of each genre's admissions.

    ``weekday_index`` is the weekday's mean audience divided by the genre's overall daily mean, so 1
    is an average day regardless of genre size.
    """
    chart = read_daily_chart(spark, data_dir, "audi_cnt")
    return genres.weekday_profile(chart, _read_movie_details(spark, data_dir))


def audience_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical audience retention by genre and week since release.

    Retention is a week's audience divided by the first week's, for movies with a first-week
    audience. The median is exact, and more robust than the mean to outliers from small openings.
    """
    chart = read_daily_chart(spark, data_dir, "audi_cnt")
    return genres.decay_curves(chart, _read_movie_details(spark, data_dir))


def movie_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each movie's chart date range, totals, peaks and latest cumulative totals.

    Totals cover loaded dates only. ``sales_acc`` and ``audi_acc`` are reported by the API and also
    include dates that were never loaded.
    """
    measures = ("rank", "sales_amt", "sales_acc", "audi_cnt", "audi_acc", "scrn_cnt")
    chart = read_daily_chart(spark, data_dir, *measures)
    return movies.lifetimes(chart)


def opening_week_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preview, opening-day, week 1 and week 2 admissions for each release.

    Weeks start from the release date in the movie details. Only compare ``fully_observed`` movies,
    whose first 14 days fall within the loaded date range.
    """
    chart = read_daily_chart(spark, data_dir, "audi_cnt")
    return movies.openings(chart, _read_movie_details(spark, data_dir))


def audience_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date each movie reached each audience milestone, ranked by days taken.

    Milestones use the reported cumulative audience. ``days_taken`` is measured from the movie's
    first chart date, and ties share a ``speed_rank``.
    """
    chart = read_daily_chart(spark, data_dir, "audi_acc")
    return movies.milestones_reached(chart)


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's runs of consecutive chart days, showing drop-outs and re-entries.

    A date with no rows for any movie is treated as not loaded and does not break a run.
    ``days_away`` is the gap since the movie's previous run.
    """
    chart = read_daily_chart(spark, data_dir, "rank", "audi_cnt")
    return movies.runs(chart)


def movie_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per movie for trend charts.

    Days off the chart get zero admissions and a forward-filled cumulative total. Values are never
    filled from later dates.
    """
    chart = read_daily_chart(spark, data_dir, "audi_cnt", "audi_acc")
    return movies.daily_series(chart)


def audience_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each movie's daily admissions.

    A spike is at least twice the maximum of the previous seven days, five or more of which must
    have a value. It suggests a special event or a reporting error.
    """
    chart = read_daily_chart(spark, data_dir, "audi_cnt")
    return movies.spikes(chart)


def release_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the same-genre competitors released within a week of each movie.

    Reports the number of competitors, their combined audience and the competitor with the largest
    audience.
    """
    chart = read_daily_chart(spark, data_dir, "audi_cnt")
    return movies.competition(chart, _read_movie_details(spark, data_dir))


def people_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box-office totals for each director and actor.

    A movie's full totals are attributed to every credited person, so rows do not sum to the market
    total. People are identified by name only.
    """
    chart = read_daily_chart(spark, data_dir, "sales_amt", "audi_cnt")
    return people.records(chart, _read_movie_details(spark, data_dir))


def comparable_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five movies most similar to each movie, for use as performance benchmarks.

    Candidates must share a director or actor. They are ranked by Jaccard similarity over people,
    genres and nations, and ties go to the smaller code.
    """
    return people.find_comparable_movies(_read_movie_details(spark, data_dir))


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate codes for the same movie so that their results can be aggregated.

    Two codes match if they share a director and a title, ignoring the title's case and whitespace.
    Matches are transitive, and the smallest code in each group is canonical.
    """
    return people.find_duplicate_groups(_read_movie_details(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of people linked by shared movies.

    Each component is named after its first member in code point order. A person with no
    collaborators forms a singleton component.
    """
    return people.find_collaboration_groups(_read_movie_details(spark, data_dir))


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each director and actor in the collaboration graph.

    ``influence`` is PageRank after 20 iterations, with edges weighted by the number of shared
    movies. Scores sum to 1, and people with no collaborators are not scored.
    """
    return people.influence(_read_movie_details(spark, data_dir))


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct charted movies per genre and month from stored daily sketches.

    Distinct counts are not additive across days, but sketches are mergeable, so any period can be
    queried without the raw rows. The standard error is below 1%.
    """
    inputs = read_inputs(spark, data_dir, "daily_boxoffice", "movie_details")
    sketches = estimates.store_movie_sketches(Warehouse.scratch(spark), *inputs)
    return estimates.estimate_distinct_movies(sketches.read())


def approx_audience_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of admissions per screening by genre, to guide screen allocation.

    Each quantile is an observed value with a rank error of at most 0.05%.
    """
    chart = read_daily_chart(spark, data_dir, "audi_cnt", "show_cnt")
    return estimates.estimate_audience_quantiles(
        chart, _read_movie_details(spark, data_dir)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies, chart dates and load dates caused by reruns in the raw daily table.

    Returns every value with a frequency of at least 1% and none below 0.5%, in a single pass
    without shuffling input rows. These are the keys that cause join skew.
    """
    return estimates.find_heavy_hitters(
        *read_inputs(spark, data_dir, "daily_boxoffice")
    )
