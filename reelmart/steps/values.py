"""Value conversion steps, showing each result alongside its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.feeds import charts, details, schedule
from reelmart.feeds.charts import DAILY, WEEK_MODES
from reelmart.functions import dates, lists
from reelmart.functions.numbers import padded_integer
from reelmart.models import marts
from reelmart.models import queries as models
from reelmart.schemas import DETAIL_ARRAY_FIELDS, TEXT
from reelmart.sources.datasets import DataFolder
from reelmart.sources.service import chart_resource, resource


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(name)


def _read_validated_daily_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.validate_chart_responses(
        _read_input(spark, data_dir, "daily_responses"), DAILY
    )


def _read_accepted_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.get_accepted_details(
        _read_input(spark, data_dir, "detail_responses")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fields of each accepted daily entry. Unparseable values become null."""
    numeric_cols = [
        field.lower() for field, dtype in DAILY.entry.items() if dtype != TEXT
    ]
    entries = charts.explode_chart_entries(
        _read_validated_daily_charts(spark, data_dir), DAILY
    )
    return entries.filter(F.col("position").isNotNull()).select(
        "response_id", "position", *numeric_cols
    )


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed release date of each accepted daily entry."""
    raw_date = F.explode("entries.openDt").alias("sent")
    entries = _read_validated_daily_charts(spark, data_dir).select(
        "response_id", raw_date
    )
    return entries.withColumn("open_dt", dates.coerce_date("sent"))


def try_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored production year and running time as both a string and an integer."""
    return _read_input(spark, data_dir, "movie_details").select(
        "moviecd",
        "prdtyear",
        "showtm",
        padded_integer("prdtyear").alias("prdt_year"),
        padded_integer("showtm").alias("show_tm"),
    )


def split_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw weekly row's date range into start and end dates."""
    start, end = dates.parse_range_bounds("showrange")
    raw = _read_input(spark, data_dir, "weekly_boxoffice")
    return raw.select(
        "moviecd", "showrange", start.alias("start_dt"), end.alias("end_dt")
    )


def period_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chart date from each raw daily row's date range."""
    chart_date = dates.chart_day("showrange").alias("dt")
    return _read_input(spark, data_dir, "daily_boxoffice").select(
        "moviecd", "showrange", chart_date
    )


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the compact release date in each movie's stored details."""
    release_date = dates.compact_date("opendt").alias("open_dt")
    return _read_input(spark, data_dir, "movie_details").select(
        "moviecd", "opendt", release_date
    )


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ISO release date in each raw daily row."""
    release_date = dates.iso_date("trim(opendt)").alias("open_dt")
    return _read_input(spark, data_dir, "daily_boxoffice").select(
        "moviecd", "opendt", release_date
    )


def parse_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the load date of each raw daily row, in either compact or ISO format."""
    load_date = dates.either_date("load_dt").alias("loaded_on")
    return _read_input(spark, data_dir, "daily_boxoffice").select(
        "moviecd", "load_dt", load_date
    )


def week_center_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the midpoint date of each staged weekly row's week."""
    midpoint = dates.week_midpoint(F.col("start_range")).alias("week_center_dt")
    staged = models.stg_weekly_boxoffice(spark, data_dir)
    return staged.select("year_week_time", "movie_cd", "start_range", midpoint)


def coalesce_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged daily row's reported title and the coalesced title for its fact row."""
    staged = models.stg_daily_boxoffice(spark, data_dir)
    chart = staged.withColumn("reported_nm", F.col("movie_nm"))
    enriched = marts.enrich_chart(chart, models.dim_movie(spark, data_dir))
    return enriched.select("show_range", "movie_cd", "reported_nm", "movie_nm")


def cap_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the actors array of each accepted detail response to the lead actors."""
    lead_actors = lists.take_first(F.col("info.actors"), details.MAX_LEAD_ACTORS).alias(
        "actors"
    )
    return _read_accepted_details(spark, data_dir).select("response_id", lead_actors)


def default_empty_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted detail response's arrays, defaulting to empty if missing or malformed."""
    array_cols = [
        lists.coalesce_empty(F.col("info")[name]).alias(name)
        for name in DETAIL_ARRAY_FIELDS
    ]
    return _read_accepted_details(spark, data_dir).select("response_id", *array_cols)


def json_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the four array columns of each stored movie to JSON, without truncation."""
    json_cols = [lists.as_json(name).alias(name) for name in DETAIL_ARRAY_FIELDS]
    return _read_input(spark, data_dir, "movie_details").select("moviecd", *json_cols)


def first_element_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name of the first element in each of a stored movie's four array columns."""
    name_cols = [
        lists.first_element_name(name, field).alias(name)
        for name, field in DETAIL_ARRAY_FIELDS.items()
    ]
    return _read_input(spark, data_dir, "movie_details").select("moviecd", *name_cols)


def truncate_to_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each landed movie document's string fields to the detail table's column widths."""
    documents = details.parse_detail_documents(
        _read_input(spark, data_dir, "detail_files"), "file_text"
    )
    return details.to_detail_rows(documents, "url").drop(*DETAIL_ARRAY_FIELDS)


def format_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request resource and object key for each scheduled chart and each charted movie."""
    requests = schedule.build_chart_requests(
        _read_input(spark, data_dir, "job_runs"), list(WEEK_MODES)
    )
    movie_codes = charts.sightings(
        _read_input(spark, data_dir, "daily_responses")
    ).select("movie_cd")
    chart_keys = requests.select(
        "feed",
        chart_resource().alias("resource"),
        schedule.snapshot_key().alias("object_key"),
    )
    return chart_keys.union(
        movie_codes.distinct().select(
            F.lit("detail"), resource("detail"), schedule.document_key()
        )
    )
