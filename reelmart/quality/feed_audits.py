"""Audits for silent load issues: failed casts, schema drift and missing movie details."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from reelmart.feeds import charts, details
from reelmart.feeds.charts import ChartFeed
from reelmart.feeds.responses import is_accepted, is_successful_response
from reelmart.functions.lists import is_list_of_objects
from reelmart.functions.text import non_empty
from reelmart.operators.columns import union_all
from reelmart.schemas import TEXT


def coercion_losses(responses: DataFrame, feed: ChartFeed) -> DataFrame:
    """Count blank values and failed casts for each typed field of the accepted entries."""
    typed_fields = {
        field: data_type
        for field, data_type in feed.entry.items()
        if data_type != TEXT or field == "openDt"
    }
    audit_columns = {}
    for field, data_type in typed_fields.items():
        field_path = f"entry.{field}"
        is_populated = F.isnotnull(non_empty(f"trim({field_path})"))
        cast_failed = is_populated & F.isnull(charts.cast_entry_field(field, data_type))
        audit_columns[f"filled_{field}"] = is_populated
        audit_columns[f"lost_{field}"] = F.when(cast_failed, F.col(field_path))

    def build_field_metrics(field: str) -> Column:
        return F.expr(f"""struct(
            '{feed.name}' AS feed, '{field}' AS field_name, count(*) AS entry_count,
            count_if(NOT filled_{field}) AS blank, count(lost_{field}) AS lost,
            min(lost_{field}) AS example
        )""")

    return (
        charts.validate_chart_responses(responses, feed)
        .select(F.explode("entries").alias("entry"))
        .withColumns(audit_columns)
        .select(F.inline(F.array(*map(build_field_metrics, typed_fields))))
        .filter(F.col("entry_count") > 0)
    )


def schema_drift(responses: DataFrame, feed: ChartFeed) -> DataFrame:
    """Report missing and unexpected entry fields, with their occurrence counts and date ranges."""
    expected_fields = F.lit(list(feed.entry))
    actual_fields = F.map_keys("entry")
    fields_by_drift_type = F.create_map(
        F.lit("missing"),
        F.array_except(expected_fields, actual_fields),
        F.lit("extra"),
        F.array_except(actual_fields, expected_fields),
    )
    drift_per_response = (
        charts.parse_chart_entries(
            responses.filter(is_successful_response()), feed, MapType(TEXT, TEXT)
        )
        .filter(is_list_of_objects(F.col("entries")))
        .select("response_id", "target_dt", F.explode("entries").alias("entry"))
        .filter(actual_fields != expected_fields)
        .select(
            "response_id",
            "target_dt",
            F.explode(fields_by_drift_type).alias("drift", "fields"),
        )
        .select(
            "response_id", "target_dt", "drift", F.explode("fields").alias("field_name")
        )
        .groupBy("field_name", "drift", "response_id", "target_dt")
        .count()
    )
    return drift_per_response.groupBy(
        F.lit(feed.name).alias("feed"), "field_name", "drift"
    ).agg(
        F.sum("count").alias("entry_count"),
        F.count("*").alias("response_count"),
        F.min("target_dt").alias("first_target_dt"),
        F.max("target_dt").alias("last_target_dt"),
    )


def coverage(responses: DataFrame, feed: ChartFeed) -> DataFrame:
    """Count total requests and those with an accepted response, per target date and week mode."""
    week_mode = F.col("week_gb") if feed.is_weekly else F.lit(None).cast("string")
    counts_per_request = (
        charts.validate_chart_responses(responses, feed)
        .groupBy(week_mode.alias("week_gb"), "target_dt", "request_id")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~is_accepted()).alias("rejected"),
        )
    )
    coverage_status = (
        F.when(F.col("answered") == F.col("requests"), "complete")
        .when(F.col("answered") > 0, "partial")
        .otherwise("unanswered")
    )
    return (
        counts_per_request.groupBy(
            F.lit(feed.name).alias("feed"), "week_gb", "target_dt"
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("rejected") < F.col("responses")).alias("answered"),
            F.sum("responses").alias("responses"),
            F.sum("rejected").alias("rejected"),
        )
        .withColumn("verdict", coverage_status)
    )


def detail_job_counts(
    daily_responses: DataFrame, detail_responses: DataFrame, stored_details: DataFrame
) -> DataFrame:
    """Compute the counts the detail job would report if run for each requested date in order.

    A new movie code with valid details is written on the first date it charts. One without valid
    details is counted as new on every date it charts.
    """
    # Each input is deduplicated before the union, so a movie has one row per date plus at most two.
    inputs = [
        charts.sightings(daily_responses).select("movie_cd", "target_dt"),
        stored_details.select(
            F.col("moviecd").alias("movie_cd"), F.lit(True).alias("stored")
        ),
        details.get_accepted_details(detail_responses).select(
            "movie_cd", F.lit(True).alias("usable")
        ),
    ]
    movie_window = Window.partitionBy("movie_cd")
    is_missing = F.count("stored").over(movie_window) == 0
    has_valid_details = F.count("usable").over(movie_window) > 0
    is_first_date = F.col("target_dt") == F.min("target_dt").over(movie_window)
    counts_per_date = (
        union_all((df.distinct() for df in inputs), fill_missing=True)
        .withColumn("is_new", is_missing & (is_first_date | ~has_valid_details))
        .withColumn("is_written", is_missing & is_first_date & has_valid_details)
        .groupBy("target_dt")
        .agg(
            F.count("*").alias("codes_received"),
            F.count_if("is_new").alias("codes_new"),
            F.count_if("is_written").alias("documents_written"),
        )
    )
    requested_dates = daily_responses.select("target_dt").distinct()
    return requested_dates.join(counts_per_date, "target_dt", "left").fillna(0)
