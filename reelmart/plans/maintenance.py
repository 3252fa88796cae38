"""Maintenance between full rebuilds: upserts, late-arriving details, deduplication and history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.feeds import details
from reelmart.functions.dates import compact_date, iso_date, respell_as_iso
from reelmart.functions.lists import first_element_name
from reelmart.models import current, marts, movies
from reelmart.operators.joins import semi_join, lookup_join
from reelmart.operators.latest import latest_per_key
from reelmart.operators.versions import version_history
from reelmart.plans import tables
from reelmart.plans.detail_loads import filter_new_movies
from reelmart.runtime import cached, materialize
from reelmart.schemas import DAILY_BOXOFFICE, DAILY_RECORD, WEEKLY_RECORD
from reelmart.sources.warehouse import Table, Warehouse


def merge_chart_rows(
    table: Table,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    precedence: Sequence[str],
    stored_details: DataFrame,
) -> None:
    """Upsert chart rows into a fact table that is unique on ``key_columns`` (period and movie).

    Only the periods in the batch are rewritten. Existing and incoming rows are ranked by the same
    ``precedence``, so the merge is idempotent and independent of batch order.
    """
    incoming_df = incoming_df.withColumnRenamed("movie_nm", "reported_nm")
    order_columns = [
        "reported_nm" if column == "movie_nm" else column for column in precedence
    ]
    stored_df = table.read_beside(incoming_df).select(*incoming_df.columns)
    latest_df = latest_per_key(
        stored_df.unionByName(incoming_df), key_columns, order_columns
    )
    merged_df = latest_df.withColumn("movie_nm", F.col("reported_nm"))
    table.merge(movies.enrich_with_details(merged_df, stored_details))


def upsert_daily_fact(
    warehouse: Warehouse, raw_df: DataFrame, stored_details: DataFrame
) -> Table:
    """Upsert late and restated raw rows into the current daily fact, keeping the latest load."""
    table = warehouse.table(tables.CURRENT_DAILY_FACT)
    versions = current.daily_versions(raw_df)
    precedence = current.precedence_columns(DAILY_RECORD)
    merge_chart_rows(table, versions, current.DAILY_KEY, precedence, stored_details)
    return table


def upsert_weekly_fact(
    warehouse: Warehouse, raw_df: DataFrame, stored_details: DataFrame
) -> Table:
    """Upsert raw rows into the current weekly fact. Final figures replace provisional ones."""
    table = warehouse.table(tables.CURRENT_WEEKLY_FACT)
    week_dates = marts.week_date_columns(
        iso_date("trim(start_range)"), iso_date("trim(end_range)")
    )
    versions = current.weekly_versions(raw_df).withColumns(week_dates)
    precedence = current.precedence_columns(WEEKLY_RECORD)
    merge_chart_rows(table, versions, current.WEEKLY_KEY, precedence, stored_details)
    return table


def compact_daily(warehouse: Warehouse, raw_df: DataFrame) -> Table:
    """Write deduplicated raw daily rows with ISO load dates and occurrence counts in ``copies``."""
    table = warehouse.table(tables.COMPACTED_DAILY)
    normalized_df = raw_df.withColumn("load_dt", respell_as_iso("load_dt"))
    table.replace(
        normalized_df.groupBy(*DAILY_BOXOFFICE.names).agg(F.count("*").alias("copies"))
    )
    return table


def find_late_arriving_movies(
    stored_details: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Return title, genre and nation for each movie with a valid response but no stored details."""
    accepted_df = details.get_accepted_details(
        filter_new_movies(detail_responses, stored_details)
    )
    documents = details.get_latest_documents(accepted_df).withColumn(
        "movie_cd", F.col("movieCd")
    )
    return materialize(
        details.to_detail_rows(documents, "movie_cd").select(
            "movie_cd",
            F.col("movienm").alias("movie_nm"),
            first_element_name("genres", "genreNm").alias("genre_nm"),
            first_element_name("nations", "nationNm").alias("nation_nm"),
        )
    )


def find_late_stored_movies(fact_df: DataFrame, stored_details: DataFrame) -> DataFrame:
    """Return title, genre and nation for movies whose details were stored after some fact rows."""
    lacks_title = F.bool_or(F.col("movie_nm").isNull()).alias("lacks_title")
    unenriched_df = (
        fact_df.filter("genre_nm IS NULL AND nation_nm IS NULL")
        .groupBy("movie_cd")
        .agg(lacks_title)
    )
    enriched_df = movies.enrich_with_details(
        unenriched_df.withColumn("movie_nm", F.lit(None).cast("string")), stored_details
    )
    has_updates = (
        "coalesce(genre_nm, nation_nm, if(lacks_title, movie_nm, NULL)) IS NOT NULL"
    )
    updates_df = enriched_df.filter(has_updates).select(
        "movie_cd", "movie_nm", "genre_nm", "nation_nm"
    )
    return materialize(updates_df)


def repair_daily_fact(warehouse: Warehouse, late_movies: DataFrame) -> Table:
    """Backfill late-arriving movie attributes in the daily fact, rewriting only affected dates."""
    table = warehouse.table(tables.DAILY_FACT)
    affected_df = table.read_beside(semi_join(table.read(), late_movies, "movie_cd"))
    repairs = late_movies.select(
        "movie_cd", F.struct("movie_nm", "genre_nm", "nation_nm").alias("repair")
    )
    repair = F.col("repair")

    def apply_repair(column: str) -> Column:
        return F.when(repair.isNotNull(), repair[column]).otherwise(F.col(column))

    columns = {
        "movie_nm": F.coalesce("movie_nm", repair["movie_nm"]),
        "genre_nm": apply_repair("genre_nm"),
        "nation_nm": apply_repair("nation_nm"),
    }
    table.merge(lookup_join(affected_df, repairs, "movie_cd").withColumns(columns))
    return table


def rebuild_movie_history(warehouse: Warehouse, detail_responses: DataFrame) -> Table:
    """Rebuild the SCD Type 2 history of each movie's tracked attributes, with validity ranges."""
    attributes_df = details.get_accepted_details(detail_responses).select(
        "movie_cd",
        "fetched_at",
        "response_id",
        F.col("info.movieNm").alias("movie_nm"),
        F.col("info.prdtStatNm").alias("prdt_stat_nm"),
        compact_date("info.openDt").alias("open_dt"),
        first_element_name("info.genres", "genreNm").alias("genre_nm"),
        first_element_name("info.nations", "nationNm").alias("nation_nm"),
    )
    table = warehouse.table(tables.MOVIE_HISTORY)
    tracked_columns = list(tables.TRACKED_ATTRIBUTES)
    with cached(
        latest_per_key(attributes_df, ["movie_cd", "fetched_at"], ["response_id"])
    ) as deduped_df:
        table.replace(
            version_history(deduped_df, "movie_cd", "fetched_at", tracked_columns)
        )
    return table
