"""Movie attributes derived from the details table, which may have several rows per movie code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import compact_date
from reelmart.functions.lists import as_json, first_element_name
from reelmart.functions.text import cut_to_width
from reelmart.operators.joins import lookup_join
from reelmart.schemas import DETAIL_ARRAY_FIELDS

JSON_COLUMN_WIDTH = 500


def movie_profiles(details: DataFrame) -> DataFrame:
    """Return one row per movie code, resolving conflicts with each attribute's minimum value."""
    return details.groupBy(F.col("moviecd").alias("movie_cd")).agg(
        F.min("movienm").alias("movie_nm"),
        F.min(first_element_name("genres", "genreNm")).alias("genre_nm"),
        F.min(first_element_name("nations", "nationNm")).alias("nation_nm"),
        F.min(compact_date("opendt")).alias("open_dt"),
    )


def with_profile(
    df: DataFrame, details: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Left join attributes from :func:`movie_profiles`, without dropping or duplicating rows."""
    return lookup_join(
        df, movie_profiles(details).select("movie_cd", *attributes), "movie_cd"
    )


def enrich_with_details(chart: DataFrame, details: DataFrame) -> DataFrame:
    """Add genre and nation to chart rows and fill in missing titles, preserving the row count."""
    stored_title = F.col("movie_nm").alias("stored_nm")
    enriched = with_profile(chart, details, stored_title, "genre_nm", "nation_nm")
    return enriched.withColumn("movie_nm", F.coalesce("movie_nm", "stored_nm")).drop(
        "stored_nm"
    )


def explode_names(details: DataFrame, **kind_by_column: str) -> DataFrame:
    """Explode arrays into distinct rows of ``movie_cd``, ``kind`` and trimmed, non-empty ``name``.

    Each keyword maps an array column to the kind of its elements, as in ``actors="person"``.
    """
    structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(column)[DETAIL_ARRAY_FIELDS[column]].alias("names"),
        )
        for column, kind in kind_by_column.items()
    ]
    return (
        details.select(F.col("moviecd").alias("movie_cd"), F.inline(F.array(*structs)))
        .select("movie_cd", "kind", F.explode("names").alias("name"))
        .withColumn("name", F.trim("name"))
        .filter(F.col("name") != "")
        .distinct()
    )


def movie_people(details: DataFrame) -> DataFrame:
    """Return the distinct (``movie_cd``, ``person_nm``) pairs for all directors and actors."""
    people = explode_names(details, directors="person", actors="person")
    return people.select("movie_cd", F.col("name").alias("person_nm"))


def lists_as_json(details: DataFrame, max_bytes: int = JSON_COLUMN_WIDTH) -> DataFrame:
    """Serialise nations and genres as JSON truncated to ``max_bytes``, flagging truncated rows."""
    longest_bytes = F.greatest(
        F.octet_length("nations"), F.octet_length("genres"), F.lit(0)
    )
    return (
        details.select("moviecd", "nations", "genres")
        .distinct()
        .withColumns({"nations": as_json("nations"), "genres": as_json("genres")})
        .select(
            F.col("moviecd").alias("movie_cd"),
            cut_to_width("nations", max_bytes).alias("nations_json"),
            cut_to_width("genres", max_bytes).alias("genres_json"),
            (longest_bytes > max_bytes).alias("was_cut"),
        )
    )
