"""Reports on directors and actors, and on movies linked by shared credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import coalesce_zero
from reelmart.functions.text import title_key
from reelmart.models.movies import explode_names, movie_people
from reelmart.operators import co_membership
from reelmart.operators.agreement import link_items_matching_both
from reelmart.operators.components import with_component
from reelmart.operators.joins import lookup_join
from reelmart.operators.similarity import nearest_neighbours
from reelmart.runtime import run_concurrently, materialize


def records(chart: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate movie counts, revenue and admissions by person and role (director or actor)."""
    movie_totals = chart.groupBy("movie_cd").agg(
        coalesce_zero(F.sum("sales_amt")).alias("sales"),
        F.sum("audi_cnt").alias("audience"),
    )
    credits = explode_names(details, directors="director", actors="actor")
    return (
        lookup_join(credits, movie_totals, "movie_cd")
        .groupBy(F.col("name").alias("person_nm"), F.col("kind").alias("credit"))
        .agg(
            F.count("*").alias("movies"),
            F.count("sales").alias("charted_movies"),
            coalesce_zero(F.sum("sales")).alias("sales_amt"),
            coalesce_zero(F.sum("audience")).alias("audi_cnt"),
            F.min(F.struct(-coalesce_zero("sales"), "movie_cd"))["movie_cd"].alias(
                "top_movie_cd"
            ),
        )
    )


def find_comparable_movies(details: DataFrame, top_k: int = 5) -> DataFrame:
    """Find each movie's nearest neighbours by people, genres and nations.

    Only movies that share at least one person are candidates.
    """
    names = explode_names(
        details, directors="person", actors="person", genres="genre", nations="nation"
    )
    features = names.select(
        F.col("movie_cd").alias("item"),
        F.concat_ws(":", "kind", "name").alias("trait"),
        (F.col("kind") == "person").alias("is_link"),
    )
    neighbours = nearest_neighbours(features, top_k)
    return neighbours.toDF(
        "movie_cd", "place", "other_cd", "shared_traits", "similarity"
    )


def find_duplicate_groups(details: DataFrame) -> DataFrame:
    """Map each movie code to a canonical code, matching duplicates on both title and director."""
    movie_code = F.col("moviecd").alias("movie_cd")
    titles = (
        details.select(
            movie_code, F.explode(F.array("movienm", "movienmen")).alias("title")
        )
        .withColumn("title", title_key(F.col("title")))
        .filter(F.col("title") != "")
        .distinct()
    )
    directors = explode_names(details, directors="director").select("movie_cd", "name")
    edges = materialize(
        link_items_matching_both(titles, directors).toDF("movie_cd", "link")
    )
    components = (
        with_component(edges, "movie_cd", "link")
        .select("movie_cd", "component")
        .distinct()
    )
    component_stats = components.groupBy("component").agg(
        F.min("movie_cd").alias("canonical_cd"), F.count("*").alias("group_size")
    )
    return (
        details.select(movie_code)
        .distinct()
        .join(lookup_join(components, component_stats, "component"), "movie_cd", "left")
        .select(
            "movie_cd",
            F.coalesce("canonical_cd", "movie_cd").alias("canonical_cd"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_collaboration_groups(details: DataFrame) -> DataFrame:
    """Find the connected components of people linked by shared movies."""
    credits = materialize(movie_people(details))
    component_credits = materialize(with_component(credits, "person_nm", "movie_cd"))
    people = component_credits.select("person_nm", "component").distinct()
    component_stats = component_credits.groupBy("component").agg(
        F.min("person_nm").alias("group_nm"),
        F.count_distinct("person_nm").alias("group_people"),
        F.count_distinct("movie_cd").alias("group_movies"),
    )
    return lookup_join(people, component_stats, "component").drop("component")


def influence(
    details: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's degree, weighted degree and PageRank in the collaboration graph."""
    memberships = co_membership.shared_memberships(
        movie_people(details).toDF("group", "member")
    )
    partner_counts, scores = run_concurrently(
        details.sparkSession,
        lambda: materialize(co_membership.count_partners(memberships)),
        lambda: co_membership.page_rank(memberships, iterations, damping),
    )
    return partner_counts.join(scores, "member").toDF(
        "person_nm", "partners", "strength", "influence"
    )
