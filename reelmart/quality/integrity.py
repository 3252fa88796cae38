"""Checks for the star schema's unenforced key and referential integrity constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import coalesce_zero
from reelmart.models import staging
from reelmart.operators.columns import union_all
from reelmart.operators.joins import semi_join, lookup_join, anti_join
from reelmart.schemas import MOVIE_DETAILS

_NON_NEGATIVE_COLUMNS = ("sales_amt", "audi_cnt", "scrn_cnt", "show_cnt")


def _count_check_failures(
    relation_name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    checks: dict[str, Column],
) -> DataFrame:
    """Count rows with a null or duplicate key, and rows failing each check, in a single pass."""
    failure_aggs = [
        F.count_if(condition).alias(check_name)
        for check_name, condition in checks.items()
    ]
    counts_per_key = df.groupBy(*key_columns).agg(
        F.count("*").alias("rows"), *failure_aggs
    )
    has_null_key = F.array_contains(F.array(*map(F.isnull, key_columns)), True)
    failure_counts = {
        "null_key": F.when(has_null_key, F.col("rows")),
        "duplicate_key": F.when(~has_null_key & (F.col("rows") > 1), F.col("rows")),
        **{check_name: F.col(check_name) for check_name in checks},
    }
    totals = counts_per_key.agg(
        coalesce_zero(F.sum("rows")).alias("total_rows"),
        *(
            coalesce_zero(F.sum(count)).alias(check_name)
            for check_name, count in failure_counts.items()
        ),
    )
    return totals.unpivot(
        "total_rows", list(failure_counts), "check_name", "failing_rows"
    ).select(
        F.lit(relation_name).alias("relation_name"),
        "check_name",
        "total_rows",
        "failing_rows",
    )


def check_star_schema(
    dimension: DataFrame, daily_fact: DataFrame, weekly_fact: DataFrame
) -> DataFrame:
    """Count failing rows per check for the dimension and both facts, including zero counts."""
    dimension_keys = dimension.select(
        "movie_cd", F.lit(True).alias("is_known")
    ).distinct()
    checks = {
        "orphan_movie": F.col("movie_cd").isNotNull() & F.col("is_known").isNull(),
        "bad_flag": ~F.coalesce(
            F.col("rank_old_and_new").isin("NEW", "OLD"), F.lit(False)
        ),
        "negative_measure": F.least(*_NON_NEGATIVE_COLUMNS) < 0,
    }
    facts = {
        "fact_daily_movie_stats": (daily_fact, "dt"),
        "fact_weekly_movie_stats": (weekly_fact, "year_week_time"),
    }
    fact_results = [
        _count_check_failures(
            name,
            lookup_join(fact_df, dimension_keys, "movie_cd"),
            ["movie_cd", period_column],
            checks,
        )
        for name, (fact_df, period_column) in facts.items()
    ]
    return union_all(
        [_count_check_failures("dim_movie", dimension, ["movie_cd"], {}), *fact_results]
    )


def find_missing_details(
    daily_chart: DataFrame, weekly_chart: DataFrame, details: DataFrame
) -> DataFrame:
    """Find charted movies with no stored details and report their unclassified revenue."""
    daily_totals = daily_chart.groupBy("movie_cd").agg(
        F.count("*").alias("chart_days"),
        F.sum("sales_amt").alias("daily_sales"),
        F.min("dt").alias("first_dt"),
    )
    weekly_totals = weekly_chart.groupBy("movie_cd").agg(
        F.count("*").alias("chart_weeks"), F.sum("sales_amt").alias("weekly_sales")
    )
    stored_codes = details.select(F.col("moviecd").alias("movie_cd"))
    return anti_join(
        daily_totals.join(weekly_totals, "movie_cd", "full"), stored_codes, "movie_cd"
    ).select(
        "movie_cd",
        coalesce_zero("chart_days").alias("chart_days"),
        coalesce_zero("chart_weeks").alias("chart_weeks"),
        "daily_sales",
        "weekly_sales",
        "first_dt",
        F.col("first_dt").isNull().alias("weekly_only"),
    )


def find_key_conflicts(details: DataFrame, raw_daily: DataFrame) -> DataFrame:
    """Find movie codes with conflicting details and measure their join fan-out in the daily fact."""

    def name_if_conflicting(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(column) != F.max(column)), column)

    conflicting_columns = [
        name_if_conflicting(column)
        for column in MOVIE_DETAILS.names
        if column != "moviecd"
    ]
    conflicts = (
        details.groupBy(*MOVIE_DETAILS.names)
        .count()
        .groupBy("moviecd")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("variants"),
            F.concat_ws(",", *conflicting_columns).alias("differing_columns"),
        )
        .filter(F.col("variants") > 1)
    )
    chart_totals = (
        staging.stage_daily_chart(semi_join(raw_daily, conflicts, "moviecd"))
        .groupBy("movie_cd")
        .agg(F.count("*").alias("rows"), F.sum("sales_amt").alias("sales"))
    )
    extra_variants = F.col("variants") - 1
    return (
        conflicts.withColumnRenamed("moviecd", "movie_cd")
        .join(chart_totals, "movie_cd", "left")
        .withColumn("extra_fact_rows", coalesce_zero("rows") * extra_variants)
        .withColumn("extra_sales", coalesce_zero("sales") * extra_variants)
        .drop("rows", "sales")
    )
