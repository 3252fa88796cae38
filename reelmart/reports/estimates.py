"""Approximate aggregations using sketches whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelmart.models.current import daily_versions
from reelmart.models.movies import with_profile
from reelmart.operators.frequent import frequent_values
from reelmart.schemas import DATE, TEXT, struct
from reelmart.sources.warehouse import Table, TableSpec, Warehouse

MOVIE_SKETCHES = TableSpec(
    "daily_movie_sketches",
    struct(dt=DATE, genre_nm=TEXT, movies=BinaryType()),
    is_mart=True,
)

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def store_movie_sketches(
    warehouse: Warehouse, raw_df: DataFrame, details: DataFrame
) -> Table:
    """Store a HyperLogLog sketch of the charted movies for each day and genre.

    Duplicate movie codes do not affect a sketch, so restatements need no deduplication first.
    """
    table = warehouse.table(MOVIE_SKETCHES)
    # Hash the movie codes first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("movie_cd"), _SKETCH_BITS)
    enriched_df = with_profile(daily_versions(raw_df), details, "genre_nm")
    table.replace(enriched_df.groupBy("dt", "genre_nm").agg(sketch.alias("movies")))
    return table


def estimate_distinct_movies(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct movie counts by month and genre, by month, by genre, and overall."""
    grains = F.lit(["month_genre", "month", "genre", "all"])
    return (
        sketches_df.withColumn("month_start", F.trunc("dt", "month"))
        .cube("month_start", "genre_nm")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("movies_estimate"),
        )
        .select("grain", "month_start", "genre_nm", "movies_estimate")
    )


def estimate_audience_quantiles(chart: DataFrame, details: DataFrame) -> DataFrame:
    """Estimate quantiles of admissions per screening for each genre."""
    valid_df = chart.filter((F.col("audi_cnt") >= 0) & (F.col("show_cnt") > 0))
    audience_per_show = F.try_divide("audi_cnt", "show_cnt")
    estimates = F.approx_percentile(
        audience_per_show, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_profile(valid_df, details, "genre_nm")
        .groupBy("genre_nm")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(raw_df: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find movie codes, date ranges and load dates present in at least ``min_share`` of rows."""
    return frequent_values(raw_df, ["moviecd", "showrange", "load_dt"], min_share)
