"""Streaming jobs that update chart metrics from incoming responses and restated loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.feeds import charts
from reelmart.feeds.charts import DAILY, ENTRY_RECENCY_COLUMNS
from reelmart.functions.dates import chart_day
from reelmart.functions.numbers import coalesce_zero
from reelmart.models import current
from reelmart.models.movies import with_profile
from reelmart.operators.columns import with_model_names
from reelmart.operators.joins import anti_join
from reelmart.operators.latest import latest_per_key
from reelmart.plans.chart_loads import quarantine_responses
from reelmart.plans.maintenance import merge_chart_rows
from reelmart.plans.tables import BY_DAY, BY_WEEK_KEY
from reelmart.runtime import cached, materialize, release
from reelmart.schemas import BIGINT, DATE, TIMESTAMP, INT, TEXT, struct
from reelmart.sources.warehouse import Table, TableSpec, Warehouse
from reelmart.streaming.runner import run_stream

# Kept in the live fact table only to resolve precedence between stored rows and incoming entries.
ENTRY_LINEAGE_FIELDS = {
    "reported_nm": TEXT,
    "target_dt": TEXT,
    "fetched_at": TIMESTAMP,
    "response_id": BIGINT,
    "position": INT,
}

LIVE_DAILY_FACT = TableSpec(
    "fact_daily_live",
    struct(**schemas.DAILY_FACT, **ENTRY_LINEAGE_FIELDS),
    BY_DAY,
    is_mart=True,
)

LIVE_WEEKLY_CHART = TableSpec(
    "weekly_chart_live",
    struct(
        **current.version_fields(schemas.WEEKLY_RECORD),
        first_load_dt=DATE,
        rows_seen=BIGINT,
        batch_no=BIGINT,
    ),
    BY_WEEK_KEY,
    is_mart=True,
)

_SUM_COLUMNS = ("sales_amt", "audi_cnt")
_CONTRIBUTION_ORDER = current.precedence_columns(schemas.DAILY_RECORD, _SUM_COLUMNS)
_DAILY_TYPES = current.version_fields(schemas.DAILY_RECORD)

# The current row for each day and movie, from which the genre totals are aggregated.
GENRE_CONTRIBUTIONS = TableSpec(
    "genre_contributions",
    struct(
        dt=DATE,
        movie_cd=TEXT,
        **{name: _DAILY_TYPES[name] for name in _CONTRIBUTION_ORDER},
    ),
    BY_DAY,
)

GENRE_TOTALS = TableSpec(
    "daily_genre_totals",
    struct(dt=DATE, genre_nm=TEXT, movies=BIGINT, sales_amt=BIGINT, audi_cnt=BIGINT),
    is_mart=True,
)


def maintain_daily_fact(
    warehouse: Warehouse, response_stream: DataFrame, details: DataFrame
) -> Table:
    """Upsert the latest fact row for each day and movie, and quarantine invalid responses."""
    table = warehouse.table(LIVE_DAILY_FACT)

    def process_batch(responses: DataFrame, _: int) -> None:
        with cached(
            charts.explode_chart_entries(
                charts.validate_chart_responses(responses, DAILY), DAILY
            )
        ) as exploded:
            quarantine_responses(warehouse, DAILY, exploded)
            entries = (
                with_model_names(exploded, DAILY.record)
                .withColumn("dt", chart_day("show_range"))
                .dropna(subset=list(current.DAILY_KEY))
                .select(
                    *current.DAILY_KEY,
                    "movie_nm",
                    *schemas.MEASURES,
                    *ENTRY_RECENCY_COLUMNS,
                )
            )
            merge_chart_rows(
                table, entries, current.DAILY_KEY, ENTRY_RECENCY_COLUMNS, details
            )

    run_stream(warehouse, LIVE_DAILY_FACT.name, response_stream, process_batch)
    return table


def maintain_weekly_chart(warehouse: Warehouse, raw_stream: DataFrame) -> Table:
    """Upsert the latest load per week and movie, with its first load date and running row count.

    Incrementing a count is not idempotent, so each row stores its last batch ID to detect replays.
    """
    table = warehouse.table(LIVE_WEEKLY_CHART)
    order_cols = [
        c
        for c in current.precedence_columns(schemas.WEEKLY_RECORD)
        if c not in current.WEEKLY_KEY
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_replay = F.max("batch_no") >= batch_id
        new_row_count = F.when(is_replay, 0).otherwise(F.count_if(F.isnull("batch_no")))
        merged = (
            table.read_beside(batch_df)
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*current.WEEKLY_KEY)
            .agg(
                F.max(F.struct(*order_cols)).alias("latest"),
                F.min(F.least("first_load_dt", "load_dt")).alias("first_load_dt"),
                (coalesce_zero(F.max("rows_seen")) + new_row_count).alias("rows_seen"),
                F.lit(batch_id).alias("batch_no"),
            )
        )
        table.merge(merged.select("*", "latest.*"))

    run_stream(
        warehouse,
        LIVE_WEEKLY_CHART.name,
        current.weekly_versions(raw_stream),
        process_batch,
    )
    return table


def _aggregate_by_genre(contributions: DataFrame, details: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(coalesce_zero(name)).alias(name) for name in _SUM_COLUMNS]
    with_genre = with_profile(contributions, details, "genre_nm")
    return with_genre.groupBy("dt", "genre_nm").agg(
        F.count("*").alias("movies"), *sum_exprs
    )


def maintain_genre_totals(
    warehouse: Warehouse, raw_stream: DataFrame, details: DataFrame
) -> Table:
    """Maintain daily totals per genre, with restated rows replacing their earlier versions.

    Each day in a batch is recomputed from its current rows, so no retractions are needed.
    """
    contributions = warehouse.table(GENRE_CONTRIBUTIONS)
    totals = warehouse.table(GENRE_TOTALS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = contributions.read_beside(batch_df).unionByName(batch_df)
        with cached(
            latest_per_key(candidates, current.DAILY_KEY, _CONTRIBUTION_ORDER)
        ) as latest:
            # Materialize first: two scans of ``latest`` in one plan would each start a job to cache it.
            new_totals = materialize(_aggregate_by_genre(latest, details))
            totals.merge(
                anti_join(totals.read(), new_totals, "dt").unionByName(new_totals)
            )
            release(new_totals)
            contributions.merge(latest)

    versions = current.daily_versions(raw_stream).select(
        *GENRE_CONTRIBUTIONS.schema.names
    )
    run_stream(warehouse, GENRE_TOTALS.name, versions, process_batch)
    return totals
