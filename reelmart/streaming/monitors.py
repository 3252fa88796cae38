"""Streaming monitors for new movies with pending details and for request failure rates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.feeds.charts import sightings
from reelmart.feeds.details import get_accepted_details
from reelmart.feeds.responses import MIN_ERROR_STATUS
from reelmart.functions.dates import local_date
from reelmart.functions.numbers import clamp_non_negative, coalesce_zero
from reelmart.operators.columns import union_all
from reelmart.operators.joins import semi_join, lookup_join, anti_join
from reelmart.runtime import cached, materialize, release
from reelmart.schemas import BIGINT, DOUBLE, BOOLEAN, TIMESTAMP, TEXT, struct
from reelmart.sources.warehouse import Partitioning, Table, TableSpec, Warehouse
from reelmart.streaming.runner import run_stream, run_update_stream

HEALTH_STATE_PARTITIONS = 4


def _get_enqueue_date() -> Column:
    return local_date(F.least("first_seen_at", "details_at"), "UTC")


# Details may arrive before a movie appears on a chart; first_seen_at is null until it does.
MOVIE_QUEUE = TableSpec(
    "new_movie_queue",
    struct(
        movie_cd=TEXT,
        first_seen_at=TIMESTAMP,
        details_at=TIMESTAMP,
        is_pending=BOOLEAN,
        wait_seconds=BIGINT,
    ),
    Partitioning("entered_on", _get_enqueue_date),
)

FEED_HEALTH = TableSpec(
    "feed_health",
    struct(
        feed=TEXT,
        hour_start=TIMESTAMP,
        responses=BIGINT,
        timeouts=BIGINT,
        http_errors=BIGINT,
        failure_rate=DOUBLE,
        body_bytes=BIGINT,
    ),
)


def maintain_movie_queue(
    warehouse: Warehouse,
    daily_stream: DataFrame,
    detail_stream: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Match charted movies missing from ``details`` to incoming details, and return the queue.

    The queue is partitioned by enqueue date, and a batch rewrites only the partitions of
    movies whose timestamps changed.
    """
    table = warehouse.table(MOVIE_QUEUE)
    stored_codes = details.select(F.col("moviecd").alias("movie_cd"))
    chart_events = sightings(daily_stream).select(
        "movie_cd", F.col("fetched_at").alias("first_seen_at")
    )
    detail_events = get_accepted_details(detail_stream).select(
        "movie_cd", F.col("fetched_at").alias("details_at")
    )
    is_pending = F.col("details_at").isNull()
    wait_seconds = F.floor(
        (F.unix_micros("details_at") - F.unix_micros("first_seen_at")) / 1_000_000
    )
    status_cols = {
        "is_pending": is_pending,
        "wait_seconds": F.when(~is_pending, clamp_non_negative(wait_seconds)),
    }

    def get_earliest_timestamps(events: DataFrame) -> DataFrame:
        min_exprs = [
            F.min(name).alias(name) for name in ("first_seen_at", "details_at")
        ]
        return events.groupBy("movie_cd").agg(*min_exprs)

    def process_batch(events: DataFrame, _: int) -> None:
        with cached(
            anti_join(get_earliest_timestamps(events), stored_codes, "movie_cd")
        ) as incoming:
            existing = semi_join(table.read(), incoming, "movie_cd").select(
                *incoming.columns
            )
            changed = materialize(
                get_earliest_timestamps(existing.unionByName(incoming)).subtract(
                    existing
                )
            )
        outdated = semi_join(table.read(), changed, "movie_cd").select(*changed.columns)
        affected_partitions = table.stored_partitions_of(changed.unionByName(outdated))
        unchanged = anti_join(table.read(affected_partitions), changed, "movie_cd")
        table.merge(
            unchanged.unionByName(changed.withColumns(status_cols)),
            covering=affected_partitions,
        )
        release(changed)

    run_stream(
        warehouse,
        MOVIE_QUEUE.name,
        union_all([chart_events, detail_events], fill_missing=True),
        process_batch,
    )
    charted = table.read().filter(F.col("first_seen_at").isNotNull())
    return anti_join(charted, stored_codes, "movie_cd")


def maintain_feed_health(
    warehouse: Warehouse, response_streams: Mapping[str, DataFrame]
) -> Table:
    """Maintain response, timeout, HTTP error and byte counts per feed and UTC hour.

    The counts are kept in Spark's state store, which holds one small row per feed and hour.
    """
    table = warehouse.table(FEED_HEALTH)
    responses = union_all(
        stream.select(F.lit(feed).alias("feed"), "fetched_at", "http_status", "body")
        for feed, stream in response_streams.items()
    )
    hourly_metrics = (
        responses.groupBy(
            "feed", F.window("fetched_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
            F.count_if(F.col("http_status") >= MIN_ERROR_STATUS).alias("http_errors"),
            coalesce_zero(F.sum(F.octet_length("body"))).alias("body_bytes"),
        )
        .withColumn(
            "failure_rate",
            (F.col("timeouts") + F.col("http_errors")) / F.col("responses"),
        )
    )

    def process_batch(changed: DataFrame, _: int) -> None:
        with cached(changed):
            unchanged = lookup_join(
                table.read(), changed, ["feed", "hour_start"], "left_anti"
            )
            table.merge(unchanged.unionByName(changed))

    run_update_stream(
        warehouse,
        FEED_HEALTH.name,
        hourly_metrics,
        process_batch,
        HEALTH_STATE_PARTITIONS,
    )
    return table
