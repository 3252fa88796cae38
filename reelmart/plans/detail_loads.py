"""Maintain the raw movie details table: insert new movies and refresh existing ones."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.feeds import charts, details, manifests
from reelmart.feeds.responses import Dates, is_accepted, filter_by_target_date
from reelmart.operators.joins import semi_join, lookup_join, anti_join
from reelmart.plans import tables
from reelmart.runtime import cached, materialize, release
from reelmart.schemas import MOVIE_DETAILS
from reelmart.sources.documents import DocumentStore
from reelmart.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetailReport:
    """Counts of movie codes found in the charts, codes not yet stored and documents written."""

    codes_received: int
    codes_new: int
    documents_written: int


def get_document_folder(warehouse: Warehouse) -> DocumentStore:
    """Return the store for movie documents and their manifest."""
    return DocumentStore(warehouse.spark, warehouse.path("documents", "movie_details"))


def quarantine(warehouse: Warehouse, validated_df: DataFrame) -> Table:
    """Append rejected responses not already in the quarantine table, and return the table."""
    table = warehouse.table(tables.DETAIL_QUARANTINE)
    table.append_new(validated_df.filter(~is_accepted()), "response_id")
    return table


def filter_new_movies(df: DataFrame, stored_details: DataFrame) -> DataFrame:
    """Return rows whose ``movie_cd``, in its stored format, is not in ``stored_details``."""
    keyed_df = df.withColumn("moviecd", details.to_stored_code("movie_cd"))
    return anti_join(keyed_df, stored_details, "moviecd").drop("moviecd")


def export_documents(warehouse: Warehouse, detail_responses: DataFrame) -> int:
    """Publish each movie's latest details as a document, and return the number written.

    Rejected responses are quarantined and do not block other movies.
    """
    with cached(details.validate_detail_responses(detail_responses)) as validated_df:
        quarantine(warehouse, validated_df)
        return get_document_folder(warehouse).publish(
            details.get_latest_documents(validated_df)
        )


def add_new_movies(
    warehouse: Warehouse,
    daily_responses: DataFrame,
    detail_responses: DataFrame,
    dates: Dates = None,
) -> DetailReport:
    """Insert details for new movies in the charts, staging them as documents with a manifest.

    Existing movies are never updated. A movie without a valid response is skipped and retried on
    the next run in which it appears in a chart.
    """
    table = warehouse.table(tables.MOVIE_DETAILS)
    occurrences = charts.sightings(filter_by_target_date(daily_responses, dates))
    codes = occurrences.select(
        "movie_cd", details.to_stored_code("movie_cd").alias("moviecd")
    ).distinct()
    stored_codes = (
        table.read().select("moviecd", F.lit(True).alias("is_stored")).distinct()
    )
    is_new = F.col("is_stored").isNull()
    observation = Observation()
    metrics = F.count("*").alias("codes_received"), F.count_if(is_new).alias(
        "codes_new"
    )
    flagged_df = materialize(
        lookup_join(codes, stored_codes, "moviecd").observe(observation, *metrics)
    )
    new_codes = flagged_df.filter(is_new)
    num_written = export_documents(
        warehouse, semi_join(detail_responses, new_codes, "movie_cd")
    )
    if num_written:
        documents = details.parse_detail_documents(
            get_document_folder(warehouse).read(), "value"
        )
        table.append(details.to_detail_rows(documents))
    release(flagged_df)
    report = DetailReport(**observation.get, documents_written=num_written)
    log.info("%s: %s", table.name, report)
    return report


def load_manifests(
    warehouse: Warehouse, manifest_files: DataFrame, files: DataFrame
) -> DataFrame:
    """Insert the new movies listed in valid manifests, and return the failed manifests.

    All files in a manifest are validated first; if the manifest fails, none of them are loaded.
    """
    table = warehouse.table(tables.MOVIE_DETAILS)
    failure_table = warehouse.table(tables.FAILED_MANIFESTS)
    with cached(manifests.validate_listings(manifest_files, files)) as listings:
        outcomes = manifests.summarise_manifests(listings)
        failure_table.replace(
            outcomes.filter(~F.col("outcome").isin("loaded", "skipped"))
        )
        table.append_new(manifests.get_loadable_details(listings, files), "moviecd")
    return failure_table.read()


def refresh_details(warehouse: Warehouse, detail_responses: DataFrame) -> DataFrame:
    """Upsert each movie's latest valid response as its only row, and drop exact duplicates.

    Returns each refreshed ``moviecd`` with its ``change_kind``: inserted, updated or unchanged.
    """
    table = warehouse.table(tables.MOVIE_DETAILS)
    normalized_df = detail_responses.withColumn(
        "movie_cd", details.to_stored_code("movie_cd")
    )
    latest_df = details.to_detail_rows(
        details.get_latest_documents(details.get_accepted_details(normalized_df))
    )

    row_struct = F.struct(*MOVIE_DETAILS.names)
    stored_df = table.read().distinct()
    stored_variants = stored_df.groupBy("moviecd").agg(
        F.count("*").alias("variants"), F.min(row_struct).alias("variant")
    )
    change_kind = (
        F.when(F.col("variants").isNull(), "inserted")
        .when((F.col("variants") == 1) & (F.col("variant") == row_struct), "unchanged")
        .otherwise("updated")
    )
    joined_df = lookup_join(latest_df, stored_variants, "moviecd")
    # Materialize first, because the merge overwrites the rows this comparison reads.
    changes = materialize(
        joined_df.select(*MOVIE_DETAILS.names, change_kind.alias("change_kind"))
    )
    unmatched_df = anti_join(stored_df, changes, "moviecd")
    table.merge(unmatched_df.unionByName(changes.drop("change_kind")))
    return changes.select("moviecd", "change_kind")
