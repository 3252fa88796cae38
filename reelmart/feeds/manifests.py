"""Validate manifests of landed movie documents and extract the detail rows to load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.feeds.details import to_detail_rows, parse_detail_documents
from reelmart.functions.lists import is_list_of_objects
from reelmart.operators.joins import semi_join, lookup_join
from reelmart.operators.latest import top_per_key
from reelmart.schemas import MOVIE_DETAILS
from reelmart.sources.documents import MANIFEST_SCHEMA
from reelmart.sources.json_text import with_json_object


def validate_listings(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per manifest and distinct URL, flagging missing and invalid files.

    A manifest with no entries keeps one row with a null URL.
    """
    entries_col = F.col("manifest.entries")
    entries = (
        with_json_object(manifests, "manifest", "file_text", MANIFEST_SCHEMA)
        # Check before the explode; in the same select, the whole array is rechecked for each entry.
        .withColumn("is_readable", is_list_of_objects(entries_col)).select(
            "manifest_id",
            "is_readable",
            F.inline_outer(F.when(F.col("is_readable"), entries_col)),
        )
    )
    listings = entries.groupBy("manifest_id", "is_readable", "url").agg(
        F.bool_or("mandatory").alias("mandatory")
    )
    documents = parse_detail_documents(files, "file_text").select(
        "url", F.col("movieCd").isNull().alias("is_broken")
    )
    is_missing = F.col("url").isNotNull() & F.col("is_broken").isNull()
    return lookup_join(listings, documents, "url").withColumn("is_missing", is_missing)


def summarise_manifests(listings: DataFrame) -> DataFrame:
    """Return each manifest's listed, missing and broken file counts and expected load outcome."""
    manifest_stats = listings.groupBy("manifest_id", "is_readable").agg(
        F.count("url").alias("listed"),
        F.count_if("is_missing").alias("missing"),
        F.count_if("is_broken").alias("broken"),
        F.bool_or(F.col("is_missing") & F.col("mandatory")).alias("lacks_mandatory"),
    )
    outcome = (
        F.when(~F.col("is_readable"), "bad_manifest")
        .when(F.col("listed") == 0, "skipped")
        .when(F.col("lacks_mandatory"), "missing_file")
        .when(F.col("broken") > 0, "bad_file")
        .otherwise("loaded")
    )
    counts = [
        F.when(F.col("is_readable"), F.col(name)).alias(name)
        for name in ("listed", "missing", "broken")
    ]
    return manifest_stats.select("manifest_id", *counts, outcome.alias("outcome"))


def get_loadable_details(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return detail rows from loadable manifests, keeping the first by URL for each movie code."""
    loadable_manifests = summarise_manifests(listings).filter(
        F.col("outcome") == "loaded"
    )
    listed_files = semi_join(
        files, semi_join(listings, loadable_manifests, "manifest_id"), "url"
    )
    details = to_detail_rows(parse_detail_documents(listed_files, "file_text"), "url")
    return top_per_key(details, ["moviecd"], ["url"], 1).select(*MOVIE_DETAILS.names)
