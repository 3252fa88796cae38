"""Read files from a landing zone directory or bucket, one row per file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


class LandingZone(NamedTuple):
    """The directory, searched recursively, and the filename glob for one type of input file."""

    folder: str
    pattern: str


LANDING_ZONES = {
    "daily_files": LandingZone("daily", "*.csv"),
    "detail_files": LandingZone("movie_details", "*.json"),
    "load_manifests": LandingZone("manifests", "*"),
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LAST_DATE_PATTERN = r".*(?<!\d)(\d{8})(?!\d)"


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, root: str, zone: LandingZone
) -> DataFrame:
    """Read a landing zone under ``root``, returning the columns of all three landed datasets.

    A file's date is the last ``yyyyMMdd`` in its path, and its ID is a hash of its path and
    modification time. Its ``url`` is normalized to match manifests: ``s3://`` or ``file:///``.
    Streaming reads process each path once, so only a batch load picks up an overwritten file.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=zone.pattern)
        .load(f"{root}/{zone.folder}")
    )
    file_id = F.xxhash64("path", "modificationTime")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    url = F.regexp_replace(
        F.regexp_replace("path", "^s3[an]:", "s3:"), "^file:/+", "file:///"
    )
    return files_df.select(
        file_id.alias("file_id"),
        file_id.alias("manifest_id"),
        url.alias("url"),
        url.alias("object_key"),
        F.regexp_extract("path", _LAST_DATE_PATTERN, 1).alias("target_dt"),
        F.col("modificationTime").alias("landed_at"),
        F.col("modificationTime").alias("written_at"),
        F.ltrim(text, F.lit("\N{BYTE ORDER MARK}")).alias("file_text"),
    )
