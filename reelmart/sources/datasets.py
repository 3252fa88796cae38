"""Read input datasets with explicit schemas, each from a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.operators.columns import project
from reelmart.schemas import BIGINT, TIMESTAMP, INT, TEXT, struct
from reelmart.sources.landing import LANDING_ZONES, read_landed_files
from reelmart.sources.paths import get_file_size, path_exists

_RESPONSE_FIELDS = {"fetched_at": TIMESTAMP, "http_status": INT, "body": TEXT}
_CHART_REQUEST_FIELDS = {"response_id": BIGINT, "request_id": BIGINT, "target_dt": TEXT}

SCHEMAS = {
    "daily_boxoffice": schemas.DAILY_BOXOFFICE,
    "weekly_boxoffice": schemas.WEEKLY_BOXOFFICE,
    "movie_details": schemas.MOVIE_DETAILS,
    "daily_responses": struct(**_CHART_REQUEST_FIELDS, **_RESPONSE_FIELDS),
    "weekly_responses": struct(
        **_CHART_REQUEST_FIELDS, week_gb=TEXT, **_RESPONSE_FIELDS
    ),
    "detail_responses": struct(response_id=BIGINT, movie_cd=TEXT, **_RESPONSE_FIELDS),
    "daily_files": struct(
        file_id=BIGINT,
        object_key=TEXT,
        target_dt=TEXT,
        landed_at=TIMESTAMP,
        file_text=TEXT,
    ),
    "detail_files": struct(url=TEXT, file_text=TEXT),
    "load_manifests": struct(manifest_id=BIGINT, written_at=TIMESTAMP, file_text=TEXT),
    "job_runs": struct(
        run_id=BIGINT,
        job_name=TEXT,
        execution_date=TIMESTAMP,
        data_interval_end=TIMESTAMP,
    ),
}

_DOCUMENT_COLUMNS = {"body", "file_text"}
# Minimum compressed document bytes that justify a separate parsing task.
_DOCUMENT_BYTES_PER_TASK = 1 << 18
_ROW_GROUP_BYTES = 1 << 27


@dataclass(frozen=True)
class DataFolder:
    """Reader for the datasets under ``root``, which may be any path that Spark can read.

    Spark cannot split a Parquet row group, so a single task would parse every document in a small
    file. Such datasets are repartitioned across cores unless ``spread_documents`` is false.

    Datasets in ``LANDING_ZONES`` fall back to their landing directory if no Parquet table exists.
    """

    spark: SparkSession
    root: str
    spread_documents: bool = True

    def path(self, name: str) -> str:
        """Return the Parquet path of a dataset."""
        return f"{str(self.root).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a dataset as a batch DataFrame."""
        if self._is_landing(name):
            return project(
                read_landed_files(self.spark.read, self.root, LANDING_ZONES[name]),
                SCHEMAS[name],
            )
        return self._arranged(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a dataset as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self._is_landing(name):
            return project(
                read_landed_files(reader, self.root, LANDING_ZONES[name]), SCHEMAS[name]
            )
        path = self.path(name)
        if get_file_size(self.spark, path) is not None:
            # The streaming file source rejects a single-file path but accepts a matching glob.
            path = path.removesuffix("parquet") + "{parquet}"
        return self._arranged(name, reader.parquet(path))

    def _is_landing(self, name: str) -> bool:
        return name in LANDING_ZONES and not path_exists(self.spark, self.path(name))

    def _arranged(self, name: str, source_df: DataFrame) -> DataFrame:
        df = project(source_df, SCHEMAS[name])
        if not self.spread_documents or _DOCUMENT_COLUMNS.isdisjoint(
            SCHEMAS[name].names
        ):
            return df
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = get_file_size(self.spark, self.path(name)) or 0
        num_partitions = min(cores, size_bytes // _DOCUMENT_BYTES_PER_TASK)
        return (
            df.repartition(num_partitions)
            if num_partitions > 1 and size_bytes < cores * _ROW_GROUP_BYTES
            else df
        )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named datasets from ``data_dir`` and return them in the given order."""
    return [DataFolder(spark, data_dir).read(name) for name in names]
