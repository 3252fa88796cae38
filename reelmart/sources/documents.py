"""Publish and read batches of JSON documents through a file manifest."""

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmart.runtime import cached
from reelmart.schemas import BOOLEAN, TEXT, struct
from reelmart.sources.paths import path_exists

MANIFEST_SCHEMA = struct(entries=ArrayType(struct(url=TEXT, mandatory=BOOLEAN)))


@dataclass(frozen=True)
class DocumentStore:
    """Stores each batch as a directory of JSON Lines files; a file per document would not scale."""

    spark: SparkSession
    path: str

    @property
    def manifest_path(self) -> str:
        """The directory containing the latest manifest."""
        return f"{self.path}/manifests/manifest=latest"

    def publish(self, documents: DataFrame) -> int:
        """Write a batch, point the manifest at its files and return the document count.

        An empty batch writes nothing and leaves the manifest unchanged.
        """
        with cached(documents):
            count = documents.count()
            if count:
                batch_dir = f"{self.path}/batches/{uuid.uuid4().hex}"
                documents.hint("rebalance").write.option(
                    "ignoreNullFields", "false"
                ).json(batch_dir)
                self._write_manifest(self.spark.read.text(batch_dir).inputFiles())
        return count

    def entries(self) -> list[Row]:
        """Return the ``url`` and ``mandatory`` flag of each file in the latest manifest, if any.

        Collecting to the driver is safe: a batch has one file per write task, so the result is no
        larger than the file listing Spark keeps to read it.
        """
        if not path_exists(self.spark, self.manifest_path):
            return []
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(
            self.manifest_path, mode="FAILFAST"
        )
        return manifest.select(F.inline("entries")).collect()

    def read(self) -> DataFrame:
        """Read the manifest's documents into ``value``, failing if a mandatory file is missing."""
        urls = [
            url
            for url, mandatory in self.entries()
            if mandatory or path_exists(self.spark, url)
        ]
        return self.spark.read.option("ignoreMissingFiles", "false").text(urls)

    def _write_manifest(self, file_urls: list[str]) -> None:
        entries = [
            {"url": unquote(url), "mandatory": True} for url in sorted(file_urls)
        ]
        (
            self.spark.range(0, 1, numPartitions=1)
            .select(
                F.lit(json.dumps({"entries": entries})),
                F.lit("latest").alias("manifest"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("manifest")
            .text(f"{self.path}/manifests")
        )
