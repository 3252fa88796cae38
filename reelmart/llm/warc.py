"""Write pages to deterministic WARC 1.1 archives and read them back.

Records are range-partitioned into shards and sorted by page id, with boundaries that depend only on
the data. A shard's files roll over by compressed size, and each record is its own gzip member. Each
file is written under a temporary name and then renamed, so task retries are idempotent. The
manifest is committed last, also by rename, and readers use only the files it lists.

Tasks access the folder through Arrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm.arrays import chunk_texts
from reelmart.llm.rows import coalesce_id, text_or_empty, sanitise_utf8
from reelmart.llm.sampling import take_smallest
from reelmart.operators.joins import lookup_join
from reelmart.runtime import materialize, release
from reelmart.sources.paths import (
    get_absolute_path,
    make_dirs,
    path_exists,
    rename_path,
)

FILE_BYTES = 10**9
SHARD_BYTES = 1 << 24
# Placeholder date for records with an unknown capture time.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500
_CHUNK_BYTES = 1 << 22
_NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the response
    record and the rest, including exact duplicates of that row, get revisit records. Null HTML is
    an empty payload, a null id sorts last, and a null or empty URL is written as ``about:blank``.
    Spaces and control characters in URLs are percent-encoded.

    A file exceeds ``file_bytes`` only if it holds a single page. Shards hold about ``shard_bytes``
    of payload, or more if needed to stay within 32,768 shards. Raises ``FileExistsError`` if the
    folder already has a manifest; a folder left by a failed run can be reused.
    """
    spark = pages.sparkSession
    folder = get_absolute_path(spark, folder)
    if path_exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds committed archives.")
    make_dirs(spark, folder)

    keyed = _with_sort_key(pages)
    size = F.length("payload").alias("size")
    content_hash = F.sha2("payload", 256).alias("content")
    index = materialize(keyed.select("key", "page_id", "url", size, content_hash))
    num_shards, shard_col = _plan_shards(index, shard_bytes)
    # Attach revisit references with a union and window so payloads are shuffled only once.
    records = (
        keyed.unionByName(
            _find_revisits(index, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", shard_col)
        .repartitionById(num_shards, "shard")
        .withColumn(
            "original", F.max("original").over(Window.partitionBy("shard", "key"))
        )
        .where(F.col("payload").isNotNull())
        .sortWithinPartitions("shard", "key")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in chunk_texts(batch["payload"], _CHUNK_BYTES)
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            members = _encode_pages(shard_rows, date, min_revisit_bytes)
            entries = _write_shard(folder, shard, members, date, file_bytes)
            yield pa.RecordBatch.from_pylist(list(entries), MANIFEST_SCHEMA)

    temp_path = f"{folder}/manifest-{uuid.uuid4().hex}.open"
    manifest = records.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA))
    manifest.repartition(1).sortWithinPartitions("file").write.json(temp_path)
    rename_path(spark, temp_path, f"{folder}/manifest")
    release(index)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each committed ``file`` with its page count (``records``), ``bytes`` and ``sha256``."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{folder}/manifest"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records from the committed files, with the columns of ``RECORD_SCHEMA``.

    Revisit records have a payload size and digest but a null ``payload``. Files are streamed, and
    a digest or record count mismatch fails the read.
    """
    folder = get_absolute_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for records in batched(
                _read_file(folder, entry["file"], entry["records"]), 256
            ):
                yield pa.RecordBatch.from_pylist(list(records), RECORD_SCHEMA)

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Return the pages with a 32-character ``key`` that sorts by id, then by row hash."""
    url = sanitise_utf8("url")
    payload = text_or_empty("html").cast("binary")
    key_parts = [coalesce_id("page_id").bitwiseXOR(-(2**63)), F.xxhash64(url, payload)]
    key = F.concat(*(F.lpad(F.hex(part), 16, "0") for part in key_parts))
    return pages.select(
        key.alias("key"),
        F.col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
    )


def _find_revisits(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload, along with its ``original``."""
    eligible = index.where(F.col("size") >= min_revisit_bytes)
    first = F.min(F.struct("key", "page_id", "url")).alias("original")
    originals = (
        eligible.groupBy("content")
        .agg(first, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = lookup_join(
        eligible.select("key", "content"), originals, "content", "inner"
    )
    return duplicates.where(F.col("key") != F.col("original.key")).select(
        "key", "original"
    )


def _plan_shards(index: DataFrame, shard_bytes: int) -> tuple[int, Column]:
    """Return the shard count and the shard id of ``key``, using a size-weighted hash sample."""
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.select(F.sum(weight)).first()[0] or 0
    num_shards = min(total_bytes // shard_bytes + 1, _MAX_SHARDS)
    priority = F.shiftrightunsigned(F.xxhash64("key"), 1) / weight
    sampled = (
        take_smallest(index, num_shards * _SAMPLES_PER_SHARD, priority, "key")
        .select("key")
        .toArrow()
    )
    sorted_keys = np.sort(np.array(sampled["key"].to_pylist(), "S32"))
    num_shards = max(min(num_shards, len(sorted_keys)), 1)
    boundaries = sorted_keys[np.arange(1, num_shards) * len(sorted_keys) // num_shards]

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        shard_ids = np.searchsorted(
            boundaries, np.array(keys.to_pylist(), "S32"), "right"
        )
        return pa.array(shard_ids, pa.int32())

    return num_shards, assign_shard("key")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url) or _NO_URL


def _encode_record(headers: dict[str, object], block: bytes) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is ``None``."""
    headers = {
        **headers,
        "WARC-Block-Digest": _sha1(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE]), wbits=31
    )


def _encode_pages(
    pages: Iterable[dict], date: str, min_revisit_bytes: int
) -> Iterator[bytes]:
    for key, group in groupby(pages, itemgetter("key")):
        for occurrence, page in enumerate(group):
            payload = page["payload"]
            original = page["original"]
            if occurrence and not original and len(payload) >= min_revisit_bytes:
                original = page
            headers = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": _record_id(f"{date}/{key}/{occurrence}"),
                "WARC-Date": date,
                "WARC-Target-URI": _escape_uri(page["url"]),
                "WARC-Page-ID": page["page_id"],
                "WARC-Payload-Digest": _sha1(payload),
                "Content-Type": "application/http;msgtype=response",
            }
            if original:
                headers |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(f"{date}/{original['key']}/0"),
                    "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original["page_id"],
                }
            http_headers = (
                b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                b"Content-Length: %d\r\n\r\n" % len(payload)
            )
            yield _encode_record(
                headers, http_headers if original else http_headers + payload
            )


def _write_shard(
    folder: str, shard: int, members: Iterator[bytes], date: str, file_bytes: int
) -> Iterator[dict]:
    """Write gzip members to files that roll over by size, yielding each file's manifest row."""
    file_system, path = _resolve_filesystem(folder)
    member = next(members, None)
    for file_index in count():
        if member is None:
            return
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(f"{name}/{_sha1(member)}"),
            "WARC-Date": date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = _encode_record(
            headers, b"software: reelmart\r\nformat: WARC File Format 1.1\r\n"
        )
        num_records, digest = 0, hashlib.sha256(warcinfo)
        temp_path = f"{path}/{name}.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, None, _CHUNK_BYTES) as stream:
            size = stream.write(warcinfo)
            while member and (num_records == 0 or size + len(member) <= file_bytes):
                size += stream.write(member)
                digest.update(member)
                num_records, member = num_records + 1, next(members, None)
        file_system.move(temp_path, f"{path}/{name}")
        yield {
            "file": name,
            "records": num_records,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the first line into a dict keyed by lowercase name."""
    pairs = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_records(
    stream: BinaryIO, name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        headers = _fields(b"".join(lines))
        block = stream.read(int(headers["content-length"]))
        if (
            _sha1(block) != headers["warc-block-digest"]
            or stream.read(4) != _BLANK_LINE
        ):
            raise ValueError(
                f"Record {headers['warc-record-id']} of {name} is damaged."
            )
        yield headers, block


def _read_file(folder: str, name: str, expected_records: int) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    num_records = 0
    with file_system.open_input_stream(f"{path}/{name}", "gzip") as stream:
        for headers, block in _parse_records(
            io.BufferedReader(stream, _CHUNK_BYTES), name
        ):
            if headers["warc-type"] == "warcinfo":
                continue
            num_records += 1
            http_headers, _, payload = block.partition(_BLANK_LINE)
            page_id, refers_to = headers.get("warc-page-id"), headers.get(
                "warc-refers-to-page-id"
            )
            yield {
                "file": name,
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "page_id": page_id and int(page_id),
                "url": headers["warc-target-uri"],
                "refers_to": refers_to and int(refers_to),
                "payload_digest": headers["warc-payload-digest"],
                "payload_bytes": int(_fields(http_headers)["content-length"]),
                "payload": payload if headers["warc-type"] == "response" else None,
            }
    if num_records != expected_records:
        raise ValueError(
            f"{name} has {num_records} records; its manifest lists {expected_records}."
        )
