"""Test WARC archives with exact round trips and by reading them as plain gzip files."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from reelmart.llm import queries
from reelmart.llm.warc import read_archives, write_archives
from tests.llm.corpus import (
    sort_rows,
    with_conflicting_columns,
    frame,
    generate_text,
    stored_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def _compute_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _read_archives(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_round_trip_stores_duplicates_as_revisits_of_lowest_page_id(spark, tmp_path):
    # The second payload and its URL are crafted to look like WARC headers.
    warc_like_payload = "영화\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_payload = generate_text(random.Random(1), 300_000)
    rows = [
        (5, "http://a.test/", "same"),
        (6, "http://b.test/ x\r\nWARC-Type: y", warc_like_payload),
        (-3, "http://c.test/é", "same"),
        (None, None, "same"),
        (7, "", None),
        (8, "http://d.test/", ""),
        (9, "http://e.test/", long_payload),
        (9, "http://e.test/", long_payload),
    ]
    archive_dir = str(tmp_path / "with blank")
    write_archives(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)), archive_dir
    )
    records = read_archives(spark, archive_dir).collect()
    assert [
        (r.page_id, r.url, r.record_type, r.refers_to, r.payload) for r in records
    ] == [
        (-3, "http://c.test/é", "response", None, b"same"),
        (5, "http://a.test/", "revisit", -3, None),
        (
            6,
            "http://b.test/%20x%0D%0AWARC-Type:%20y",
            "response",
            None,
            warc_like_payload.encode(),
        ),
        (7, "about:blank", "response", None, b""),
        (8, "http://d.test/", "revisit", 7, None),
        (9, "http://e.test/", "response", None, long_payload.encode()),
        (9, "http://e.test/", "revisit", 9, None),
        (None, "about:blank", "revisit", -3, None),
    ]
    assert sort_rows(
        (r.page_id, r.payload_bytes, r.payload_digest) for r in records
    ) == sort_rows(
        (n, len((html or "").encode()), f"sha1:{_compute_digest(html)}")
        for n, _, html in rows
    )
    assert len({row.record_id for row in records}) == len(rows)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (n, "http://a.test/", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(frame(spark, PAGES_SCHEMA, rows), str(tmp_path), min_revisit_bytes=3)
    records = read_archives(spark, str(tmp_path)).collect()
    assert [row.refers_to for row in records] == [None, None, None, 2]


def test_files_are_sorted_size_limited_and_deterministic(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, f"http://a.test/{n}", generate_text(rng, 90) if n % 3 else "hot")
        for n in range(200)
    ]
    size_limits = {"file_bytes": 8_000, "shard_bytes": 50_000}
    manifest = write_archives(
        frame(spark, PAGES_SCHEMA, rows), str(tmp_path / "one"), **size_limits
    ).collect()
    write_archives(
        frame(spark, PAGES_SCHEMA, rows[::-1]).repartition(5),
        str(tmp_path / "two"),
        **size_limits,
    )

    files = _read_archives(tmp_path / "one")
    assert files == _read_archives(tmp_path / "two")
    assert {(row.file, row.bytes, row.sha256) for row in manifest} == {
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert {"pages-00000-00001.warc.gz", "pages-00002-00000.warc.gz"} <= set(files)
    assert max(map(len, files.values())) <= 8_000
    lines = gzip.decompress(b"".join(files.values())).decode().split("\r\n")
    assert [int(line[14:]) for line in lines if line.startswith("WARC-Page-ID")] == [
        *range(200)
    ]
    assert not list(tmp_path.glob("*/*.open"))


def test_reads_only_committed_and_uncorrupted_files(spark, tmp_path):
    pages_df = frame(spark, PAGES_SCHEMA, [(1, "http://a.test/", "sound")])
    (tmp_path / "pages-00009-00000.warc.gz").write_bytes(b"left by a failed run")
    file_name = write_archives(pages_df, str(tmp_path)).first().file
    assert read_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))

    # Simulate corruption by altering the payload.
    corrupted = gzip.decompress((tmp_path / file_name).read_bytes()).replace(
        b"sound", b"wrong"
    )
    (tmp_path / file_name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="is damaged"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    assert write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path)).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_query_round_trips_every_page(spark, corpus_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(stored_rows(corpus_dir, "pages", "page_id", "html")):
        first_id = first_id_by_payload.setdefault(html or "", page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len((html or "").encode()), _compute_digest(html), *type_and_ref)
        )
    assert sort_rows(
        queries.warc_round_trip(spark, corpus_dir).drop("file")
    ) == sort_rows(expected)
