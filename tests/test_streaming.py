"""Tests that streaming results are unaffected by arrival order and restarts after failure."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmart import catalogue
from reelmart.sources.datasets import DataFolder
from reelmart.sources.warehouse import Table, Warehouse
from reelmart.streaming import monitors
from tests import awkward
from tests.support import assert_same_rows, compute_expected_rows

# (query name, streaming inputs, table name); a failure is injected after the table is written.
STREAM_CASES = [
    ("stream_snapshot_ingest", ["daily_files"], "landed_versions"),
    ("stream_snapshot_ingest", ["daily_files"], "daily_boxoffice_landed"),
    ("stream_daily_fact", ["daily_responses"], "fact_daily_live"),
    ("stream_weekly_chart", ["weekly_boxoffice"], "weekly_chart_live"),
    ("stream_genre_totals", ["daily_boxoffice"], "genre_contributions"),
    (
        "stream_new_movie_queue",
        ["daily_responses", "detail_responses"],
        "new_movie_queue",
    ),
    (
        "stream_feed_health",
        ["daily_responses", "weekly_responses", "detail_responses"],
        "feed_health",
    ),
]


@pytest.mark.parametrize(("name", "inputs", "stopped_after"), STREAM_CASES)
def test_out_of_order_data_and_batch_replay_do_not_change_results(
    spark, warehouse, tmp_path, monkeypatch, name, inputs, stopped_after
):
    rows_by_table = awkward.generate_tables(seed=11)
    awkward.write_rows(
        tmp_path / "movie_details.parquet",
        "movie_details",
        rows_by_table["movie_details"],
    )
    for source in inputs:
        random.Random(1).shuffle(rows_by_table[source])
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    original_write = Table._write

    def write_input_batch(batch_index):
        for source in inputs:
            path = tmp_path / f"{source}.parquet" / f"{batch_index}.parquet"
            awkward.write_rows(path, source, rows_by_table[source][batch_index::3])

    def run_query():
        return catalogue.queries()[name](spark, str(tmp_path))

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.spec.name == stopped_after:
            raise InterruptedError

    write_input_batch(0)
    run_query()
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_write", write_then_fail)
        run_query()
    write_input_batch(2)
    run_query()

    # A run with no new input must not write anything.
    monkeypatch.setattr(Table, "_write", write_then_fail)
    assert_same_rows(run_query().toArrow(), compute_expected_rows(name, str(tmp_path)))


def test_feed_health_state_ignores_session_shuffle_partitions(
    spark, warehouse, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    responses = DataFolder(session, awkward_dir).stream("daily_responses")
    monitors.maintain_feed_health(warehouse, {"daily": responses})
    state_dir = Path(
        warehouse.path("checkpoints", "feed_health", "state", "0").removeprefix("file:")
    )
    assert len(list(state_dir.glob("[0-9]*"))) == monitors.HEALTH_STATE_PARTITIONS
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"
