"""Tests for write semantics and durability of tables, snapshots, documents and JDBC storage."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reelmart.runtime import CHECKPOINT_SETTING, materialize
from reelmart.schemas import DAILY_RECORD, DATE, INT, struct
from reelmart.sources.documents import DocumentStore
from reelmart.sources.jdbc import SqlWarehouse
from reelmart.sources.snapshots import SnapshotStore
from reelmart.sources.warehouse import Partitioning, TableSpec, Warehouse
from tests.awkward import BYTE_ORDER_MARK, EDGE_CASE_TITLES
from tests.rows import daily_row, inject_task_failure, frame, create_df, values

PARTITIONED_SPEC = TableSpec("by_day", struct(dt=DATE, value=INT), Partitioning("dt"))
SINGLE_PARTITION_SPEC = TableSpec("whole", PARTITIONED_SPEC.schema, is_mart=True)
A, B = date(2025, 10, 1), date(2025, 10, 2)


@pytest.fixture
def dated(spark):
    return lambda *rows: create_df(spark, "dt date, value int", rows)


def test_partition_overwrite_preserves_other_partitions(warehouse, dated):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(dated((A, 1), (B, 2), (B, 3), (None, 4)))
    table.replace_partitions(dated((B, 5)))
    table.replace_partitions(dated())
    assert values(table.read()) == [(None, 4), (A, 1), (B, 5)]
    assert values(table.read([None, "2025-10-02"]), "value") == [4, 5]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, SINGLE_PARTITION_SPEC], ids=lambda spec: spec.name
)
def test_full_overwrite_removes_all_existing_rows(warehouse, dated, spec):
    table = warehouse.table(spec)
    table.replace(dated((A, 1), (B, 2), (None, 3)))
    table.replace(dated((B, 4)))
    assert values(table.read()) == [(B, 4)]
    table.replace(table.read().filter("value > 4"))
    assert values(table.read()) == []
    table.append(dated((A, 5)))
    table.replace(dated())
    assert values(table.read()) == []


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, SINGLE_PARTITION_SPEC], ids=lambda spec: spec.name
)
@pytest.mark.parametrize("write", ["append", "replace", "replace_partitions"])
def test_failed_write_preserves_existing_rows(warehouse, dated, spec, write):
    table = warehouse.table(spec)
    table.append(dated((A, 1), (B, 2)))
    with pytest.raises(Exception, match="lost midway"):
        getattr(table, write)(
            inject_task_failure(dated(*[(A, n) for n in range(40)]), "value", 39)
        )
    assert values(table.read()) == [(A, 1), (B, 2)]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, tmp_path, dated):
    warehouse = replace(Warehouse.scratch(spark), root=str(tmp_path / "it's here"))
    with pytest.raises(LookupError):
        warehouse.existing(PARTITIONED_SPEC)
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(dated((A, 1), (None, 2)))
    spark.sql(f"DROP TABLE {table.name}")
    recovered_table = warehouse.existing(PARTITIONED_SPEC)
    recovered_table.replace_partitions(dated((None, 3)))
    assert values(recovered_table.read()) == [(None, 3), (A, 1)]


def test_empty_table_missing_from_catalog_is_recovered(spark, warehouse):
    spark.sql(f"DROP TABLE {warehouse.table(PARTITIONED_SPEC).name}")
    assert values(warehouse.existing(PARTITIONED_SPEC).read()) == []


def test_attached_table_is_read_only(warehouse, tmp_path, dated):
    dated((A, 1)).write.parquet(str(tmp_path / "theirs"))
    warehouse.attach(
        PARTITIONED_SPEC.name, str(tmp_path / "theirs"), PARTITIONED_SPEC.schema
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        warehouse.table(PARTITIONED_SPEC)


def test_rejects_table_outside_warehouse_root(spark, tmp_path):
    warehouse = replace(Warehouse.scratch(spark), root=str(tmp_path / "it's 100% here"))
    for _ in range(2):
        warehouse.table(PARTITIONED_SPEC)
    with pytest.raises(ValueError, match="outside this warehouse"):
        replace(warehouse, root=str(tmp_path / "elsewhere")).table(PARTITIONED_SPEC)


def test_materialize_writes_to_checkpoint_dir(spark, dated):
    file_path, *_ = materialize(dated((A, 1))).inputFiles()
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert f"{base_dir.removeprefix('file:').rstrip('/')}/reelmart/" in file_path


def test_snapshot_round_trip_preserves_text(spark, tmp_path):
    titles = sorted(title for title in EDGE_CASE_TITLES if title)
    df = frame(
        spark,
        "daily_boxoffice",
        *(daily_row("1", boxofficetype=t, movienm=t) for t in titles),
    )
    snapshots = SnapshotStore(spark, str(tmp_path), DAILY_RECORD)
    snapshots.publish(df)
    assert values(snapshots.read()) == values(df)
    (csv_path,) = tmp_path.glob("snapshot=2025-10-01/*.csv")
    assert csv_path.read_text("utf-8").startswith(
        BYTE_ORDER_MARK + ",".join(DAILY_RECORD) + "\n"
    )


def test_only_successful_snapshots_overwrite_their_date_partition(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path), DAILY_RECORD)
    snapshots.publish(
        frame(
            spark,
            "daily_boxoffice",
            daily_row("a"),
            daily_row("b", load_dt="2025-10-02"),
        )
    )
    snapshots.publish(frame(spark, "daily_boxoffice", daily_row("c")))
    with pytest.raises(Exception, match="lost midway"):
        snapshots.publish(
            inject_task_failure(
                frame(spark, "daily_boxoffice", daily_row("d")), "moviecd", "d"
            )
        )
    assert values(snapshots.read(), "moviecd") == ["b", "c"]
    assert values(snapshots.read(["2025-10-02"]), "moviecd") == ["b"]


def test_manifest_lists_latest_non_empty_batch(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "with space"))
    assert store.publish(create_df(spark, "code string", [])) == 0
    assert not Path(store.path).exists()
    assert store.read().isEmpty()
    store.publish(create_df(spark, "code string", [("old",)]))
    assert (
        store.publish(create_df(spark, "code string, title string", [("한", None)]))
        == 1
    )
    store.publish(create_df(spark, "code string", []))
    assert values(store.read()) == ['{"code":"한","title":null}']
    assert all(entry.mandatory for entry in store.entries())


@pytest.mark.parametrize("mandatory", [True, False])
def test_missing_file_fails_read_only_if_mandatory(spark, tmp_path, mandatory):
    store = DocumentStore(spark, str(tmp_path))
    (tmp_path / "there.json").write_text("{}\n")
    entries = [
        {"url": str(tmp_path / name), "mandatory": mandatory}
        for name in ("there.json", "gone")
    ]
    Path(store.manifest_path).mkdir(parents=True)
    Path(store.manifest_path, "manifest.json").write_text(
        json.dumps({"entries": entries})
    )
    if mandatory:
        with pytest.raises(AnalysisException, match="gone"):
            store.read()
    else:
        assert values(store.read()) == ["{}"]


def test_jdbc_publish_overwrites_table_without_data_loss(spark):
    schema = "dt date, title string, amount bigint, rank decimal(18,2)"
    edge_cases = [
        (day, title, 2**63 - 1, Decimal("-0.01"))
        for title in EDGE_CASE_TITLES
        for day in (None, A, B)
    ]
    df = create_df(
        spark, schema, [*edge_cases, *edge_cases, (date(2026, 1, 1), None, None, None)]
    )
    database = SqlWarehouse.embedded(spark)
    for _ in range(2):
        database.publish(df, "fact")
    with pytest.raises(Exception, match="lost midway"):
        database.publish(inject_task_failure(df, "title", '"'), "fact")
    assert values(database.read("fact", df.schema, "dt")) == values(df)


def test_duplicates_from_task_retry_are_not_published(spark, dated, monkeypatch):
    original_write = SqlWarehouse._write
    write_counts = iter([2])

    def write_first_batch_twice(self, df, table, mode):
        for _ in range(next(write_counts, 1) if mode == "append" else 1):
            original_write(self, df, table, mode)

    monkeypatch.setattr(SqlWarehouse, "_write", write_first_batch_twice)
    database = SqlWarehouse.embedded(spark)
    df = dated((A, 1), (B, 2))
    database.publish(df, "fact")
    assert values(database.read("fact", df.schema, "dt")) == values(df)


def test_database_password_is_not_exposed_in_repr_or_query_plan(spark, dated, capsys):
    # Dummy password used only in this test.
    database = replace(
        SqlWarehouse.embedded(spark), properties={"password": "made-up-password"}
    )
    database.publish(dated((A, 1)), "fact")
    database.read("fact", PARTITIONED_SPEC.schema, "dt").explain("extended")
    assert "made-up-password" not in repr(database) + capsys.readouterr().out
