"""Tests for atomic table writes and for shared scratch storage and its cleanup."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from meterhouse.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    max_length,
    primary_key,
)
from meterhouse.plans.compaction import compact, count_rows_and_files
from meterhouse.sources.folders import FileSystem
from meterhouse.sources.scratch import materialize, scratch_scope, get_shared_folder
from meterhouse.sources.warehouse import ConcurrentWriteError, Table, Warehouse
from meterhouse.tables import INT, TEXT, columns
from tests.samples import create_df, collect_sorted_rows

ID_NAME_SCHEMA = columns(id=INT, name=TEXT)
OWNERS = Table(
    "pets.owners", ID_NAME_SCHEMA, (*primary_key("id"), max_length("name", 3))
)
DOGS = Table(
    "pets.dogs",
    ID_NAME_SCHEMA,
    (ForeignKey("owner_known", "id", "id"),),
    parent=OWNERS,
    partition_by="id",
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, records, OWNERS.schema)


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_overwrites_and_appends_are_visible_to_spark_sql(spark, warehouse, rows):
    warehouse.create(OWNERS, DOGS)
    view_sql = "SELECT name FROM pets.owners UNION SELECT name FROM pets.dogs"
    warehouse.publish_view("pets.names", view_sql)
    assert spark.table("pets.names").isEmpty()
    assert warehouse.replace(OWNERS, rows((1, "old"))) == 1
    assert warehouse.replace(OWNERS, rows((1, "a"), (2, "b"))) == 2
    warehouse.append(DOGS, rows((1, "c")))
    assert collect_sorted_rows(spark.table("pets.names")) == [("a",), ("b",), ("c",)]
    warehouse.append(DOGS, rows((None, "d")))
    assert collect_sorted_rows(spark.table("pets.dogs")) == [(None, "d"), (1, "c")]


@pytest.mark.parametrize(
    ("table", "records", "broken"),
    [
        (OWNERS, [(2, "b"), (2, "c")], "id_unique"),
        (OWNERS, [(None, "b")], "id_present"),
        (OWNERS, [(2, "long")], "name_length"),
        (DOGS, [(9, "b")], "owner_known"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(
    warehouse, rows, table, records, broken
):
    warehouse.replace(OWNERS, rows((1, "a")))
    rows_before = collect_sorted_rows(warehouse.read(table))
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.replace(table, rows(*records))
    assert exc_info.value.violations == {broken: 1}
    assert collect_sorted_rows(warehouse.read(table)) == rows_before


@pytest.mark.parametrize("serial", [False, True])
def test_append_rejects_existing_primary_key(warehouse, rows, serial):
    table = Table("pets.cats", ID_NAME_SCHEMA, primary_key("id", serial))
    warehouse.append(table, rows((1, "a"), (2, "b")))
    warehouse.append(table, rows((3, "c")))
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.append(table, rows((1, "d")))
    assert (exc_info.value.violations, exc_info.value.kinds) == (
        {"id_unique": 1},
        ["primary key"],
    )
    assert warehouse.read(table).count() == 3


@pytest.fixture
def scattered_dogs(warehouse, rows):
    warehouse.create(DOGS)
    warehouse.replace(OWNERS, rows((1, "a"), (2, "b")))
    warehouse.append(DOGS, rows((1, "c"), (2, "d"), (None, "e")))
    warehouse.append(DOGS, rows((1, "f"), (None, "g")))
    return collect_sorted_rows(warehouse.read(DOGS))


def test_compaction_rewrites_only_fragmented_partitions_and_deletes_only_files_it_superseded(
    spark, warehouse, scattered_dogs
):
    files_before = set(warehouse.read(DOGS).inputFiles())
    assert [compact(warehouse, DOGS) for _ in range(2)] == [4, 0]
    counts = collect_sorted_rows(count_rows_and_files(warehouse.read(DOGS), ["id"]))
    assert counts == [(None, 2, 1), (1, 2, 1), (2, 1, 1)]
    assert len(files_before & set(warehouse.read(DOGS).inputFiles())) == 1
    assert warehouse.next_id(DOGS, "id") == 3

    Warehouse(spark, warehouse.root).free_superseded(DOGS)
    assert len(warehouse.superseded_folders(DOGS)) == 2
    warehouse.free_superseded(DOGS)
    assert len(list(to_local_path(warehouse.root).glob("pets/dogs/**/*.parquet"))) == 3
    assert collect_sorted_rows(spark.table(DOGS.name)) == scattered_dogs


def test_compaction_writes_one_file_per_task(warehouse, rows):
    table = Table("pets.cats", ID_NAME_SCHEMA, partition_by="id")
    ids = [None, *range(20)]
    for name in "ab":
        warehouse.append(table, rows(*((cat_id, name) for cat_id in ids)))
    assert compact(warehouse, table) == 2 * len(ids)
    task_ids = [
        to_local_path(path).name.split("-")[1]
        for path in warehouse.read(table).inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == len(ids)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, scattered_dogs, monkeypatch
):
    original_move = FileSystem.move

    def fail_on_second_batch(fs: FileSystem, source: str, target: str) -> None:
        if "_replaced/v000000/batch=2" in target:
            raise OSError("power cut")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "move", fail_on_second_batch)
        compact(warehouse, DOGS)
    restarted = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(spark.table(DOGS.name)) == scattered_dogs
    assert collect_sorted_rows(restarted.read(DOGS)) == scattered_dogs
    assert compact(restarted, DOGS) == 0
    assert len(restarted.read(DOGS).inputFiles()) == 3


def test_task_failure_rolls_back_transaction_without_orphan_files(
    spark, warehouse, rows
):
    warehouse.replace(OWNERS, rows((1, "a")))
    files_before = set(to_local_path(warehouse.root).rglob("*.parquet"))
    failing_df = spark.range(4).selectExpr(
        "id", "if(id = 3, raise_error('disk full'), 'x') AS name"
    )
    with pytest.raises(
        PySparkException, match="disk full"
    ), warehouse.change() as change:
        change.replace(OWNERS, rows((2, "b")))
        change.replace(DOGS, failing_df)
    assert collect_sorted_rows(warehouse.read(OWNERS)) == [(1, "a")]
    assert set(to_local_path(warehouse.root).glob("pets/**/*.parquet")) == files_before


def test_next_writer_completes_interrupted_commit(spark, warehouse, rows, monkeypatch):
    original_move = FileSystem.move

    def fail_on_owners_table(fs: FileSystem, source: str, target: str) -> None:
        if "/pets/owners/" in target:
            raise OSError("power cut")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "move", fail_on_owners_table)
        with warehouse.change("first") as change:
            change.replace(OWNERS, rows((1, "a")))
            change.append(DOGS, rows((1, "rex")))
    restarted = Warehouse(spark, warehouse.root)
    assert restarted.has_applied("first")
    assert not restarted.has_applied("second")
    assert collect_sorted_rows(restarted.read(OWNERS)) == [(1, "a")]
    assert collect_sorted_rows(restarted.read(DOGS)) == [(1, "rex")]


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse, rows):
    with pytest.raises(ConcurrentWriteError), warehouse.change() as pending_change:
        pending_change.replace(OWNERS, rows((1, "a")))
        Warehouse(spark, warehouse.root).replace(OWNERS, rows((2, "b")))
    (to_local_path(warehouse.root) / "pets/owners/notes.txt").touch()
    assert collect_sorted_rows(warehouse.read(OWNERS)) == [(2, "b")]


def test_read_snapshot_is_isolated_from_appends_and_compaction(warehouse, rows):
    warehouse.append(OWNERS, rows((1, "a")))
    snapshot_df = warehouse.read(OWNERS)
    warehouse.append(OWNERS, rows((5, "b")))
    count_dfs = [df.groupBy().count() for df in (snapshot_df, warehouse.read(OWNERS))]
    assert collect_sorted_rows(count_dfs[0].union(count_dfs[1])) == [(1,), (2,)]
    assert warehouse.append(OWNERS, rows()) == 0
    assert (warehouse.batch_count(OWNERS), warehouse.next_id(OWNERS, "id")) == (2, 6)
    assert [compact(warehouse, OWNERS) for _ in range(2)] == [2, 0]
    assert (warehouse.batch_count(OWNERS), warehouse.next_id(OWNERS, "id")) == (1, 6)
    assert collect_sorted_rows(warehouse.read(OWNERS)) == [(1, "a"), (5, "b")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]
    superseded = [
        to_local_path(folder).parts[-2:]
        for folder in warehouse.superseded_folders(OWNERS)
    ]
    assert superseded == [("v000000", "batch=1"), ("v000000", "batch=2")]


def test_reader_finds_latest_version_after_old_versions_are_deleted(
    spark, warehouse, rows
):
    warehouse.replace(OWNERS, rows((1, "a")))
    assert warehouse.version(OWNERS.name) == 1
    writer = Warehouse(spark, warehouse.root)
    writer.replace(OWNERS, rows((2, "b")))
    writer.replace(OWNERS, rows((3, "c")))
    for folder in writer.superseded_folders(OWNERS):
        shutil.rmtree(to_local_path(folder).parent)
    assert collect_sorted_rows(warehouse.read(OWNERS)) == [(3, "c")]


def test_warehouses_with_different_prefixes_are_isolated(spark, tmp_path, rows):
    for prefix in ("", "dev_"):
        warehouse = Warehouse(spark, str(tmp_path / f"{prefix}data"), prefix)
        warehouse.create(OWNERS)
        warehouse.replace(OWNERS, rows((1, prefix[:3])))
    assert collect_sorted_rows(spark.table("pets.owners")) == [(1, "")]
    assert collect_sorted_rows(spark.table("dev_pets.owners")) == [(1, "dev")]


def test_root_path_supports_spaces_and_quotes(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "the team's data"))
    warehouse.create(OWNERS)
    warehouse.replace(OWNERS, rows((1, "a")))
    assert collect_sorted_rows(spark.table(OWNERS.name)) == [(1, "a")]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_file = to_local_path(materialize(spark.range(3)).inputFiles()[0])
    with scratch_scope(spark):
        scoped_file = to_local_path(materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.is_relative_to(to_local_path(get_shared_folder(spark)))
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
