from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from coverhouse.storage import files
from coverhouse.storage.scratch import materialize, get_checkpoint_dir, staged
from coverhouse.storage.table import (
    ConflictingWriteError,
    TableSpec,
    StagedLoad,
    Warehouse,
)
from tests.compare import get_file_mtimes, values

NUMBERS = TableSpec("numbers", {"id": "bigint", "tens": "int"}, partition_by="tens")


def numbers(spark, start, stop):
    return spark.range(start, stop).selectExpr("id", "int(id DIV 10) AS tens")


def test_create_makes_empty_table_with_declared_schema(warehouse):
    table = warehouse.table(NUMBERS)
    assert not table.exists()
    assert [table.create(), table.create()] == [True, False]
    assert table.read().dtypes == list(NUMBERS.columns.items())
    assert table.read().isEmpty()


def test_replace_overwrites_or_empties_only_specified_partitions(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(numbers(spark, 0, 30))
    table.replace(numbers(spark, 10, 12), partitions=[1, 2])
    assert values(table.read(), "id") == list(range(12))
    assert table.partitions() == ["0", "1"]
    assert sorted(Path(path).name for path in table.unused_folders()) == [
        "tens=1",
        "tens=2",
    ]


def test_replace_from_same_table_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(numbers(spark, 0, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    assert values(table.read(), "id") == [1]
    assert values(snapshot_df, "id") == [0, 1, 2]


def test_failed_and_unpublished_writes_leave_data_and_metadata_unchanged(
    spark, warehouse
):
    table = warehouse.table(NUMBERS)
    table.append(numbers(spark, 0, 3), {"step": 1})
    failing_df = numbers(spark, 0, 99).selectExpr(
        "IF(id = 98, raise_error('lost'), id) AS id", "tens"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, notes={"step": 2})
    table.write(numbers(spark, 50, 60))
    assert values(table.read(), "id") == [0, 1, 2]
    assert table.notes() == {"step": 1}


def test_reader_sees_latest_version_published_by_another_writer(spark, warehouse):
    table = warehouse.table(NUMBERS)
    reader = Warehouse(spark, warehouse.root).table(NUMBERS)
    table.append(numbers(spark, 0, 1))
    assert values(reader.read(), "id") == [0]
    for step in range(12):
        table.publish(StagedLoad(), notes={"step": step})
    table.append(numbers(spark, 1, 2))
    assert (values(reader.read(), "id"), reader.notes()) == ([0, 1], {"step": 11})


def test_replace_raises_only_on_conflicting_concurrent_write(spark, warehouse):
    table = warehouse.table(NUMBERS)
    other_writer = Warehouse(spark, warehouse.root).table(NUMBERS)
    table.append(numbers(spark, 0, 2))
    replacement_df = table.read().filter("id = 0")
    other_writer.append(numbers(spark, 2, 3))
    with pytest.raises(ConflictingWriteError):
        table.replace(replacement_df)

    replacement_df = table.read().filter("id != 1")
    other_writer.append(numbers(spark, 10, 11))
    table.replace(replacement_df, partitions=[0])
    assert values(table.read(), "id") == [0, 2, 10]


def test_quarantine_partition_is_excluded_from_default_reads_and_unused_folders(
    spark, warehouse
):
    table = warehouse.table(replace(NUMBERS, quarantine=0))
    table.append(numbers(spark, 9, 11))
    assert (values(table.read(), "id"), values(table.read([0]), "id")) == ([10], [9])
    assert table.unused_folders() == []


def test_empty_append_does_not_create_version(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(numbers(spark, 0, 3))
    table.append(numbers(spark, 0, 0))
    assert table.version().number == 1


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    table = warehouse.table(NUMBERS)
    for start in range(5, 11):
        table.append(numbers(spark, start, start + 1), {"last": start})
    files_before = table.read([1]).inputFiles()
    table.compact(max_loads=2)
    version = table.version()
    assert (version.number, version.notes) == (7, {"last": 10})
    assert len(version.loads_by_partition["0"]) == 1
    assert table.read([1]).inputFiles() == files_before
    assert values(table.read(), "id") == list(range(5, 11))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "one.json")
    files.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_staged_cleans_up_only_its_own_files(spark):
    materialize(spark.range(1))
    mtimes_before = get_file_mtimes(get_checkpoint_dir(spark))
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert get_file_mtimes(get_checkpoint_dir(spark)) == mtimes_before


def make_session_without_checkpoint_dir(master: str):
    dirs = [None]
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_checkpoint_dir(make_session_without_checkpoint_dir("local[2]"))).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))
