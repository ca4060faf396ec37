"""Tests for versioned tables, scratch directories and the report store."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from flightmart.sources import scratch
from flightmart.sources.filesystem import Folder
from flightmart.sources.reports import ReportStore
from flightmart.sources.table import Table
from tests.builders import make_df, collect_sorted_rows

SCHEMA = {"name": "string", "value": "int"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table [1]"))
    table.create(SCHEMA, partition_by="name")
    return table


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    names = ["...", ".x", "a 10:30", "a, b", "a.", "b%2F", "two\nlines"]
    assert folder.names() == Folder(spark, str(tmp_path / "absent")).names() == []
    for name in names:
        (tmp_path / name).touch()
    assert folder.names() == names


def test_create_initializes_empty_table_with_schema_and_is_idempotent(table):
    assert (table.read().dtypes, table.read().count()) == (list(SCHEMA.items()), 0)
    assert not table.create({"other": "date"})
    assert table.read().columns == list(SCHEMA)


def test_read_missing_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Table(spark, str(tmp_path / "nowhere")).read()


def test_self_overwrite_preserves_reader_snapshot(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    snapshot = table.read()
    table.replace(snapshot.withColumn("value", snapshot.value + 1))
    assert (collect_sorted_rows(snapshot), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_current_returns_latest_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.create(SCHEMA, "name", adopt=str(tmp_path))
    for version in range(1, 19):
        assert table.current().version == version
        table.drop_partitions([f"name {version}"])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    fail_on_last_row = F.when(
        F.col("id") == 99, F.raise_error("out of luck")
    ).otherwise(F.col("id"))
    with pytest.raises(Exception, match="out of luck"):
        table.replace(
            spark.range(100).select(
                F.lit("a").alias("name"), fail_on_last_row.alias("value")
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_concurrent_write_from_stale_version_fails(spark, table, monkeypatch):
    stale_commit = table.current()
    concurrent_writer = Table(spark, table.path)
    monkeypatch.setattr(concurrent_writer, "current", lambda: stale_commit)
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(make_df(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_partition_replace_read_and_drop_handle_special_characters(spark, table):
    names = [
        "plain",
        "a b",
        "100%25",
        "x=y",
        "[a]{b,c}*?",
        "é:ü",
        "_hidden",
        "back\\slash",
    ]
    table.replace_partitions(make_df(spark, SCHEMA, [(name, 1) for name in names]))
    table.replace_partitions(make_df(spark, SCHEMA, [(name, 2) for name in names[1:]]))
    assert collect_sorted_rows(table.read()) == sorted(
        (name, 1 if name == "plain" else 2) for name in names
    )
    assert collect_sorted_rows(table.read(["x=y", "absent"])) == [("x=y", 2)]
    table.drop_partitions(names[1:])
    assert collect_sorted_rows(table.read()) == [("plain", 1)]


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    original_folder = table.current().folders["a"]
    table.merge(
        make_df(spark, SCHEMA, [("b", 2)]),
        lambda target_df, updates_df: target_df.union(updates_df),
    )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("b", 2)]
    assert table.current().folders["a"] == original_folder


def test_writes_override_adopted_data_without_modifying_source(spark, tmp_path):
    source_path = str(tmp_path / "original")
    rows = [("a", 1), ("b", 1), ("c", 1)]
    make_df(spark, SCHEMA, rows).write.parquet(source_path)
    table = Table(spark, str(tmp_path / "table"))
    table.create(SCHEMA, "name", adopt=source_path)
    table.replace_partitions(make_df(spark, SCHEMA, [("b", 2)]))
    table.drop_partitions(["c"])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(["a", "c"])) == [("a", 1)]
    assert collect_sorted_rows(spark.read.parquet(source_path)) == rows


def test_superseded_lists_exactly_the_unreferenced_folders(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 0)]))
    table.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    table.replace_partitions(make_df(spark, SCHEMA, [("b", 2)]))
    assert len(table.superseded()) == 2
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_scratch_dir_uses_shared_folder_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "other").touch()
    with scratch.ScratchDir(spark) as scratch_dir:
        assert scratch_dir.keep(spark.range(3)).count() == 3
        assert Path(scratch_dir.path).parent == tmp_path
    Folder(spark, str(tmp_path)).discard()
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.shared_folder(session) == "hdfs:///shared"


def test_report_store_retains_history_and_logs_only_non_empty_reports(
    spark, tmp_path, caplog
):
    reports = ReportStore(spark, str(tmp_path))
    reports.publish({"findings": make_df(spark, SCHEMA, [("a", 1)])})
    reports.publish({"findings": make_df(spark, SCHEMA, [])})
    assert (
        reports.latest("findings").count(),
        reports.history("findings").count(),
    ) == (0, 1)
    assert [message.split(" in ")[0] for message in caplog.messages] == [
        "findings: 1 rows"
    ]
