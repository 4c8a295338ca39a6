"""Tests for keyed tables, exports, temporary folders and file readers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirescope.schemas import TABLES
from hirescope.sources import files
from hirescope.sources.tables import MissingInputError, read_table, open_keyed_table
from hirescope.sources.warehouse import Warehouse
from hirescope.storage import folders
from tests.support import land_rows, table, collect_sorted_tuples

SCHEMA = StructType().add("key", "string").add("value", "string").add("version", "long")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def many_rows(spark):
    return spark.range(5000).selectExpr(
        "string(id) key", "sha1(string(id)) value", "id version"
    )


def labels(keyed_table):
    return [commit.label for commit in keyed_table.folder.commits()]


def test_table_is_empty_until_first_merge(warehouse, rows):
    keyed_table = warehouse.table("t", SCHEMA, ["key"])
    assert keyed_table.read().count() == 0
    keyed_table.merge(rows(("a", "last", 2), ("a", "first", 1)), ["version"])
    assert collect_sorted_tuples(keyed_table.read()) == [("a", "last", 2)]


def test_small_merges_write_changes_and_large_merges_write_snapshots(
    warehouse, rows, many_rows
):
    keyed_table = warehouse.table("t", SCHEMA, ["key"], initial=many_rows)
    for change in (
        ("1", "first", 9),
        ("2", "second", 9),
        ("2", None, 0),
        ("new", "third", 0),
    ):
        keyed_table.merge(rows(change))
    assert labels(keyed_table) == ["snapshot", "changes", "changes", "changes"]
    expected_changes = [("1", "first", 9), ("2", None, 0), ("new", "third", 0)]
    assert (
        collect_sorted_tuples(keyed_table.read().exceptAll(many_rows))
        == expected_changes
    )

    keyed_table.merge(many_rows.filter("version > 2"))
    assert labels(keyed_table)[-1] == "snapshot"
    assert (
        collect_sorted_tuples(keyed_table.read().exceptAll(many_rows))
        == expected_changes
    )
    assert keyed_table.read().count() == 5001


def test_merge_keeps_highest_version_regardless_of_arrival_order(
    warehouse, rows, many_rows
):
    initial_df = many_rows.union(rows(("unversioned", "old", None)))
    keyed_table = warehouse.table("t", SCHEMA, ["key"], ["version"], initial_df)
    keyed_table.merge(rows(("10", "stale", 9)))
    keyed_table.merge(
        rows(("20", "stale", 19), ("30", "newest", 32), ("unversioned", "new", 0))
    )
    keyed_table.merge(rows(("30", "late", 31)))
    changed_df = keyed_table.read().exceptAll(many_rows)
    assert collect_sorted_tuples(changed_df) == [
        ("30", "newest", 32),
        ("unversioned", "new", 0),
    ]


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    keyed_table = warehouse.table("t", SCHEMA, ["key"])
    keyed_table.merge(rows(("a", "kept", 1)))
    error_col = F.raise_error("stop").cast("string")
    with pytest.raises(SparkRuntimeException):
        keyed_table.merge(rows(("a", "lost", 2)).withColumn("value", error_col))
    # Simulate a write interrupted before its success marker was created.
    uncommitted_dir = Path(keyed_table.folder.path, "00000002-snapshot-0000")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert collect_sorted_tuples(keyed_table.read()) == [("a", "kept", 1)]
    keyed_table.merge(rows(("b", "added", 1)))
    assert collect_sorted_tuples(keyed_table.read(), "value") == [("added",), ("kept",)]


def test_migration_adds_missing_columns_once_and_preserves_extra_columns(
    spark, warehouse
):
    legacy_df = spark.createDataFrame([("note", "a")], "remark string, key string")
    keyed_table = warehouse.table("t", SCHEMA, ["key"], initial=legacy_df)
    assert keyed_table.migrate() == ["value", "version"]
    assert keyed_table.migrate() == []
    (commit,) = keyed_table.folder.commits()
    stored_df = spark.read.parquet(commit.path)
    assert stored_df.schema == StructType([*SCHEMA]).add("remark", "string")
    assert collect_sorted_tuples(stored_df) == [("a", None, None, "note")]


def test_read_table_prefers_keyed_table_over_landed_file(spark, warehouse, tmp_path):
    data_dir = land_rows(tmp_path, "offres", {"id": "landed"})
    open_keyed_table(warehouse, data_dir, "offres").merge(
        table(spark, "offres", {"id": "merged"})
    )
    assert collect_sorted_tuples(read_table(spark, data_dir, "offres"), "id") == [
        ("landed",),
        ("merged",),
    ]


def test_export_overwrites_previous_export(warehouse, rows):
    for value in ("first", "second"):
        assert warehouse.export("mart", rows(("a", value, 1))).count == 1
    assert collect_sorted_tuples(warehouse.read_export("mart")) == [("a", "second", 1)]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="offres"):
        read_table(spark, str(tmp_path), "offres")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert folders.get_shared_folder(session) == "hdfs:///shared"


def test_temporary_scope_removes_only_folders_created_within_it(spark):
    outer_path = folders.create_temporary_folder(spark)
    with folders.temporary_scope(spark):
        scoped_path = folders.create_temporary_folder(spark)
    paths = outer_path, scoped_path, folders.create_temporary_folder(spark)
    assert [folders.exists(spark, path) for path in paths] == [True, False, True]


def test_read_line_file_preserves_order_across_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    lines = [
        f"ligne é {number}" if number < 100 or number > 600 else ""
        for number in range(700)
    ]
    path = tmp_path / "offers.jsonl"
    path.write_text("\n".join(lines), "utf-8")
    lines_by_number = dict(
        collect_sorted_tuples(files.read_line_file(spark, str(path)), "line_no", "line")
    )
    assert list(lines_by_number.values()) == lines


def test_whole_file_readers_return_one_row_per_file(spark, tmp_path):
    (tmp_path / "periodes.json").write_text('[\n  {"code": "01"}\n]')
    (tmp_path / "700001.html").write_text("<html>\n</html>")
    code_lists_df = files.read_code_list_files(spark, str(tmp_path))
    assert collect_sorted_tuples(code_lists_df) == [
        ("periodes", '[\n  {"code": "01"}\n]')
    ]
    pages_df = files.read_page_files(spark, str(tmp_path))
    assert pages_df.schema.simpleString() == TABLES["board_pages"].simpleString()
    assert collect_sorted_tuples(pages_df, "offer_id", "status", "html") == [
        (700001, 200, "<html>\n</html>")
    ]
