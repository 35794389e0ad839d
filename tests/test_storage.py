"""Check that table writes are atomic and never delete existing data files."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from chargelens.storage import scratch, tables
from chargelens.storage.files import Folder
from chargelens.storage.tables import (
    DELETED_COLUMN,
    KeyedTable,
    PartitionedTable,
    Table,
)
from chargelens.storage.warehouse import CURATED, Warehouse
from tests.builders import make_df, settings, values

SCHEMA = "key int, text string"


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    text_col = when(col("id") == 3, raise_error("planted failure")).otherwise("new")
    return spark.range(0, 4, 1, 4).select(
        col("id").cast("int").alias("key"), text_col.alias("text")
    )


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, tmp_path, SCHEMA).read().dtypes == [
        ("key", "int"),
        ("text", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_failed_write_preserves_rows_and_metadata(spark, tmp_path):
    table = Table(spark, tmp_path / "with space")
    table.replace(make_df(spark, [(1, "old")], SCHEMA), step=1)
    with pytest.raises(PySparkException, match="planted failure"):
        table.replace(make_failing_df(spark), step=2)
    reopened = Table(spark, tmp_path / "with space")
    assert (values(reopened.read()), reopened.note("step")) == ([(1, "old")], 1)


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, tmp_path)
    first_folder = table.replace(make_df(spark, [(1, "old")], SCHEMA))
    snapshot_df = table.read()
    table.replace(make_df(spark, [(2, "new")], SCHEMA))
    table.append(make_df(spark, [(3, "more")], SCHEMA))
    assert values(snapshot_df) == [(1, "old")]
    assert values(table.read()) == [(2, "new"), (3, "more")]
    assert table.unused_folders() == [first_folder]


def test_reader_sees_commits_from_another_writer(spark, tmp_path):
    reader = Table(spark, tmp_path)
    writer = Table(spark, tmp_path)
    for key in (1, 2):
        writer.replace(make_df(spark, [(key, "a")], SCHEMA))
        writer.add_notes(step=key)
        assert (values(reader.read(), "key"), reader.note("step")) == ([key], key)


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLDER", 2)
    Table(spark, tmp_path).replace(make_df(spark, [(0, "a")], SCHEMA))
    for key in range(1, 10):
        table = Table(spark, tmp_path)
        table.append(make_df(spark, [(key, "a")], SCHEMA))
        assert values(table.read(), "key") == list(range(key + 1))
        assert len(table.folders()) == 1 + key.bit_count()


def test_control_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("commits/1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("commits/1.json", "second")
    assert folder.read_text("commits/1.json") == "first é"


@pytest.mark.parametrize("max_pending", [2, 16])
def test_merge_upserts_and_deletes_by_key(spark, tmp_path, max_pending):
    table = KeyedTable(spark, tmp_path, ["key"], max_pending=max_pending)
    table.replace(
        make_df(spark, [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "n")], SCHEMA)
    )
    steps = [
        (
            [(1, "A", False), (3, "c", False)],
            [(None, "n"), (1, "A"), (2, "b"), (2, "b"), (3, "c")],
        ),
        (
            [(3, None, True), (None, "N", False)],
            [(None, "N"), (1, "A"), (2, "b"), (2, "b")],
        ),
        (
            [(3, "C", False), (2, None, True), (9, None, True)],
            [(None, "N"), (1, "A"), (3, "C")],
        ),
        ([], [(None, "N"), (1, "A"), (3, "C")]),
    ]
    for changes, expected in steps:
        table.merge(make_df(spark, changes, f"{SCHEMA}, {DELETED_COLUMN} boolean"))
        assert values(table.read()) == expected
        assert len(table.current().changes) < max_pending


def test_merge_rewrites_base_data_only_for_large_changes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_pending=2)
    base_df = spark.range(100_000).selectExpr("int(id) AS key", "'old' AS text")
    base_folder = table.replace(base_df)

    for change in [(1, "a", False), (2, None, True), (1, "b", False), (3, None, True)]:
        table.merge(make_df(spark, [change], f"{SCHEMA}, {DELETED_COLUMN} boolean"))
    assert (table.folders(), len(table.current().changes)) == ([base_folder], 1)
    assert values(table.read().filter("key < 5")) == [(0, "old"), (1, "b"), (4, "old")]

    table.merge(base_df.filter("key >= 4").withColumn("text", lit("new")))
    assert table.current().changes == []
    assert values(table.read().filter("key < 5")) == [(0, "old"), (1, "b"), (4, "new")]


def test_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, ["key", "text"])
    table.replace_partitions(make_df(spark, [(1, "a"), (1, "b"), (2, "a")], SCHEMA))
    table.replace_partitions(make_df(spark, [(1, "c")], SCHEMA))
    assert values(table.read()) == [(1, "c"), (2, "a")]
    assert len(table.read_partitions(key=[2]).inputFiles()) == 1
    assert values(table.read_partitions(key=[1], text=["a"])) == []


def test_catalog_points_to_latest_published_version(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "o'clock shelf", "publishing")
    for rows, schema in (
        ([(1, "a")], SCHEMA),
        ([(2, "b")], SCHEMA),
        ([(2.5,)], "other double"),
    ):
        warehouse.publish_table(CURATED, "things", make_df(spark, rows, schema))
        assert values(spark.table("publishing_curated.things")) == rows
    with pytest.raises(PySparkException, match="planted failure"):
        warehouse.publish_table(CURATED, "things", make_failing_df(spark))
    assert values(spark.table("publishing_curated.things")) == [(2.5,)]
    assert len(list(tmp_path.glob("*/curated/things/data/*/_SUCCESS"))) == 3


def test_temporary_warehouses_are_isolated(spark):
    warehouses = [Warehouse.temporary(spark), Warehouse.temporary(spark)]
    for key, warehouse in enumerate(warehouses):
        warehouse.publish_table(CURATED, "things", make_df(spark, [(key, "a")], SCHEMA))
    for key, warehouse in enumerate(warehouses):
        assert values(spark.table(warehouse.sql_name(CURATED, "things")), "key") == [
            key
        ]


def test_publish_refuses_to_overwrite_table_it_does_not_own(spark, tmp_path):
    other_warehouse = Warehouse(spark, tmp_path, "occupied")
    other_warehouse.create_layer(CURATED)
    make_df(spark, [(1, "theirs")], SCHEMA).write.saveAsTable("occupied_curated.things")
    warehouse = Warehouse(spark, tmp_path / "ours", "occupied")
    with pytest.raises(ValueError, match="not published by this warehouse"):
        warehouse.publish_table(CURATED, "things", spark.range(1))
    assert values(spark.table("occupied_curated.things")) == [(1, "theirs")]


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    (tmp_path / "neighbour.txt").write_text("stays")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            with scratch.temporarily_stored(
                spark.range(0, 3, 1, 1), "numbers"
            ) as materialized_df:
                path = Path(urlparse(materialized_df.inputFiles()[0]).path)
                assert tmp_path in path.parents
                assert values(materialized_df, "id") == [0, 1, 2]
    assert not path.exists()
    assert (tmp_path / "neighbour.txt").exists()


def test_scratch_space_requires_shared_storage_on_cluster():
    assert scratch.resolve_shared_folder("hdfs:///shared", "yarn") == "hdfs:///shared"
    assert scratch.resolve_shared_folder(None, "local[8]").startswith("file:")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.resolve_shared_folder(None, "yarn")
