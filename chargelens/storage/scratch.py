"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chargelens.concurrency import map_concurrently
from chargelens.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], Folder] = {}


def resolve_shared_folder(checkpoint_dir: str | None, master: str) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    if checkpoint_dir:
        return checkpoint_dir
    if master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    shared_dir = resolve_shared_folder(checkpoint_dir, sc.master)
    key = (sc.applicationId, shared_dir)
    if key not in _application_folders:
        location = Folder(spark, shared_dir).child_until_exit("chargelens")
        _application_folders[key] = Folder(spark, location)
    return _application_folders[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that is valid until the application exits."""
    return f"{_get_application_folder(spark).location}/{name}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics for choosing a join strategy.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, name))


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return map_concurrently(spark, lambda name: materialize(dfs[name], name), list(dfs))


@contextmanager
def temporarily_stored(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit, as long-running jobs require."""
    spark = rows.sparkSession
    with _get_application_folder(spark).short_lived_child(name) as folder:
        yield _write_and_read(rows, f"{folder}/rows")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
