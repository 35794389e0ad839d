"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the directory before writing, so a failed load would lose the table.
Instead, each write goes to a new directory that is visible only once a commit file references it:

    <location>/data/<random name>/*.parquet
    <location>/commits/0000000007.json

A commit also stores metadata (`notes`), such as the last applied batch, so a job's progress is
saved atomically with its data. Files are never deleted, and concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from chargelens.operators.joins import (
    broadcast_if_small,
    estimate_size_bytes,
    anti_join,
)
from chargelens.operators.latest import greatest_per_key
from chargelens.storage.files import Folder
from chargelens.storage.scratch import scratch_path

DELETED_COLUMN = "_deleted"
_SEQUENCE_COLUMN = "_sequence"
# Tiered compaction fan-in: this many appends are compacted into one directory, and so on per tier.
APPENDS_PER_FOLDER = 16
# A full rewrite is worthwhile once pending changes reach this fraction of the base data size.
COMPACTION_THRESHOLD = 0.1


@dataclass(frozen=True)
class Commit:
    """The manifest of a table version. Commit 0 represents a table that has never been written.

    `parts` maps names to data directories, and `changes` lists the directories of pending merges.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    parts: dict[str, str] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def _commit_file(number: int) -> str:
    return f"commits/{number:010d}.json"


class Table:
    """A path-based table. If a schema is provided, it reads as empty until the first write.

    With `sorted_by`, each file holds one sorted range, enabling Parquet data skipping on lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._sorted_by = sorted_by
        self._folder = Folder(spark, location)
        self._declared_schema = schema
        self._last_seen = Commit()
        self.location = self._folder.location

    @classmethod
    def temporary(
        cls, spark: SparkSession, name: str, *args: Any, **kwargs: Any
    ) -> Self:
        """Create a table in scratch space."""
        return cls(spark, scratch_path(spark, name), *args, **kwargs)

    def current(self) -> Commit:
        """Return the latest commit, listing the commit log only if the cache is empty or stale."""
        if (
            self._folder.has(_commit_file(self._last_seen.number + 1))
            or not self._last_seen.number
        ):
            if name := self._folder.last_name("commits/*.json"):
                self._last_seen = Commit(
                    **json.loads(self._folder.read_text(f"commits/{name}"))
                )
        return self._last_seen

    def exists(self) -> bool:
        return self.current().number > 0

    def note(self, name: str, default: Any = None) -> Any:
        return self.current().notes.get(name, default)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commit = self.current()
        return self._scan(self._schema(commit), commit.parts.values())

    def replace(self, rows: DataFrame, **metadata: Any) -> str:
        """Atomically overwrite or create the table, and return the path of the new data."""
        before = self.current()
        folder = self._write(rows)
        self._commit(before, rows.schema, {"all": folder}, [], metadata)
        return self._resolve(folder)

    def point_at(self, location: str, schema: StructType) -> str:
        """Point the table at external Parquet data without copying it."""
        folder = Folder(self.spark, location).location
        self._commit(self.current(), schema, {"all": folder}, [], {})
        return folder

    def append(
        self, rows: DataFrame, *, is_sorted: bool = False, **metadata: Any
    ) -> None:
        """Append rows, periodically compacting recent appends so small files do not accumulate.

        Set `is_sorted` to skip a shuffle when each partition already holds one sorted range.
        """
        before = self.current()
        append_number = before.notes.get("appends", 0) + 1
        tier_size = 1
        while append_number % (tier_size * APPENDS_PER_FOLDER) == 0:
            tier_size *= APPENDS_PER_FOLDER
        parts = dict(before.parts)
        to_compact = [
            name
            for name in parts
            if name.isdigit() and int(name) > append_number - tier_size
        ]
        if to_compact:
            rows = self._scan(
                self._schema(before), map(parts.pop, to_compact)
            ).unionByName(rows)
        parts[str(append_number)] = self._write(
            rows, is_sorted=is_sorted and not to_compact
        )
        self._commit(
            before,
            rows.schema,
            parts,
            before.changes,
            {**metadata, "appends": append_number},
        )

    def add_notes(self, **metadata: Any) -> None:
        before = self.current()
        self._commit(
            before, self._schema(before), before.parts, before.changes, metadata
        )

    def folders(self) -> list[str]:
        return [self._resolve(folder) for folder in self.current().parts.values()]

    def unused_folders(self) -> list[str]:
        """List directories from superseded or failed writes, for a retention policy to delete."""
        commit = self.current()
        used = {
            "/".join(path.split("/")[:2])
            for path in (*commit.parts.values(), *commit.changes)
        }
        return [
            self._resolve(name)
            for name in self._folder.names("data/*")
            if name not in used
        ]

    def _schema(self, commit: Commit) -> StructType | str:
        if commit.schema is not None:
            return StructType.fromJson(commit.schema)
        if self._declared_schema is None:
            raise FileNotFoundError(f"No table has been written at {self.location}")
        return self._declared_schema

    def _resolve(self, folder: str) -> str:
        return f"{self.location}/{folder}" if folder.startswith("data/") else folder

    def _scan(self, schema: StructType | str, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._resolve, folders))

    def _write(
        self,
        rows: DataFrame,
        partition_by: list[str] | None = None,
        is_sorted: bool = False,
    ) -> str:
        folder = f"data/{uuid4().hex}"
        if self._sorted_by and not is_sorted:
            rows = rows.repartitionByRange(*self._sorted_by).sortWithinPartitions(
                *self._sorted_by
            )
        rows.write.parquet(self._resolve(folder), partitionBy=partition_by)
        return folder

    def _commit(
        self,
        before: Commit,
        schema: StructType,
        parts: dict[str, str],
        changes: list[str],
        metadata: dict[str, Any],
    ) -> None:
        commit = Commit(
            before.number + 1,
            schema.jsonValue(),
            parts,
            changes,
            before.notes | metadata,
        )
        commit_json = json.dumps(asdict(commit))
        self._folder.create_text(_commit_file(commit.number), commit_json)
        self._last_seen = Commit(**json.loads(commit_json))


class PartitionedTable(Table):
    """A table with one directory per combination of partition column values.

    Partition values must be safe to use in directory names, such as numbers or plain words.
    """

    def __init__(self, spark: SparkSession, location: str, columns: Sequence[str]):
        super().__init__(spark, location)
        self.columns = list(columns)

    def replace_partitions(self, rows: DataFrame, also: Collection[Any] = ()) -> None:
        """Overwrite the top-level partitions whose values appear in `rows` or in `also`."""
        # Partition by copies of the columns so that the data files retain the full schema.
        partition_columns = {f"by_{column}": col(column) for column in self.columns}
        before = self.current()
        folder = self._write(
            rows.withColumns(partition_columns), partition_by=list(partition_columns)
        )
        written = Folder(self.spark, self._resolve(folder)).names(
            "/".join(["by_*"] * len(partition_columns))
        )
        replaced = {name.split("/")[0] for name in written}
        replaced |= {f"by_{self.columns[0]}={value}" for value in also}
        parts = {
            n: path
            for n, path in before.parts.items()
            if n.split("/")[0] not in replaced
        }
        parts |= {name: f"{folder}/{name}" for name in written}
        self._commit(before, rows.schema, parts, [], {})

    def read_partitions(self, **filters: Collection[Any] | None) -> DataFrame:
        """Read only the partitions matching each column's allowed values. None matches any."""
        allowed_segments = [
            {f"by_{column}={value}" for value in values}
            for column, values in filters.items()
            if values is not None
        ]
        commit = self.current()
        folders = [
            folder
            for name, folder in commit.parts.items()
            if all(
                segments.intersection(name.split("/")) for segments in allowed_segments
            )
        ]
        return self._scan(self._schema(commit), folders)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts and deletes by key, writing only changed rows.

    Reads apply pending changes to the base data. Changes are compacted after `max_pending` merges
    to keep reads cheap. The full table is rewritten only if they reach `COMPACTION_THRESHOLD`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        max_pending: int = 16,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema, sorted_by)
        self.key = list(key)
        self.max_pending = max_pending

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current rows, pushing an optional key predicate down to every scan."""
        commit = self.current()
        base_rows = self._scan(self._schema(commit), commit.parts.values()).filter(
            key_filter
        )
        if not commit.changes:
            return base_rows
        changes = self._pending(commit).filter(key_filter)
        unchanged_rows = anti_join(
            base_rows, broadcast_if_small(changes.select(self.key)), self.key
        )
        if len(commit.changes) > 1:
            changes = greatest_per_key(changes, self.key, [_SEQUENCE_COLUMN])
        return unchanged_rows.unionByName(
            changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, _SEQUENCE_COLUMN)
        )

    def merge(self, changes: DataFrame, **metadata: Any) -> None:
        """Upsert `changes`, which must be unique by key, replacing all stored rows for each key.

        A row whose optional `DELETED_COLUMN` is true deletes the stored rows instead.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        before = self.current()
        if before.schema is None:
            self.replace(
                changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN), **metadata
            )
            return
        folder = self._write(
            changes.withColumn(_SEQUENCE_COLUMN, lit(before.number).cast("long"))
        )
        pending = [*before.changes, folder]
        self._commit(before, self._schema(before), before.parts, pending, metadata)
        if len(pending) >= self.max_pending:
            self._combine_changes()

    def _pending(self, commit: Commit) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add(DELETED_COLUMN, "boolean")
            .add(_SEQUENCE_COLUMN, "long")
        )
        return self._scan(schema, commit.changes)

    def _combine_changes(self) -> None:
        commit = self.current()
        schema = self._schema(commit)
        changes = self._pending(commit)
        base_rows = self._scan(schema, commit.parts.values())
        if estimate_size_bytes(changes) >= COMPACTION_THRESHOLD * estimate_size_bytes(
            base_rows
        ):
            self.replace(self.read())
        else:
            folder = self._write(
                greatest_per_key(changes, self.key, [_SEQUENCE_COLUMN])
            )
            self._commit(commit, schema, commit.parts, [folder], {})
