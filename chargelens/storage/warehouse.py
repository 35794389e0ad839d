"""Manage storage and Spark catalog entries for the four warehouse layers."""

import re
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargelens.functions.text import sql_literal
from chargelens.storage.files import Folder
from chargelens.storage.scratch import scratch_path
from chargelens.storage.tables import Table

RAW, STAGING, CURATED, ANALYTICS = LAYERS = ("raw", "staging", "curated", "analytics")


class Warehouse:
    """Tables stored at `<location>/<layer>/<name>`, registered as `<namespace>_<layer>.<name>`."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = "chargelens"
    ):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"A namespace takes letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.location = Folder(spark, location).location
        self.namespace = namespace
        self._catalog_lock = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space with a unique namespace."""
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            f"chargelens_scratch_{uuid4().hex[:8]}",
        )

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.namespace}_{layer}.{name}"

    def table(self, layer: str, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, f"{self.location}/{layer}/{name}", schema)

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == STAGING:
            return self.spark.table(self.sql_name(layer, name))
        return self.table(layer, name).read()

    def create_layer(self, layer: str) -> None:
        database = f"{self.namespace}_{layer}"
        if not self.spark.catalog.databaseExists(database):
            location = sql_literal(f"{self.location}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )

    def publish_table(
        self, layer: str, name: str, rows: DataFrame, **metadata: Any
    ) -> None:
        """Atomically overwrite a table. Readers see the old data until the write completes."""
        folder = self.table(layer, name).replace(rows, **metadata)
        self._register(layer, name, folder, rows.schema)

    def publish_external(
        self, layer: str, name: str, location: str, schema: StructType
    ) -> None:
        """Register existing Parquet data as an external table without copying it."""
        self._register(
            layer, name, self.table(layer, name).point_at(location, schema), schema
        )

    def publish_view(self, layer: str, name: str, query: str) -> None:
        with self._catalog_lock:
            self.create_layer(layer)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name(layer, name)} AS {query}"
            )

    def ensure_table(
        self, layer: str, name: str, schema: StructType | None = None
    ) -> None:
        """Register a table in the catalog. If `schema` is set, a missing table is created empty."""
        table = self.table(layer, name, schema)
        rows = table.read()
        (folder,) = table.folders() or [table.replace(rows)]
        self._register(layer, name, folder, rows.schema)

    def _register(self, layer: str, name: str, folder: str, schema: StructType) -> None:
        """Point the catalog entry at `folder`. The update is atomic unless the schema changed."""
        catalog = self.spark.catalog
        sql_name = self.sql_name(layer, name)
        with self._catalog_lock:
            self.create_layer(layer)
            if catalog.tableExists(sql_name):
                if catalog.getTable(sql_name).tableType != "EXTERNAL":
                    raise ValueError(f"{sql_name} was not published by this warehouse")
                if (
                    self.spark.table(sql_name).schema.simpleString()
                    == schema.simpleString()
                ):
                    self.spark.sql(
                        f"ALTER TABLE {sql_name} SET LOCATION {sql_literal(folder)}"
                    )
                    return
                # Dropping an external table does not delete its data files.
                self.spark.sql(f"DROP TABLE {sql_name}")
            catalog.createTable(sql_name, folder, "parquet", schema.toNullable())
