"""Batch and streaming readers for the Parquet input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelens.schemas import INPUT_TABLES
from chargelens.sources.station_feed import of_polls
from chargelens.storage.files import Folder


@dataclass(frozen=True)
class Inputs:
    """An input directory with a `<table>.parquet` file or directory for each table a job needs."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.location(table))

    def read_pulls(self, poll_ids: Sequence[int]) -> DataFrame:
        """Read the station payloads for the given poll IDs."""
        return of_polls(self.read("station_payloads"), poll_ids)

    def stream(self, table: str, **options: str | int) -> DataFrame:
        """Read the table as a streaming DataFrame, passing `options` to Spark's file source."""
        # The streaming file source accepts a single file only if its path is a glob pattern.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_TABLES[table]).options(**options)
        return reader.parquet(pattern)
