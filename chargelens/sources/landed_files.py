"""Read raw files from a landing directory as input tables.

    feed_polls/poll_id=7/reply.json
    station_payloads/poll_id=7/<any number of files>
    population_payloads/payload_id=3/population.json
    reference_files/revision_id=4/states.csv

A failed request adds a partition level, as in `poll_id=8/http_status=503/reply.json`. If any file
in a table uses that level, all of its files must.

Each JSON file is read by a single task, so a very large pull should land as many files or as
splittable `.jsonl` files with one record per line. JSON Lines files have no declared record count
to check, and each line is validated as a separate file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, str_to_map, substring_index, xxhash64

from chargelens.frames import create_small_dataframe
from chargelens.schemas import INPUT_TABLES
from chargelens.sources.inputs import Inputs
from chargelens.sources.station_feed import HTTP_OK, wrap_in_envelope
from chargelens.storage.files import Folder

# Table name -> (file content column, modification time column).
_FILE_COLUMNS = {
    "feed_polls": ("reply", "polled_at"),
    "station_payloads": ("body", "landed_at"),
    "population_payloads": ("body", "fetched_at"),
    "reference_files": ("body", "saved_at"),
}
_JSON_LINES_SUFFIX = ".jsonl"


class LandedFiles(Inputs):
    """Inputs that read landed tables from raw files. Filtering on the ID prunes partitions."""

    def read(self, table: str) -> DataFrame:
        if table not in _FILE_COLUMNS:
            return super().read(table)
        return self._rows(table, [f"{self.folder}/{table}"])

    def read_pulls(self, poll_ids: Sequence[int]) -> DataFrame:
        """Read the station payloads for the given poll IDs without listing other polls' files."""
        table = "station_payloads"
        root = Folder(self.spark, f"{self.folder}/{table}")
        partitions = [
            name
            for name in root.names("poll_id=*")
            if int(name.split("=")[1]) in poll_ids
        ]
        if not partitions:
            return create_small_dataframe(self.spark, [], INPUT_TABLES[table].toDDL())
        return self._rows(table, [f"{root.location}/{name}" for name in partitions])

    def _rows(self, table: str, paths: list[str]) -> DataFrame:
        files = self._texts(table, paths)
        content_column, timestamp_column = _FILE_COLUMNS[table]
        column_exprs: dict[str, Column] = {
            content_column: col("value"),
            timestamp_column: col("modified_at"),
            "file_name": substring_index("path", "/", -1),
            "file_id": xxhash64("path", "value"),
            "http_status": lit(HTTP_OK),
            **{name: col(name) for name in files.columns},
        }
        return files.select(
            *(
                column_exprs[f.name].cast(f.dataType).alias(f.name)
                for f in INPUT_TABLES[table]
            )
        )

    def _texts(self, table: str, paths: list[str]) -> DataFrame:
        """Read each file's contents as `value`, along with its `path` and partition columns."""

        def scan(file_format: str, **options: str | bool) -> DataFrame:
            base_path = f"{self.folder}/{table}"
            return self.spark.read.load(
                paths, file_format, basePath=base_path, **options
            )

        modified_at = col("_metadata.file_modification_time").alias("modified_at")
        metadata_columns = (_path("_metadata.file_path", table), modified_at)
        is_jsonl = col("_metadata.file_name").endswith(_JSON_LINES_SUFFIX)
        files = (
            scan("text", wholetext=True)
            .filter(~is_jsonl)
            .select("*", *metadata_columns)
        )
        lines = scan("text", pathGlobFilter=f"*{_JSON_LINES_SUFFIX}").select(
            "*", *metadata_columns
        )
        lines = lines.filter("value != ''").withColumn(
            "value", wrap_in_envelope(col("value"))
        )
        for df in (lines, _find_empty_files(scan("binaryFile"), table)):
            files = files.unionByName(df, allowMissingColumns=True)
        return files


def _find_empty_files(scan: DataFrame, table: str) -> DataFrame:
    """Find zero-byte files, which must fail their pull. Spark lists them but returns no rows."""
    non_empty_files = scan.withColumn("path", _path("_metadata.file_path", table))
    non_empty_files = non_empty_files.drop("modificationTime", "length", "content")
    partition_map = str_to_map("path", lit("/"), lit("="))
    partition_columns = {
        f.name: partition_map[f.name].cast(f.dataType)
        for f in non_empty_files.drop("path").schema
    }
    return (
        _list_scan_files(scan)
        .select(_path("value", table))
        .withColumns(partition_columns)
        .join(non_empty_files, non_empty_files.columns, "left_anti")
        .withColumn("value", lit(""))
    )


def _list_scan_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file paths as a DataFrame without transferring them to Python."""
    spark = scan.sparkSession
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def _path(uri_column: str, table: str) -> Column:
    return substring_index(uri_column, f"/{table}/", -1).alias("path")
