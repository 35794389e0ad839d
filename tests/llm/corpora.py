"""Helpers for building and comparing small test DataFrames. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chargelens.frames import create_small_dataframe
from chargelens.sql_definitions import load_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï cödé\xa0nbsp 中文 🙂",
    "a\x00b \x1f",
]
EDGE_CASE_TEXTS += ["w" * 70_000]

# Column names that the operators use internally for temporary columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "hits",
    "found",
    "path",
    "host",
    "class",
    "epoch",
    "cut",
    "part",
)


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(folder, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_matches_sql(df: DataFrame, query_name: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for source in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {source} AS FROM '{folder}/{source}.parquet'"
            )
        expected = connection.sql(load_definition(query_name)).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_key = actual.schema.names[0]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
