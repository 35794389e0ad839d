"""What the plain SQL statements return in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chargelens.schemas import INPUT_TABLES
from chargelens.sql_definitions import load_definition
from tests.builders import to_multiset


def run_reference_sql(name: str, folder: str, select: str = "FROM result") -> pa.Table:
    """Run a statement over a folder of inputs; `select` may query it further as `result`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(
            f"WITH result AS ({load_definition(name)}) {select}"
        ).to_arrow_table()


def assert_matches_sql(rows: DataFrame, name: str, folder: str) -> None:
    """Same columns, same types and the same rows as often; doubles agree to the last bit."""
    actual = rows.toArrow()
    expected = run_reference_sql(name, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    found = to_multiset(actual)
    wanted = to_multiset(expected)
    assert (found - wanted, wanted - found) == (Counter(), Counter())
