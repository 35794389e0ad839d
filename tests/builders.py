"""Test data builders and helpers for collecting results. All stations and places are fictional."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelens.schemas import INPUT_TABLES

Record = dict[str, Any]

NOON = datetime(2026, 5, 1, 12, tzinfo=UTC)

STATES = [
    ("01", "Alder", "AL", "West"),
    ("02", "Birch", "BI", "West"),
    ("05", "Cedar", "CE", "Northeast"),
    ("07", "Dogwood", "DO", "South"),
    ("11", "Elm", "EL", "Midwest"),
    ("72", "Fig Isle", "FI", "Territory"),
]


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def may_date(day: int) -> date:
    return date(2026, 5, day)


def make_station(station_id: int = 1, **values: Any) -> Record:
    """Build a raw station row whose defaults pass every validation check."""
    return {
        "id": station_id,
        "station_name": "Corner Garage",
        "updated_at": NOON,
        "date_last_confirmed": date(2026, 4, 1),
        "latitude": 40.0,
        "longitude": -100.0,
        "street_address": "1 Main Street",
        "city": "Ashby",
        "state": "AL",
        "zip": "01234",
        "ev_level1_evse_num": None,
        "ev_level2_evse_num": 2,
        "ev_dc_fast_num": None,
        "ev_connector_types": "AC5",
        "status_code": "E",
        "access_code": "public",
        "ev_network": "Volt",
        "ev_pricing": None,
        "facility_type": None,
        "open_date": date(2020, 3, 1),
    } | values


def feed_record(
    station_id: Any = 1, without: Iterable[str] = (), **values: Any
) -> Record:
    """Build the `make_station` record in feed format, valid and in scope by default."""
    record = make_station(
        station_id,
        updated_at="2026-05-01T12:00:00Z",
        date_last_confirmed="2026-04-01",
        open_date="2020-03-01",
        ev_connector_types=["AC5"],
        fuel_type_code="ELEC",
        country="US",
    )
    return {
        key: value for key, value in (record | values).items() if key not in without
    }


def make_feed_json(*records: Any, **envelope: Any) -> str:
    return json.dumps(
        {"total_results": len(records), "fuel_stations": records} | envelope
    )


def make_payload_rows(*files: tuple[int, str | None]) -> list[tuple]:
    """Build `station_payloads` rows from (poll_id, body) pairs."""
    return [
        (file_id, poll_id, NOON, body) for file_id, (poll_id, body) in enumerate(files)
    ]


def polls(*versions: str | None) -> list[tuple]:
    """Build `feed_polls` rows with ids starting at 1; None represents a failed request."""
    return [
        (
            poll_id,
            NOON,
            503 if version is None else 200,
            json.dumps({"last_updated": version}),
        )
        for poll_id, version in enumerate(versions, start=1)
    ]


def make_arrow_table(rows: Iterable[Record | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Record | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is an input table name or a DDL string."""
    struct = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, struct), struct)


def write_inputs(input_dir: Path, **tables: Iterable[Record | Sequence]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for `dim_states`."""
    input_dir.mkdir(exist_ok=True)
    tables.setdefault("dim_states", STATES)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def read_input(input_dir: str, name: str) -> list[Record]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Collect the rows as a multiset of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as tuples sorted nulls first, or as scalars if one column is given."""
    rows = to_multiset(df.select(*columns or df.columns)).elements()
    sorted_rows = sorted(
        rows, key=lambda row: [(cell is not None, cell) for cell in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def index_by_key(df: DataFrame, *keys: str) -> dict[Any, Record]:
    rows = records(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not a key"
    return by_key


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# AQE would otherwise coalesce small test data into one partition, hiding cross-partition bugs.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
