"""Parse the population feed: a JSON array of a header and `[name, population, state code]` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, lit, posexplode, when

from chargelens.functions.clock import to_utc_ntz
from chargelens.functions.strict_json import json_string, parse_strictly
from chargelens.sources.station_feed import HTTP_OK

_NAME, _POPULATION, _STATE_CODE = range(3)


def _table() -> Column:
    return parse_strictly(col("body"), "array<array<variant>>")


def _parse_population(row: Column) -> Column:
    """Parse the population as a long, returning null unless it is a string-encoded integer."""
    text = json_string(get(row, _POPULATION))
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def _is_malformed_row(row: Column, position: Column) -> Column:
    has_invalid_data = (array_size(row) <= _STATE_CODE) | _parse_population(
        row
    ).isNull()
    return row.isNull() | ((position > 0) & has_invalid_data)


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Flag payloads as `is_loadable` if the request succeeded and every row is well formed."""
    malformed_count = array_size(F.filter(_table(), _is_malformed_row))
    is_loadable = ((col("http_status") == HTTP_OK) & (malformed_count == 0)).eqNullSafe(
        True
    )
    return payloads.select("payload_id", is_loadable.alias("is_loadable"))


def read_population(payloads: DataFrame, acs_year: int) -> DataFrame:
    """Parse loadable payloads into raw population rows tagged with the ACS survey year."""
    row = col("row")
    return (
        payloads.select("fetched_at", posexplode(_table()).alias("position", "row"))
        .filter(col("position") > 0)
        .select(
            row[_STATE_CODE].cast("string").alias("state_fips"),
            row[_NAME].cast("string").alias("state_name"),
            _parse_population(row).alias("population"),
            lit(acs_year).alias("acs_year"),
            to_utc_ntz(col("fetched_at")).alias("loaded_at"),
        )
    )
