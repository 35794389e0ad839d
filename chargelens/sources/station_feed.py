"""Parse and validate the station feed's version responses and landed JSON files.

Each file has the form `{"total_results": n, "fuel_stations": [record, ...]}` and is parsed once,
using an explicit schema with variant leaf fields. Variants preserve distinctions that a typed read
would lose: a missing key versus a null, and `"2"` versus `2`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    when,
    zip_with,
)

from chargelens.functions.strict_json import (
    valid_object_or_null,
    is_json,
    json_string,
    parse_strictly,
    parse_leniently,
    parse_object,
    clear_string_values,
)
from chargelens.functions.text import blank_to_null, join_list
from chargelens.operators.joins import estimate_size_bytes
from chargelens.operators.partitions import FULL_SPLIT_BYTES, repartition_if_small
from chargelens.schemas import PUBLIC_ACCESS, STATION_COLUMNS, STATIONS, STATUS_CODES

HTTP_OK = 200
UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"
MISMATCH = "mismatch"
OK = "ok"

# Minimum size at which a pull with fewer files than cores is worth repartitioning by record.
LARGE_PULL_BYTES = 16 << 20

_CONNECTORS_FIELD = "ev_connector_types"
# Only public electric stations in the US are loaded into the warehouse.
_SCOPE_FILTERS = {
    "fuel_type_code": ("ELEC",),
    "country": ("US",),
    "access_code": (PUBLIC_ACCESS,),
    "status_code": STATUS_CODES,
}

_READ_KEYS = dict.fromkeys([*STATION_COLUMNS, *_SCOPE_FILTERS])
_RECORD_SCHEMA = f"struct<{', '.join(f'{key}: variant' for key in _READ_KEYS)}>"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
_TIMEZONE_PATTERN = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
_TIME_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}{_TIMEZONE_PATTERN}",
}


class _Field(NamedTuple):
    """Cast and validation expressions for a station field. Returned strings are SQL expressions."""

    name: str
    sql_type: str

    @property
    def variant(self) -> str:
        return f"record.{self.name}"

    def as_type(self, sql_type: str) -> str:
        return f"try_cast({self.variant} AS {sql_type})"

    def converted(self) -> str:
        """Cast to the column type, regex-checking dates and timestamps as Spark casts leniently."""
        if self.sql_type not in _TIME_PATTERNS:
            return self.as_type(self.sql_type)
        pattern = _TIME_PATTERNS[self.sql_type]
        text = rf"regexp_extract({self.as_type('string')}, r'^{pattern}\z', 0)"
        if self.sql_type == "date":
            return f"try_cast({text} AS date)"
        # Seconds are optional in ISO 8601, but Spark's cast requires them before a zone offset.
        with_seconds = f"regexp_replace({text}, '(T..:..)([Z+-])', '$1:00$2')"
        return f"coalesce(try_cast({text} AS timestamp), try_cast({with_seconds} AS timestamp))"

    def fits(self) -> str:
        """Check that the value is valid for the column type; SQL null if the key is missing."""
        variant_type = f"schema_of_variant({self.variant})"
        text = self.as_type("string")
        if self.name == "id":
            return f"{variant_type} = 'BIGINT'"
        if self.name == _CONNECTORS_FIELD:
            no_nulls = (
                f"forall({self.as_type('array<string>')}, item -> item IS NOT NULL)"
            )
            predicate = f"({variant_type} IN ('ARRAY<STRING>', 'ARRAY<VOID>') AND {no_nulls}) OR {text} = ''"
        elif self.sql_type == "bigint":
            predicate = f"{variant_type} = 'BIGINT'"
        elif self.sql_type == "double":
            predicate = f"substring_index({variant_type}, '(', 1) IN ('DECIMAL', 'DOUBLE', 'BIGINT')"
        elif self.sql_type == "string":
            predicate = f"{variant_type} = 'STRING'"
        else:
            predicate = f"{self.converted()} IS NOT NULL OR {text} = ''"
        return f"is_variant_null({self.variant}) OR {predicate}"

    def fault(self) -> str:
        error_if_missing = "NULL" if self.name == _CONNECTORS_FIELD else "'missing'"
        return (
            f"CASE WHEN {self.variant} IS NULL THEN {error_if_missing} "
            f"WHEN NOT ({self.fits()}) THEN 'unfit' END"
        )

    def value(self) -> Column:
        if self.name == _CONNECTORS_FIELD:
            return join_list(expr(self.as_type("array<string>")))
        converted = expr(self.converted())
        return blank_to_null(converted) if self.sql_type == "string" else converted


_FIELDS = [_Field(field.name, field.dataType.simpleString()) for field in STATIONS]


def poll_version() -> Column:
    """Extract the feed version from a poll response, or null if the poll failed."""
    response = parse_strictly(col("reply"), "struct<last_updated: variant>")
    return when(col("http_status") == HTTP_OK, json_string(response["last_updated"]))


def of_polls(files: DataFrame, poll_ids: Sequence[int]) -> DataFrame:
    """Filter files by poll ID. A single poll spans few input splits, so it may be repartitioned."""
    pulls = files.filter(col("poll_id").isin(*poll_ids))
    return (
        repartition_if_small(pulls, "file_id", split_bytes=FULL_SPLIT_BYTES)
        if len(poll_ids) == 1
        else pulls
    )


def wrap_in_envelope(record: Column) -> Column:
    """Wrap a JSON record in a single-record feed envelope."""
    return concat(lit('{"total_results": 1, "fuel_stations": ['), record, lit("]}"))


def parse_envelopes(files: DataFrame, record_schema: str = _RECORD_SCHEMA) -> DataFrame:
    """Parse each file into its `records`, declared and actual counts, and validation `verdict`.

    Non-object records become null. The raw body is retained if the file has no records array.
    """
    body = col("body")
    document = col("document")
    envelope = col("envelope")
    total = envelope["total_results"]
    records = envelope["fuel_stations"]
    declared_count = when(schema_of_variant(total) == "BIGINT", total.cast("long"))
    actual_count = array_size(records).cast("long")
    validation_status = (
        when(envelope.isNull(), UNREADABLE)
        .when(declared_count == actual_count, OK)
        .when(declared_count != actual_count, MISMATCH)
        .otherwise(INCOMPLETE)
    )
    parsed_envelope = coalesce(
        valid_object_or_null(document), _parse_with_fallback(body, record_schema)
    )
    return (
        repartition_if_small(files, "file_id")
        .withColumn("document", parse_object(body, _envelope_fields(record_schema)))
        .withColumn("envelope", parsed_envelope)
        .select(
            "file_id",
            "poll_id",
            declared_count.alias("declared_count"),
            actual_count.alias("actual_count"),
            validation_status.alias("verdict"),
            records.alias("records"),
            when(records.isNull(), body).alias("unopened_body"),
        )
    )


def _envelope_fields(record_schema: str) -> str:
    return f"total_results: variant, fuel_stations: array<{record_schema}>"


def _parse_with_fallback(body: Column, record_schema: str) -> Column:
    """Parse records one at a time: the slow path for JSON objects that do not match the schema."""
    envelope, masked_envelope = (
        parse_leniently(text, f"struct<{_envelope_fields('string')}>")
        for text in (body, clear_string_values(body))
    )
    records = zip_with(
        envelope["fuel_stations"],
        masked_envelope["fuel_stations"],
        lambda text, masked: when(
            masked.startswith("{"), from_json(text, record_schema)
        ),
    )
    return when(
        body.rlike(r"^\s*\{") & is_json(body),
        struct(
            envelope["total_results"].alias("total_results"),
            records.alias("fuel_stations"),
        ),
    )


def parse_records(files: DataFrame, record_schema: str = _RECORD_SCHEMA) -> DataFrame:
    """Explode to one row per `record`. A file with none yields one row with a null `record_index`.

    Each file is parsed by one task, so a few large files are repartitioned to validate on all cores.
    """
    records = (
        parse_envelopes(files, record_schema)
        .select("*", posexplode_outer("records").alias("record_index", "record"))
        .drop("records")
    )
    cores = files.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_size_bytes(files) >= LARGE_PULL_BYTES
        and files.limit(cores).count() < cores
    )
    return (
        records.repartition(cores, "file_id", "record_index")
        if needs_repartition
        else records
    )


def is_record() -> Column:
    return col("record_index").isNotNull()


def is_faulty() -> Column:
    """Check whether a record is missing a required key or has a value invalid for its column."""
    return is_record() & expr(
        f"coalesce({', '.join(f.fault() for f in _FIELDS)}) IS NOT NULL"
    )


def field_errors() -> Column:
    """Return a record's validation errors as `field_name`, `fault` (missing or unfit) structs."""
    entries = ", ".join(
        f"struct('{f.name}' AS field_name, {f.fault()} AS fault)" for f in _FIELDS
    )
    return expr(f"filter(array({entries}), entry -> entry.fault IS NOT NULL)")


def in_scope() -> Column:
    """Check whether a record is a public electric station in the US with a known status."""
    predicate = lit(True)
    for name, values in _SCOPE_FILTERS.items():
        predicate &= col(f"record.{name}").cast("string").isin(*values)
    return predicate


def station_columns() -> list[Column]:
    """Return expressions that project a record onto the raw station table's typed columns."""
    return [field.value().alias(field.name) for field in _FIELDS]


@dataclass(frozen=True)
class Pulls:
    """Typed `records` parsed from landed files, with their validation results and scope flags."""

    records: DataFrame

    @classmethod
    def parse(cls, files: DataFrame) -> "Pulls":
        records = parse_records(files).select(
            "poll_id",
            "record_index",
            "verdict",
            is_faulty().alias("is_faulty"),
            in_scope().alias("in_scope"),
            *station_columns(),
        )
        return cls(records)

    def audit(self) -> DataFrame:
        """Aggregate file, record and validation error counts for each poll that landed files."""
        is_first_in_file = coalesce("record_index", lit(0)) == 0
        return (
            self.records.groupBy("poll_id")
            .agg(
                count_if(is_first_in_file).alias("files"),
                count_if(is_first_in_file & (col("verdict") != OK)).alias(
                    "bad_envelopes"
                ),
                count("record_index").alias("records"),
                count_if("is_faulty").alias("faulty_records"),
                count_if("in_scope").alias("records_in_scope"),
            )
            .withColumn("is_sound", col("bad_envelopes") + col("faulty_records") == 0)
        )

    def stations(self) -> DataFrame:
        """Return in-scope rows for the raw station table. Assumes the pull passed its audit."""
        return self.records.filter("in_scope").select(*STATION_COLUMNS)
