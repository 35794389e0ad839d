"""Explicit input table schemas. Avoiding schema inference preserves leading zeros in codes."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STATION_TYPES = {
    "id": LongType(),
    "station_name": StringType(),
    "updated_at": TimestampType(),
    "date_last_confirmed": DateType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    "street_address": StringType(),
    "city": StringType(),
    "state": StringType(),
    "zip": StringType(),
    "ev_level1_evse_num": LongType(),
    "ev_level2_evse_num": LongType(),
    "ev_dc_fast_num": LongType(),
    "ev_connector_types": StringType(),
    "status_code": StringType(),
    "access_code": StringType(),
    "ev_network": StringType(),
    "ev_pricing": StringType(),
    "facility_type": StringType(),
    "open_date": DateType(),
}

STATION_COLUMNS = tuple(_STATION_TYPES)
STATE_KEYS = ("state_fips", "state_abbr", "state_name")

# Station feed status codes: open, planned, temporarily unavailable.
OPEN, PLANNED, UNAVAILABLE = STATUS_CODES = ("E", "P", "T")
PUBLIC_ACCESS = "public"
TERRITORY = "Territory"
CENSUS_REGIONS = ("Northeast", "Midwest", "South", "West", TERRITORY)

STATIONS = _schema(**_STATION_TYPES)
STATION_UPDATES = _schema(
    update_id=LongType(), received_at=TimestampType(), **_STATION_TYPES
)
STATION_SNAPSHOTS = _schema(snapshot_date=DateType(), **_STATION_TYPES)
STATION_PAYLOADS = _schema(
    file_id=LongType(), poll_id=LongType(), landed_at=TimestampType(), body=StringType()
)
FEED_POLLS = _schema(
    poll_id=LongType(),
    polled_at=TimestampType(),
    http_status=IntegerType(),
    reply=StringType(),
)
DIM_STATES = _schema(
    state_fips=StringType(),
    state_name=StringType(),
    state_abbr=StringType(),
    census_region=StringType(),
)
EV_REGISTRATIONS = _schema(
    state_name=StringType(),
    registration_year=IntegerType(),
    bev_count=LongType(),
    phev_count=LongType(),
)
STATE_POPULATION = _schema(
    state_fips=StringType(),
    state_name=StringType(),
    population=LongType(),
    acs_year=IntegerType(),
    loaded_at=TimestampNTZType(),
)
POPULATION_PAYLOADS = _schema(
    payload_id=LongType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
CSV_REVISIONS = _schema(
    revision_id=LongType(),
    file_name=StringType(),
    saved_at=TimestampType(),
    body=StringType(),
)

INPUT_TABLES = {
    "stations": STATIONS,
    "station_updates": STATION_UPDATES,
    "station_snapshots": STATION_SNAPSHOTS,
    "station_payloads": STATION_PAYLOADS,
    "feed_polls": FEED_POLLS,
    "dim_states": DIM_STATES,
    "ev_registrations": EV_REGISTRATIONS,
    "state_population": STATE_POPULATION,
    "population_payloads": POPULATION_PAYLOADS,
    "reference_files": CSV_REVISIONS,
}
