"""The staging layer: each source is joined to the state dimension on its own state key.

Unmatched rows are dropped. Nothing else is filtered or cleaned, so checks see the data as loaded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chargelens.operators.joins import broadcast_if_small, is_small
from chargelens.schemas import STATE_KEYS


@dataclass(frozen=True)
class StagingView:
    """A raw table joined to the state dimension, aliased as `raw` and `states` in expressions."""

    source: str
    raw_key: str
    match: str
    columns: tuple[str, ...]

    def join(self, raw: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
        dimension = broadcast_if_small(states).alias("states")
        return raw.alias("raw").join(dimension, expr(self.match), how)

    def build(self, raw: DataFrame, states: DataFrame) -> DataFrame:
        return self.join(raw, states).selectExpr(*self.columns)

    def query(self, spark: SparkSession, raw_table: str, states_table: str) -> str:
        """Return the view SQL equivalent to calling `build` on two catalog tables."""
        hint = (
            "/*+ BROADCAST(states) */ " if is_small(spark.table(states_table)) else ""
        )
        return (
            f"SELECT {hint}{', '.join(self.columns)} "
            f"FROM {raw_table} AS raw JOIN {states_table} AS states ON {self.match}"
        )


_STATE_KEY_COLUMNS = tuple(f"states.{key}" for key in STATE_KEYS)

STATIONS = StagingView(
    source="stations",
    raw_key="state",
    match="upper(raw.state) = states.state_abbr",
    columns=(
        "id AS station_id",
        *_STATE_KEY_COLUMNS,
        "station_name",
        "street_address",
        "city",
        "zip",
        "latitude",
        "longitude",
        "ev_level1_evse_num",
        "ev_level2_evse_num",
        "ev_dc_fast_num",
        "ev_connector_types",
        "ev_network",
        "ev_pricing",
        "status_code",
        "access_code",
        "facility_type",
        "date_last_confirmed",
        "open_date",
        "updated_at",
    ),
)

POPULATION = StagingView(
    source="state_population",
    raw_key="state_fips",
    match="raw.state_fips = states.state_fips",
    columns=(*_STATE_KEY_COLUMNS, "population", "acs_year", "loaded_at"),
)

REGISTRATIONS = StagingView(
    source="ev_registrations",
    raw_key="state_name",
    match="raw.state_name = states.state_name",
    columns=(*_STATE_KEY_COLUMNS, "registration_year", "bev_count", "phev_count"),
)

VIEWS = {
    "stg_stations": STATIONS,
    "stg_population": POPULATION,
    "stg_registrations": REGISTRATIONS,
}


def with_state_keys(df: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Add the three state keys to a DataFrame that has the raw station `state` column."""
    return STATIONS.join(df, states, how).select("raw.*", *_STATE_KEY_COLUMNS)


def with_state_names(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Prepend all three state keys to totals by `state_fips`, which is cheaper to group by."""
    return broadcast_if_small(states.select(*STATE_KEYS)).join(totals, "state_fips")


def with_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add `census_region` by joining on `state_fips`."""
    regions = broadcast_if_small(states.select("state_fips", "census_region"))
    return df.join(regions, "state_fips")
