"""Network market share, market concentration and connector coverage by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, struct

from chargelens.functions.exact import to_wide_decimal
from chargelens.functions.measures import is_open, measures, safe_ratio, sums
from chargelens.functions.text import network_key, split_codes
from chargelens.operators.joins import measure_and_broadcast_if_small
from chargelens.operators.ranking import with_ranks


def network_shares(stations: DataFrame) -> DataFrame:
    """Return each network's totals, share and rank by state, ignoring stations with no network."""
    totals = (
        stations.dropna(subset="ev_network")
        .groupBy("state_fips", "ev_network")
        .agg(*measures("total_stations", "stations_with_dcfast", "total_ports"))
    )
    ranked = with_ranks(
        totals, [desc("total_stations"), "ev_network"], {"network_rank": ["state_fips"]}
    )
    state_totals = ranked.groupBy("state_fips").agg(
        F.sum("total_stations").alias("in_state")
    )
    share = safe_ratio(col("total_stations"), col("in_state"), 100)
    return ranked.join(
        measure_and_broadcast_if_small(state_totals), "state_fips"
    ).select(*totals.columns, share.alias("station_share_pct"), "network_rank")


def concentration(stations: DataFrame) -> DataFrame:
    """Compute the market concentration of each state's open stations by normalized network name.

    `hhi` is the Herfindahl-Hirschman index, the sum of the networks' squared percentage shares. It
    is 10,000 when one network operates every station. Stations with no network are excluded.
    """
    network_stations = col("stations")
    state_total = F.sum("stations")
    leading_network = F.min(struct(-network_stations, "network_key"))["network_key"]
    sum_of_squares = F.sum(to_wide_decimal(network_stations) * network_stations).cast(
        "double"
    )
    return (
        stations.filter(is_open())
        .groupBy("state_fips", network_key().alias("network_key"))
        .agg(count("*").alias("stations"))
        .dropna(subset="network_key")
        .groupBy("state_fips")
        .agg(
            count("*").alias("networks"),
            state_total.alias("stations_open"),
            leading_network.alias("leading_network"),
            safe_ratio(F.max(network_stations), state_total, 100).alias(
                "leader_share_pct"
            ),
            (sum_of_squares * 10_000 / state_total / state_total).alias("hhi"),
        )
    )


def connector_coverage(stations: DataFrame) -> DataFrame:
    """Count the stations that offer each connector type, by state.

    There are few distinct connector lists, so stations are aggregated by list before the explode.
    """
    count_cols = ("total_stations", "stations_open")
    state_totals = stations.groupBy("state_fips").agg(count("*").alias("in_state"))
    return (
        stations.groupBy("state_fips", "ev_connector_types")
        .agg(*measures(*count_cols))
        .withColumn("connector", explode(split_codes(col("ev_connector_types"))))
        .groupBy("state_fips", "connector")
        .agg(*sums(*count_cols))
        .join(measure_and_broadcast_if_small(state_totals), "state_fips")
        .withColumn(
            "coverage_pct", safe_ratio(col("total_stations"), col("in_state"), 100)
        )
        .drop("in_state")
    )
