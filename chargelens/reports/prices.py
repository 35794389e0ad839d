"""Parse prices from the free-text pricing field and compare them by state and network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from chargelens.functions.measures import growth_pct
from chargelens.functions.text import all_matches, network_key
from chargelens.operators.joins import measure_and_broadcast_if_small
from chargelens.storage.scratch import materialize

UNITS = {
    "energy": "USD/kWh",
    "time": "USD/hour",
    "idle": "USD/hour",
    "session": "USD/session",
}
UNPARSED = "unread"
_PARKING = "parking"

_NUMBER_PATTERN = r"(?:\d{1,6}(?:\.\d+)?+|\.\d++)(?!\d|,\d)"
_RANGE_PATTERN = (
    rf"({_NUMBER_PATTERN}) (?: \s* (?:-|–|to\b) \s* \$? \s* ({_NUMBER_PATTERN}) )?"
)
# Matches a price or price range, with its fee type and billing unit, in lowercase text.
_QUOTE_PATTERN = rf"""(?x)
    (?: (?<!free\s) \b(idle|overstay|parking|session|connection|activation)   # lead: idle fee of
        (?:\s+(?:fee|rate)s?)? (?:\s+(?:of|is|costs))? [\s:]* )?
    (?: (?:\$|\busd) \s* {_RANGE_PATTERN}                                             # dollars
      | (?<![\d.,$]) {_RANGE_PATTERN} \s* (¢|cents?\b|usd\b|dollars?\b) )             # or a unit behind
    (?: \s* (?: (?:/|per\b|every\b|for\b) \s* ([1-9]\d{{0,3}})                # per how many
              | /|per\b|an?\b|each\b|to\b )? \s*
        ( kwh | kilowatt[\s-]hour | min | minute | hr | hour                  # of what
        | session | connect | connection | activation | flat )s?\b )?
    (?: \s+ (idle|overstay|parking) \b                                # trail, unless the next lead
        (?!\s*:|\s+(?:is|costs)\b|\s+(?:fee|rate)\b(?:\s+(?:of|is|applies)\b|[\s:]*[$\d])) )?
"""
_CURRENCY_PATTERN = r"[$¢€£]|\b(?:usd|eur|dollars?|cents?)\b"
# Matches a whole sentence, line or list entry stating that charging is free.
_FREE_OF_CHARGE_PATTERN = (
    r"(?:^|(?<=[.:;\n])(?<!parking:))[^\w.:;\n]*+(?:free of charge|free|no charge|no cost)"
    r"(?=[^\w.;\n]*+(?:[.;\n]|\z))"
)


def _parse_quote(quote: Column) -> Column:
    """Parse a quote into an array of price structs: one for a single price, two for a range."""
    fee_prefix, *amounts, currency, quantity, unit, fee_suffix = (
        regexp_extract(quote, _QUOTE_PATTERN, group) for group in range(1, 10)
    )
    is_per_minute = unit.isin("min", "minute")
    is_time_based = is_per_minute | unit.isin("hr", "hour")
    fee_label = concat(fee_prefix, fee_suffix)
    kind = (
        when(unit.startswith("k"), "energy")
        .when(fee_label.contains("parking"), _PARKING)
        .when(is_time_based & fee_label.rlike("idle|overstay"), "idle")
        .when(is_time_based, "time")
        .when(
            (unit != "") | fee_prefix.isin("session", "connection", "activation"),
            "session",
        )
        .otherwise(UNPARSED)
    )
    divisor = coalesce(quantity.try_cast("int"), lit(1))
    divisor *= when(currency.rlike("^[¢c]"), 100).otherwise(1)

    def to_price_struct(amount: Column) -> Column:
        price = (
            amount.try_cast("decimal(12,6)")
            * when(is_per_minute, 60).otherwise(1)
            / divisor
        )
        parsed_price = when(kind != UNPARSED, price.cast("decimal(16,6)"))
        return struct(kind.alias("price_kind"), parsed_price.alias("price"))

    return transform(array_remove(array(*amounts), ""), to_price_struct)


def extract_price_quotes(text: Column) -> Column:
    """Extract all prices from `text` as structs of `price_kind` and `price` in that kind's unit.

    A range yields both bounds, and a clause that only says charging is free yields a session price
    of 0. Parking fees are excluded. Missing units are not inferred: an amount without one has the
    kind `UNPARSED`, as does text that mentions a currency but contains no parseable price.
    """
    normalized = regexp_replace(
        lower(text), _FREE_OF_CHARGE_PATTERN, r" \$0 per session"
    )
    matches = all_matches(normalized, _QUOTE_PATTERN)
    matches = when(
        (size(matches) == 0) & normalized.rlike(_CURRENCY_PATTERN), lit(["$0"])
    ).otherwise(matches)
    quotes = flatten(transform(matches, _parse_quote))
    return F.filter(quotes, lambda quote: quote["price_kind"] != _PARKING)


def compare_prices(stations: DataFrame) -> DataFrame:
    """Return the price range, mean and premium over the state mean by state, network and kind.

    A station with several prices of one kind, such as member and guest rates or one per bay, counts
    once using their mean. Each distinct text is parsed once per state and normalized network name.
    Rows of the kind `UNPARSED` count the stations with a price that could not be parsed.
    """
    priced_stations = stations.dropna(subset="ev_pricing").withColumn(
        "ev_network", network_key()
    )
    by_pricing_text = priced_stations.groupBy("state_fips", "ev_network", "ev_pricing")
    kind = col("price_kind")
    station_count = col("count")
    prices = F.filter("quotes", lambda quote: quote["price_kind"] == kind)["price"]
    total = aggregate("prices", lit(0.0), lambda acc, price: acc + price.cast("double"))
    # Sum as decimals so the means do not depend on task completion order.
    station_mean = (total / size("prices")).cast("decimal(16,6)")
    by_network = materialize(
        by_pricing_text.count()
        .withColumn("quotes", extract_price_quotes(col("ev_pricing")))
        .withColumn("price_kind", explode_outer(array_distinct("quotes.price_kind")))
        .dropna(subset="price_kind")
        .withColumn("prices", prices)
        .groupBy("state_fips", "ev_network", "price_kind")
        .agg(
            F.sum(station_count).alias("priced_stations"),
            F.min(array_min("prices")).cast("double").alias("min_price"),
            F.max(array_max("prices")).cast("double").alias("max_price"),
            F.sum(station_mean * station_count).alias("price_sum"),
        ),
        "network-prices",
    )
    market_keys = ["state_fips", "price_kind"]
    state_means = by_network.groupBy(*market_keys).agg(
        (F.sum("price_sum").cast("double") / F.sum("priced_stations")).alias(
            "state_mean_price"
        )
    )
    network_mean = col("price_sum").cast("double") / col("priced_stations")
    unit = map_from_arrays(lit(list(UNITS)), lit(list(UNITS.values())))[kind]
    return by_network.join(
        measure_and_broadcast_if_small(state_means), market_keys
    ).select(
        "state_fips",
        "ev_network",
        "price_kind",
        unit.alias("unit"),
        "priced_stations",
        "min_price",
        network_mean.alias("mean_price"),
        "max_price",
        "state_mean_price",
        growth_pct(network_mean, col("state_mean_price")).alias("above_state_pct"),
    )
