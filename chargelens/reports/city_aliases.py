"""Resolve misspelled and abbreviated city names to a canonical name.

Names are merged within each state in two steps. First, names are matched exactly after normalizing
accents, punctuation, spacing and common abbreviations. Then each name is fuzzy-matched to a more
common one that is a single edit away, provided that their stations are close together: two real
towns may differ by one letter, but such towns are rarely neighbours.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    nullif,
    regexp_replace,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from chargelens.functions.sphere import (
    cartesian,
    arc_to_chord_km,
    has_position,
    euclidean_distance_km,
)
from chargelens.functions.text import all_matches, title_case
from chargelens.operators.joins import broadcast_if_small, join_null_safe
from chargelens.operators.spelling import find_one_edit_pairs
from chargelens.plans.facts import filter_stations_with_city
from chargelens.storage.scratch import materialize

MAX_ALIAS_DISTANCE_KM = 40.0
MIN_CORRECTION_TARGET_LENGTH = 5
_GRID_CELL_COUNT = 181 * 361

# Postal abbreviations of words in place names.
ABBREVIATIONS = {
    "bch": "beach",
    "ctr": "center",
    "e": "east",
    "fls": "falls",
    "ft": "fort",
    "hts": "heights",
    "jct": "junction",
    "lk": "lake",
    "mt": "mount",
    "mtn": "mountain",
    "n": "north",
    "s": "south",
    "spgs": "springs",
    "st": "saint",
    "ste": "sainte",
    "twp": "township",
    "w": "west",
}

# Maps accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xDF, 0x180))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}
# Apostrophes and combining diacritical marks.
_IGNORED_MARKS_PATTERN = r"['`’\p{InCombiningDiacriticalMarks}]"


def reading(city_key: Column) -> Column:
    """Normalize a lowercase city name to unaccented letters and digits, expanding abbreviations."""
    unaccented = translate(
        city_key, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    words = all_matches(
        regexp_replace(unaccented, _IGNORED_MARKS_PATTERN, ""), r"[\p{L}\p{M}\p{N}]+"
    )
    expansions = map_from_arrays(
        lit(list(ABBREVIATIONS)), lit(list(ABBREVIATIONS.values()))
    )
    normalized = array_join(
        transform(words, lambda w: coalesce(try_element_at(expansions, w), w)), ""
    )
    return coalesce(nullif(normalized, lit("")), city_key)


def resolve_aliases(stations: DataFrame) -> DataFrame:
    """Map each city in the city fact to the canonical name it should be ranked under.

    `match_kind` is `canonical` for that name itself, `variant` for an alternative spelling and
    `typo` for a misspelling. `merged_stations` counts the stations across all names of the city.
    """
    city_names = materialize(_summarize_city_names(stations), "city-names")
    normalized_names = materialize(
        city_names.groupBy("state_fips", "reading").agg(
            F.sum("total_stations").alias("stations"),
            min_by(
                "city", struct(-col("total_stations"), length("city"), "city")
            ).alias("canonical_city"),
            max_by("centre", struct("located", "city")).alias("centre"),
        ),
        "city-readings",
    )
    corrections = _resolve_correction_chains(
        _find_spelling_corrections(normalized_names)
    )
    corrected = coalesce("corrected", "reading").alias("corrected")

    def with_correction(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast_if_small(corrections), ["state_fips", "reading"], "left"
        )
        return joined.withColumn("corrected", corrected)

    is_correct = col("reading") == col("corrected")
    cities = (
        with_correction(normalized_names)
        .groupBy("state_fips", "corrected")
        .agg(
            F.max(when(is_correct, col("canonical_city"))).alias("canonical_city"),
            F.sum("stations").alias("merged_stations"),
        )
    )
    match_kind = (
        when(col("city") == col("canonical_city"), "canonical")
        .when(is_correct, "variant")
        .otherwise("typo")
    )
    merged = join_null_safe(
        with_correction(city_names), cities, ["state_fips", "corrected"], "inner"
    )
    return merged.select(
        "state_fips",
        "city",
        "canonical_city",
        match_kind.alias("match_kind"),
        "total_stations",
        "merged_stations",
    )


def _summarize_city_names(stations: DataFrame) -> DataFrame:
    """Return each city name with its station count and an outlier-resistant `centre`.

    `centre` is the mean position within the one-degree grid cell that has the most stations with
    that city name.
    """
    coordinates = ("latitude", "longitude")
    cell_id = when(
        has_position(), expr("floor(latitude + 90) * 361 + floor(longitude + 180)")
    )
    by_cell = (
        filter_stations_with_city(stations)
        .groupBy("state_fips", "city_key", cell_id.alias("square"))
        .agg(
            count("*").alias("stations"),
            *(avg(name).alias(name) for name in coordinates),
        )
    )
    cell_sort_key = col("stations") * _GRID_CELL_COUNT + col("square")
    return (
        by_cell.groupBy("state_fips", title_case("city_key").alias("city"))
        .agg(
            F.sum("stations").alias("total_stations"),
            F.max(cell_sort_key).alias("located"),
            *(max_by(name, cell_sort_key).alias(name) for name in coordinates),
        )
        .withColumn(
            "centre",
            struct(*(value.alias(axis) for axis, value in cartesian().items())),
        )
        .withColumn("reading", reading(lower("city")))
        .drop(*coordinates)
    )


def _find_spelling_corrections(normalized_names: DataFrame) -> DataFrame:
    """Map each misspelled normalized name to the most common nearby name one edit away."""

    def build_sort_key(side: str) -> Column:
        """Order by station count, preferring the longer name on ties as most typos drop letters."""
        name = col(f"{side}.reading")
        return struct(f"{side}.stations", length(name).alias("length"), name)

    distance_km = euclidean_distance_km(col("left.centre"), col("right.centre"))
    return (
        find_one_edit_pairs(
            normalized_names.drop("canonical_city"), "state_fips", "reading"
        )
        .filter(build_sort_key("left") < build_sort_key("right"))
        .filter(length("right.reading") >= MIN_CORRECTION_TARGET_LENGTH)
        .filter(distance_km <= arc_to_chord_km(MAX_ALIAS_DISTANCE_KM))
        .groupBy("left.state_fips", "left.reading")
        .agg(F.max(build_sort_key("right"))["reading"].alias("corrected"))
    )


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve chained corrections to their final target. Each pass halves the longest chain."""
    join_keys = ["state_fips", "corrected"]
    while True:
        corrections = materialize(corrections, "corrections")
        next_hops = corrections.selectExpr(
            "state_fips", "reading AS corrected", "corrected AS onward"
        )
        if corrections.join(next_hops, join_keys, "left_semi").isEmpty():
            return corrections
        corrections = corrections.join(next_hops, join_keys, "left").select(
            "state_fips", "reading", coalesce("onward", "corrected").alias("corrected")
        )
