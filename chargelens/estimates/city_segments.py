"""K-means clustering of cities by station count, ports per station and DC fast penetration."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    ln,
    stddev_pop,
    when,
)

from chargelens.functions.measures import PORT_TIERS, has_dcfast, ports
from chargelens.plans.facts import filter_stations_with_city
from chargelens.storage.scratch import materialize

NUM_SEGMENTS = 4
FEATURES = ("log_stations", "log_ports", "dcfast_share")

_MAX_FIT_ATTEMPTS = 10
_MAX_ITERATIONS = 50
# The fit has converged once no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.005


def city_features(stations: DataFrame) -> DataFrame:
    """Compute each city's station count, ports per station and DC fast share.

    The first two are log-transformed to limit the influence of a few very large cities.
    """
    port_count = sum(greatest(ports(tier), lit(0)) for tier in PORT_TIERS)
    return (
        filter_stations_with_city(stations)
        .groupBy("state_fips", "city_key")
        .agg(
            ln(count("*")).alias("log_stations"),
            ln(1 + avg(port_count)).alias("log_ports"),
            avg(has_dcfast().cast("double")).alias("dcfast_share"),
        )
    )


def segment_cities(stations: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each city's features and k-means `segment`, numbered by ascending city size.

    Most cities have the same features as many others, so the model is fitted on the distinct
    feature vectors, weighted by city count.
    """
    cities = materialize(city_features(stations), "city-features")
    profiles = materialize(cities.groupBy(*FEATURES).count(), "city-profiles")
    num_clusters = min(num_segments, profiles.count())
    if num_clusters < 2:
        return cities.withColumn("segment", lit(0))
    feature_vector = _scale_features(cities)
    model = _fit(profiles.withColumn("features", feature_vector), num_clusters)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    segment_id = lit([sorted(centres).index(centre) for centre in centres])[
        col("prediction")
    ]
    predictions = model.transform(cities.withColumn("features", feature_vector))
    return predictions.select(*cities.columns, segment_id.alias("segment"))


def segment_centres(segmented_cities: DataFrame) -> DataFrame:
    """Return the city count and unscaled feature means for each segment."""
    return segmented_cities.groupBy("segment").agg(
        count("*").alias("cities"), *(avg(name).alias(name) for name in FEATURES)
    )


def _scale_features(cities: DataFrame) -> Column:
    """Build a feature vector scaled to unit standard deviation, dropping constant features."""
    stddevs = [when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES]
    scaled = [
        col(name) / sd for name, sd in zip(FEATURES, cities.agg(*stddevs).first()) if sd
    ]
    return array_to_vector(array(*scaled))


def _fit(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a different initialization if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            initMode="random" if attempt else "k-means||",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            seed=attempt,
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"No fit of {_MAX_FIT_ATTEMPTS} used all {num_clusters} segments"
    )
