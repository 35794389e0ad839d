"""Built-in queries that compute estimates from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.defaults import AS_OF
from chargelens.estimates import forecasts, sketches
from chargelens.estimates.city_segments import segment_centres, segment_cities
from chargelens.estimates.facility_types import predict_facility_types
from chargelens.plans.models import Models
from chargelens.reports.trends import by_month
from chargelens.storage.scratch import scratch_path
from chargelens.storage.tables import Table


def _model(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return Models.of_folder(spark, input_dir)[name]


def approx_distinct_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct stations, cities and ZIP codes per state, region and nation."""
    models = Models.of_folder(spark, input_dir)
    summaries = Table.temporary(spark, "state-summaries")
    summaries.replace(
        sketches.state_summaries(models["stg_stations"], models["dim_states"])
    )
    return sketches.distinct_coverage(summaries.read())


def approx_station_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate age and port count quantiles of open stations per state."""
    return sketches.age_and_size_quantiles(
        _model(spark, input_dir, "stg_stations"), AS_OF
    )


def approx_busiest_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cities with a significant share of all stations, without ranking every city."""
    return sketches.busiest_cities(_model(spark, input_dir, "stg_stations"))


def station_forecast_12_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast monthly station openings per state twelve months ahead, with a backtest."""
    models = Models.of_folder(spark, input_dir)
    monthly_openings = by_month(models["stg_stations"], models["dim_states"], AS_OF)
    target = Table.temporary(spark, "station-forecast")
    forecast = forecasts.forecast_openings(monthly_openings, AS_OF)
    forecasts.publish_forecast(
        forecast, target, "actual_stations", "predicted_stations"
    )
    return target.read().drop("baseline")


def ev_adoption_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each state's registered EVs one year past its latest count, with a backtest."""
    target = Table.temporary(spark, "ev-forecast")
    forecast = forecasts.forecast_evs(_model(spark, input_dir, "stg_registrations"))
    forecasts.publish_forecast(forecast, target, "latest_ev_count", "backtest_ev_count")
    return target.read().drop("baseline")


def facility_type_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict a facility type for every station, so unlabelled stations can be counted too."""
    target = Table.temporary(spark, "facility-types")
    model_location = scratch_path(spark, "facility-model")
    predict_facility_types(_model(spark, input_dir, "stations"), target, model_location)
    return target.read()


def city_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster cities into four segments by charging profile."""
    segmented_cities = segment_cities(_model(spark, input_dir, "stg_stations"))
    Table.temporary(spark, "segment-centres").replace(segment_centres(segmented_cities))
    return segmented_cities
