"""Entry points that run data quality checks and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.defaults import AS_OF, NETWORKS_CHECKED_AT, SOURCES_CHECKED_AT
from chargelens.plans.models import Models, models_in
from chargelens.quality import feed_audits, freshness, station_audits
from chargelens.quality.report import CheckReport, run_checks
from chargelens.sources import station_feed
from chargelens.sources.inputs import Inputs
from chargelens.storage.tables import Table
from chargelens.storage.warehouse import ANALYTICS, CURATED, STAGING


def _check_layers(spark: SparkSession, input_dir: str, *layers: str) -> CheckReport:
    models = Models.of_folder(spark, input_dir)
    if ANALYTICS in layers:
        models.keep(models_in(CURATED))
    names = [name for layer in layers for name in models_in(layer)]
    return run_checks(models, Table.temporary(spark, "check-results"), names)


def _load_staged_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    return Models.of_folder(spark, input_dir)["stg_stations"]


def _read_station_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).read("station_payloads")


def check_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all 145 declared checks and report which of the eleven models fail."""
    return _check_layers(spark, input_dir, STAGING, CURATED, ANALYTICS).by_model()


def staging_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the result of each check on the three staging views."""
    return _check_layers(spark, input_dir, STAGING).results.drop("rule")


def curated_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return check results for the four facts, aggregated by model and kind."""
    return _check_layers(spark, input_dir, CURATED).by_kind()


def analytics_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return check results for the four marts, aggregated by model and kind."""
    return _check_layers(spark, input_dir, ANALYTICS).by_kind()


def source_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the age and status (pass, warn or error) of the station and population tables."""
    inputs = Inputs(spark, input_dir)
    return freshness.source_freshness(
        inputs.read("stations"), inputs.read("state_population"), SOURCES_CHECKED_AT
    )


def freshness_by_network(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the freshness status and stale station count per state and network."""
    return freshness.network_freshness(
        _load_staged_stations(spark, input_dir), NETWORKS_CHECKED_AT
    )


def null_value_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per staged station and required column that is null."""
    return station_audits.null_values(_load_staged_stations(spark, input_dir))


def row_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per staged station and violated sign, range or date rule."""
    return station_audits.find_rule_violations(
        _load_staged_stations(spark, input_dir), AS_OF
    )


def unaccepted_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count occurrences of each status and access code outside the accepted values."""
    return station_audits.find_unaccepted_values(
        _load_staged_stations(spark, input_dir)
    )


def repeated_station_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate station IDs, distinguishing exact duplicates from conflicting versions."""
    inputs = Inputs(spark, input_dir)
    return station_audits.repeated_ids(
        inputs.read("stations"), inputs.read("dim_states")
    )


def repeated_key_combinations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate addresses within a network."""
    return station_audits.find_duplicate_addresses(
        _load_staged_stations(spark, input_dir)
    )


def unmatched_state_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find keys missing from the state dimension, whose rows are silently dropped in staging."""
    return station_audits.find_unmatched_state_keys(Models.of_folder(spark, input_dir))


def layer_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explain why the city fact and yearly series have fewer stations than the state fact."""
    return station_audits.reconcile_layers(
        _load_staged_stations(spark, input_dir), AS_OF
    )


def payload_count_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each landed file's declared and actual record counts."""
    return feed_audits.reconcile_counts(_read_station_files(spark, input_dir))


def record_field_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the missing keys and invalid values that cause a station pull to fail."""
    return feed_audits.find_field_errors(_read_station_files(spark, input_dir))


def feed_key_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each pull for schema drift: added, removed or emptied fields."""
    return feed_audits.profile_schema_drift(_read_station_files(spark, input_dir))


def pull_soundness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each pull's invalid files and records, and whether the refresh would accept it."""
    return station_feed.Pulls.parse(_read_station_files(spark, input_dir)).audit()
