"""Assertions on the physical plans of the queries."""

import re

import pytest

from chargelens.catalog import get_all_queries
from chargelens.operators import joins
from chargelens.plans.models import Models
from chargelens.quality.checks import count_failures
from chargelens.quality.suite import SUITE
from tests.planned import get_explain_output, run_with_plans

# These queries run NumPy search or labeling on groups whose size is bounded in Spark.
USES_PYTHON = {"fast_charging_corridors", "charging_sites", "nearest_fast_charger"}


@pytest.fixture
def plans(spark, sample_folder):
    return lambda name: run_with_plans(spark, sample_folder, name).plans


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def count_shuffles_with_column(column, plan):
    """Count the shuffles in the plan whose input includes the column."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(f"{column}#" in columns for columns in exchange_inputs)


@pytest.mark.parametrize("name", get_all_queries())
def test_queries_avoid_cartesian_joins_and_unexpected_python_udfs(plans, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plans(name)
    )
    assert ("InArrow" in plans(name)) == (name in USES_PYTHON)


def test_yearly_series_prunes_columns_and_pushes_down_filters(plans):
    plan = plans("fct_stations_by_state_year")
    tier_columns = ["ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_num"]
    assert ["state", *tier_columns, "status_code", "open_date"] in get_scanned_columns(
        plan
    )
    assert "In(status_code, [E,T])" in plan
    assert "GreaterThanOrEqual(open_date,1995-01-01)" in plan


@pytest.mark.parametrize(
    "name", ["mart_state_ev_overview", "outage_spells", "stream_state_totals"]
)
def test_unused_pricing_column_is_pruned(plans, name):
    assert not any(
        "ev_pricing" in columns for columns in get_scanned_columns(plans(name))
    )


def test_daily_refresh_pushes_down_poll_id_filter(plans):
    assert re.search(
        r"PushedFilters: .*EqualTo\(poll_id,\d+\)", plans("station_daily_refresh")
    )


@pytest.mark.parametrize(
    "name", ["station_feed_backfill", "record_field_faults", "feed_key_drift"]
)
def test_filters_do_not_reparse_json(plans, name):
    assert not re.search("Condition : .*from_json", plans(name))


def test_top_n_queries_apply_limit_before_shuffle(plans):
    assert "TakeOrderedAndProject" in plans("top_cities_national")
    assert "row_number(), 20, Partial" in plans("top_cities_per_state")


def test_version_log_deduplicates_and_sorts_in_one_shuffle(plans):
    assert (
        count_shuffles_with_column("ev_pricing", plans("stream_distinct_versions")) == 1
    )
    assert (
        count_shuffles_with_column("fingerprint", plans("stream_distinct_versions"))
        == 0
    )


def test_version_backfill_shuffles_once_and_avoids_range_sampling_of_windows(plans):
    write_plans = plans("station_version_history").split("== Physical Plan ==")
    backfill_plan, daily_plan = (plan for plan in write_plans if "Window" in plan)
    assert count_shuffles_with_column("snapshot_date", backfill_plan) == 1
    assert "rangepartitioning" not in backfill_plan + daily_plan


def test_ordinary_addresses_are_shuffled_once(plans):
    assert (
        count_shuffles_with_column("street_address", plans("repeated_key_combinations"))
        == 1
    )


def test_model_quality_checks_share_one_scan(spark, sample_folder):
    models = Models.of_folder(spark, sample_folder)
    counts_df = count_failures(
        models["fct_stations_by_state"], SUITE["fct_stations_by_state"], models
    )
    assert (
        sum(
            "state" in columns
            for columns in get_scanned_columns(get_explain_output(counts_df))
        )
        == 1
    )


def test_dimension_is_broadcast_only_within_size_limit(
    spark, sample_folder, monkeypatch
):
    def has_broadcast_hint():
        staged_df = Models.of_folder(spark, sample_folder)["stg_stations"]
        return "strategy=broadcast" in get_explain_output(staged_df, "extended")

    assert has_broadcast_hint()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert not has_broadcast_hint()
