"""Tests that each type of data quality check passes valid rows and detects injected violations."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from chargelens.defaults import AS_OF
from chargelens.plans.models import MODEL_LAYERS, Models
from chargelens.quality import checks
from chargelens.quality.freshness import STATION_THRESHOLDS, freshness
from chargelens.quality.report import run_checks
from chargelens.quality.station_audits import find_duplicate_addresses
from chargelens.quality.suite import SUITE
from chargelens.storage.tables import Table
from tests.builders import NOON, make_df, make_station, values, write_inputs

ROWS = [(1, "a", 5), (1, "a", -1), (2, "it's", None)]
ROWS += [(None, None, -7), (None, None, 0), (3, "b", 0)]

CASES = {
    checks.not_null("code"): 2,
    checks.accepted_values("code", ["a", "it's"]): 1,
    checks.expression("size", ">= 0"): 2,
    checks.expression("size", ">= 0", where="code = 'a'"): 1,
    checks.relationship("code", "parents", "name"): 2,
    checks.unique("id"): 1,
    checks.unique("size"): 1,
    checks.unique_combination("id"): 2,
    checks.unique_combination("id", "code"): 2,
    checks.unique_combination("size", "id"): 0,
}


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "id int, code string, size int")


@pytest.fixture
def tables(spark):
    return {"parents": make_df(spark, [("a",), ("a",), (None,)], "name string")}


@pytest.mark.parametrize("check", CASES, ids=lambda check: f"{check.kind} {check.rule}")
def test_failure_count_matches_violation_rows(rows, tables, check):
    assert check.violations(rows, tables).count() == CASES[check]
    assert values(checks.count_failures(rows, [check], tables)) == [(CASES[check],)]


def test_single_pass_counts_match_individual_checks(rows, tables):
    assert values(checks.count_failures(rows, list(CASES), tables)) == [
        tuple(CASES.values())
    ]
    assert values(checks.count_failures(rows.limit(0), list(CASES), tables)) == [
        (0,) * len(CASES)
    ]


def test_suite_covers_every_model():
    assert list(SUITE) == list(MODEL_LAYERS)
    assert all(
        len(set(model_checks)) == len(model_checks) for model_checks in SUITE.values()
    )
    assert Counter(
        check.kind for model_checks in SUITE.values() for check in model_checks
    ) == {
        "not_null": 81,
        "expression": 38,
        "unique": 10,
        "relationship": 7,
        "unique_combination": 6,
        "accepted_values": 3,
    }


def test_valid_models_pass_and_only_corrupted_model_fails(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        stations=[make_station(1), make_station(2, state="FI", ev_dc_fast_num=2)],
        ev_registrations=[("Alder", 2024, 5, 5)],
        state_population=[("01", "Alder", 1000, 2024, datetime(2026, 1, 1))],
    )
    models = Models.of_folder(spark, folder, AS_OF)
    target = Table(spark, tmp_path / "results")
    report = run_checks(models, target)
    assert report.passed
    assert values(target.read(), "passed") == [True] * 145

    invalid_columns = {"state_fips": lit("99"), "dcfast_penetration_pct": lit(101.0)}
    models["mart_state_ev_overview"] = models["mart_state_ev_overview"].withColumns(
        invalid_columns
    )
    report = run_checks(models, target)
    assert (report.passed, report.failed_checks) == (False, 3)
    assert values(
        report.results.filter("NOT passed"), "kind", "column_name", "failures"
    ) == [
        ("expression", "dcfast_penetration_pct", 2),
        ("relationship", "state_fips", 2),
        ("unique", "state_fips", 1),
    ]


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (timedelta(seconds=-1.5), -1, "pass"),
        (timedelta(days=2, seconds=0.9), 172_800, "pass"),
        (timedelta(days=2, seconds=1), 172_801, "warn"),
        (timedelta(days=7), 604_800, "warn"),
        (timedelta(days=7, seconds=1), 604_801, "error"),
    ],
)
def test_freshness_thresholds_trigger_only_when_exceeded(spark, age, seconds, status):
    df = make_df(
        spark, [(NOON - age,), (NOON - timedelta(days=99),), (None,)], "seen timestamp"
    )
    freshness_df = freshness("feed", df, col("seen"), STATION_THRESHOLDS, NOON)
    assert values(freshness_df) == [("feed", NOON - age, seconds, status)]


@pytest.mark.parametrize("copies", [1, 2_000])
def test_duplicate_addresses_count_nulls_and_duplicate_ids_regardless_of_skew(
    spark, copies
):
    schema = "state_abbr string, city string, street_address string, ev_network string, station_id long"
    ids_by_address = {
        ("AL", None, None, None): [5, None, 3, 5] * copies,
        ("AL", "", None, None): [None, None],
        ("AL", "Ashby", None, "Volt"): [2, 2],
        ("AL", None, "Ashby", "Volt"): [2],
        ("AL", "ashby", None, "Volt"): [2],
        ("AL", "Ashby ", None, "Volt"): [2],
        ("BI", "Ashby", None, "Volt"): [9, -1, 4],
    }
    rows = [
        (*address, station_id)
        for address, ids in ids_by_address.items()
        for station_id in ids
    ]

    assert values(find_duplicate_addresses(make_df(spark, rows, schema))) == [
        ("AL", None, None, None, 4 * copies, 2, 3),
        ("AL", "", None, None, 2, 0, None),
        ("AL", "Ashby", None, "Volt", 2, 1, 2),
        ("BI", "Ashby", None, "Volt", 3, 3, -1),
    ]
    assert find_duplicate_addresses(make_df(spark, [], schema)).isEmpty()
