"""Validate outage recovery curves against a worked example and a Python Kaplan-Meier estimate."""

from collections import defaultdict

import pytest

from chargelens.history import outages, queries
from tests.builders import (
    make_df,
    index_by_key,
    may_date,
    read_input,
    make_station,
    values,
)
from tests.sql_results import run_reference_sql


def test_unresolved_outages_are_right_censored(spark):
    # One character per day: E = open, T = temporarily unavailable, - = absent from the snapshot.
    timelines = ["ETEEE", "ETTEE", "EEETT", "ETT--", "TTTEE"]
    rows = [
        make_station(
            station_id,
            snapshot_date=may_date(day),
            status_code=status,
            ev_network=" VOLT",
        )
        for station_id, timeline in enumerate(timelines)
        for day, status in enumerate(timeline, 1)
        if status != "-"
    ]

    curve = outages.recovery_curves(make_df(spark, rows * 2, "station_snapshots"))

    assert values(curve) == [("volt", 1, 1, 4, 0.75), ("volt", 2, 1, 2, 0.375)]


@pytest.mark.parametrize("inputs", ["sample_folder", "awkward_folder"])
def test_recovery_curves_match_kaplan_meier_estimate(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    first_date = min(
        row["snapshot_date"] for row in read_input(folder, "station_snapshots")
    )
    spells_by_network = defaultdict(list)
    for spell in run_reference_sql("outage_spells", folder).to_pylist():
        if spell["started_on"] > first_date:
            network = (spell["ev_network"] or "").strip(" ").lower() or None
            spells_by_network[network].append((spell["duration_days"], spell["ending"]))
    expected = {}
    for network, spells in spells_by_network.items():
        survival = 1.0
        for days in sorted({days for days, _ in spells}):
            survival *= 1 - spells.count((days, "reopened")) / sum(
                d >= days for d, _ in spells
            )
            expected[network, days] = survival

    actual = index_by_key(
        queries.outage_recovery_curves(spark, folder), "network_key", "duration_days"
    )

    assert expected
    assert {
        key: row["still_out_share"] for key, row in actual.items()
    } == pytest.approx(expected)
