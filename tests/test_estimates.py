"""Validate sketches against exact counts and trained models against held-out data."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, upper

from chargelens.defaults import AS_OF
from chargelens.estimates import facility_types, forecasts, queries, sketches
from chargelens.estimates.city_segments import FEATURES, segment_centres, segment_cities
from chargelens.plans import staging
from chargelens.plans.models import Models
from chargelens.reports.trends import by_month
from chargelens.storage.tables import Table
from tests.builders import (
    NO_COALESCE_CONF,
    STATES,
    make_df,
    index_by_key,
    read_input,
    records,
    settings,
    make_station,
    values,
)
from tests.sql_results import run_reference_sql


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, sample_folder, awkward_folder):
    return sample_folder if request.param == "realistic" else awkward_folder


def known_stations(folder):
    return run_reference_sql("known_stations", folder).to_pylist()


def build_staging_view(spark, rows, view=staging.STATIONS):
    return view.build(
        make_df(spark, rows, view.source), make_df(spark, STATES, "dim_states")
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_geo_level(spark, folder):
    rows_by_area = defaultdict(list)
    for row in known_stations(folder):
        levels = {
            "state": row["state_fips"],
            "region": row["census_region"],
            "nation": "all",
        }
        for area in levels.items():
            rows_by_area[area].append(row)

    actual = index_by_key(
        queries.approx_distinct_coverage(spark, folder), "geo_level", "area"
    )

    assert set(actual) == set(rows_by_area)
    for area, rows in rows_by_area.items():
        exact = {
            "approx_stations": {row["id"] for row in rows},
            "approx_cities": {
                (r["state_fips"], r["city_key"]) for r in rows if r["city_key"]
            },
            "approx_zips": {row["zip"] for row in rows} - {None},
        }
        assert actual[area]["row_count"] == len(rows)
        for name, distinct in exact.items():
            assert actual[area][name] == pytest.approx(len(distinct), rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    state_metrics = defaultdict(lambda: defaultdict(list))
    for row in known_stations(folder):
        if row["status_code"] == "E" and row["open_date"] and row["open_date"] <= AS_OF:
            state_metrics[row["state_fips"]]["age_days"].append(
                (AS_OF - row["open_date"]).days
            )
            state_metrics[row["state_fips"]]["ports"].append(row["ports"])

    actual = index_by_key(queries.approx_station_quantiles(spark, folder), "state_fips")

    assert set(actual) == set(state_metrics)
    for state, row in actual.items():
        assert row["row_count"] == len(state_metrics[state]["ports"])
        for column in (
            "age_days_p50",
            "age_days_p90",
            "ports_p50",
            "ports_p90",
            "ports_p99",
        ):
            metric, percentile = column.rsplit("_p", 1)
            observed = np.array(state_metrics[state][metric])
            quantile = int(percentile) / 100
            assert row[column] in observed
            assert (observed < row[column]).mean() <= quantile + 0.005
            assert (observed <= row[column]).mean() >= quantile - 0.005


def assert_finds_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {
        city for city, count in exact_counts.items() if count >= 0.002 * total
    } <= set(actual)
    for city, row in actual.items():
        assert row["row_count"] == total
        assert exact_counts[city] >= 0.001 * total
        assert abs(row["approx_stations"] - exact_counts[city]) <= 0.001 * total


def test_busiest_cities(spark, folder):
    rows = known_stations(folder)
    exact_counts = Counter(
        (row["state_fips"], row["city_key"]) for row in rows if row["city_key"]
    )
    actual = index_by_key(
        queries.approx_busiest_cities(spark, folder), "state_fips", "city_key"
    )
    assert_finds_heavy_hitters(actual, exact_counts)


def test_busiest_cities_when_cardinality_exceeds_sketch_capacity(spark):
    city_number = floor(F.pow(1e7, col("id") % 100_003 / 100_003))
    stations = spark.range(0, 400_000, 1, 3).select(
        lit("01").alias("state_fips"), concat(lit("town "), city_number).alias("city")
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = index_by_key(
            sketches.busiest_cities(stations), "state_fips", "city_key"
        )
    assert_finds_heavy_hitters(actual, Counter(values(stations)))


def test_station_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    monthly = run_reference_sql("monthly_station_series", sample_folder).to_pylist()
    opened = {
        (row["state_fips"], row["month_start"]): row["new_stations"] for row in monthly
    }

    forecast_df = queries.station_forecast_12_months(spark, sample_folder)
    predictions = index_by_key(forecast_df, "state_fips", "month_start")

    backtest = {
        key: row for key, row in predictions.items() if row["phase"] == "backtest"
    }
    future = [row for row in predictions.values() if row["phase"] == "forecast"]
    assert set(backtest) == {key for key in opened if key[1] >= date(2025, 5, 1)}
    assert {
        row["month_start"].replace(year=row["month_start"].year - 1) for row in future
    } == {month for _, month in backtest}
    assert [row["actual_stations"] for row in future] == [None] * len(backtest)
    assert all(row["actual_stations"] == opened[key] for key, row in backtest.items())
    assert all(
        0 <= row["predicted_stations"] < math.inf for row in predictions.values()
    )
    model_error = sum(
        abs(row["predicted_stations"] - opened[key]) for key, row in backtest.items()
    )
    naive_error = sum(
        abs(opened[s, m.replace(year=m.year - 1)] - opened[s, m]) for s, m in backtest
    )
    assert model_error <= 0.9 * naive_error
    growth = sum(row["predicted_stations"] for row in future) / sum(
        opened[key] for key in backtest
    )
    assert 1 <= growth <= 1.5


def test_station_backtest_does_not_leak_holdout_months(spark):
    def run_backtest(rows):
        monthly = by_month(
            build_staging_view(spark, rows), make_df(spark, STATES, "dim_states"), AS_OF
        )
        backtest_df = forecasts.forecast_openings(monthly, AS_OF).where(
            "phase = 'backtest'"
        )
        return values(backtest_df, "state_fips", "month_start", "predicted_stations")

    train_rows = [
        make_station(n, open_date=date(2021 + n % 4, 1 + n % 12, 9)) for n in range(60)
    ]
    test_rows = [
        make_station(n, state="BI", open_date=date(2025, 5, 1)) for n in range(100, 200)
    ]
    assert run_backtest(train_rows) == run_backtest(train_rows + test_rows)


def forecast_total_openings(spark, openings_by_state_year):
    """Return total forecast openings per state, given January opening counts per (state, year)."""
    rows = [
        make_station(state=state, open_date=date(year, 1, 9))
        for (state, year), count in openings_by_state_year.items()
        for _ in range(count)
    ]
    monthly = by_month(
        build_staging_view(spark, rows), make_df(spark, STATES, "dim_states"), AS_OF
    )
    forecast_df = forecasts.forecast_openings(monthly, AS_OF).where(
        "phase = 'forecast'"
    )
    return dict(values(forecast_df.groupBy("state_fips").sum("predicted_stations")))


def test_station_forecast_weights_old_openings_with_exponential_decay(spark):
    totals = forecast_total_openings(spark, {("AL", 2026): 100, ("BI", 2016): 100})
    assert totals["02"] / totals["01"] == pytest.approx(forecasts.OPENINGS_WEIGHT**10)


def test_station_forecast_extrapolates_exponential_growth(spark):
    totals = forecast_total_openings(spark, {("AL", 2019 + n): 3**n for n in range(8)})
    assert totals["01"] == pytest.approx(3**8, rel=0.01)


def test_ev_growth_compounds_over_long_gaps_and_is_not_capped(spark):
    rows = [
        ("Alder", 2010, 1000, 0),
        ("Alder", 2011, 1200, 0),
        ("Alder", 2021, 7430, 0),
    ]
    rows += [("Birch", 2020 + n, 100 * 3**n, 0) for n in range(3)]
    rows += [("Cedar", 2020 + n, 800 // 2**n, 0) for n in range(3)]
    rows += [("Elm", 1, 1, 0), ("Elm", 2, 10**6, 0), ("Elm", 9999, 1, 0)]
    actual = index_by_key(
        forecasts.forecast_evs(build_staging_view(spark, rows, staging.REGISTRATIONS)),
        "state_fips",
    )

    assert actual["01"]["backtest_ev_count"] == pytest.approx(
        1200 * 1.2 ** (10 * forecasts.DAMPING)
    )
    assert actual["02"]["forecast_ev_count"] == pytest.approx(
        900 * 3**forecasts.DAMPING
    )
    assert actual["05"]["forecast_ev_count"] == pytest.approx(
        200 / 2**forecasts.DAMPING
    )
    assert 0 < actual["11"]["backtest_ev_count"] < math.inf


def test_ev_forecast_beats_naive_baseline(spark, sample_folder, tmp_path):
    target = Table(spark, tmp_path)
    forecast = forecasts.forecast_evs(
        Models.of_folder(spark, sample_folder)["stg_registrations"]
    )

    backtest = forecasts.publish_forecast(
        forecast, target, "latest_ev_count", "backtest_ev_count"
    )

    rows = records(target.read())
    error = sum(abs(row["backtest_ev_count"] - row["latest_ev_count"]) for row in rows)
    assert backtest.model_error == target.note("model_error") == pytest.approx(error)
    assert backtest.model_error <= 0.5 * backtest.baseline_error
    latest_total = sum(row["latest_ev_count"] for row in rows)
    assert 1 <= sum(row["forecast_ev_count"] for row in rows) / latest_total <= 2


def test_ev_forecast_annualizes_growth_across_gaps_and_skips_unusable_rows(spark):
    valid = [
        ("Alder", 2019, 1000, 0),
        ("Alder", 2020, 1100, 100),
        ("Alder", 2022, 1728, 0),
    ]
    unusable = [("Alder", 2022, 5, 5), ("Alder", 2023, 0, 0), ("Alder", 2024, 9, None)]
    unusable += [("Alder", None, 7, 7), ("Birch", 2020, 1, 1), ("Birch", 2021, 2, 2)]
    annual_growth = 1.2**forecasts.DAMPING

    registrations = build_staging_view(spark, valid + unusable, staging.REGISTRATIONS)
    (row,) = records(forecasts.forecast_evs(registrations))

    assert (row["latest_year"], row["latest_ev_count"], row["forecast_year"]) == (
        2022,
        1728,
        2023,
    )
    assert row["backtest_ev_count"] == pytest.approx(1200 * annual_growth**2)
    assert row["forecast_ev_count"] == pytest.approx(1728 * annual_growth)


def test_facility_model_beats_majority_baseline_and_can_be_reloaded(
    spark, sample_folder, tmp_path
):
    stations = make_df(spark, read_input(sample_folder, "stations"), "stations")
    target = Table(spark, tmp_path / "predictions")
    model_path = str(tmp_path / "model")

    metrics = facility_types.predict_facility_types(stations, target, model_path)

    rows = records(target.read())
    test_rows = [row for row in rows if row["role"] == "test"]
    correct = sum(row["predicted_type"] == row["facility_type"] for row in test_rows)
    assert (metrics.test_rows, metrics.accuracy) == (
        len(test_rows),
        correct / len(test_rows),
    )
    train_label_counts = Counter(
        row["facility_type"] for row in rows if row["role"] == "train"
    )
    ((majority_label, _),) = train_label_counts.most_common(1)
    baseline_correct = sum(row["facility_type"] == majority_label for row in test_rows)
    assert metrics.baseline_accuracy == baseline_correct / len(test_rows)
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.3
    uppercased_df = stations.withColumn("station_name", upper("station_name"))
    rescored = facility_types.score(uppercased_df, Table(spark, model_path).read())
    assert values(rescored, "id", "predicted_type") == values(
        target.read(), "id", "predicted_type"
    )


def test_every_row_gets_a_label_seen_in_training(spark, awkward_folder):
    def get_role(row):
        if row["facility_type"] is None:
            return "unlabelled"
        return "test" if row["open_date"] and row["open_date"].year >= 2025 else "train"

    actual = records(queries.facility_type_prediction(spark, awkward_folder))

    assert Counter(
        (row["id"], row["facility_type"], row["role"]) for row in actual
    ) == Counter(
        (row["id"], row["facility_type"], get_role(row))
        for row in read_input(awkward_folder, "stations")
    )
    assert {row["predicted_type"] for row in actual} <= {"", "LODGING", "CAR_PARK"}


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    def predict(name, rows):
        target = Table(spark, tmp_path / name)
        stations = make_df(spark, rows, "stations")
        facility_types.predict_facility_types(
            stations, target, str(tmp_path / f"{name}-model")
        )
        return values(target.read(), "predicted_type")

    test_row = make_station(1, facility_type="CLINIC", open_date=date(2025, 1, 1))
    assert predict("untrained", [test_row, make_station(2)]) == [None, None]
    assert predict("one-label", [test_row, make_station(2, facility_type="INN")]) == [
        "INN",
        "INN",
    ]


def test_facility_model_learns_rarest_of_many_labels(spark):
    words = ["".join(letters) for letters in itertools.product("abcd", repeat=7)]
    rows = [
        make_station(station_name=f"{word} {word}x {word}y", facility_type=word)
        for word in words
    ]
    stations = make_df(spark, rows * 3 + rows[:-1], "stations")

    scored = facility_types.score(stations, facility_types.train(stations))

    assert scored.where("predicted_type != facility_type").count() == 0


def test_segments_are_compact_and_assign_cities_to_nearest_centroid(spark, folder):
    expected = run_reference_sql(
        "known_stations",
        folder,
        "SELECT state_fips, city_key, ln(count()), "
        "ln(1 + avg(greatest(l1, 0) + greatest(l2, 0) + greatest(dc, 0))), avg((dc > 0)::INT) "
        "FROM result WHERE city_key IS NOT NULL GROUP BY ALL ORDER BY ALL",
    ).to_pandas()

    rows = values(queries.city_segments(spark, folder))

    assert [list(row[:2]) for row in rows] == expected.iloc[:, :2].values.tolist()
    features = np.array([row[2:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    assert np.allclose(features, expected.iloc[:, 2:])
    assert set(segments) == {0, 1, 2, 3}
    points = features / features.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert squared_distances[range(len(points)), segments].sum() <= 0.6 * points.size


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_one_segment_per_profile_with_few_distinct_profiles(spark, profiles):
    port_counts = [1, 1000, 1001, 1002][:profiles]
    rng = random.Random(0)
    rows = [
        make_station(n, city=f"c{n}", ev_level2_evse_num=rng.choice(port_counts))
        for n in range(60)
    ]

    centroids = segment_centres(segment_cities(build_staging_view(spark, rows)))

    assert centroids.columns == ["segment", "cities", *FEATURES]
    assert values(centroids, "segment") == list(range(profiles))
    assert values(centroids, "log_ports") == pytest.approx(
        [math.log1p(n) for n in port_counts]
    )
