"""Check that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from chargelens.catalog import get_all_queries
from chargelens.sql_definitions import has_definition
from tests.builders import NO_COALESCE_CONF, settings
from tests.planned import run_with_plans
from tests.sql_results import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_inputs(spark, sample_folder, name):
    assert_matches_sql(
        run_with_plans(spark, sample_folder, name).rows, name, sample_folder
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_inputs(spark, awkward_folder, name):
    with settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(QUERIES[name](spark, awkward_folder), name, awkward_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_inputs(spark, empty_folder, name):
    result_df = QUERIES[name](spark, empty_folder)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, name, empty_folder)
    elif name == "station_forecast_12_months":
        assert {row.predicted_stations for row in result_df.collect()} == {0.0}
    else:
        assert result_df.collect() == []
