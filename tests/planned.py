"""Helpers to run a query once and capture the query plans of its Parquet writes and its result."""

from functools import cache
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chargelens.catalog import get_all_queries


class CapturedPlans(NamedTuple):
    rows: DataFrame
    plans: str


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@cache
def run_with_plans(spark: SparkSession, folder: str, name: str) -> CapturedPlans:
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_explain_output(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        result_df = get_all_queries()[name](spark, folder)
    return CapturedPlans(result_df, "\n".join([*plans, get_explain_output(result_df)]))
