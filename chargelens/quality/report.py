"""The data quality job: run the declared checks, store their results and summarise them."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json

from chargelens.concurrency import map_concurrently
from chargelens.frames import create_small_dataframe
from chargelens.operators.joins import union_all
from chargelens.quality.checks import Tables, count_failures
from chargelens.quality.suite import SUITE
from chargelens.storage.tables import Table

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "model string, kind string, column_name string, rule string, failures bigint, passed boolean"


@dataclass(frozen=True)
class CheckReport:
    """The stored results (one row per check) and the number of failed checks."""

    results: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0

    def by_kind(self) -> DataFrame:
        return self._totals("model", "kind")

    def by_model(self) -> DataFrame:
        return self._totals("model").withColumn("passed", col("failed_checks") == 0)

    def _totals(self, *keys: str) -> DataFrame:
        return self.results.groupBy(*keys).agg(
            count("*").alias("checks"),
            count_if(~col("passed")).alias("failed_checks"),
            F.sum("failures").alias("failures"),
        )


def run_checks(
    models: Tables, target: Table, names: Iterable[str] = tuple(SUITE)
) -> CheckReport:
    """Check the named models concurrently and overwrite `target` with the results.

    A failed check is only reported; it does not stop other checks or modify any model.
    """

    def check_model(model: str) -> list[tuple]:
        (counts,) = count_failures(models[model], SUITE[model], models).collect()
        return [
            (model, check.kind, check.column_name, check.rule, failures, failures == 0)
            for check, failures in zip(SUITE[model], counts)
        ]

    results = list(chain(*map_concurrently(target.spark, check_model, list(names))))
    target.replace(create_small_dataframe(target.spark, results, _RESULT_SCHEMA))
    report = CheckReport(target.read(), sum(not passed for *_, passed in results))
    log.info(
        "%d of %d checks failed; see %s",
        report.failed_checks,
        len(results),
        target.location,
    )
    return report


def get_failing_records(models: Tables, model: str, results: DataFrame) -> DataFrame:
    """Return the violating rows and duplicate keys for a model's failed checks, as JSON."""
    failed = results.filter((col("model") == model) & ~col("passed")).select("rule")
    failed_rules = {rule for (rule,) in failed.collect()}
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("offender")
    violation_dfs = [
        check.violations(models[model], models).select(
            lit(check.rule).alias("rule"), row_json
        )
        for check in SUITE[model]
        if check.rule in failed_rules
    ]
    empty_df = create_small_dataframe(
        results.sparkSession, [], "rule string, offender string"
    )
    return union_all([empty_df, *violation_dfs])
