"""Twelve-month forecasts of station openings and of registered EVs, each with a backtest."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    lag,
    lead,
    least,
    lit,
    ln,
    map_from_arrays,
    month,
    months_between,
    row_number,
    sign,
    try_divide,
    when,
)

from chargelens.operators.series import month_start
from chargelens.storage.tables import Table

log = logging.getLogger(__name__)

# Exponential decay factor per year of station openings.
OPENINGS_WEIGHT = 0.8
# Pseudocount added to each total, so sparse histories shrink towards no trend or seasonality.
PRIOR_OPENINGS = 5
# Exponential decay factor per observation of EV growth.
RECENCY_WEIGHT = 0.7
# Fraction of past EV growth that is carried forward, since adoption slows as it spreads.
DAMPING = 0.95
# Cap on the exponent, so that count * exp(exponent) cannot overflow a double.
_MAX_EXPONENT = 665.0


@dataclass(frozen=True)
class Backtest:
    """Total absolute error of the model and of the naive previous-year baseline."""

    model_error: float
    baseline_error: float


def forecast_openings(monthly_openings: DataFrame, as_of: date) -> DataFrame:
    """Predict openings per state for the last 12 complete months (backtest) and the next 12.

    State-level monthly counts are too noisy to extrapolate, so the forecast is top-down: last
    year's national total is projected at its recent growth rate, then allocated by each state's
    and each calendar month's historical share. Each phase uses all preceding months, weighted by
    recency, and growth is not capped. Window partitions hold one row per state and month.
    """
    phase_starts = {"backtest": month_start(as_of, -12), "forecast": month_start(as_of)}
    phases = map_from_arrays(lit(list(phase_starts)), lit(list(phase_starts.values())))
    new_stations = col("new_stations")
    years_back = col("years_back")
    actual_next_year = lead(new_stations, 12).over(
        Window.partitionBy("state_fips").orderBy("month_start")
    )
    history = (
        monthly_openings.withColumn("actual_stations", actual_next_year)
        .select("*", explode(phases).alias("phase", "starts"))
        .withColumn("years_back", ceil(months_between("starts", "month_start") / 12))
        .filter(years_back >= 1)
    )

    def window_sum(value: Column, *keys: Column | str) -> Column:
        return coalesce(F.sum(value).over(Window.partitionBy("phase", *keys)), lit(0.0))

    def weighted_sum(*keys: Column | str, from_years_back: int = 1) -> Column:
        age = years_back - from_years_back
        return window_sum(
            when(age >= 0, new_stations * F.pow(OPENINGS_WEIGHT, age)), *keys
        )

    growth = (weighted_sum() + PRIOR_OPENINGS) / (
        weighted_sum(from_years_back=2) + PRIOR_OPENINGS
    )
    national_forecast = window_sum(when(years_back == 1, new_stations)) * growth
    state_share = coalesce(
        try_divide(weighted_sum("state_fips"), weighted_sum()), lit(0.0)
    )
    month_share = (weighted_sum(month("month_start")) + PRIOR_OPENINGS) / (
        weighted_sum() + 12 * PRIOR_OPENINGS
    )
    return (
        history.withColumn(
            "predicted_stations", national_forecast * state_share * month_share
        )
        .filter(years_back == 1)
        .select(
            "state_fips",
            add_months("month_start", 12).alias("month_start"),
            "phase",
            "actual_stations",
            "predicted_stations",
            new_stations.alias("baseline"),
        )
    )


def forecast_evs(registrations: DataFrame) -> DataFrame:
    """Forecast each state's EV count one year ahead and backtest on its latest year.

    Growth is the uncapped, recency-weighted mean of the state's annual log growth. A gap in the
    series counts as all the years it spans. States with fewer than three valid years are excluded.
    """
    total = col("total")
    year = col("registration_year")
    state_window = Window.partitionBy("state_fips").orderBy(year)
    later_years = (
        row_number().over(Window.partitionBy("state_fips").orderBy(year.desc())) - 1
    )
    weight = F.pow(RECENCY_WEIGHT, "later_years")
    growth_rate = try_divide(
        F.sum(weight * ln(total / col("baseline"))).over(state_window),
        F.sum(weight * col("span")).over(state_window),
    )

    def apply_growth(count: Column, log_rate: Column, years: Column) -> Column:
        exponent = log_rate * DAMPING * years
        return count * exp(sign(exponent) * least(F.abs(exponent), lit(_MAX_EXPONENT)))

    backtest_prediction = apply_growth(
        col("baseline"), col("earlier_rate"), col("span")
    )
    return (
        registrations.groupBy("state_fips", year)
        .agg(F.max(col("bev_count") + col("phev_count")).alias("total"))
        .filter(year.isNotNull() & (total > 0))
        .withColumns(
            {
                "later_years": later_years,
                "known_years": row_number().over(state_window),
                "baseline": lag(total).over(state_window),
                "span": year.cast("long") - lag(year).over(state_window),
            }
        )
        .withColumn("rate", growth_rate)
        .withColumn("earlier_rate", lag("rate").over(state_window))
        .filter("later_years = 0 AND known_years >= 3")
        .select(
            "state_fips",
            year.alias("latest_year"),
            total.alias("latest_ev_count"),
            backtest_prediction.alias("backtest_ev_count"),
            (year + 1).alias("forecast_year"),
            apply_growth(total, col("rate"), lit(1)).alias("forecast_ev_count"),
            "baseline",
        )
    )


def publish_forecast(
    forecast: DataFrame, target: Table, actual_col: str, predicted_col: str
) -> Backtest:
    """Write a forecast and record the model and `baseline` backtest errors as table metadata."""
    target.replace(forecast)
    errors = [
        F.sum(F.abs(col(actual_col) - col(name)))
        for name in (predicted_col, "baseline")
    ]
    backtest = Backtest(
        *(float(error or 0) for error in target.read().agg(*errors).first())
    )
    target.add_notes(**asdict(backtest))
    log.info("%s: %s", target.location, backtest)
    return backtest
