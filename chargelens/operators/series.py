"""Gap-filled time series. Windows hold one row per period, regardless of input size."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lag, lit, sequence, when


def explode_years(df: DataFrame, year_col: str, start: int, end: int) -> DataFrame:
    """Repeat every row for each year from `start` through `end`."""
    years = when(lit(start <= end), sequence(lit(start), lit(end)))
    return df.withColumn(year_col, explode(years))


def explode_months(df: DataFrame, month_col: str, start: date, end: date) -> DataFrame:
    """Repeat every row for the first day of each month from `start` through `end`."""
    month_diff = (end.year - start.year) * 12 + end.month - start.month
    offsets = when(lit(month_diff >= 0), sequence(lit(0), lit(month_diff)))
    return df.withColumn(month_col, explode(offsets)).withColumn(
        month_col, add_months(lit(start.replace(day=1)), col(month_col))
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def densify(sparse: DataFrame, grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `sparse` onto `grid` and fill missing measures with 0.

    Rows of `sparse` outside the grid are dropped.
    """
    measure_cols = [name for name in sparse.columns if name not in keys]
    filled = grid.join(sparse, list(keys), "left").fillna(0, measure_cols)
    return filled.select(*grid.columns, *measure_cols)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], period_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums through the current period. `totals` maps output to source columns."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(source).over(window) for name, source in totals.items()}
    )


def previous_value(
    value: Column | str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the value from the key's previous row, or null for its first row."""
    return lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
