"""Data quality check types and their single-pass evaluation over a table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from chargelens.functions.text import sql_literal
from chargelens.operators.joins import broadcast_if_small

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level SQL predicate. A row fails only if it evaluates to false; null passes."""

    kind: str
    column_name: str
    rule: str

    @property
    def failure(self) -> str:
        return f"NOT ({self.rule})"

    def prepare(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Add any helper columns required by the `failure` predicate."""
        return df

    def violations(self, df: DataFrame, tables: Tables) -> DataFrame:
        return self.prepare(df, tables).filter(self.failure).select(*df.columns)


@dataclass(frozen=True)
class ForeignKeyCheck(RowCheck):
    """A referential integrity check: every non-null value must exist in the parent column."""

    parent: str
    parent_column: str

    @property
    def _match(self) -> str:
        return f"_{self.column_name}_in_{self.parent}"

    @property
    def failure(self) -> str:
        return f"{self.column_name} IS NOT NULL AND {self._match} IS NOT TRUE"

    def prepare(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys = broadcast_if_small(tables[self.parent].select(self.parent_column))
        return df.withColumn(self._match, col(self.column_name).isin(parent_keys))


@dataclass(frozen=True)
class UniqueKeyCheck:
    """A uniqueness check. Each duplicate key is one failure, regardless of its row count."""

    kind: str
    columns: tuple[str, ...]
    failure: str

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    @property
    def rule(self) -> str:
        return f"UNIQUE ({', '.join(self.columns)})"

    def violations(self, df: DataFrame, tables: Tables) -> DataFrame:
        return (
            df.groupBy(*self.columns)
            .agg(count("*").alias("row_count"))
            .filter(self.failure)
        )


Check = RowCheck | UniqueKeyCheck


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, f"{column} IS NOT NULL")


def accepted_values(column: str, values: Sequence[str]) -> RowCheck:
    """Require `column` to match one of `values` exactly. Nulls pass."""
    literals = ", ".join(map(sql_literal, values))
    return RowCheck("accepted_values", column, f"{column} IN ({literals})")


def expression(column: str, condition: str, where: str | None = None) -> RowCheck:
    """Require `column` to satisfy a SQL condition such as `>= 0`, optionally scoped by `where`."""
    rule = f"{column} {condition}"
    return RowCheck(
        "expression", column, f"CASE WHEN {where} THEN {rule} END" if where else rule
    )


def relationship(column: str, parent: str, parent_column: str) -> ForeignKeyCheck:
    """Require every non-null value to exist in the parent table's column."""
    rule = f"{column} IN (SELECT {parent_column} FROM {parent})"
    return ForeignKeyCheck("relationship", column, rule, parent, parent_column)


def unique(column: str) -> UniqueKeyCheck:
    """Require `column` to be unique, ignoring nulls."""
    return UniqueKeyCheck(
        "unique", (column,), f"row_count > 1 AND {column} IS NOT NULL"
    )


def unique_combination(*columns: str) -> UniqueKeyCheck:
    """Require the composite key to be unique, treating nulls as equal."""
    return UniqueKeyCheck("unique_combination", columns, "row_count > 1")


def count_failures(df: DataFrame, checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return a single row with each check's failure count, in the order of `checks`.

    The table is scanned once for all checks. `tables` supplies the foreign key parent tables.

    Each row is tagged with the index of every row check it fails and, along with its key, of every
    uniqueness check. Counting by tag and key evaluates all checks, shuffling only keys and counts.
    """
    tag_exprs = []
    count_exprs = []
    check_indices_by_column = defaultdict(list)
    for index, check in enumerate(checks):
        if isinstance(check, UniqueKeyCheck):
            tag_exprs.append(str(index))
            count_exprs.append(f"count_if(_check = {index} AND {check.failure})")
            for column in check.columns:
                check_indices_by_column[column].append(index)
        else:
            df = check.prepare(df, tables)
            tag_exprs.append(f"IF({check.failure}, {index}, NULL)")
            count_exprs.append(
                f"coalesce(sum(row_count) FILTER (WHERE _check = {index}), 0)"
            )

    keys = [
        when(col("_check").isin(indices), col(column)).alias(column)
        for column, indices in check_indices_by_column.items()
    ]
    return (
        df.selectExpr(
            f"explode(array({', '.join(tag_exprs)})) AS _check",
            *check_indices_by_column,
        )
        .dropna(subset="_check")
        .groupBy("_check", *keys)
        .agg(count("*").alias("row_count"))
        .selectExpr(
            *(f"{expr} AS failures_{index}" for index, expr in enumerate(count_exprs))
        )
    )
