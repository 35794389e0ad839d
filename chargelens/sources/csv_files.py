"""Parse the two manually maintained CSV files. Each revision arrives as the full file contents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    col,
    from_csv,
    lit,
    posexplode_outer,
    split,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from chargelens.functions.text import blank_to_null
from chargelens.schemas import DIM_STATES, EV_REGISTRATIONS

# Match a quoted field (embedded quotes are doubled) or an unquoted field up to the next comma.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


@dataclass(frozen=True)
class CsvFile:
    """A CSV source with a header row, and its target table."""

    file_name: str
    table: str
    schema: StructType

    def audit_revisions(self, revisions: DataFrame) -> DataFrame:
        """Flag revisions as `is_loadable` if the header and all data rows match the schema."""
        names = self.schema.fieldNames()
        has_all_fields = col("line").rlike(
            rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(names) - 1}}}\z"
        )
        is_valid_header = array(*(f"cells.{name}" for name in names)) == lit(names)
        is_valid_row = lit(True)
        for field in self.schema:
            if isinstance(field.dataType, IntegralType):
                cell = blank_to_null(col(f"cells.{field.name}"))
                is_integer = (
                    cell.rlike(r"^-?[0-9]+\z")
                    & cell.try_cast(field.dataType).isNotNull()
                )
                is_valid_row &= cell.isNull() | is_integer
        is_valid = has_all_fields & when(
            col("position") == 0, is_valid_header
        ).otherwise(is_valid_row)
        return (
            self._lines(revisions)
            .groupBy("revision_id")
            .agg(bool_and(is_valid.eqNullSafe(True)).alias("is_loadable"))
        )

    def read_rows(self, revisions: DataFrame) -> DataFrame:
        """Parse loadable revisions into typed data rows. Empty fields become null."""
        columns = [
            blank_to_null(col(f"cells.{field.name}"))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.schema
        ]
        return self._lines(revisions).filter(col("position") > 0).select(*columns)

    def _lines(self, revisions: DataFrame) -> DataFrame:
        lines = array_remove(split("body", r"\r?\n"), "")
        string_schema = ", ".join(f"{name} string" for name in self.schema.fieldNames())
        return (
            revisions.filter(col("file_name") == self.file_name)
            .select("revision_id", posexplode_outer(lines).alias("position", "line"))
            .withColumn("cells", from_csv("line", string_schema, {"escape": '"'}))
        )


STATES_CSV = CsvFile("states.csv", "dim_states", DIM_STATES)
REGISTRATIONS_CSV = CsvFile("registrations.csv", "ev_registrations", EV_REGISTRATIONS)
