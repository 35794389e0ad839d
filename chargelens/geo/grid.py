"""Open charging supply aggregated on a 1/8-degree grid. The grid does not wrap at longitude 180."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, struct, when

from chargelens.functions.measures import has_dcfast, is_open, measures, sums
from chargelens.functions.sphere import has_position
from chargelens.operators.components import connected_components, relabel
from chargelens.storage.scratch import materialize

CELLS_PER_DEGREE = 8
_CELL_KEY = ("cell_row", "cell_col")
# Exceeds the grid width, so row-major cell ids at opposite edges are never treated as adjacent.
_ROW_STRIDE = 360 * CELLS_PER_DEGREE + 3


def _aggregate_open_stations_by_cell(
    stations: DataFrame, *measure_names: str
) -> DataFrame:
    def to_index(coordinate_col: str) -> Column:
        return floor(col(coordinate_col) * CELLS_PER_DEGREE).cast("int")

    return (
        stations.filter(is_open() & has_position())
        .groupBy(
            to_index("latitude").alias("cell_row"),
            to_index("longitude").alias("cell_col"),
        )
        .agg(*measures(*measure_names))
    )


def compute_coverage(stations: DataFrame) -> DataFrame:
    """Compute each occupied cell's open supply and count DC fast stations in its 3x3 block."""
    cell_measures = ("stations_open", "total_ports", "stations_with_dcfast")
    offsets = lit([-1, 0, 1])
    is_centre_cell = (col("down") == 0) & (col("across") == 0)
    return (
        _aggregate_open_stations_by_cell(stations, *cell_measures)
        .withColumn("down", explode(offsets))
        .withColumn("across", explode(offsets))
        .filter(is_centre_cell | (col("stations_with_dcfast") > 0))
        .groupBy(
            expr("cell_row + down AS cell_row"), expr("cell_col + across AS cell_col")
        )
        .agg(
            *(
                F.max(when(is_centre_cell, col(name))).alias(name)
                for name in cell_measures
            ),
            F.sum("stations_with_dcfast").alias("nearby_dcfast_stations"),
        )
        .dropna(subset="stations_open")
    )


def find_corridors(stations: DataFrame) -> DataFrame:
    """Find connected components of cells with open DC fast stations, keyed by minimum cell."""
    measure_names = ("total_stations", "total_dcfast_ports")
    cell_id = col("cell_row").cast("long") * _ROW_STRIDE + col("cell_col")
    cells = _aggregate_open_stations_by_cell(
        stations.filter(has_dcfast()), *measure_names
    ).withColumn("corridor", cell_id)
    cells = materialize(cells, "fast-cells")
    forward_offsets = lit([1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1])
    edges = (
        cells.select(col("corridor").alias("a"), explode(forward_offsets).alias("step"))
        .selectExpr("a", "a + step AS b")
        .join(cells.selectExpr("corridor AS b"), "b", "left_semi")
    )
    return (
        relabel(cells, "corridor", connected_components(edges))
        .groupBy("corridor")
        .agg(
            F.min(struct(*_CELL_KEY)).alias("least"),
            count("*").alias("cell_count"),
            *sums(*measure_names),
        )
        .select("least.*", "cell_count", *measure_names)
    )
