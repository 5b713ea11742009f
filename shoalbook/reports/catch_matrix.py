"""Catch reports for the stocks listed in the ``area_species`` bridge table.

A catch is counted once per bridge row matching its area and species, so unmatched catches are
dropped and duplicate bridge rows multiply them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from shoalbook.areas import find_area_id
from shoalbook.operators.joins import broadcast_if_small_input
from shoalbook.operators.rows import filled

MATRIX_TABLES = (
    "capture_fact",
    "area_species",
    "fishing_area",
    "species",
    "species_alias",
)

# The key columns of a matrix row, mapped to their headers in the exported file.
MATRIX_HEADERS = {
    "area_code": "ar_code",
    "group_id": "isscaap",
    "monitoring": "monitoring",
    "common_name": "english_name",
    "scientific_name": "scientific_name",
}

_STOCK_KEY = ["area_id", "species_id"]
_NAME_COLUMNS = ("common_name", "scientific_name")


def build_matrix_cells(
    captures: DataFrame,
    bridge: DataFrame,
    areas: DataFrame,
    species: DataFrame,
    aliases: DataFrame,
    area_code: str | None = None,
    monitoring: int | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build the matrix in sparse long format, with the total quantity per matrix row and year.

    Filters set to None are ignored. Catches outside ``years`` get a null year, so their matrix
    row still appears. Names come from the catch's alias, falling back to the species master.
    Catches are pre-aggregated by their ids, so the joins operate on one row per stock and year.
    """
    captures, bridge = _filter_stocks(captures, bridge, areas, area_code, monitoring)
    year = col("year") if years is None else when(col("year").isin(*years), col("year"))
    yearly_totals = captures.groupBy(*_STOCK_KEY, "alias_id", year.alias("year")).agg(
        F.sum("quantity").alias("quantity")
    )
    bridge_counts = bridge.groupBy(*_STOCK_KEY, "monitoring").agg(
        count("*").alias("copies")
    )
    alias_names = aliases.select("alias_id", struct(*_NAME_COLUMNS).alias("alias"))
    return (
        yearly_totals.join(broadcast_if_small_input(bridge_counts), _STOCK_KEY)
        .join(broadcast_if_small_input(areas), "area_id", "left")
        .join(broadcast_if_small_input(species), "species_id", "left")
        .join(broadcast_if_small_input(alias_names), "alias_id", "left")
        .withColumns({name: coalesce(f"alias.{name}", name) for name in _NAME_COLUMNS})
        .groupBy(*MATRIX_HEADERS, "year")
        .agg(F.sum(col("quantity") * col("copies")).alias("quantity"))
    )


def collect_years(cells: DataFrame) -> list[int]:
    """Collect the distinct years, ascending. They become columns, so Spark's pivot limit applies."""
    limit = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    year_rows = (
        cells.filter(filled("year"))
        .select("year")
        .distinct()
        .orderBy("year")
        .take(limit + 1)
    )
    if len(year_rows) > limit:
        raise ValueError(
            f"The catches span over {limit} years; see spark.sql.pivotMaxValues."
        )
    return [row.year for row in year_rows]


def pivot_matrix(cells: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to wide format with one column named after each year, filling empty cells with 0."""
    if not years:
        return cells.select(*MATRIX_HEADERS).distinct()
    matrix = cells.groupBy(*MATRIX_HEADERS).pivot("year", list(years)).sum("quantity")
    return matrix.fillna(0.0, [str(year) for year in years])


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a wide matrix to one row per cell, including zeros."""
    year_cols = [column for column in matrix.columns if column not in MATRIX_HEADERS]
    quantities = expr(f"array({', '.join(f'`{year}`' for year in year_cols)})").cast(
        "array<double>"
    )
    year = get(expr(f"array({', '.join(year_cols)})").cast("array<int>"), "pos")
    return matrix.select(
        *MATRIX_HEADERS, posexplode(quantities).alias("pos", "quantity")
    ).select(*MATRIX_HEADERS, year.alias("year"), "quantity")


def build_capture_extract(
    captures: DataFrame,
    bridge: DataFrame,
    areas: DataFrame,
    species: DataFrame,
    area_code: str | None,
    monitoring: int | None,
) -> DataFrame:
    """Return unaggregated catches of listed stocks with master species names, without shuffling them."""
    captures, bridge = _filter_stocks(captures, bridge, areas, area_code, monitoring)
    stocks = (
        bridge.join(areas, "area_id", "left")
        .join(species, "species_id", "left")
        .select(
            *_STOCK_KEY,
            col("area_code").alias("area"),
            col("scientific_name").alias("stock"),
        )
    )
    return captures.join(broadcast_if_small_input(stocks), _STOCK_KEY).select(
        "area", "year", "stock", col("quantity").alias("capture")
    )


def _filter_stocks(
    captures: DataFrame,
    bridge: DataFrame,
    areas: DataFrame,
    area_code: str | None,
    monitoring: int | None,
) -> tuple[DataFrame, DataFrame]:
    if monitoring is not None:
        bridge = bridge.filter(col("monitoring") == monitoring)
    if area_code is None:
        return captures, bridge
    area_filter = col("area_id") == lit(find_area_id(areas, area_code))
    return captures.filter(area_filter), bridge.filter(area_filter)
