"""Reconciliation of externally published catch tables against the store's catch matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shoalbook.functions.numbers import parse_number, total
from shoalbook.functions.text import match_key, pad_area_code
from shoalbook.operators.joins import broadcast_if_small_result, join_null_safe
from shoalbook.operators.rows import filled
from shoalbook.sources.deliveries import is_body_line, layout_field, split_lines
from shoalbook.sources.layouts import LINE_LAYOUTS

_STOCK_KEY = ["area_key", "name_key"]
_DELIVERY_KEY = ["file_name", "sent_at"]


def parse_published_cells(file_lines: DataFrame) -> DataFrame:
    """Unpivot the wide ``matrix`` files to one row per numeric cell, with its header's year."""
    headers = split_lines(file_lines.filter(col("line_no") == 1), "matrix")
    year = parse_number(get("header", "pos"), "int")
    return (
        split_lines(file_lines.filter(is_body_line()), "matrix")
        .join(
            headers.select(*_DELIVERY_KEY, col("fields").alias("header")), _DELIVERY_KEY
        )
        .withColumns(
            {
                "area_code": pad_area_code(layout_field("matrix", "area_code")),
                "scientific_name": layout_field("matrix", "scientific_name"),
            }
        )
        .select("*", posexplode("fields").alias("pos", "text"))
        .filter(col("pos") >= len(LINE_LAYOUTS["matrix"]))
        .select(
            "file_name",
            "line_no",
            (col("pos") + 1).alias("field_no"),
            "area_code",
            "scientific_name",
            year.alias("year"),
            parse_number("text", "double").alias("published"),
        )
        .filter(filled("year", "published"))
    )


def compare_cells(published_cells: DataFrame, matrix_cells: DataFrame) -> DataFrame:
    """Add the ``stored`` catch by area, name and year, and the published-to-stored ``ratio``.

    ``matrix_cells`` is the sparse matrix. The stored catch is 0 if the matrix has both the row
    and the year but no cell for them, and null if the row or the year is missing.
    """
    join_keys = {
        "area_key": match_key("area_code"),
        "name_key": match_key("scientific_name"),
    }
    yearly_totals = (
        matrix_cells.withColumns(join_keys)
        .groupBy(*_STOCK_KEY, "year")
        .agg(total("quantity").alias("quantity"))
        .filter(filled(*_STOCK_KEY))
    )
    year_entry = when(filled("year"), struct("year", "quantity"))
    stocks = yearly_totals.groupBy(*_STOCK_KEY).agg(
        map_from_entries(collect_list(year_entry)).alias("by_year")
    )

    years = broadcast_if_small_result(
        matrix_cells.select("year", lit(True).alias("has_year")).distinct()
    )
    in_matrix = filled("by_year", "has_year")
    stored_quantity = when(
        in_matrix, coalesce(try_element_at("by_year", "year"), lit(0.0))
    )
    return (
        join_null_safe(
            published_cells.withColumns(join_keys), stocks, _STOCK_KEY, "left"
        )
        .join(years, "year", "left")
        .select(*published_cells.columns, stored_quantity.alias("stored"))
        .withColumn("ratio", try_divide("published", "stored"))
    )
