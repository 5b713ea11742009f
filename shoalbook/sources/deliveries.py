"""Parse the delivery tables into typed rows. Empty and unparseable fields become null.

These transformations are stateless projections, so they work on both batch and streaming
DataFrames, and Spark prunes the columns a job does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from shoalbook.functions.csv_lines import parse_field, is_damaged, split_fields
from shoalbook.functions.numbers import parse_number
from shoalbook.functions.text import blank_to_null, pad_area_code
from shoalbook.sources.layouts import (
    CAPTURE_LAYOUT,
    LINE_LAYOUTS,
    SERIES_LAYOUTS,
    UNQUOTED_LAYOUTS,
)
from shoalbook.sources.schemas import Schema

# Sort key for delivery precedence. Late-arriving files are still ordered by their timestamp.
DELIVERY_ORDER = ("sent_at", "row_id")


def capture_rows(capture_feed_df: DataFrame) -> DataFrame:
    """Parse the official catch records and pad their area codes."""
    return _cast_fields(capture_feed_df, CAPTURE_LAYOUT).withColumn(
        "area_code", pad_area_code("area_code")
    )


def parse_series_rows(series_feed_df: DataFrame, *layouts: str) -> DataFrame:
    """Parse local series for the given layouts (default: all). Measures a layout lacks are null."""
    series_df = (
        series_feed_df.filter(col("layout").isin(*layouts))
        if layouts
        else series_feed_df
    )
    series_df = _cast_fields(series_df, SERIES_LAYOUTS["effort_index"])
    for measure in ("effort", "index_value"):
        layouts_without_measure = [
            layout for layout, fields in SERIES_LAYOUTS.items() if measure not in fields
        ]
        series_df = series_df.withColumn(
            measure, when(~col("layout").isin(layouts_without_measure), col(measure))
        )
    return series_df


def is_body_line() -> Column:
    """Return a predicate matching non-empty, non-header rows of ``file_lines``."""
    return (col("line_no") > 1) & (col("line") != "")


def with_fields(lines_df: DataFrame, fields_expr: Column) -> DataFrame:
    """Add the ``fields`` column, ensuring each line is split only once.

    With a plain projection, Spark would inline the split expression into every downstream filter
    and join key. Wrapping it in a generator (``explode``) blocks that pushdown.
    """
    return lines_df.withColumn("fields", explode(array(fields_expr)))


def split_lines(file_lines_df: DataFrame, layout: str) -> DataFrame:
    """Split a layout's well-formed lines, including headers, into a ``fields`` array."""
    is_quoted = layout not in UNQUOTED_LAYOUTS
    lines_df = file_lines_df.filter(col("layout") == layout)
    if is_quoted:
        lines_df = lines_df.filter(~is_damaged(col("line")))
    return with_fields(lines_df, split_fields(col("line"), is_quoted))


def layout_field(layout: str, field_name: str) -> Column:
    """Extract a layout field from the ``fields`` column and cast it to its declared type."""
    layout_schema = LINE_LAYOUTS[layout]
    is_quoted = layout not in UNQUOTED_LAYOUTS
    return parse_field(
        col("fields"),
        list(layout_schema).index(field_name),
        layout_schema[field_name],
        is_quoted,
    )


def records(file_lines_df: DataFrame, layout: str, *field_names: str) -> DataFrame:
    """Parse a layout's records, skipping header, empty and malformed lines.

    Return the delivery metadata columns and the requested fields (default: all layout fields).
    """
    return split_lines(file_lines_df.filter(is_body_line()), layout).select(
        "row_id",
        "file_name",
        "sent_at",
        "layout",
        "line_no",
        *(
            layout_field(layout, name).alias(name)
            for name in field_names or LINE_LAYOUTS[layout]
        ),
    )


def _cast_fields(feed_df: DataFrame, layout_schema: Schema) -> DataFrame:
    return feed_df.withColumns(
        {
            name: (
                blank_to_null(name)
                if data_type == "string"
                else parse_number(name, data_type)
            )
            for name, data_type in layout_schema.items()
        }
    )
