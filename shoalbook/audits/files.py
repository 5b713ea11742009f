"""Data quality checks to run on delivered files before they are loaded."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    create_map,
    expr,
    grouping,
    lit,
    row_number,
    when,
    zip_with,
)

from shoalbook.areas import flag_known_area
from shoalbook.functions.csv_lines import is_damaged, split_fields
from shoalbook.functions.names import is_heading
from shoalbook.functions.numbers import NUMBER_TYPES, parse_number, total
from shoalbook.functions.text import blank_to_null, pad_area_code
from shoalbook.operators.skew import count_and_find_hot_keys, estimate_num_partitions
from shoalbook.sources.deliveries import is_body_line, with_fields
from shoalbook.sources.layouts import (
    CAPTURE_LAYOUT,
    LINE_LAYOUTS,
    OPEN_ENDED_LAYOUTS,
    UNQUOTED_LAYOUTS,
)
from shoalbook.sources.store import Store

# Columns that identify one yearly series in a catch file. The highest-cardinality one sorts first.
_SERIES_KEY = ("reporter", "species_code", "area_code", "file_name")


def count_rows_per_area_code(staged_df: DataFrame) -> DataFrame:
    """Count the staged rows per area code and add a grand total row."""
    code_counts = staged_df.groupBy("area_code").count()
    return code_counts.rollup("area_code").agg(
        (grouping("area_code") == 1).alias("is_total"),
        F.sum("count").alias("staged_rows"),
    )


def capture_file_profiles(capture_feed: DataFrame, areas: DataFrame) -> DataFrame:
    """Profile each catch file: row count, areas, years, unparseable numbers and duplicate lines.

    Full-line duplicates are detected first, partitioned by series, so that even a single large
    file is distributed across all tasks. Later steps operate on one row per file and area code.
    """
    copies = col("copies")
    year = parse_number("year", "int")
    fields = (blank_to_null(field).alias(field) for field in CAPTURE_LAYOUT)
    lines = _count_duplicate_lines(capture_feed.select("file_name", *fields))
    area_stats = lines.groupBy(
        "file_name", pad_area_code("area_code").alias("area_code")
    ).agg(
        F.sum(copies).alias("row_count"),
        total(when(_is_unparseable(col("year"), "int"), copies)).alias("bad_years"),
        total(when(_is_unparseable(col("quantity"), "double"), copies)).alias(
            "bad_quantities"
        ),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.sum("repeats").alias("repeated_rows"),
    )
    return (
        flag_known_area(area_stats, areas)
        .groupBy("file_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("listagg(area_code, ',') WITHIN GROUP (ORDER BY area_code)").alias(
                "area_codes"
            ),
            total(when(~col("area_known"), col("row_count"))).alias("no_area_rows"),
            F.sum("bad_years").alias("bad_years"),
            F.sum("bad_quantities").alias("bad_quantities"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.sum("repeated_rows").alias("repeated_rows"),
        )
    )


def find_invalid_lines(file_lines: DataFrame) -> DataFrame:
    """Return the lines a load would skip or misparse, with their text and first failed check."""
    layouts = [name for name in LINE_LAYOUTS if name not in OPEN_ENDED_LAYOUTS]
    layout, line = col("layout"), col("line")
    data_lines = file_lines.filter(
        layout.isin(*layouts)
        & is_body_line()
        & ~((layout == "sheet") & is_heading(line))
    )
    fields = when(
        layout.isin(*UNQUOTED_LAYOUTS), split_fields(line, quoted=False)
    ).when(~is_damaged(line), split_fields(line))
    # Use a map lookup: per-layout expressions would generate a method too large to JIT-compile.
    field_types = create_map(
        *(
            lit(item)
            for name in layouts
            for item in (name, list(LINE_LAYOUTS[name].values()))
        )
    )[layout]
    problem = (
        when(col("fields").isNull(), "damaged")
        .when(col("field_count") < array_size(field_types), "too_few_fields")
        .when(col("field_count") > array_size(field_types), "too_many_fields")
        .when(_has_invalid_number(col("fields"), field_types), "bad_number")
    )
    return (
        with_fields(data_lines, fields)
        .withColumn("field_count", array_size("fields"))
        .select(
            "file_name",
            "line_no",
            "layout",
            problem.alias("problem"),
            "field_count",
            "line",
        )
        .filter(col("problem").isNotNull())
    )


def find_malformed_records(damaged_lines: DataFrame) -> DataFrame:
    """Return malformed catch and series lines in the schema of :func:`find_invalid_lines`."""
    line = col("line")
    problem = (
        when(is_damaged(line), "damaged").otherwise("too_few_fields").alias("problem")
    )
    field_count = when(~is_damaged(line), array_size(split_fields(line))).alias(
        "field_count"
    )
    return damaged_lines.select(
        "file_name", "line_no", "layout", problem, field_count, "line"
    )


def build_quarantine_report(store: Store) -> dict[str, DataFrame]:
    """Build the ``quarantined_records`` table for a load to write, if its input was CSV."""
    if not store.has("damaged_lines"):
        return {}
    return {"quarantined_records": find_malformed_records(store.read("damaged_lines"))}


def _count_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Add ``copies`` (identical lines a row represents) and ``repeats`` (duplicates among them).

    Duplicates are rare, so a groupBy would make each task hold its entire input on both sides of
    the shuffle. Lines are instead shuffled without aggregation and sorted in small partitions.
    Only hot keys (series too large for one task, such as many blank lines) are aggregated.
    """
    row_count, is_hot_key = count_and_find_hot_keys(lines, _SERIES_KEY)
    non_key_cols = (name for name in lines.columns if name not in _SERIES_KEY)
    is_duplicate = (
        row_number().over(
            Window.partitionBy(*_SERIES_KEY, *non_key_cols).orderBy(lit(0))
        )
        > 1
    )
    unskewed_df = lines if is_hot_key is None else lines.filter(~is_hot_key)
    unskewed_df = unskewed_df.repartition(
        estimate_num_partitions(lines.sparkSession, row_count), *_SERIES_KEY
    )
    flagged_df = unskewed_df.withColumns(
        {"copies": lit(1), "repeats": is_duplicate.cast("int")}
    )
    if is_hot_key is None:
        return flagged_df
    hot_key_counts = (
        lines.filter(is_hot_key).groupBy(*lines.columns).agg(count("*").alias("copies"))
    )
    return flagged_df.unionByName(
        hot_key_counts.withColumn("repeats", col("copies") - 1)
    )


def _has_invalid_number(fields: Column, field_types: Column) -> Column:
    def is_invalid(text: Column, expected_type: Column) -> Column:
        checks = (
            (expected_type == data_type) & _is_unparseable(text, data_type)
            for data_type in NUMBER_TYPES
        )
        return reduce(or_, checks)

    return array_contains(zip_with(fields, field_types, is_invalid), True)


def _is_unparseable(text: Column, data_type: str) -> Column:
    return (text != "") & parse_number(text, data_type).isNull()
