"""Load the area, species and year dimensions, and the seed rows of a new store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoalbook.functions.text import match_key
from shoalbook.operators.joins import join_lookup
from shoalbook.operators.rows import filled, first_per_key, union_all
from shoalbook.sources.deliveries import records
from shoalbook.sources.schemas import id_column

SPECIES_ATTRIBUTES = ("scientific_name", "common_name", "group_id", "family")


def parse_area_records(file_lines: DataFrame) -> DataFrame:
    """Parse the English fields of delivered area records, dropping rows without a code."""
    fields = ("area_code", "area_name", "water_type", "region")
    return records(file_lines, "areas", *fields).filter(filled("area_code"))


def parse_species_records(file_lines: DataFrame) -> DataFrame:
    """Parse delivered species records, dropping rows without a code."""
    return records(file_lines, "species", "code", *SPECIES_ATTRIBUTES).filter(
        filled("code")
    )


def find_new_codes(delivered: DataFrame, stored: DataFrame, code_col: str) -> DataFrame:
    """Return the first delivered record for each code that is not already stored."""
    stored_keys = stored.select(match_key(code_col).alias("key"))
    new_records = join_lookup(
        delivered, stored_keys, "left_anti", key=match_key(code_col)
    )
    return first_per_key(
        new_records.withColumn("key", match_key(code_col)), ["key"], ["row_id"]
    ).drop("key")


def validate_unique_ids(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if any of the tables has a null or duplicate id."""
    ids = union_all(
        df.select(lit(name).alias("table"), col(id_column(name)).alias("id"))
        for name, df in tables.items()
    )
    violation = (
        ids.groupBy("table", "id").count().filter("count > 1 OR id IS NULL").first()
    )
    if violation is not None:
        reason = (
            "has a row without an id"
            if violation.id is None
            else f"repeats the id {violation.id}"
        )
        raise ValueError(f"The table {violation.table} {reason}.")


def describe_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and id range of each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(id_column(name)).alias("lowest_id"),
            F.max(id_column(name)).alias("highest_id"),
        )
        for name, df in tables.items()
    )


def year_dimension(
    captures: DataFrame, assessments: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row per year in the inclusive range, with capture and assessment row counts."""
    years = captures.sparkSession.range(first_year, last_year + 1, numPartitions=1)
    years = years.select(col("id").cast("int").alias("year"))
    for count_col, df in (("capture_rows", captures), ("assessment_rows", assessments)):
        counts = (
            df.filter(col("year").between(first_year, last_year))
            .groupBy("year")
            .count()
        )
        years = years.join(counts.toDF("year", count_col), "year", "left")
    return years.fillna(0)
