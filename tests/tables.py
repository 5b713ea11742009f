"""Helpers for building small test tables."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoalbook.sources.schemas import SCHEMAS, Schema, to_ddl, schema

INPUT_TABLES = (
    "fishing_area",
    "species",
    "species_alias",
    "species_group",
    "citation",
    "area_species",
    "stock_location",
    "capture_fact",
    "assessment",
    "capture_feed",
    "series_feed",
    "file_lines",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def named(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dictionaries keyed by column name."""
    return [dict(zip(schema(columns), row, strict=True)) for row in rows]


def assign_ids(id_column: str, rows: list[dict], **defaults) -> list[dict]:
    """Assign sequential IDs starting at 1 and fill missing columns from ``defaults``."""
    return [
        {**defaults, **row, id_column: row_id}
        for row_id, row in enumerate(rows, start=1)
    ]


def delivered(rows: list[dict], file_name: str = "first.csv") -> list[dict]:
    """Build delivery table rows with default file metadata and row IDs in load order."""
    return assign_ids("row_id", rows, file_name=file_name, sent_at=january_day(1))


def lines(
    layout: str, text: str, file_name: str | None = None, **defaults
) -> list[dict]:
    """Split text into numbered line rows for :func:`delivered`, prepending a header line."""
    body = [line.strip() for line in text.strip().splitlines()]
    rows = [{"line": line} for line in ["header", *body]]
    return assign_ids(
        "line_no", rows, layout=layout, file_name=file_name or layout, **defaults
    )


def january_day(day: int) -> datetime:
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, day)


def make_arrow_table(table_schema: Schema, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Columns missing from a row are null."""
    fields = [
        (name, _ARROW_TYPES[data_type]) for name, data_type in table_schema.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a schema string such as ``"year int, unit"`` and row tuples."""
    df_schema = schema(columns)
    return spark.createDataFrame(
        make_arrow_table(df_schema, named(columns, *rows)), to_ddl(df_schema)
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of a stored table."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS[table_name], rows), to_ddl(SCHEMAS[table_name])
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write tables to an input directory and return its path. Omitted input tables are empty."""
    directory.mkdir(exist_ok=True)
    for table_name in {*INPUT_TABLES, *tables}:
        append_parquet_file(directory, table_name, "first", tables.get(table_name, []))
    return str(directory)


def append_parquet_file(
    directory: Path | str, table_name: str, part_name: str, rows: list[dict]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    path = Path(directory, f"{table_name}.parquet")
    path.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows), path / f"{part_name}.parquet"
    )
