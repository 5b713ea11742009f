"""Ingest CSV files from the drop directory into the Parquet delivery tables.

Deliveries are keyed by file name and timestamp, so a file resent under the same name is reingested.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shoalbook.operators.lineage import checkpoint
from shoalbook.operators.rows import union_all
from shoalbook.sources.csv_files import list_delivered_files, read_delivered_files
from shoalbook.sources.folders import exists
from shoalbook.sources.schemas import DELIVERY_TABLES, SCHEMAS, to_ddl
from shoalbook.sources.shapes import empty_table

_DELIVERY_KEY = ["file_name", "sent_at"]


def land_new_files(
    spark: SparkSession, drop_dir: str, tables_dir: str, per_batch: int
) -> None:
    """Append new deliveries to their tables, oldest first, with row IDs above the existing ones."""
    for table in DELIVERY_TABLES:
        landed_files_df = (
            _read_landed_table(spark, tables_dir, table)
            .select(*_DELIVERY_KEY)
            .distinct()
        )
        new_files_df = list_delivered_files(spark, drop_dir, table).join(
            landed_files_df, _DELIVERY_KEY, "left_anti"
        )
        sorted_files = (
            checkpoint(new_files_df).orderBy("sent_at", "file_name").toLocalIterator()
        )
        for batch in batched(sorted_files, per_batch):
            land_files(
                spark, drop_dir, table, [file.file_name for file in batch], tables_dir
            )


def land_files(
    spark: SparkSession,
    drop_dir: str,
    table: str,
    file_names: list[str],
    tables_dir: str,
) -> None:
    """Append the given files to a table, first writing malformed lines to ``damaged_lines``."""
    if table != "file_lines":
        malformed_df = read_delivered_files(
            spark, drop_dir, "damaged_lines", file_names
        )
        new_malformed_df = malformed_df.join(
            _read_landed_table(spark, tables_dir, "damaged_lines"),
            _DELIVERY_KEY,
            "left_anti",
        )
        new_malformed_df.write.mode("append").parquet(
            f"{tables_dir}/damaged_lines.parquet"
        )
    max_row_id = (
        _read_landed_table(spark, tables_dir, table).agg(F.max("row_id")).first()[0]
    )
    new_rows_df = read_delivered_files(
        spark, drop_dir, table, file_names, max_row_id or 0
    )
    new_rows_df.write.mode("append").parquet(f"{tables_dir}/{table}.parquet")


def count_rows_per_landed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the ingested rows by table and file name."""
    return union_all(
        _read_landed_table(spark, tables_dir, table)
        .groupBy(lit(table).alias("table_name"), "file_name")
        .agg(count("*").alias("row_count"))
        for table in (*DELIVERY_TABLES, "damaged_lines")
    )


def _read_landed_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    path = f"{tables_dir}/{table}.parquet"
    reader = spark.read.schema(to_ddl(SCHEMAS[table]))
    return (
        reader.parquet(path)
        if exists(spark, path)
        else empty_table(spark, SCHEMAS[table])
    )
