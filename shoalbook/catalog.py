"""Persistent SQL catalog for the stored tables and the species view.

Object names and the view definition are stored in the ``sql_catalog`` table in the output folder,
so no metastore service is required. Use :func:`open_catalog` to register them in a session.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoalbook.functions.text import match_key_spark_sql
from shoalbook.operators.rows import union_all
from shoalbook.sources.folders import glob
from shoalbook.sources.schemas import DELIVERY_METADATA_COLUMNS, SCHEMAS, STORED_TABLES
from shoalbook.sources.store import Store

CATALOG = "sql_catalog"

SPECIES_VIEW = f"""
    SELECT species_id, a.alias_id, coalesce(a.scientific_name, s.scientific_name) AS species_name,
        coalesce(a.common_name, s.common_name) AS common_name, coalesce(a.code, s.code) AS code
    FROM species s LEFT JOIN species_alias a USING (species_id)
    UNION ALL
    SELECT DISTINCT species_id, NULL, s.scientific_name, a.common_name, a.code
    FROM species s JOIN species_alias a USING (species_id)
    WHERE {match_key_spark_sql("a.code")} != {match_key_spark_sql("s.code")}"""


def publish_catalog(store: Store) -> None:
    """Write the catalog entries to the store. No table data is copied or modified."""
    (input_dir,) = glob(store.spark, store.input_dir)
    entries = [(name, "table", None, input_dir) for name in STORED_TABLES]
    entries.append(("species_view", "view", SPECIES_VIEW, input_dir))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[CATALOG], row)) for row in entries]
    )
    store.replace(CATALOG, store.spark.createDataFrame(arrow_table))


def open_catalog(spark: SparkSession, output_dir: str) -> DataFrame:
    """Register all catalog entries as temp views and list them with their ``row_count``.

    The views are snapshots of the current tables. Reopen the catalog to see later loads.
    """
    entries = (
        Store(spark, output_dir, output_dir)
        .read(CATALOG)
        .orderBy("object_type")
        .collect()
    )
    if not entries:
        raise LookupError(f"No catalog has been published in {output_dir}.")
    count_dfs = []
    for name, object_type, definition, input_dir in entries:
        store = Store(spark, input_dir, output_dir)
        df = spark.sql(definition) if definition else store.read(name)
        df = df.drop(*DELIVERY_METADATA_COLUMNS) if name == "capture_fact" else df
        df.createOrReplaceTempView(name)
        label_cols = lit(name).alias("object_name"), lit(object_type).alias(
            "object_type"
        )
        count_dfs.append(
            spark.table(name).agg(*label_cols, count("*").alias("row_count"))
        )
    return union_all(count_dfs)
