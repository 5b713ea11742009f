"""Lossless CSV exports with a header, all fields quoted and LF line endings.

An export is a directory of part files written in parallel, each with its own header. Nulls are
written as ``\\N``. Strings that resemble this null marker are escaped with an extra backslash.
"""

import itertools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import StructType

from shoalbook.sources.folders import exists
from shoalbook.sources.store import Store

_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": r"\N", "lineSep": "\n"}


def build_export_name(label: str, run_time: datetime) -> str:
    """A label followed by the run time, such as ``capall372024-05-01_93005``."""
    return f"{label}{run_time:%Y-%m-%d}_{run_time.hour}{run_time:%M%S}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new directory."""
    _replace_in_backslash_values(df, r"\A(\\+N)\z", r"\\$1").write.csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by :func:`write_csv`."""
    df = spark.read.csv(path, schema=schema, multiLine=True, **_CSV_OPTIONS)
    return _replace_in_backslash_values(df, r"\A\\(\\+N)\z", "$1")


def export_csv(store: Store, label: str, df: DataFrame) -> DataFrame:
    """Write ``exports/<label><run time>.csv`` in the output directory and return its contents."""
    base_path = f"{store.output_dir}/exports/{build_export_name(label, datetime.now())}"
    candidate_paths = itertools.chain(
        [f"{base_path}.csv"], (f"{base_path}-{n}.csv" for n in itertools.count(2))
    )
    path = next(path for path in candidate_paths if not exists(store.spark, path))
    write_csv(df, path)
    return read_csv(store.spark, path, df.schema)


def _replace_in_backslash_values(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {
            name: when(
                df[name].startswith("\\"),
                regexp_replace(df[name], pattern, replacement),
            ).otherwise(df[name])
            for name in string_cols
        }
    )
