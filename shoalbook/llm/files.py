"""Direct file I/O from Spark tasks, on any filesystem that pyarrow supports.

Each task attempt writes to a unique file name, and a file is valid only if a committed manifest
lists it. A lost executor or a speculative task therefore leaves at worst an orphaned file.
"""

import os
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def make_attempt_file_name(suffix: str) -> str:
    """Return a file name that sorts by partition id and is unique to this task attempt."""
    return f"{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def commit_manifest(files_df: DataFrame, directory: str) -> DataFrame:
    """Write a directory's file manifest and read it back. The manifest must not already exist."""
    files_df.write.parquet(f"{directory}/manifest")
    return read_manifest(files_df.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's file manifest."""
    return spark.read.parquet(f"{directory}/manifest")


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition into as many partitions as files, since each tiny row is expensive to process."""
    return files_df.repartition(max(files_df.count(), 1))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme not in ("", "file"):
        return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    path = uri.removeprefix("file://").removeprefix("file:")
    return fs.LocalFileSystem(), os.path.abspath(path)
