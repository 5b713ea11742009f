"""Checkpointing and caching helpers that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoalbook.sources.folders import size

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BYTES_PER_TASK = 4 * 2**20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoalbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/shoalbook-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint directory. Row order is not guaranteed.

    A checkpoint keeps the upstream partition count however little data remains, so the result is
    coalesced according to its size on disk.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = rows.checkpoint()
    path = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size(spark, path) // _BYTES_PER_TASK
    )
    return checkpointed.coalesce(num_partitions)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several writes. Spark recomputes any lost blocks.

    The cache is populated eagerly. Otherwise, concurrent queries populating it could be planned
    using each other's incomplete row counts.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
