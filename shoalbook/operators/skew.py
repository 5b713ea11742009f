"""Partition sizing and hot key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

HOT_KEY_MIN_ROWS = 20_000
TASK_ROWS = 250_000

_NUM_HASH_BUCKETS = 4096
_SKEW_FACTOR = 8
# Maximum number of shuffle partitions that Spark writes without buffering rows on the map side.
_MAX_UNBUFFERED_PARTITIONS = 200
_MAX_TASK_ROWS = 10 * TASK_ROWS


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> Column | None:
    """Return a predicate matching all rows of hot keys, or None if there are no hot keys.

    Keys are counted in a fixed number of hash buckets, so the shuffle is minimal and at most 512
    buckets can be flagged. The predicate also matches regular keys in a hot bucket: use it to
    route rows between two equivalent code paths, never to drop rows.
    """
    return count_and_find_hot_keys(df, keys, min_rows)[1]


def count_and_find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> tuple[int, Column | None]:
    """Return the row count and the :func:`find_hot_keys` predicate, computed in a single pass."""
    bucket = pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    threshold = max(min_rows, _SKEW_FACTOR * row_count / _NUM_HASH_BUCKETS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return row_count, bucket.isin(hot_buckets) if hot_buckets else None


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed to sort ``row_count`` narrow rows in memory.

    If the session's shuffles are unbuffered, partitions may grow to ten times the target size to
    keep this shuffle unbuffered too: a buffering map task holds a whole input split, which is
    usually larger than that.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // TASK_ROWS + 1
    )
    is_unbuffered = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_UNBUFFERED_PARTITIONS
    )
    if is_unbuffered and row_count <= _MAX_UNBUFFERED_PARTITIONS * _MAX_TASK_ROWS:
        return min(target_partitions, _MAX_UNBUFFERED_PARTITIONS)
    return target_partitions
