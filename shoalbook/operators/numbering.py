"""Distributed surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from shoalbook.operators.lineage import checkpoint

# monotonically_increasing_id() stores the row index in the low bits and the partition id above them.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % 2**_ROW_BITS


def increasing_ids(
    rows: DataFrame, name: str, first: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add unique ids starting at ``first``, with gaps. Only shuffles if ``order_by`` is given.

    Each partition has its own id range, so a retried task cannot collide with another task.
    Materialise the result before referencing its ids.
    """
    ordered = rows.orderBy(*order_by) if order_by else rows
    return ordered.withColumn(name, monotonically_increasing_id() + first)


def consecutive_ids(
    rows: DataFrame, name: str, first: int, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive ids starting at ``first``, independent of the input partitioning."""
    with_ids = checkpoint(increasing_ids(rows, name, 0, order_by))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = []
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(first - (index << _ROW_BITS))
        first += partition_sizes.get(index, 0)
    return with_ids.withColumn(name, col(name) + get(lit(offsets), partition_id))
