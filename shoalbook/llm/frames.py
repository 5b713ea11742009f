"""DataFrame and Column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from shoalbook.llm.batches import SLICE_BYTES

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), null_to_empty("text").alias("text")
    )


def prepare_arrow_input(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text` and limit Arrow batches for Python tasks to a few megabytes.

    Spark holds several off-heap copies of each batch, so the default batch size is lowered. A size
    already configured on the session is left unchanged.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, SLICE_BYTES * 15 // 16)
    return select_id_and_text(docs)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so they cannot collide with an operator's columns."""
    return struct("*").alias("row")


def unpack_row(packed_df: DataFrame, **updates: Column) -> DataFrame:
    """Unpack the struct from :func:`pack_row`, replacing or appending the given columns."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]
