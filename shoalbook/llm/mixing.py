"""Mix data sources to target weights using Poisson resampling.

A source's *rate* is its target size in the mix divided by its actual size. Each document is
replicated a Poisson-distributed number of times with that mean. Counts are drawn by inverse
transform sampling on a hash of the document, so reruns and task retries produce the same mix.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    exp,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoalbook.llm.frames import null_to_empty, unpack_row, pack_row
from shoalbook.operators.joins import broadcast_if_small_result, join_null_safe
from shoalbook.operators.lineage import checkpoint

_FRACTION_BITS = 52


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, target ``weight`` and sampling ``rate`` of each ``source``.

    Size is measured in characters, plus one end marker per document, and the mix is ``epochs``
    times the size of the corpus. Explicit ``weights`` are normalized to sum to 1 over the sources
    present, and unlisted sources get 0. By default, a source's weight is proportional to its size
    to the power of ``1 / temperature``. Null is treated as a regular source.
    """
    numeric_args = [epochs, temperature, *(weights or {}).values()]
    if not all(0 <= value < math.inf for value in numeric_args) or temperature == 0:
        raise ValueError(
            "Weights and epochs must be 0 or more, and the temperature positive."
        )
    sizes = docs.groupBy("source").agg(
        F.sum(length(null_to_empty("text")) + 1).alias("size")
    )
    sizes = checkpoint(sizes)
    total_size = sizes.select(F.sum("size")).scalar()
    if weights is None:
        sizes = sizes.withColumn(
            "weight", F.pow(col("size") / total_size, 1 / temperature)
        )
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        target_weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        sizes = join_null_safe(sizes, target_weights, ["source"], "left")
    normalized_weight = zeroifnull(
        try_divide("weight", sizes.select(F.sum("weight")).scalar())
    )
    weighted = sizes.select("source", "size", normalized_weight.alias("weight"))
    return weighted.withColumn(
        "rate", F.round(epochs * col("weight") * total_size / col("size"), 9)
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row at its source's rate and return all copies in a seeded random order.

    Adds a zero-based ``copy_no``, ``n_copies`` and the ``shuffle_key`` that the result is sorted
    by, replacing any existing columns with those names. Texts are shuffled only once, on that key,
    so large sources do not cause partition skew.

    Rows whose source has no rate are dropped. Rows with null ids, texts or sources are sampled
    normally, duplicate rows get the same number of copies, and empty input returns no rows.
    """
    row_hash = xxhash64(lit(seed), "doc_id", "source", "text")
    rows = docs.select(pack_row(), "source", row_hash.alias("identity"))
    rows_with_rate = join_null_safe(
        rows, broadcast_if_small_result(rates.select("source", "rate")), ["source"]
    )
    uniform = (
        shiftrightunsigned("identity", 64 - _FRACTION_BITS) + 0.5
    ) / 2**_FRACTION_BITS
    n_copies = poisson_quantile(uniform, col("rate"))
    copies = (
        rows_with_rate.withColumn("draw", n_copies)
        .select(
            "*", posexplode(array_repeat("draw", col("draw"))).alias("copy_no", "n")
        )
        .withColumn("shuffle_key", xxhash64("identity", "copy_no"))
    )
    return unpack_row(
        copies,
        copy_no=col("copy_no"),
        n_copies=col("n"),
        shuffle_key=col("shuffle_key"),
    ).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated where
    the remaining tail probability is far below double precision.
    """

    def add_term(state: Column, count: Column) -> Column:
        log_pmf = state["log_term"] + log(mean / count)
        next_state = _make_poisson_state(
            count, log_pmf, state["reached"] + exp(log_pmf)
        )
        return when(state["reached"] < probability, next_state).otherwise(state)

    counts = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 12).cast("int"))
    return aggregate(counts, _make_poisson_state(lit(0), -mean, exp(-mean)), add_term)[
        "count"
    ]


def _make_poisson_state(count: Column, log_pmf: Column, cdf: Column) -> Column:
    return struct(count.alias("count"), log_pmf.alias("log_term"), cdf.alias("reached"))
