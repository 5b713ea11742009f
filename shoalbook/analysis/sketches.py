"""Single-pass approximate aggregations over the capture feed, the largest table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from shoalbook.functions.numbers import decade
from shoalbook.operators.rows import filled

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_catch_quantiles(captures: DataFrame, rank_error: float) -> DataFrame:
    """Estimate catch quantiles per area and unit, within a relative error of ``rank_error``."""
    estimates = percentile_approx(
        "quantity", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        captures.groupBy("area_code", "unit")
        .agg(count("quantity").alias("row_count"), estimates.alias("estimates"))
        .filter(col("row_count") > 0)
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def estimate_distinct_reporters(captures: DataFrame, precision_bits: int) -> DataFrame:
    """Estimate distinct reporters per area and decade using HyperLogLog.

    Each area also gets a total row with a null decade. It is computed by merging the per-decade
    sketches, so the input is scanned only once.
    """
    decade_sketches = (
        captures.filter(filled("reporter", "area_code", "year"))
        .groupBy("area_code", decade("year").alias("decade"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("reporter", precision_bits).alias("sketch"),
        )
    )
    # The estimate of an unmerged sketch depends on insertion order.
    # Merging the sketch with itself makes the estimate depend only on the set of values.
    merged_sketch = hll_union_agg("sketch")
    grouped = decade_sketches.groupingSets(
        [["area_code", "decade"], ["area_code"]], "area_code", "decade"
    )
    return grouped.agg(
        F.sum("n").alias("row_count"),
        hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)).alias("reporters"),
    )


def find_frequent_codes(captures: DataFrame, min_share: float) -> DataFrame:
    """Return (species code, area code) pairs that account for at least ``min_share`` of the rows.

    Counts are exact. The codes have low cardinality, so partial aggregation shuffles less data
    than a frequent-items sketch per task would, and avoids merging all sketches in a single task.
    """
    pair_counts = (
        captures.filter(filled("species_code", "area_code"))
        .groupBy("species_code", "area_code")
        .agg(count("*").alias("estimated_rows"))
    )
    total_count = pair_counts.select(F.sum("estimated_rows")).scalar()
    return pair_counts.filter(col("estimated_rows") >= total_count * min_share)
