"""Skew-tolerant operators over ordered groups.

A window function processes a whole group in one task. These operators split each group into
bounded blocks, process the blocks in parallel, and propagate state across blocks using one
summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from shoalbook.operators.joins import join_null_safe
from shoalbook.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys

BLOCK_ROWS = 2048


def forward_fill(
    df: DataFrame,
    group_col: str,
    order_col: str,
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the same group.

    ``group_col`` must be non-null, and ``order_col`` must be an integer unique within each group.
    """
    with_blocks = df.withColumn("_block", expr(f"{order_col} div {block_rows}"))
    last_values = with_blocks.groupBy(group_col, "_block").agg(
        *(max_by(c, when(col(c).isNotNull(), col(order_col))).alias(c) for c in columns)
    )
    preceding_blocks = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = last_values.select(
        group_col,
        "_block",
        struct(*(last(c, True).over(preceding_blocks).alias(c) for c in columns)).alias(
            "_above"
        ),
    )
    block_window = (
        Window.partitionBy(group_col, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_blocks.withColumns({c: last(c, True).over(block_window) for c in columns})
        .join(carried_values, [group_col, "_block"], "left")
        .withColumns({c: coalesce(c, f"_above.{c}") for c in columns})
        .select(*df.columns)
    )


def build_scd2_versions(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    time_col: str,
    sequence_col: str,
    hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build numbered SCD Type 2 versions for each key, with ``valid_from`` and ``valid_to``.

    Rows are ordered by ``time_col``, which is shared by a whole delivery, then by the unique
    integer ``sequence_col``. A new version starts when the values differ from the previous row's,
    using null-safe equality. Regular keys use a single window; only hot keys incur the cost of
    being split into blocks.
    """
    observations = df.select(
        *keys,
        struct(*value_cols).alias("_value"),
        col(time_col).alias("valid_from"),
        col(sequence_col).alias("_sequence"),
    )
    is_hot_key = find_hot_keys(observations, keys, hot_key_min_rows)
    if is_hot_key is None:
        versions = _versions_within_group(observations, keys)
    else:
        versions = _versions_within_group(
            observations.filter(~is_hot_key), keys
        ).unionByName(
            _versions_across_blocks(observations.filter(is_hot_key), keys, block_rows)
        )
    return versions.select(*keys, "version", "_value.*", "valid_from", "valid_to")


def _versions_within_group(
    observations: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("valid_from", "_sequence")
    changes = observations.withColumn("_before", lag("_value").over(window)).filter(
        ~col("_value").eqNullSafe(col("_before"))
    )
    return changes.select(
        *group_cols,
        row_number().over(window).alias("version"),
        "_value",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def _versions_across_blocks(
    observations: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    block_id = struct("valid_from", expr(f"_sequence div {block_rows}").alias("part"))
    block_keys = [*keys, "_block"]
    block_versions = _versions_within_group(
        observations.withColumn("_block", block_id), block_keys
    )
    block_summaries = block_versions.groupBy(*block_keys).agg(
        min_by("_value", "version").alias("_opening"),
        max_by("_value", "version").alias("_closing"),
        count("*").alias("_versions"),
    )

    window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = window.rowsBetween(Window.unboundedPreceding, -1)
    following_blocks = preceding_blocks.orderBy(desc("_block"))
    continues_previous = (
        col("_opening").eqNullSafe(lag("_closing").over(window)).cast("int")
    )
    new_version_count = col("_versions") - col("_continued")
    block_boundaries = block_summaries.withColumn(
        "_continued", continues_previous
    ).select(
        *block_keys,
        "_continued",
        coalesce(F.sum(new_version_count).over(preceding_blocks), lit(0)).alias(
            "_earlier"
        ),
        F.min(when(new_version_count > 0, col("_block.valid_from")))
        .over(following_blocks)
        .alias("_next_start"),
    )
    return (
        join_null_safe(block_versions, block_boundaries, block_keys)
        .filter(col("version") > col("_continued"))
        .select(
            *keys,
            expr("int(_earlier + version - _continued)").alias("version"),
            "_value",
            "valid_from",
            coalesce("valid_to", "_next_start").alias("valid_to"),
        )
    )
