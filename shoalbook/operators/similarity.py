"""An exact edit-distance join implemented as an equi-join.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and
near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Levenshtein distance is
only computed for candidate pairs that share such a segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    when,
)

from shoalbook.operators.joins import broadcast_if_small_input

_SIGNATURE_COLUMNS = ["_length", "_segment", "_piece"]


def fuzzy_join(
    df: DataFrame,
    text_col: str,
    lookup_df: DataFrame,
    lookup_col: str,
    max_distance: int,
    last_tied: str | None = None,
) -> DataFrame:
    """Join each distinct row to the lookup row whose ``lookup_col`` is closest to its ``text_col``.

    Adds ``distance`` and the other lookup columns, whose sort order breaks ties. These are null
    if there is no match within ``max_distance`` edits. If given, ``last_tied`` names an extra
    struct column holding the same lookup columns for the last of the tied matches.
    """
    num_segments = max_distance + 1
    attributes = struct(
        *(column for column in lookup_df.columns if column != lookup_col)
    )
    segment_index = (
        lookup_df.groupBy(lookup_col)
        .agg(F.min(attributes).alias("_details"), F.max(attributes).alias("_last"))
        .withColumn("_length", length(lookup_col))
        .withColumn("_segment", explode(lit(list(range(num_segments)))))
        .withColumn("_piece", _piece(lookup_col, num_segments, lit(0)))
    )
    probes = (
        df.select("*", inline(_segment_shifts(max_distance)))
        .withColumn("_length", length(text_col) - col("_growth"))
        .withColumn("_piece", _piece(text_col, num_segments, col("_shift")))
    )
    match_rank = when(col("distance") >= 0, struct("distance", "_details"))
    last_tied_rank = when(col("distance") >= 0, struct(-col("distance"), "_last"))
    extra_cols = [col("_tied._last").alias(last_tied)] if last_tied else []
    return (
        probes.join(broadcast_if_small_input(segment_index), _SIGNATURE_COLUMNS, "left")
        .withColumn("distance", levenshtein(text_col, lookup_col, max_distance))
        .groupBy(*df.columns)
        .agg(F.min(match_rank).alias("_nearest"), F.max(last_tied_rank).alias("_tied"))
        .select(*df.columns, "_nearest._details.*", "_nearest.distance", *extra_cols)
    )


def _piece(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract the substring at ``_segment`` of a ``_length``-character string, offset by ``shift``."""
    start = expr(f"int(_segment * _length div {num_segments})")
    end = expr(f"int((_segment + 1) * _length div {num_segments})")
    return col(text_col).substr(start + shift + 1, end - start)


def _segment_shifts(max_distance: int) -> Column:
    """Enumerate the (length difference, segment, shift) combinations for an intact segment.

    At least one intact segment has no more edits than segments before it, and likewise after it.
    """
    deltas = range(-max_distance, max_distance + 1)
    return array(
        *(
            expr(
                f"struct({length_diff} AS _growth, {segment} AS _segment, {shift} AS _shift)"
            )
            for length_diff in deltas
            for segment in range(max_distance + 1)
            for shift in deltas
            if abs(shift) <= segment
            and abs(length_diff - shift) <= max_distance - segment
        )
    )
