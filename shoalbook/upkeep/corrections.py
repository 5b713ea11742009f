"""Manual corrections and cleanup of stored rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shoalbook.functions.text import match_key
from shoalbook.operators.joins import join_null_safe
from shoalbook.operators.rows import filled, update_where
from shoalbook.sources.schemas import DELIVERY_METADATA_COLUMNS

_RATED_STOCK_KEY = ("area_id", "location_id", "species_id", "tier")


@dataclass(frozen=True)
class Correction:
    """Set ``values`` on rows whose ``column`` is in ``among``. Strings are normalized for matching."""

    column: str
    among: Sequence[int] | Sequence[str]
    values: Mapping[str, object]

    @property
    def condition(self) -> Column:
        """The predicate that selects the rows to correct."""
        if any(isinstance(value, str) for value in self.among):
            return match_key(self.column).isin(
                [match_key(lit(text)) for text in self.among]
            )
        return col(self.column).isin(list(self.among))


# Approved corrections for the catch table.
CAPTURE_CORRECTIONS = (
    Correction("species_id", [155], {"tier": 1}),
    Correction("species_id", [159, 170, 172, 174], {"qualifier": "E"}),
    Correction("unit", ["tonnes"], {"unit": "t"}),
)


def apply_corrections(df: DataFrame, corrections: Sequence[Correction]) -> DataFrame:
    """Apply the corrections in order, and flag rows whose values differ as ``changed``.

    The ``before`` struct holds the original values of the target columns.
    """
    target_struct = struct(
        *sorted({name for correction in corrections for name in correction.values})
    )
    df = df.withColumn("before", target_struct)
    for correction in corrections:
        df = update_where(df, correction.condition, **correction.values)
    return df.withColumn("changed", col("before") != target_struct)


def before_and_after_rows(corrected_df: DataFrame) -> DataFrame:
    """Return the old and new version of each row changed by :func:`apply_corrections`.

    Both are needed because a correction can move a row to another partition.
    """
    changed_df = corrected_df.filter("changed")
    return changed_df.union(
        changed_df.withColumns(
            {n: changed_df.before[n] for n in changed_df.select("before.*").columns}
        )
    )


def find_duplicate_series_rows(captures: DataFrame) -> DataFrame:
    """Return the duplicate series rows, each with the id of the first occurrence as ``kept_id``.

    Official rows are excluded, because identical ones can come from different reporters.
    """
    series = captures.filter(filled("location_id")).drop(*DELIVERY_METADATA_COLUMNS)
    dedup_columns = [column for column in series.columns if column != "capture_id"]
    duplicate_groups = (
        series.groupBy(*dedup_columns)
        .agg(F.min("capture_id").alias("kept_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_null_safe(series, duplicate_groups, dedup_columns)
        .filter(col("capture_id") != col("kept_id"))
        .select("capture_id", "kept_id", "location_id", "year", "area_id")
    )


def remove_series_rows(captures: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Remove the given series rows from the catches. Official rows bypass the anti join."""
    series = captures.filter(filled("location_id")).join(
        rows_to_remove, "capture_id", "left_anti"
    )
    return captures.filter(~filled("location_id")).unionByName(series)


def get_latest_rated_years(history: DataFrame) -> DataFrame:
    """Return the ``latest_year`` of each stock and tier with current results in multiple years."""
    return (
        history.filter(_can_be_superseded())
        .groupBy(*_RATED_STOCK_KEY)
        .agg(F.max("year").alias("latest_year"), F.min("year").alias("first_year"))
        .filter(col("first_year") < col("latest_year"))
        .drop("first_year")
    )


def superseded(history: DataFrame, latest_years: DataFrame) -> DataFrame:
    """Mark current results older than the latest year as superseded, and flag them as ``changed``."""
    flagged_df = join_null_safe(
        history, latest_years, _RATED_STOCK_KEY, "left"
    ).withColumn("changed", _can_be_superseded() & (col("year") < col("latest_year")))
    return update_where(flagged_df, col("changed"), result_flag="superseded")


def _can_be_superseded() -> Column:
    return (col("result_flag") == "current") & filled("area_id", "species_id", "year")
