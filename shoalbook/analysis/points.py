"""Base datasets for the analyses, with duplicates and superseded revisions removed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char, col, max_by, upper

from shoalbook.defaults import EXCLUDED_SPECIES_ID
from shoalbook.functions.status import STATUS_COLUMNS
from shoalbook.operators.rows import filled

SERIES_KEY = ("location_id", "species_id")
POINT_KEY = (*SERIES_KEY, "year")
MEASURES = ("quantity", "effort", "index_value")


def get_series_points(captures: DataFrame) -> DataFrame:
    """Return the local series *points*: the latest loaded row per location, species and year.

    A series has at most one point per year regardless of how many rows are stored, which bounds
    the size of every per-series window and array.
    """
    return (
        captures.filter(filled(*POINT_KEY))
        .groupBy(*POINT_KEY)
        .agg(
            F.max("capture_id").alias("capture_id"),
            *(max_by(measure, "capture_id").alias(measure) for measure in MEASURES),
        )
    )


def get_single_letter_ratings(assessments: DataFrame) -> DataFrame:
    """Return history rows with a year, a non-excluded species and a single-letter status.

    The status is normalised to upper case.
    """
    status_codes = [*STATUS_COLUMNS, *map(str.lower, STATUS_COLUMNS)]
    return assessments.filter(
        (col("kind") == "history")
        & filled("year")
        & (col("species_id") != EXCLUDED_SPECIES_ID)
        & col("status").isin(status_codes)
    ).withColumn("status", upper("status"))


def get_latest_status(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest loaded status per key, using its ASCII code to allow hash aggregation."""
    latest_status_ascii = max_by(F.ascii("status"), "assessment_id")
    return ratings.groupBy(*keys).agg(char(latest_status_ascii).alias("status"))


def get_local_ratings(assessments: DataFrame) -> DataFrame:
    """Return the latest single-letter rating per location, species and year."""
    return get_latest_status(
        get_single_letter_ratings(assessments).filter(filled("location_id")), POINT_KEY
    )
